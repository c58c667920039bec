"""Track the loads applied to each table so that every load is applied exactly once and in order."""

from collections.abc import Iterable, Sequence

from starmill.sources.extract import Extract, split_loads
from starmill.storage.store import TableStore


class LoadOutOfOrder(RuntimeError):
    """Raised when an unapplied load would overwrite data from a later load."""


def find_missing_loads(
    store: TableStore, extract: Extract, tables: Sequence[str]
) -> list[tuple[int, Extract, list[str]]]:
    """Return ``(load_no, load, pending_tables)`` for each load not yet applied to every table, in ascending order."""
    applied_loads, high_water_marks = (
        store.notes.get(key, {}) for key in ("applied_loads", "highest_load")
    )
    missing_loads = []
    for load_no, load in split_loads(extract):
        pending_tables = [
            name for name in tables if load_no not in applied_loads.get(name, ())
        ]
        if tables_ahead := [
            name
            for name in pending_tables
            if name in high_water_marks and load_no <= high_water_marks[name]
        ]:
            raise LoadOutOfOrder(
                f"Load {load_no} was never applied to {', '.join(tables_ahead)}, which have moved on"
            )
        if pending_tables:
            missing_loads.append((load_no, load, pending_tables))
    return missing_loads


def record_load(
    store: TableStore, load_no: int, tables: Iterable[str], numbered: bool = True
) -> None:
    """Record a load in the current transaction.

    An unnumbered load advances the high-water mark but does not mark ``load_no`` as applied.
    """
    applied_loads, high_water_marks = (
        store.notes.setdefault(key, {}) for key in ("applied_loads", "highest_load")
    )
    for name in tables:
        high_water_marks[name] = max(load_no, high_water_marks.get(name, load_no))
        if numbered:
            applied_loads[name] = sorted({load_no, *applied_loads.get(name, ())})
    store.notes["last_load"] = load_no


def next_load_no(store: TableStore) -> int:
    return max(store.notes.get("highest_load", {}).values(), default=0) + 1
