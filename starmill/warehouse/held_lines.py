"""Quarantine and retry order lines that arrive before their order, product or seller (early-arriving facts)."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.concurrency import run_concurrently
from starmill.operators.dedup import keep_first
from starmill.operators.frames import conform_to_schema
from starmill.operators.integrity import flag_parent_exists
from starmill.operators.joins import KeyFilter
from starmill.operators.nulls import all_not_null
from starmill.operators.upsert import INSERTED, REJECTED
from starmill.plans import cleaning
from starmill.schema import ORDER_ITEMS, ORDERS, PRODUCTS, REAL, SELLERS, TEXT, WHOLE
from starmill.sources.extract import Extract, read_source
from starmill.storage.scratch import scratch_folder
from starmill.storage.store import TableStore
from starmill.warehouse.ledger import find_missing_loads, record_load

HELD, RELEASED = "held_lines", "released_lines"
PARENTS = {"order": ORDERS, "product": PRODUCTS, "seller": SELLERS}
WAIT_COLUMNS = {"arrived_load_no": WHOLE, "waited_for": TEXT, "released_load_no": WHOLE}
LINE_COLUMNS = {**ORDER_ITEMS.columns, "total_item_cost": REAL, **WAIT_COLUMNS}


def release_quarantined_lines(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Process the loads not yet applied at ``location`` and return every line that has ever been quarantined.

    A line stays in ``held_lines`` until all its parent records exist, and is appended to ``released_lines`` exactly
    once, in that load. ``waited_for`` lists the parents that were missing on arrival.
    """
    store = TableStore(spark, location or scratch_folder(spark, HELD))
    for name in (HELD, RELEASED):
        store.create(name, LINE_COLUMNS, ORDER_ITEMS.key)
    extract = {
        source.name: read_source(spark, data_dir, source)
        for source in (ORDER_ITEMS, *PARENTS.values())
    }
    for load_no, load, _ in find_missing_loads(store, extract, [RELEASED]):
        with store.transaction():
            run_concurrently(
                spark,
                (partial(_record_parent_keys, store, load, kind) for kind in PARENTS),
            )
            _release_held_lines(
                store,
                load[ORDER_ITEMS.name].filter(all_not_null(ORDER_ITEMS.required)),
                load_no,
            )
            record_load(store, load_no, [RELEASED])
    quarantine_history = (
        store.read(RELEASED).filter("waited_for != ''").unionByName(store.read(HELD))
    )
    return quarantine_history.select(*ORDER_ITEMS.key, *WAIT_COLUMNS)


def _record_parent_keys(store: TableStore, load: Extract, kind: str) -> None:
    table_name, key = f"known_{kind}s", f"{kind}_id"
    store.create(table_name, {key: TEXT}, [key])
    ids = load[PARENTS[kind].name].select(key).filter(all_not_null([key]))
    store.append(
        table_name,
        ids.distinct().join(store.read(table_name, KeyFilter(ids, [key])), key, "anti"),
    )


def _release_held_lines(store: TableStore, raw_lines: DataFrame, load_no: int) -> None:
    """Release held and new lines whose parent keys all exist, and quarantine the rest."""
    key = list(ORDER_ITEMS.key)
    held_lines = store.read(HELD)
    existing_keys = held_lines.select(key).union(
        store.read(RELEASED, KeyFilter(raw_lines, key)).select(key)
    )
    new_lines = keep_first(cleaning.order_items(raw_lines), key).join(
        existing_keys, key, "anti"
    )
    lines = held_lines.union(
        conform_to_schema(
            new_lines.withColumn("arrived_load_no", F.lit(load_no)), LINE_COLUMNS
        )
    )
    for kind in PARENTS:
        foreign_key = f"{kind}_id"
        key_filter = KeyFilter(
            held_lines.select(foreign_key).union(raw_lines.select(foreign_key)),
            [foreign_key],
        )
        lines = flag_parent_exists(
            lines, store.read(f"known_{kind}s", key_filter), foreign_key, f"has_{kind}"
        )
    missing_conditions = {
        kind: F.isnotnull(f"{kind}_id") & F.isnull(f"has_{kind}") for kind in PARENTS
    }
    missing_parents = F.concat_ws(
        ",",
        *(F.when(is_missing, kind) for kind, is_missing in missing_conditions.items()),
    )
    changes = lines.withColumns(
        {
            "waited_for": F.coalesce("waited_for", missing_parents),
            "released_load_no": F.when(missing_parents == "", load_no),
            "outcome": F.when(missing_parents == "", INSERTED).otherwise(REJECTED),
        }
    )
    parts = store.merge(
        RELEASED, conform_to_schema(changes, {**LINE_COLUMNS, "outcome": TEXT})
    )
    store.truncate(HELD)
    store.attach(HELD, parts[REJECTED])
