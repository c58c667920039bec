"""Change data feed of the keys that each load inserted or updated.

A merge writes inserted and updated rows to separate directories. A table's feed references those same directories and
reads a subset of their columns, so it needs no second pass over the data and is always consistent with the table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.frames import union_all
from starmill.operators.upsert import INSERTED, UPDATED, differs_from_target
from starmill.schema import STAR_TABLES, TEXT, WHOLE, Columns, Table
from starmill.storage.store import TableStore

CHANGE_FEED = "change_feed"


def feed_of(table: Table) -> str:
    """Return the name of the change feed table for ``table``."""
    return f"changes_{table.name}"


def feed_columns(table: Table) -> Columns:
    key_columns = {name: table.columns[name] for name in table.key}
    return {"load_no": WHOLE, **key_columns, "changed_columns": TEXT, "file_seq": WHOLE}


def changed_columns(table: Table) -> Column:
    """Return the sorted, comma-separated names of columns that differ from the target; null unless the row is updated."""
    changed_names = (
        F.when(differs_from_target([name]), name) for name in sorted(table.updates)
    )
    return F.when(F.col("outcome") == UPDATED, F.concat_ws(",", *changed_names)).alias(
        "changed_columns"
    )


def read_feed(store: TableStore) -> DataFrame:
    """Union the change feeds of all ten tables, normalizing keys to ``key_id`` and ``key_number`` (0 if absent)."""

    def read_table_changes(table: Table) -> DataFrame:
        key_id, key_number, *_ = *table.key, "0L"
        return store.read(feed_of(table)).selectExpr(
            "load_no",
            f"'{table.name}' AS table_name",
            f"string({key_id}) AS key_id",
            f"{key_number} AS key_number",
            f"if(changed_columns IS NULL, '{INSERTED}', '{UPDATED}') AS change_type",
            "changed_columns",
        )

    return union_all(map(read_table_changes, STAR_TABLES))
