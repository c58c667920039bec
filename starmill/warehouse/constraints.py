"""Find rows that violate key, foreign key or not-null constraints, and label each with a ``reason``."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.frames import union_all
from starmill.operators.integrity import (
    flag_parent_exists,
    flag_parent_exists_without_row_shuffle,
)
from starmill.operators.joins import KeyFilter
from starmill.operators.nulls import all_not_null
from starmill.operators.upsert import differs_from_target, join_target
from starmill.schema import TEXT, WHOLE, Table
from starmill.sources.extract import Extract
from starmill.storage.store import TableStore

# Schema shared by the quarantine table and the violation report. The record column holds the row as JSON.
VIOLATION_COLUMNS = {
    "load_no": WHOLE,
    "table_name": TEXT,
    "reason": TEXT,
    "record": TEXT,
}


def with_violation_reason(
    df: DataFrame,
    table: Table,
    parents: Mapping[str, DataFrame],
    source_df: DataFrame | None = None,
) -> DataFrame:
    """Add a ``reason`` column naming the first constraint each row violates, or null for valid rows.

    ``parents`` maps each foreign key to a DataFrame of distinct parent keys; any extra parent columns are added to
    the result. If the table has immutable (``fixed``) columns, ``df`` must already be joined to the target table.
    Pass ``source_df``, the stored data that ``df`` derives from, to avoid shuffling ``df`` for key-only parents.
    """
    reasons = [_null_reason(table.required)]
    for column, parent in parents.items():
        extra_columns = [name for name in parent.columns if name != column]
        if source_df is None or extra_columns:
            df = flag_parent_exists(df, parent, column, f"_has_{column}", extra_columns)
        else:
            df = flag_parent_exists_without_row_shuffle(
                df, parent, column, f"_has_{column}", source_df
            )
        reasons.append(
            F.when(
                F.expr(f"{column} IS NOT NULL AND _has_{column} IS NULL"),
                f"unknown_{column}",
            )
        )
    for column in table.fixed:
        reasons.append(
            F.when(
                F.isnotnull("stored") & differs_from_target([column]),
                f"changed_{column}",
            )
        )
    return df.withColumn("reason", F.coalesce(*reasons))


def violation_columns(df: DataFrame, table: Table, load_no: int) -> list[Column]:
    """Build the ``VIOLATION_COLUMNS`` expressions. Only rows with a non-null ``reason`` are serialized to JSON."""
    record_columns = [
        name
        for name in ("row_seq", *table.source.columns, "unreadable_times")
        if name in df.columns
    ]
    record = F.when(
        F.isnotnull("reason"), F.to_json(F.expr(f"struct({', '.join(record_columns)})"))
    )
    return [
        F.lit(load_no).cast(WHOLE).alias("load_no"),
        F.lit(table.name).alias("table_name"),
        F.col("reason"),
        record.alias("record"),
    ]


def find_rows_missing_ids(
    extract: Extract, tables: Iterable[Table], load_no: int
) -> DataFrame:
    """Return violations for rows with null IDs. Uses raw rows because cleaning would drop or deduplicate them."""
    violations = []
    # The orders source feeds two tables; report its rows only once, under the last table.
    for source, table in {table.source: table for table in tables}.items():
        invalid_df = (
            extract[source.name]
            .filter(~all_not_null(source.ids))
            .withColumn("reason", _null_reason(source.ids))
        )
        violations.append(
            invalid_df.select(*violation_columns(invalid_df, table, load_no))
        )
    return union_all(violations).hint("rebalance")


def staged_violations(store: TableStore, table: Table, load_no: int) -> DataFrame:
    """Return a violation for every staged row that strict constraint enforcement would reject, including duplicates.

    A lenient merge rejects fewer rows: it validates only the first row of each new key and treats unparseable
    timestamps as null.
    """
    df = staged = store.read(table.staging)
    if table.fixed:
        target = store.read_as_inserted(table.name, KeyFilter(staged, table.key))
        df = join_target(staged, target, table.key, table.fixed)
    parents = {}
    for column, parent in table.sourced_parents.items():
        published = store.read_as_inserted(parent.name, KeyFilter(staged, [column]))
        parents[column] = (
            published.select(column)
            .union(store.read(parent.staging).select(column))
            .distinct()
        )
    df = with_violation_reason(df, table, parents)
    if "unreadable_times" in df.columns:
        parse_error_reason = F.when(F.isnotnull("unreadable_times"), "unreadable_time")
        df = df.withColumn("reason", F.coalesce(parse_error_reason, "reason"))
    return df.filter("reason IS NOT NULL").select(
        *violation_columns(df, table, load_no)
    )


def _null_reason(columns: Sequence[str]) -> Column:
    return F.coalesce(
        *(F.when(F.isnull(column), f"null_{column}") for column in columns)
    )
