"""Merge a staging table into the draft of its warehouse table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.times import date_key, is_in_dates, month_start
from starmill.operators.dedup import keep_first, keep_first_in_place
from starmill.operators.joins import (
    MIN_REDUCTION_FACTOR,
    KeyFilter,
    broadcast_if_small,
    filter_by_key_hash,
    should_prefilter,
)
from starmill.operators.nulls import all_not_null
from starmill.operators.upsert import (
    INSERTED,
    REJECTED,
    UNCHANGED,
    UPDATED,
    ChangeSummary,
    changed_key_hashes,
    differs_from_target,
    join_target,
    merge_outcome,
    preserve_target_columns,
)
from starmill.schema import DIM_ORDERS, FACT_ORDER_ITEMS, PURCHASE_MONTH, Table
from starmill.storage.parquet import (
    DENSE_CODEC,
    EMPTY_PART,
    Part,
    read_parts,
    write_part,
)
from starmill.storage.scratch import working_folder
from starmill.storage.store import TableStore
from starmill.warehouse.constraints import violation_columns, with_violation_reason
from starmill.warehouse.feed import changed_columns
from starmill.warehouse.lineage import source_file_seq


def draft_of(name: str) -> str:
    """Return the name of a table's draft, the working copy that a load modifies and swaps in when published."""
    return f"draft_{name}"


def merge_table(store: TableStore, table: Table, load_no: int) -> dict[str, Part]:
    """Validate, classify and write the table's staged rows in one pass, and return a ``Part`` per merge outcome.

    Only the first staged row per key is merged; rows with null keys were quarantined during staging. Parent tables
    must be merged first.
    """
    empty_parts = dict.fromkeys([INSERTED, UPDATED, UNCHANGED, REJECTED], EMPTY_PART)
    if not store.row_count(table.staging):
        return empty_parts
    staged_df = store.read(table.staging).filter(all_not_null(table.key))
    staged_count = store.row_count(table.staging)
    target_df = store.read(
        draft_of(table.name), KeyFilter(staged_df, table.key, staged_count)
    )
    # If the load is too large to prefilter the target by key, filter the load to potentially changed keys instead.
    if (
        should_prefilter(staged_count)
        and 0
        < store.row_count(draft_of(table.name))
        < staged_count * MIN_REDUCTION_FACTOR
    ):
        changes = changed_key_hashes(
            staged_df,
            target_df,
            table.key,
            _comparison_columns(table),
            unique_keys=table.staged_once,
        )
        parts = (
            _merge_changes(store, table, staged_df, changes, target_df, load_no)
            if changes.changed
            else empty_parts
        )
        written_count = sum(
            parts[outcome].rows for outcome in (INSERTED, UPDATED, REJECTED)
        )
        # Tables that stage duplicate keys are compared by key only, so each key is counted once.
        return parts | {
            UNCHANGED: Part("", changes.changed + changes.unchanged - written_count)
        }
    return _merge_rows(store, table, staged_df, staged_count, target_df, load_no)


def _comparison_columns(table: Table) -> list[str]:
    """Return the columns that must match the target row for a staged row to be safely skipped."""
    return [name for name in table.columns if table.updates and name not in table.key]


def _deduplicate_staged(
    table: Table, staged_df: DataFrame, staged_count: int
) -> DataFrame:
    if table.staged_once:
        return staged_df
    return (keep_first_in_place if should_prefilter(staged_count) else keep_first)(
        staged_df, table.key
    )


def _merge_changes(
    store: TableStore,
    table: Table,
    staged_df: DataFrame,
    changes: ChangeSummary,
    target_df: DataFrame,
    load_no: int,
) -> dict[str, Part]:
    """Merge the rows for changed keys. A small subset is materialised first, because each check rescans it."""
    staged_count = store.row_count(table.staging)
    key_hashes = broadcast_if_small(changes.key_hashes)
    if key_hashes is None:
        return _merge_rows(store, table, staged_df, staged_count, target_df, load_no)
    changed_df, target_df = (
        filter_by_key_hash(df, table.key, key_hashes) for df in (staged_df, target_df)
    )
    if changes.changed * MIN_REDUCTION_FACTOR > staged_count:
        return _merge_rows(
            store,
            table,
            changed_df,
            staged_count - changes.unchanged,
            target_df,
            load_no,
        )
    with working_folder(store.spark, "merge") as work_dir:
        part = write_part(changed_df, f"{work_dir}/{table.staging}", codec=DENSE_CODEC)
        return _merge_rows(
            store,
            table,
            read_parts(store.spark, [part], dict(changed_df.dtypes)),
            part.rows,
            target_df,
            load_no,
        )


def _merge_rows(
    store: TableStore,
    table: Table,
    staged_df: DataFrame,
    staged_count: int,
    target_df: DataFrame,
    load_no: int,
) -> dict[str, Part]:
    deduplicated_df = _deduplicate_staged(table, staged_df, staged_count)
    source_df = staged_df if should_prefilter(staged_count) else None
    parent_keys = _read_parent_keys(store, table, staged_df, staged_count)
    if table is FACT_ORDER_ITEMS:
        lines_df = with_violation_reason(
            deduplicated_df.drop("order_purchase_timestamp"),
            table,
            parent_keys,
            source_df,
        )
        return _merge_lines(store, lines_df, target_df, load_no)
    joined_df = join_target(
        deduplicated_df, target_df, table.key, _comparison_columns(table)
    )
    return _write(
        store,
        table,
        with_violation_reason(joined_df, table, parent_keys, source_df),
        load_no,
    )


def _merge_lines(
    store: TableStore, lines_df: DataFrame, fact_df: DataFrame, load_no: int
) -> dict[str, Part]:
    """Merge order lines, pruning partitions by month. This is safe because a stored order's purchase time is immutable."""
    table = FACT_ORDER_ITEMS
    purchase_column = "order_purchase_timestamp"
    dated_df = lines_df.withColumns(
        {
            "date_key": date_key(purchase_column),
            PURCHASE_MONTH: month_start(purchase_column),
        }
    )
    months = []
    try:
        if store.row_count(draft_of(table.name)):
            months = [
                month
                for (month,) in dated_df.persist()
                .select(PURCHASE_MONTH)
                .distinct()
                .collect()
            ]
        pruned_fact_df = fact_df.filter(is_in_dates(PURCHASE_MONTH, months))
        return _write(
            store, table, join_target(dated_df, pruned_fact_df, table.key), load_no
        )
    finally:
        dated_df.unpersist()


def _read_parent_keys(
    store: TableStore, table: Table, staged_df: DataFrame, staged_count: int
) -> dict[str, DataFrame]:
    """Read the parent keys for each foreign key. For order lines, the order lookup also supplies the purchase time."""
    parent_keys = {}
    for column, parent in table.sourced_parents.items():
        extra_columns = (
            ["order_purchase_timestamp"]
            if (table, parent) == (FACT_ORDER_ITEMS, DIM_ORDERS)
            else []
        )
        parent_df = store.read_as_inserted(
            draft_of(parent.name), KeyFilter(staged_df, [column], staged_count)
        )
        parent_keys[column] = parent_df.select(column, *extra_columns)
    return parent_keys


def _write(
    store: TableStore, table: Table, checked_df: DataFrame, load_no: int
) -> dict[str, Part]:
    """Classify rows and merge them into the draft. Insert-only tables skip existing keys even if the new row is invalid."""
    is_rejected = F.expr(
        "reason IS NOT NULL" + ("" if table.updates else " AND stored IS NULL")
    )
    outcome = F.when(is_rejected, REJECTED).otherwise(
        merge_outcome(differs_from_target(table.updates))
    )
    classified_df = checked_df.withColumn("outcome", outcome)
    if table.updates:
        classified_df = preserve_target_columns(
            classified_df,
            [
                name
                for name in table.columns
                if name not in (*table.key, *table.updates)
            ],
        )
    columns = (
        *table.columns,
        *table.partition_columns,
        *violation_columns(classified_df, table, load_no),
        "outcome",
    )
    return store.merge(
        draft_of(table.name),
        classified_df.select(
            *columns, changed_columns(table), source_file_seq(classified_df)
        ),
    )
