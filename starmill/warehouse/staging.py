"""Clean and model an extract into staging tables."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmill.concurrency import run_concurrently
from starmill.operators.frames import count_rows, create_local_df
from starmill.operators.nulls import all_not_null
from starmill.plans import models
from starmill.plans.models import DEFAULT_OPTIONS, ModelOptions
from starmill.schema import (
    DIM_DATE,
    DIM_ORDERS,
    FACT_ORDER_ITEMS,
    ORDER_ITEMS,
    ORDERS,
    STAR_TABLES,
    TEXT,
    WHOLE,
    Table,
)
from starmill.sources.extract import Extract, validate_extract
from starmill.storage.store import TableStore

STAGING_AUDIT = "staging_audit"
STAGING_AUDIT_COLUMNS = {
    "run_no": WHOLE,
    "table_name": TEXT,
    "rows_in": WHOLE,
    "rows_out": WHOLE,
}

# Extra columns retained in staging to order and validate rows during the merge.
METADATA_COLUMNS = ("row_seq", "unreadable_times")


def stage_models(
    spark: SparkSession,
    extract: Extract,
    location: str,
    options: ModelOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Atomically append an extract to the ten staging tables at ``location`` and return this run's audit rows.

    No warehouse is involved: the tables are self-contained and ready for any downstream system to merge. Order lines
    therefore take their dates from this extract's orders, and lines without a dated order are dropped.
    """
    validate_extract(extract, models.get_required_sources(STAR_TABLES, options))
    store = TableStore(spark, location)
    from_orders = {
        DIM_DATE: models.purchase_times,
        FACT_ORDER_ITEMS: partial(
            models.fact_rows, models.clean_source(extract, ORDER_ITEMS, options)
        ),
    }
    rows_before = {table: store.row_count(table.staging) for table in STAR_TABLES}
    rows_read = count_rows(extract)
    with store.transaction():
        write_staging(store, extract, STAR_TABLES, options, from_orders, rows_read)
        rows_added = {
            table: store.row_count(table.staging) - rows_before[table]
            for table in STAR_TABLES
        }
        audit_rows = [
            (
                store.version + 1,
                table.staging,
                rows_read[table.source.name],
                rows_added[table],
            )
            for table in STAR_TABLES
        ]
        store.create(STAGING_AUDIT, STAGING_AUDIT_COLUMNS)
        return store.append(
            STAGING_AUDIT,
            create_local_df(spark, audit_rows, STAGING_AUDIT_COLUMNS).coalesce(1),
        )


def write_staging(
    store: TableStore,
    extract: Extract,
    tables: Sequence[Table],
    options: ModelOptions,
    from_orders: Mapping[Table, Callable[[DataFrame], DataFrame]],
    sizes: Mapping[str, int],
) -> dict[Table, int]:
    """Append to the staging tables for ``tables`` concurrently.

    Each table receives its cleaned source rows, unless ``from_orders`` derives it from the cleaned orders. Orders are
    staged first and read back, so they are cleaned only once.

    ``sizes`` maps each source to its row count. A source that can be counted from its cleaned rows may be omitted; the
    result then maps its table to the number of raw rows with non-null IDs.
    """
    observations: dict[Table, Observation] = {}

    def append_to_staging(table: Table, df: DataFrame) -> DataFrame:
        metadata_columns = {
            name: dtype for name, dtype in df.dtypes if name in METADATA_COLUMNS
        }
        store.create(table.staging, {**table.columns, **metadata_columns})
        return store.append(table.staging, df)

    def stage_source(table: Table) -> DataFrame:
        source = table.source
        cleaned_df = models.clean_source(
            extract, source, options, sizes.get(source.name)
        )
        if source.name not in sizes:
            # Observing before a shuffle would double-count rows whenever a lost task is retried.
            valid_id_count = F.when(
                all_not_null(source.ids), F.expr(models.RAW_ROW_COUNT_EXPRS[source])
            )
            observations[table] = Observation()
            cleaned_df = cleaned_df.observe(
                observations[table], F.sum(valid_id_count).alias("identified")
            )
        return append_to_staging(table, cleaned_df)

    def stage_derived(table: Table, orders_df: DataFrame) -> None:
        append_to_staging(table, from_orders[table](orders_df))

    def stage_orders_and_derived() -> None:
        orders_df = (
            stage_source(DIM_ORDERS)
            if DIM_ORDERS in tables
            else models.clean_source(extract, ORDERS, options)
        )
        run_concurrently(
            store.spark,
            (
                partial(stage_derived, table, orders_df)
                for table in tables
                if table in from_orders
            ),
        )

    independent_tables = [
        table
        for table in tables
        if table is not DIM_ORDERS and table not in from_orders
    ]
    tasks = [partial(stage_source, table) for table in independent_tables]
    if len(independent_tables) < len(tables):
        tasks.insert(0, stage_orders_and_derived)
    run_concurrently(store.spark, tasks)
    return {
        table: observation.get["identified"] or 0
        for table, observation in observations.items()
    }
