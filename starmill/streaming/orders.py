"""Streaming jobs for order deduplication, status tracking and daily counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.functions.aggregates import sum_or_zero
from starmill.functions.times import date_key, is_weekend
from starmill.operators.frames import union_all
from starmill.operators.nulls import all_not_null
from starmill.plans import cleaning
from starmill.plans.marketplace import PURCHASED
from starmill.schema import DIM_ORDERS, ORDERS, TEXT, WHOLE
from starmill.sources import csv_format, landing
from starmill.storage.store import TableStore
from starmill.streaming.stream import (
    DEFAULT_TRIGGER,
    TriggerOptions,
    TableStream,
    group_by_key,
    keep_first_by_key,
    is_new,
    on_stored_copy,
    upsert_changes,
)

FIRST_RECORDS = "orders"
FILE_REPORT = "file_report"
FIRST_RECORD_COLUMNS = {**DIM_ORDERS.columns, "file_seq": WHOLE}

STATUSES = "order_statuses"
STATUS_KEY = ("order_id", "load_no")
STATUS_COLUMNS = {"order_id": TEXT, "load_no": WHOLE, "order_status": TEXT}

DAILY_ORDERS = "daily_orders"
DAILY_ORDER_COLUMNS = {
    "date_key": WHOLE,
    "is_weekend": "boolean",
    "order_count": WHOLE,
    "row_count": WHOLE,
    "last_load_no": WHOLE,
}


def stream_order_files(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    pace: TriggerOptions = DEFAULT_TRIGGER,
) -> DataFrame:
    """Parse incoming order files, keep the first record per order and write each file's status to ``file_report``."""
    stream = TableStream(spark, data_dir, location, pace)
    stream.store.create(FIRST_RECORDS, FIRST_RECORD_COLUMNS, ORDERS.key)
    stream.store.create(FILE_REPORT, landing.REPORT_COLUMNS)
    files = stream.read(landing.LANDING_TABLE, landing.LANDING_COLUMNS).filter(
        F.col("source_name") == ORDERS.name
    )
    records = landing.with_field_columns(landing.split_files(files), ORDERS).filter(
        "record_no = 0 OR order_id IS NOT NULL"
    )
    # Each file's report row (record_no = 0) passes through the state store under its own key.
    key = F.expr(
        "struct(if(record_no > 0, order_id, NULL) AS order_id, if(record_no = 0, file_seq, NULL) AS file_seq)"
    )
    precedence = F.struct("file_seq", "record_no").alias("precedence")
    parsed = records.select(
        key.alias("key"),
        precedence,
        *landing.REPORT_COLUMNS,
        *csv_format.parse_columns(ORDERS.columns)
    )
    stream.run(keep_first_by_key(parsed, ["key"]), _upsert_first_records)
    return stream.store.read(FIRST_RECORDS)


def stream_order_status(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    pace: TriggerOptions = DEFAULT_TRIGGER,
) -> DataFrame:
    """Track each order's first status, current status and number of status changes across loads.

    Statuses are stored per load, so a late-arriving row from an older load corrects the change count without
    overwriting the current status.
    """
    stream = TableStream(spark, data_dir, location, pace)
    stream.store.create(STATUSES, STATUS_COLUMNS, STATUS_KEY)
    statuses = stream.source(ORDERS).selectExpr(
        *STATUS_COLUMNS, "row_seq AS precedence"
    )
    stream.run(
        keep_first_by_key(statuses, STATUS_KEY),
        lambda store, batch: upsert_changes(store, STATUSES, batch),
    )
    return read_current_statuses(stream.store)


def read_current_statuses(store: TableStore) -> DataFrame:
    """Aggregate the status history from ``stream_order_status`` by order. Safe to call while the stream is running."""
    previous_status = F.lag(F.struct("order_status")).over(
        Window.partitionBy("order_id").orderBy("load_no")
    )
    is_change = F.expr(
        "before IS NOT NULL AND order_status IS DISTINCT FROM before.order_status"
    )
    by_order = (
        store.read(STATUSES).withColumn("before", previous_status).groupBy("order_id")
    )
    return by_order.agg(
        F.min("load_no").alias("first_load_no"),
        F.max("load_no").alias("last_load_no"),
        F.min_by("order_status", "load_no").alias("first_status"),
        F.max_by("order_status", "load_no").alias("order_status"),
        F.count_if(is_change).alias("status_changes"),
    )


def stream_daily_orders(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    pace: TriggerOptions = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain exact distinct order counts and row counts per purchase date."""
    stream = TableStream(spark, data_dir, location, pace)
    stream.store.create(DAILY_ORDERS, DAILY_ORDER_COLUMNS)
    orders = cleaning.parse_timestamps(stream.source(ORDERS), [PURCHASED]).filter(
        all_not_null([PURCHASED])
    )
    date_columns = (
        date_key(PURCHASED).alias("date_key"),
        is_weekend(PURCHASED).alias("is_weekend"),
    )
    # Emit each row twice: under its order_id for the per-order count, and under a null order_id for the daily total.
    exploded = orders.select(
        *date_columns,
        "load_no",
        F.explode(F.array("order_id", F.lit(None))).alias("order_id")
    )
    counts = group_by_key(exploded, "date_key", "is_weekend", "order_id").agg(
        is_new().alias("is_new"),
        F.count("*").alias("row_count"),
        F.max("load_no").alias("last_load_no"),
    )
    stream.run(counts, _update_daily_orders)
    return stream.store.read(DAILY_ORDERS)


@on_stored_copy
def _upsert_first_records(store: TableStore, batch: DataFrame) -> None:
    store.append(FILE_REPORT, batch.filter("key.order_id IS NULL"))
    orders = batch.filter("key.order_id IS NOT NULL").withColumn(
        "delivery_time_days", cleaning.delivery_days()
    )
    upsert_changes(store, FIRST_RECORDS, orders)


@on_stored_copy
def _update_daily_orders(store: TableStore, tallies: DataFrame) -> None:
    """Add new orders to the daily counts. The other metrics never decrease, so their maximum is the current daily value."""
    increments = tallies.withColumn(
        "order_count", F.expr("bigint(is_new AND order_id IS NOT NULL)")
    )
    by_day = union_all(
        [store.read(DAILY_ORDERS), increments], fill_missing=True
    ).groupBy("date_key", "is_weekend")
    max_aggregates = (F.max(name).alias(name) for name in ("row_count", "last_load_no"))
    store.overwrite(
        DAILY_ORDERS,
        by_day.agg(sum_or_zero("order_count").alias("order_count"), *max_aggregates),
    )
