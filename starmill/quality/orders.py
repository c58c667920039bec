"""Payment reconciliation and timestamp consistency checks for orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.numbers import cents
from starmill.functions.times import parse_time, seconds_between
from starmill.operators.dedup import EARLIEST_LOAD_ORDER, latest_load_order
from starmill.plans.marketplace import (
    APPROVED,
    DELIVERED,
    HANDED_OVER,
    PURCHASED,
    Marketplace,
)
from starmill.schema import ORDERS, WHOLE

# Maps each violation name to a pair of timestamp columns in their expected chronological order.
TIMESTAMP_ORDER_CHECKS = {
    "approved_before_purchase": (PURCHASED, APPROVED),
    "carrier_before_approved": (APPROVED, HANDED_OVER),
    "delivered_before_carrier": (HANDED_OVER, DELIVERED),
    "delivered_before_purchase": (PURCHASED, DELIVERED),
}


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile payments against price plus freight, in cents, for every order with lines or payments."""
    market = Marketplace(spark, data_dir)
    due = market.lines.groupBy("order_id").agg(
        F.sum(cents("price") + cents("freight_value")).alias("due")
    )
    paid = market.payments.groupBy("order_id").agg(
        F.sum(cents("payment_value")).alias("paid")
    )
    difference = F.zeroifnull("paid") - F.zeroifnull("due")
    status = (
        F.when(F.isnull("due"), "no_lines")
        .when(F.isnull("paid"), "no_payments")
        .when(difference > 0, "overpaid")
        .when(difference < 0, "underpaid")
        .otherwise("matched")
    )
    return due.join(paid, "order_id", "full").select(
        "order_id",
        F.zeroifnull("due").alias("due_cents"),
        F.zeroifnull("paid").alias("paid_cents"),
        difference.alias("difference_cents"),
        status.alias("status"),
    )


def order_timeline_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-sequence or missing timestamps in current orders that would distort delivery times."""
    orders = Marketplace(spark, data_dir).current_orders(
        PURCHASED, APPROVED, HANDED_OVER, DELIVERED
    )
    checks = [
        (
            name,
            F.col(end_column) < F.col(start_column),
            F.floor(seconds_between(end_column, start_column)),
        )
        for name, (start_column, end_column) in TIMESTAMP_ORDER_CHECKS.items()
    ]
    checks.append(
        (
            "delivered_without_time",
            (F.col("order_status") == "delivered") & F.isnull(DELIVERED),
            F.lit(None),
        )
    )
    violations = (
        F.when(
            condition,
            F.struct(F.lit(name).alias("fault"), gap.cast(WHOLE).alias("gap_seconds")),
        )
        for name, condition, gap in checks
    )
    return orders.select("order_id", F.inline(F.array(*violations))).filter(
        "fault IS NOT NULL"
    )


def stale_order_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order timestamps that later loads changed or backfilled.

    These are stale in the warehouse because its upsert updates only the order status.
    """
    snapshot = F.struct("load_no", "order_status", *ORDERS.times)
    reloaded_orders = (
        Marketplace(spark, data_dir)
        .keyed(ORDERS)
        .groupBy("order_id")
        .agg(
            F.min_by(snapshot, F.struct(*EARLIEST_LOAD_ORDER)).alias("stored"),
            F.min_by(snapshot, F.struct(*latest_load_order())).alias("latest"),
        )
        .filter("stored.load_no < latest.load_no")
    )
    stack_args = (
        arg
        for name in ORDERS.times
        for arg in (F.lit(name), f"stored.{name}", f"latest.{name}")
    )
    unpivoted = F.stack(F.lit(len(ORDERS.times)), *stack_args).alias(
        "column_name", "stored_text", "latest_text"
    )
    compared = reloaded_orders.select(
        "order_id", "latest.load_no", "latest.order_status", unpivoted
    ).select(
        "order_id",
        "column_name",
        parse_time("stored_text").alias("stored_value"),
        parse_time("latest_text").alias("latest_value"),
        F.col("load_no").alias("latest_load_no"),
        F.col("order_status").alias("latest_status"),
    )
    return compared.filter("stored_value IS DISTINCT FROM latest_value")
