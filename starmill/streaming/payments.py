"""Match a stream of payments to a stream of orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.aggregates import sum_or_zero
from starmill.functions.numbers import cents
from starmill.operators.frames import union_all
from starmill.schema import ORDER_PAYMENTS, ORDERS, TEXT, WHOLE
from starmill.storage.store import TableStore
from starmill.streaming.stream import (
    DEFAULT_TRIGGER,
    TriggerOptions,
    TableStream,
    keep_first_by_key,
    upsert_changes,
)

# The ledger has one entry per order, with a null payment_sequential, and one entry per payment.
LEDGER = "payment_ledger"
LEDGER_COLUMNS = {
    "entry": "struct<order_id:string,payment_sequential:bigint>",
    "order_id": TEXT,
    "cents": WHOLE,
}
PAID = "paid"
UNPAID = "unpaid"
NO_ORDER = "no_order"


def stream_payment_matching(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    pace: TriggerOptions = DEFAULT_TRIGGER,
) -> DataFrame:
    """Track the total paid and the match state (paid, unpaid or no matching order) for each order ID."""
    stream = TableStream(spark, data_dir, location, pace)
    stream.store.create(LEDGER, LEDGER_COLUMNS, ["entry"])
    payments = stream.source(ORDER_PAYMENTS).select(
        *ORDER_PAYMENTS.key,
        cents("payment_value").alias("cents"),
        F.col("row_seq").alias("precedence")
    )
    entries = union_all(
        [payments, stream.source(ORDERS).selectExpr("order_id", "0L AS precedence")],
        fill_missing=True,
    )
    changes = keep_first_by_key(entries, ORDER_PAYMENTS.key).withColumn(
        "entry", F.struct(*ORDER_PAYMENTS.key)
    )
    stream.run(changes, lambda store, batch: upsert_changes(store, LEDGER, batch))
    return read_payment_matches(stream.store)


def read_payment_matches(store: TableStore) -> DataFrame:
    """Aggregate the ledger from ``stream_payment_matching`` by order. Safe to call while the stream is running."""
    payment_count = F.count("cents")
    state = (
        F.when(payment_count == F.count("*"), NO_ORDER)
        .when(payment_count > 0, PAID)
        .otherwise(UNPAID)
    )
    by_order = store.read(LEDGER).groupBy("order_id")
    return by_order.agg(
        state.alias("match_state"),
        payment_count.alias("payment_count"),
        sum_or_zero("cents").alias("paid_cents"),
    )
