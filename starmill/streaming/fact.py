"""Build the order items fact table from streams of order items and orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.times import date_key, is_in_dates, month_start, parse_time
from starmill.operators.frames import conform_to_schema, union_all
from starmill.operators.joins import lookup_join
from starmill.operators.upsert import REJECTED, UNCHANGED, UPDATED
from starmill.plans import cleaning
from starmill.plans.marketplace import PURCHASED
from starmill.schema import (
    FACT_ORDER_ITEMS,
    ORDER_ITEMS,
    ORDERS,
    PURCHASE_MONTH,
    REAL,
    TEXT,
)
from starmill.storage.store import TableStore
from starmill.streaming.stream import (
    DEFAULT_TRIGGER,
    TriggerOptions,
    TableStream,
    keep_first_by_key,
    is_new,
    on_stored_copy,
)

FACT = FACT_ORDER_ITEMS.name
WAITING = "waiting_lines"
FACT_COLUMNS = {**FACT_ORDER_ITEMS.columns, **FACT_ORDER_ITEMS.partition_columns}
LINE_COLUMNS = {**ORDER_ITEMS.columns, "total_item_cost": REAL}
LINE_KEY = list(ORDER_ITEMS.key)


def stream_fact_order_items(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    pace: TriggerOptions = DEFAULT_TRIGGER,
) -> DataFrame:
    """Stream order lines into the fact table with their order's purchase date, regardless of arrival order.

    Lines and orders are deduplicated by key, keeping the lowest ``row_seq``. Lines whose order is missing or has no
    purchase date are buffered in ``waiting_lines``. If a late-arriving row replaces an order's date with null, its lines
    return to ``waiting_lines`` and their fact rows are soft-deleted by setting ``date_key`` to null.
    """
    stream = TableStream(spark, data_dir, location, pace)
    stream.store.create(FACT, FACT_COLUMNS, LINE_KEY, [PURCHASE_MONTH])
    stream.store.create(WAITING, LINE_COLUMNS)
    orders = stream.source(ORDERS).select(
        "row_seq", "order_id", parse_time(PURCHASED).alias(PURCHASED)
    )
    lines = cleaning.order_items(stream.source(ORDER_ITEMS)).select(
        "row_seq", *LINE_COLUMNS
    )
    # Order state is keyed by a null order_item_id. Emit each line under that key too, so its batch includes the order.
    stacked_keys = F.expr(
        "stack(2, row_seq, order_item_id, NULL, NULL) AS (row_seq, order_item_id)"
    )
    lines = lines.select(
        *(name for name in LINE_COLUMNS if name != "order_item_id"), stacked_keys
    )
    events = union_all([lines, orders], fill_missing=True).withColumnRenamed(
        "row_seq", "precedence"
    )
    had_lines = (~is_new("product_id IS NOT NULL")).alias("had_lines")
    months = F.sequence(
        month_start(F.min(PURCHASED)),
        month_start(F.max(PURCHASED)),
        F.expr("INTERVAL 1 MONTH"),
    )
    stream.run(
        keep_first_by_key(events, LINE_KEY, had_lines, months.alias("months")),
        _update_fact,
    )
    return stream.store.read(FACT).filter("date_key IS NOT NULL").drop(PURCHASE_MONTH)


@on_stored_copy
def _update_fact(store: TableStore, batch: DataFrame) -> None:
    """Upsert the batch's lines with their purchase dates, and reprocess existing lines of inserted or updated orders."""
    orders = batch.filter("order_item_id IS NULL")
    lines = batch.filter(
        f"order_item_id IS NOT NULL AND outcome != '{UNCHANGED}'"
    ).select(*LINE_COLUMNS, "outcome")
    changed_orders = orders.filter(f"had_lines AND outcome != '{UNCHANGED}'")
    if not changed_orders.isEmpty():
        # Prune partitions: only updated orders can have fact rows, and only in the months their versions span.
        affected_months = (
            changed_orders.filter(F.col("outcome") == UPDATED)
            .select(F.explode("months"))
            .distinct()
        )
        fact_lines = store.read(FACT).filter(
            is_in_dates(
                PURCHASE_MONTH, [month for (month,) in affected_months.collect()]
            )
        )
        existing_lines = store.read(WAITING).union(fact_lines.select(*LINE_COLUMNS))
        existing_lines = lookup_join(
            existing_lines,
            changed_orders.select("order_id", "outcome"),
            "order_id",
            "inner",
        )
        lines = lines.unionByName(existing_lines.join(lines, LINE_KEY, "anti"))
    if (
        store.row_count(WAITING)
        and not store.read(WAITING).join(lines, LINE_KEY, "semi").isEmpty()
    ):
        store.overwrite(WAITING, store.read(WAITING).join(lines, LINE_KEY, "anti"))
    enriched = lookup_join(
        lines,
        orders.selectExpr("order_id", PURCHASED, "outcome AS order_outcome"),
        "order_id",
    )
    enriched = enriched.withColumns(
        {"date_key": date_key(PURCHASED), PURCHASE_MONTH: month_start(PURCHASED)}
    )
    # Route undated lines to the waiting table. If the order's date just became null, also soft-delete their fact rows.
    is_soft_delete = (F.col("outcome") == UPDATED) & (F.col("order_outcome") == UPDATED)
    undated_outcomes = F.when(is_soft_delete, F.lit([REJECTED, UPDATED])).otherwise(
        F.lit([REJECTED])
    )
    outcomes = F.when(F.isnull(PURCHASED), undated_outcomes).otherwise(
        F.array("outcome")
    )
    changes = conform_to_schema(
        enriched.withColumn("outcome", F.explode(outcomes)),
        {**FACT_COLUMNS, "outcome": TEXT},
    )
    store.attach(WAITING, store.merge(FACT, changes)[REJECTED])
