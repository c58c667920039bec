"""Reports on order contents and payments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.functions.numbers import cents
from starmill.functions.times import month_start, parse_time
from starmill.operators.dedup import keep_first
from starmill.operators.joins import lookup_join
from starmill.operators.pairs import find_cooccurring_pairs
from starmill.plans.marketplace import PURCHASED, Marketplace
from starmill.schema import ORDERS, REAL
from starmill.storage.parquet import read_parts, write_part
from starmill.storage.scratch import materialize, scratch_folder


def order_summary(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write a wide reporting table with one row per order to ``location`` (scratch space by default) and return it.

    Lines, payments and reviews are each aggregated to one row per order before joining, to avoid join fan-out.
    """
    market = Marketplace(spark, data_dir)
    lines = market.lines.groupBy("order_id").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("seller_id").alias("seller_count"),
        F.sum("price").alias("goods_value"),
        F.sum("freight_value").alias("freight_value"),
    )
    payments = market.payments.groupBy("order_id").agg(
        F.count("*").alias("payment_count"), F.sum("payment_value").alias("paid_value")
    )
    reviews = (
        market.reviews(parse_time("review_answer_timestamp").alias("answered"))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("review_count"),
            F.max_by("review_score", F.struct("answered", "row_seq")).alias(
                "latest_review_score"
            ),
        )
    )
    summary = keep_first(market.keyed(ORDERS), ORDERS.key).select(
        "order_id", "customer_id", "order_status"
    )
    for aggregate_df in (lines, payments, reviews):
        summary = summary.join(aggregate_df, "order_id", "left")
    summary = summary.fillna(
        0, [name for name in summary.columns if name != "latest_review_score"]
    )
    part = write_part(summary, location or scratch_folder(spark, "order-summary"))
    return read_parts(spark, [part], dict(summary.dtypes))


def payment_mix_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment type's total value, share of value and mean instalments, by purchase month."""
    market = Marketplace(spark, data_dir)
    payment_mix = (
        lookup_join(market.payments, market.dated_orders(), "order_id", "inner")
        .groupBy(month_start(PURCHASED).alias("purchase_month"), "payment_type")
        .agg(
            F.count("*").alias("payment_count"),
            F.count_distinct("order_id").alias("order_count"),
            F.sum(cents("payment_value")).alias("value_cents"),
            F.avg("payment_installments").alias("mean_installments"),
        )
    )
    value_share = F.try_divide(
        "value_cents", F.sum("value_cents").over(Window.partitionBy("purchase_month"))
    )
    return payment_mix.select(
        *payment_mix.columns[:-1], value_share.alias("value_share"), "mean_installments"
    )


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least two orders.

    ``lift`` is the ratio of observed co-occurrences to the number expected by chance.
    """
    lines = Marketplace(spark, data_dir).lines
    basket_items = materialize(
        lines.selectExpr("order_id AS basket", "product_id AS item").distinct(),
        "baskets",
    )
    basket_count = basket_items.select(F.count_distinct("basket").cast(REAL)).scalar()
    return find_cooccurring_pairs(basket_items).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("shared").alias("pair_orders"),
        F.col("baskets_a").alias("orders_a"),
        F.col("baskets_b").alias("orders_b"),
        (
            F.col("shared")
            * basket_count
            / (F.col("baskets_a").cast(REAL) * F.col("baskets_b"))
        ).alias("lift"),
    )
