"""Reports on buyers (``customer_unique_id``): distinct counts, cohort retention and RFM scores."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.functions.numbers import cents
from starmill.functions.times import as_date, month_start
from starmill.operators.running import compute_ntile_upper_bounds
from starmill.operators.subtotals import with_subtotals
from starmill.plans.marketplace import PURCHASED, Marketplace
from starmill.schema import WHOLE
from starmill.storage.scratch import materialize

TOP_SCORE = 5

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
SKETCH_BITS = 14


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for cohorts of buyers grouped by the month of their first order."""
    orders = Marketplace(spark, data_dir).buyer_orders
    # The size of each collected set is bounded by the number of months, regardless of order volume.
    buyers = orders.groupBy("customer_unique_id").agg(
        F.collect_set(month_start(PURCHASED)).alias("months")
    )
    cohort_activity = (
        buyers.select(
            F.array_min("months").alias("cohort_month"),
            F.explode("months").alias("month"),
        )
        .groupBy("cohort_month", "month")
        .agg(F.count("*").alias("active_buyers"))
    )
    cohort_size = F.min_by("active_buyers", "month").over(
        Window.partitionBy("cohort_month")
    )
    return cohort_activity.select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "active_buyers",
        cohort_size.alias("cohort_size"),
    ).withColumn("retention", F.col("active_buyers") / F.col("cohort_size"))


def buyer_value_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend (RFM), by the share of buyers ranked strictly lower.

    Only the exact quintile boundaries are computed, which avoids a global sort of the buyers.
    """
    market = Marketplace(spark, data_dir)
    order_spend = market.lines.groupBy("order_id").agg(
        F.sum(cents("price")).alias("cents")
    )
    buyers = (
        order_spend.join(market.buyer_orders, "order_id")
        .groupBy("customer_unique_id")
        .agg(
            F.unix_date(as_date(F.max(PURCHASED))).cast(WHOLE).alias("last_day"),
            F.count("*").alias("order_count"),
            F.sum("cents").alias("spend_cents"),
        )
    )
    buyers = materialize(buyers, "buyers")
    measures = {
        "recency": F.col("last_day"),
        "frequency": F.col("order_count"),
        "spend": F.col("spend_cents"),
    }
    upper_bounds = compute_ntile_upper_bounds(buyers, measures, TOP_SCORE)
    scores = (
        sum(
            ((measure > bound).cast("int") for bound in upper_bounds[name]), F.lit(1)
        ).alias(f"{name}_score")
        for name, measure in measures.items()
    )
    recency_days = (
        (max(upper_bounds["recency"], default=0) - F.col("last_day"))
        .cast("int")
        .alias("recency_days")
    )
    return buyers.select(
        "customer_unique_id", recency_days, "order_count", "spend_cents", *scores
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers by month and state. Subtotals merge the HLL sketches to avoid double counting."""
    orders = Marketplace(spark, data_dir).buyer_orders
    sketches = orders.groupBy(
        month_start(PURCHASED).alias("purchase_month"), "customer_state"
    ).agg(
        F.count("*").alias("orders"),
        F.hll_sketch_agg(F.xxhash64("customer_unique_id"), SKETCH_BITS).alias("buyers"),
    )
    measures = {
        "order_count": F.sum("orders"),
        "approx_buyers": F.hll_sketch_estimate(F.hll_union_agg("buyers")),
    }
    return with_subtotals(
        sketches, {"month": "purchase_month", "state": "customer_state"}, measures
    )
