"""Reports on seller revenue and performance."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.aggregates import sum_or_zero
from starmill.functions.numbers import cents
from starmill.operators.joins import lookup_join
from starmill.operators.running import running_totals
from starmill.plans.marketplace import HANDED_OVER, Marketplace

# A seller gets the first ABC class whose threshold exceeds the cumulative revenue share of higher-ranked sellers.
CLASS_A_SHARE = Fraction(80, 100)
CLASS_B_SHARE = Fraction(95, 100)


def seller_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all sellers with positive revenue and compute their cumulative revenue share and ABC class."""
    sales = Marketplace(spark, data_dir).sales().filter("seller_id IS NOT NULL")
    sellers = (
        sales.groupBy("seller_id")
        .agg(F.sum(cents("price")).alias("revenue_cents"))
        .filter("revenue_cents > 0")
    )
    ranked, totals = running_totals(
        sellers,
        [F.desc("revenue_cents"), "seller_id"],
        {"rank_no": F.lit(1), "so_far": F.col("revenue_cents")},
    )
    total_revenue = totals["so_far"]
    preceding_revenue = F.col("so_far") - F.col("revenue_cents")
    abc_class = (
        F.when(preceding_revenue < math.ceil(CLASS_A_SHARE * total_revenue), "A")
        .when(preceding_revenue < math.ceil(CLASS_B_SHARE * total_revenue), "B")
        .otherwise("C")
    )
    cumulative_share = F.try_divide("so_far", F.lit(total_revenue)).alias(
        "cumulative_share"
    )
    return ranked.select(
        "seller_id",
        "revenue_cents",
        "rank_no",
        cumulative_share,
        abc_class.alias("abc_class"),
    )


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each seller's volume, revenue, late shipments and reviews. A review is counted once per seller."""
    market = Marketplace(spark, data_dir)
    seller_orders = (
        market.sales(market.dated_orders(HANDED_OVER))
        .filter("seller_id IS NOT NULL")
        .groupBy("seller_id", "order_id")
        .agg(
            F.count("*").alias("lines"),
            F.sum("price").alias("price"),
            F.count_if(F.col(HANDED_OVER) > F.col("shipping_limit_date")).alias("late"),
        )
    )
    reviews = (
        market.scored_reviews()
        .groupBy("order_id")
        .agg(F.count("*").alias("reviews"), F.sum("review_score").alias("points"))
    )
    return (
        lookup_join(seller_orders, reviews, "order_id")
        .groupBy("seller_id")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("*").alias("order_count"),
            sum_or_zero("price").alias("revenue"),
            F.sum("late").alias("late_lines"),
            sum_or_zero("reviews").alias("review_count"),
            (F.sum("points") / F.sum("reviews")).alias("mean_review_score"),
        )
    )
