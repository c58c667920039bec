"""Reports on delivery times and the impact of delays, using the latest loaded version of each order."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.functions.aggregates import fraction_where
from starmill.functions.text import trim
from starmill.functions.times import as_date, date_sequence, hours_between, month_start
from starmill.operators.frames import melt
from starmill.operators.joins import lookup_join
from starmill.operators.nulls import all_not_null
from starmill.operators.running import running_totals
from starmill.plans.cleaning import delivery_days
from starmill.plans.marketplace import (
    APPROVED,
    DELIVERED,
    HANDED_OVER,
    PROMISED,
    PURCHASED,
    Marketplace,
    delay_days,
)
from starmill.schema import LOW_SCORE_THRESHOLD
from starmill.storage.scratch import materialize

STEPS = {
    "approval": (PURCHASED, APPROVED),
    "handling": (APPROVED, HANDED_OVER),
    "transit": (HANDED_OVER, DELIVERED),
    "total": (PURCHASED, DELIVERED),
}
PERCENTILES = (50, 90, 99)

# The relative rank error of the approximate quantiles is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

NEVER_DELIVERED_STATUSES = ("canceled", "unavailable")


def delivery_performance_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean, median and p90 delivery days and the share of late orders, by month and customer state.

    Exact quantiles are computed from a histogram of whole days, which stays small regardless of group size.
    """
    market = Marketplace(spark, data_dir)
    delivered = market.current_orders(PURCHASED, DELIVERED, PROMISED).filter(
        all_not_null([PURCHASED, DELIVERED])
    )
    group_keys = ["purchase_month", "customer_state"]
    histogram = (
        lookup_join(
            delivered,
            market.customers.select("customer_id", "customer_state"),
            "customer_id",
        )
        .groupBy(
            month_start(PURCHASED).alias("purchase_month"),
            "customer_state",
            delivery_days().alias("days"),
        )
        .agg(
            F.count("*").alias("orders"),
            F.count(PROMISED).alias("promised"),
            F.count_if(delay_days() > 0).alias("late"),
        )
    )
    group_window = Window.partitionBy(*group_keys)
    histogram = histogram.withColumns(
        {
            "through": F.sum("orders").over(group_window.orderBy("days")),
            "size": F.sum("orders").over(group_window),
        }
    )

    def min_days_where(condition: str) -> Column:
        return F.min(F.when(F.expr(condition), F.col("days")))

    return histogram.groupBy(*group_keys).agg(
        F.sum("orders").alias("order_count"),
        (F.sum(F.col("days") * F.col("orders")) / F.sum("orders")).alias("mean_days"),
        (
            (
                min_days_where("2 * through >= size")
                + min_days_where("2 * through > size")
            )
            / 2
        ).alias("median_days"),
        min_days_where("10 * through >= 9 * size").alias("p90_days"),
        F.try_divide(F.sum("late"), F.sum("promised")).alias("late_share"),
    )


def approx_delivery_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail durations of each fulfilment step in hours, by purchase month."""
    orders = Marketplace(spark, data_dir).current_orders(
        PURCHASED, APPROVED, HANDED_OVER, DELIVERED
    )
    hours = {step: hours_between(start, end) for step, (start, end) in STEPS.items()}
    month = month_start(PURCHASED).alias("purchase_month")
    durations = melt(
        orders.filter(all_not_null([PURCHASED])), [month], hours, "step", "hours"
    ).filter("hours IS NOT NULL")
    quantiles = F.percentile_approx(
        "hours", [percentile / 100 for percentile in PERCENTILES], QUANTILE_ACCURACY
    )
    return durations.groupBy("purchase_month", "step").agg(
        F.count("*").alias("order_count"),
        *(
            quantiles[index].alias(f"p{percentile}_hours")
            for index, percentile in enumerate(PERCENTILES)
        ),
    )


def review_score_by_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review scores and comment rates by delivery delay, in days relative to the promised date."""
    market = Marketplace(spark, data_dir)
    has_comment = F.coalesce(trim("review_comment_message") != "", F.lit(False))
    orders = market.current_orders(DELIVERED, PROMISED).select(
        "order_id", delay_days().alias("delay_days")
    )
    reviews = lookup_join(
        market.scored_reviews(has_comment.alias("commented")),
        orders.dropna(),
        "order_id",
        "inner",
    )
    return reviews.groupBy("delay_days").agg(
        F.count("*").alias("review_count"),
        F.avg("review_score").alias("mean_score"),
        fraction_where(F.col("review_score") <= LOW_SCORE_THRESHOLD).alias("low_share"),
        fraction_where(F.col("commented")).alias("commented_share"),
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count undelivered orders, and how many of them are overdue, for each day from the first order to the last.

    Each order produces events only on the days its state changes; running totals over a date spine give the backlog.
    """
    orders = Marketplace(spark, data_dir).current_orders(PURCHASED, DELIVERED, PROMISED)
    is_deliverable = F.isnull("order_status") | ~F.col("order_status").isin(
        *NEVER_DELIVERED_STATUSES
    )
    changes = materialize(
        _daily_changes(orders.filter(all_not_null([PURCHASED]) & is_deliverable)),
        "backlog",
    )
    dates = date_sequence(
        *changes.filter("opened > 0")
        .agg(F.min("calendar_date"), F.max("calendar_date"))
        .first()
    )
    gap_filled = (
        spark.tvf.explode(dates)
        .toDF("calendar_date")
        .join(changes, "calendar_date", "left")
        .fillna(0)
    )
    net_changes = {
        "open_orders": F.expr("opened - closed"),
        "overdue_orders": F.expr("fell_overdue - closed_overdue"),
    }
    backlog, _ = running_totals(gap_filled, ["calendar_date"], net_changes)
    return backlog.select("calendar_date", "opened", "closed", *net_changes)


def _daily_changes(orders: DataFrame) -> DataFrame:
    """Count the orders that opened, closed, became overdue, and closed while overdue on each day."""
    opened_date = as_date(PURCHASED)
    closed_date = F.when(
        F.isnotnull(DELIVERED), F.greatest(opened_date, as_date(DELIVERED))
    )
    overdue_date = F.when(
        F.isnotnull(PROMISED), F.greatest(opened_date, F.date_add(as_date(PROMISED), 1))
    )
    event_dates = {
        "opened": opened_date,
        "closed": closed_date,
        "fell_overdue": F.when(
            closed_date.isNull() | (overdue_date < closed_date), overdue_date
        ),
        "closed_overdue": F.when(overdue_date < closed_date, closed_date),
    }
    events = melt(orders, [], event_dates, "event", "calendar_date").filter(
        "calendar_date IS NOT NULL"
    )
    return events.groupBy("calendar_date").agg(
        *(F.count_if(F.col("event") == event).alias(event) for event in event_dates)
    )
