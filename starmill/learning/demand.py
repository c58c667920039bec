"""Weekly demand forecasting by product category."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.aggregates import sum_or_zero
from starmill.functions.times import as_date
from starmill.plans.marketplace import PURCHASED, Marketplace
from starmill.storage.scratch import materialize

FORECAST_START = date(2023, 12, 4)
TREND_HALF_LIFE_WEEKS = 26
SHARE_HALF_LIFE_WEEKS = 52


def forecast_category_demand(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START, weeks: int = 4
) -> DataFrame:
    """Return forecast and actual units per category and week from ``start``, training only on earlier sales.

    Most categories have too few sales to fit their own trend, so a single marketplace-wide trend is allocated to
    categories by their recency-weighted share of past sales.
    """
    market = Marketplace(spark, data_dir)
    week = F.floor(F.datediff(as_date(PURCHASED), F.lit(start)) / 7).alias("week")
    weekly_sales = (
        market.with_category(market.sales())
        .groupBy("category", week)
        .agg(F.count("*").alias("units"))
    )
    weight = F.when(
        F.col("week") < 0,
        F.col("units") * F.pow(2.0, F.col("week") / SHARE_HALF_LIFE_WEEKS),
    )
    weekly_sales = materialize(
        weekly_sales.withColumn("weight", weight), "weekly-units"
    )
    # Safe to collect: the supported timestamp range spans only about 30,000 weeks.
    history = weekly_sales.filter("week < 0").groupBy("week").agg(F.sum("units"))
    forecast_totals = project_trend(dict(history.collect()), weeks)
    share = F.try_divide("weight", weekly_sales.agg(F.sum("weight")).scalar())
    actuals = F.array(
        *(
            sum_or_zero(F.when(F.col("week") == offset, F.col("units")))
            for offset in range(weeks)
        )
    )
    categories = weekly_sales.groupBy("category").agg(
        F.sum("weight").alias("weight"), actuals.alias("sold")
    )
    by_week = categories.filter("weight IS NOT NULL").select(
        "*", F.posexplode("sold").alias("ahead", "actual_units")
    )
    return by_week.select(
        "category",
        F.date_add(F.lit(start), F.col("ahead") * 7).alias("week_start"),
        "actual_units",
        (share * F.get(F.lit(forecast_totals), "ahead")).alias("forecast_units"),
    )


def project_trend(units_by_week: dict[int, int], weeks: int) -> list[float]:
    """Extrapolate historical weekly totals (negative week offsets) to weeks 0 through ``weeks - 1``.

    Uses a median-based Theil-Sen estimator, which is robust to outliers such as promotions. Every week with sales
    contributes, with recent weeks weighted more heavily. Observations are paired only at power-of-two lags (1, 2, 4,
    ...) to keep the cost low for long histories.
    """
    past_weeks, units = np.array(
        sorted(units_by_week.items()) or [(-1, 0)], dtype=float
    ).T
    weights, slope = 2 ** ((past_weeks - past_weeks[-1]) / TREND_HALF_LIFE_WEEKS), 0.0
    lags = (2**power for power in range(len(past_weeks).bit_length()))
    if pairs := [(i, i + lag) for lag in lags for i in range(len(past_weeks) - lag)]:
        start_idx, end_idx = np.array(pairs).T
        spans = past_weeks[end_idx] - past_weeks[start_idx]
        slope = _weighted_median(
            (units[end_idx] - units[start_idx]) / spans, weights[start_idx] * spans
        )
    intercept = _weighted_median(units - slope * past_weeks, weights)
    return [max(intercept + slope * week, 0.0) for week in range(weeks)]


def _weighted_median(values: np.ndarray, weights: np.ndarray) -> float:
    return float(np.quantile(values, 0.5, weights=weights, method="inverted_cdf"))
