"""Delivery time prediction from features available at purchase."""

import math
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.geo import great_circle_km
from starmill.functions.numbers import cents
from starmill.functions.times import days_between
from starmill.learning.training import TRAINING_END, fit_and_save, is_before
from starmill.operators.joins import lookup_join
from starmill.operators.nulls import all_not_null
from starmill.plans.marketplace import DELIVERED, PROMISED, PURCHASED, Marketplace
from starmill.storage.parquet import read_parts, write_part
from starmill.storage.scratch import materialize, scratch_folder

# Smooth each seller's mean toward the global mean with this many pseudo-orders, so a few fast orders do not skew it.
PRIOR_ORDERS = 10


def predict_delivery_days(
    spark: SparkSession,
    data_dir: str,
    training_end: date = TRAINING_END,
    location: str | None = None,
) -> DataFrame:
    """Return actual and predicted days from purchase to delivery for orders placed on or after ``training_end``.

    The model is a ridge regression on log-transformed delivery days, fitted in one pass over the earlier orders. It
    uses only features available at purchase: the promised date, route, order size, freight cost and historical seller
    delivery times. The model is saved to ``location``, which defaults to scratch space. With no training data, the
    prediction falls back to the promised delivery time.
    """
    location = location or scratch_folder(spark, "delivery-model")
    shipments = materialize(
        _build_shipments(Marketplace(spark, data_dir), training_end), "shipments"
    )
    train_df = shipments.filter("is_past")
    fallback_days = F.greatest("promised_days", F.lit(0.0)).alias("predicted_days")
    if train_df.isEmpty():
        return shipments.select("order_id", "actual_days", fallback_days).distinct()
    seller_stats = train_df.groupBy("seller_id").agg(
        F.sum("log_days").alias("past_log_days"), F.count("*").alias("past_orders")
    )
    seller_stats = _write_and_reload(seller_stats, f"{location}/seller_records")
    global_mean_df = seller_stats.agg(
        (F.sum("past_log_days") / F.sum("past_orders")).alias("log_days")
    )
    features = _build_features(
        _write_and_reload(global_mean_df, f"{location}/usual_pace").first()["log_days"]
    )
    orders = (
        lookup_join(shipments, seller_stats, "seller_id")
        .groupBy("order_id", "is_past", "actual_days", "log_days", "promised_days")
        .agg(*(feature.alias(name) for name, feature in features.items()))
    )
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        LinearRegression(labelCol="log_days", solver="normal", regParam=0.001),
    ]
    model = fit_and_save(
        stages,
        materialize(orders.filter("is_past"), "training"),
        f"{location}/regression",
    )
    raw_days = F.expm1(F.greatest("prediction", F.lit(0.0)))
    predicted_days = (
        F.when(raw_days < math.inf, raw_days)
        .otherwise(fallback_days)
        .alias("predicted_days")
    )
    return model.transform(orders.filter("NOT is_past")).select(
        "order_id", "actual_days", predicted_days
    )


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    return read_parts(df.sparkSession, [write_part(df, path)], dict(df.dtypes))


def _build_shipments(market: Marketplace, training_end: date) -> DataFrame:
    """Build one row per delivered order and seller, or a single row for an order with no lines."""
    orders = market.current_orders(PURCHASED, DELIVERED, PROMISED).filter(
        all_not_null([PURCHASED, DELIVERED])
    )
    customers = market.customers.select(
        "customer_id", "customer_zip_code_prefix", "customer_state"
    )
    sellers = market.sellers.select(
        "seller_id", "seller_zip_code_prefix", "seller_state"
    )
    line_stats = market.lines.groupBy("order_id", "seller_id").agg(
        F.count("*").alias("units"), F.max(cents("freight_value")).alias("freight")
    )
    shipments = lookup_join(
        lookup_join(orders, customers, "customer_id"),
        lookup_join(line_stats, sellers, "seller_id"),
        "order_id",
    )
    actual_days = days_between(PURCHASED, DELIVERED)
    return market.with_position(
        market.with_position(shipments, "seller"), "customer"
    ).select(
        "order_id",
        "seller_id",
        "units",
        "freight",
        is_before(PURCHASED, training_end).alias("is_past"),
        actual_days.alias("actual_days"),
        F.log1p(F.greatest(actual_days, F.lit(0.0))).alias("log_days"),
        days_between(PURCHASED, PROMISED).alias("promised_days"),
        great_circle_km(
            "seller_lat", "seller_lng", "customer_lat", "customer_lng"
        ).alias("km"),
        (F.col("seller_state") != F.col("customer_state")).alias("crosses_states"),
    )


def _build_features(global_mean: float) -> dict[str, Column]:
    """Build order-level aggregates, using the worst case across shipments, each with a missing-value indicator."""
    # Leave-one-out encoding: exclude each training order from its own sellers' statistics to avoid target leakage.
    is_train = F.col("is_past").cast("int")
    smoothed_sum = (
        F.col("past_log_days")
        - is_train * F.col("log_days")
        + PRIOR_ORDERS * global_mean
    )
    features = {
        "seller_pace": F.max(
            smoothed_sum / (F.col("past_orders") - is_train + PRIOR_ORDERS)
        ),
        "promise": F.log1p(F.max("promised_days")),
        "distance": F.log1p(F.max("km") / 100),
        "far_distance": F.sqrt(F.max("km")),
        "crossing": F.max("crosses_states").cast("double"),
        "size": F.log1p(F.sum("units")),
        "cost": F.log1p(F.max("freight") / 100),
    }
    imputed_features = {
        name: F.zeroifnull(feature) for name, feature in features.items()
    }
    return imputed_features | {
        f"no_{name}": feature.isNull() for name, feature in features.items()
    }
