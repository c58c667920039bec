"""Per-source cleaning transformations. Each takes raw rows with ``row_seq`` and passes extra columns through."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.aggregates import first_non_null
from starmill.functions.numbers import nan_to_null
from starmill.functions.text import ascii_fold, trim_lower, trim_upper
from starmill.functions.times import parse_time, whole_days_between
from starmill.operators.dedup import KeepFirst, keep_first
from starmill.operators.medians import approx_group_medians, group_medians
from starmill.operators.nulls import all_not_null, fill_from_groups
from starmill.schema import (
    CATEGORIES,
    CUSTOMERS,
    GEOLOCATION,
    ORDER_ITEMS,
    ORDER_REVIEWS,
    ORDERS,
    PRODUCT_MEASURES,
    PRODUCTS,
    REAL,
    REVIEW_COMMENTS,
    SELLERS,
    Source,
)

# Default values for null categories and review comments.
UNKNOWN_CATEGORY = "unknown"
NO_COMMENT = "no comment provided"

Imputation = Literal["exact", "approximate", "none"]


def parse_timestamps(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse string columns as timestamps. Unparseable values become null."""
    return df.withColumns({column: parse_time(column) for column in columns})


def parse_timestamps_with_errors(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply ``parse_timestamps`` and record unparseable values in ``unreadable_times``.

    That column holds a JSON object keyed by column name, or null if the row has no parse errors.
    """
    parsed = parse_timestamps(df.withColumn("_text", F.struct(*columns)), columns)
    unparsed_values = [
        F.expr(f"if({column} IS NULL, _text.{column}, NULL) AS {column}")
        for column in columns
    ]
    errors_json = F.when(
        F.coalesce(*unparsed_values).isNotNull(), F.to_json(F.struct(*unparsed_values))
    )
    return parsed.withColumn("unreadable_times", errors_json).drop("_text")


def category_or_unknown() -> Column:
    return F.coalesce("product_category_name", F.lit(UNKNOWN_CATEGORY))


def delivery_days() -> Column:
    return whole_days_between(
        "order_purchase_timestamp", "order_delivered_customer_date"
    )


def geolocation(points: DataFrame) -> DataFrame:
    """Aggregate by zip prefix: point count, mean coordinates, and the first non-null city and state."""
    return _merge_partial_aggregates(_aggregate_points(points))


def _aggregate_points(points: DataFrame) -> DataFrame:
    """Compute partial sums and counts by zip prefix, raw city and raw state.

    Keeping strings in the grouping key and all aggregates numeric lets Spark use hash aggregation. Selecting the
    first city directly from the points would force a sort of the entire input.
    """
    coordinates = {axis: nan_to_null(f"geolocation_{axis}") for axis in ("lat", "lng")}
    return (
        points.filter(all_not_null(GEOLOCATION.ids))
        .groupBy("geolocation_zip_code_prefix", "geolocation_city", "geolocation_state")
        .agg(
            F.count("*").alias("points"),
            F.min("row_seq").alias("row_seq"),
            *(
                F.sum(degrees).alias(f"{axis}_sum")
                for axis, degrees in coordinates.items()
            ),
            *(
                F.count(degrees).alias(f"{axis}_count")
                for axis, degrees in coordinates.items()
            ),
        )
    )


def _merge_partial_aggregates(partial_aggregates: DataFrame) -> DataFrame:
    prefixes = partial_aggregates.groupBy("geolocation_zip_code_prefix").agg(
        F.min("row_seq").alias("row_seq"),
        F.sum("points").alias("point_count"),
        F.try_divide(F.sum("lat_sum"), F.sum("lat_count")).alias("geolocation_lat"),
        F.try_divide(F.sum("lng_sum"), F.sum("lng_count")).alias("geolocation_lng"),
        first_non_null("geolocation_city").alias("geolocation_city"),
        first_non_null("geolocation_state").alias("geolocation_state"),
    )
    return prefixes.withColumn("geolocation_city", ascii_fold("geolocation_city"))


def customers(
    raw: DataFrame, per_load: bool = False, first: KeepFirst = keep_first
) -> DataFrame:
    """Keep each customer's first row with a buyer id, optionally per load, and normalize the city and state."""
    deduped = first(
        raw.filter("customer_unique_id IS NOT NULL"), _dedup_key(CUSTOMERS, per_load)
    )
    address = {
        "customer_city": ascii_fold("customer_city"),
        "customer_state": trim_upper("customer_state"),
    }
    return deduped.withColumns(address)


def sellers(raw: DataFrame, per_load: bool = False) -> DataFrame:
    """Keep the first row per seller and normalize the city. The state is uppercased but not trimmed."""
    deduped = keep_first(raw, _dedup_key(SELLERS, per_load))
    return deduped.withColumns(
        {
            "seller_city": ascii_fold("seller_city"),
            "seller_state": F.upper("seller_state"),
        }
    )


def normalize_products(raw: DataFrame) -> DataFrame:
    """Fill null categories and cast product measures to double, without deduplicating."""
    measures = {measure: raw[measure].cast(REAL) for measure in PRODUCT_MEASURES}
    return raw.withColumns({"product_category_name": category_or_unknown(), **measures})


def products(raw: DataFrame, imputation: Imputation = "exact") -> DataFrame:
    """Keep the first row per product and optionally impute missing measures with category medians.

    Medians are computed over all rows, including duplicates.
    """
    normalized = normalize_products(raw)
    deduped = keep_first(normalized, PRODUCTS.key)
    if imputation == "none":
        return deduped
    compute_medians = {"exact": group_medians, "approximate": approx_group_medians}[
        imputation
    ]
    group_key = ["product_category_name"]
    return fill_from_groups(
        deduped, compute_medians(normalized, group_key, PRODUCT_MEASURES), group_key
    )


def categories(raw: DataFrame) -> DataFrame:
    """Trim and lowercase the original and English category names."""
    return raw.withColumns(
        {column: trim_lower(column) for column in CATEGORIES.columns}
    )


def orders(raw: DataFrame, first: KeepFirst = keep_first) -> DataFrame:
    """Parse timestamps, keep the first row per order and add the whole days from purchase to delivery."""
    deduped = first(parse_timestamps_with_errors(raw, ORDERS.times), ORDERS.key)
    return deduped.withColumn("delivery_time_days", delivery_days())


def order_items(raw: DataFrame) -> DataFrame:
    """Drop lines with a null order or product id, parse the shipping deadline and add the total cost."""
    lines = parse_timestamps_with_errors(
        raw.filter(all_not_null(["order_id", "product_id"])), ORDER_ITEMS.times
    )
    price = nan_to_null("price")
    freight = nan_to_null("freight_value")
    return lines.withColumns(
        {"price": price, "freight_value": freight, "total_item_cost": price + freight}
    )


def payments(raw: DataFrame) -> DataFrame:
    """Lowercase the payment type and replace NaN amounts with null."""
    return raw.withColumns(
        {
            "payment_type": F.lower("payment_type"),
            "payment_value": nan_to_null("payment_value"),
        }
    )


def reviews(raw: DataFrame, first: KeepFirst = keep_first) -> DataFrame:
    """Parse timestamps, keep the first row per review and fill null comments with a placeholder."""
    deduped = first(
        parse_timestamps_with_errors(raw, ORDER_REVIEWS.times), ORDER_REVIEWS.key
    )
    return deduped.fillna(NO_COMMENT, list(REVIEW_COMMENTS))


def _dedup_key(source: Source, per_load: bool) -> tuple[str, ...]:
    return (*source.key, "load_no") if per_load else source.key
