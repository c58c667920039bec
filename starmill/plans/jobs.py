"""Jobs that clean one source or build one table from all loads of a stored extract.

Jobs that report or quarantine invalid rows write their output to ``location``, which defaults to a scratch directory.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill import schema
from starmill.operators.frames import conform_to_schema
from starmill.plans import cleaning, models
from starmill.sources.extract import read_source
from starmill.storage.parquet import read_parts, write_split_by_condition
from starmill.storage.scratch import scratch_folder

log = logging.getLogger(__name__)


def clean_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per zip prefix, with mean coordinates and a normalized city name."""
    return cleaning.geolocation(
        read_source(spark, data_dir, schema.GEOLOCATION)
    ).select(*schema.GEOLOCATION.columns)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated customers with non-null buyer ids and normalized addresses."""
    return cleaning.customers(read_source(spark, data_dir, schema.CUSTOMERS)).select(
        *schema.CUSTOMERS.columns
    )


def clean_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated sellers with normalized addresses."""
    return cleaning.sellers(read_source(spark, data_dir, schema.SELLERS)).select(
        *schema.SELLERS.columns
    )


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated products with missing measures imputed from category medians."""
    return cleaning.products(read_source(spark, data_dir, schema.PRODUCTS)).select(
        *schema.PRODUCTS.columns
    )


def clean_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all category translations, trimmed and lowercased."""
    categories = cleaning.categories(read_source(spark, data_dir, schema.CATEGORIES))
    return categories.select("row_seq", *schema.CATEGORIES.columns)


def clean_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payments with normalized payment types."""
    payments = cleaning.payments(read_source(spark, data_dir, schema.ORDER_PAYMENTS))
    return payments.select("row_seq", *schema.ORDER_PAYMENTS.columns)


def clean_orders(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return deduplicated orders with parsed timestamps and delivery days.

    Rows with unparseable timestamps are kept and reported.
    """
    orders = cleaning.orders(read_source(spark, data_dir, schema.ORDERS))
    return _write_with_timestamp_errors(
        orders, list(schema.DIM_ORDERS.columns), "orders", location
    )


def clean_reviews(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return deduplicated reviews with parsed timestamps and null comments filled.

    Rows with unparseable timestamps are kept and reported.
    """
    reviews = cleaning.reviews(read_source(spark, data_dir, schema.ORDER_REVIEWS))
    return _write_with_timestamp_errors(
        reviews, list(schema.ORDER_REVIEWS.columns), "reviews", location
    )


def clean_order_items(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return all lines that have order and product ids, with their total cost.

    Rows with unparseable timestamps are kept and reported.
    """
    lines = cleaning.order_items(read_source(spark, data_dir, schema.ORDER_ITEMS))
    columns = ["row_seq", *schema.ORDER_ITEMS.columns, "total_item_cost"]
    return _write_with_timestamp_errors(lines, columns, "lines", location)


def build_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from cleaned products and their English category names."""
    products = cleaning.products(read_source(spark, data_dir, schema.PRODUCTS))
    categories = cleaning.categories(read_source(spark, data_dir, schema.CATEGORIES))
    return conform_to_schema(
        models.translate_products(products, categories), schema.DIM_PRODUCTS.columns
    )


def build_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, with one row per distinct purchase date."""
    return models.purchase_days(
        cleaning.orders(read_source(spark, data_dir, schema.ORDERS))
    )


def build_fact_order_items(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Build the order items fact table, quarantining lines with no matching order or no purchase timestamp."""
    lines = cleaning.order_items(read_source(spark, data_dir, schema.ORDER_ITEMS))
    orders = cleaning.orders(read_source(spark, data_dir, schema.ORDERS))
    columns = {"row_seq": schema.WHOLE, **schema.FACT_ORDER_ITEMS.columns}
    enriched = conform_to_schema(
        models.add_purchase_dates(lines, orders), {**columns, "reason": schema.TEXT}
    )
    fact, quarantine = write_split_by_condition(
        enriched,
        F.isnotnull("reason"),
        location or scratch_folder(spark, "fact"),
        "quarantine",
    )
    if quarantine.rows:
        log.warning(
            "%d lines without a dated order are quarantined in %s",
            quarantine.rows,
            quarantine.folder,
        )
    return read_parts(spark, [fact], columns)


def _write_with_timestamp_errors(
    cleaned: DataFrame, columns: list[str], name: str, location: str | None
) -> DataFrame:
    """Write valid rows and rows with timestamp parse errors separately, then read both back.

    The unparseable strings are kept in the error output but dropped from the returned DataFrame.
    """
    spark = cleaned.sparkSession
    df = cleaned.select(*columns, "unreadable_times")
    output_dir = location or scratch_folder(spark, name)
    valid_part, error_part = write_split_by_condition(
        df, F.isnotnull("unreadable_times"), output_dir, "unreadable"
    )
    if error_part.rows:
        log.warning(
            "%d %s with unreadable times are listed in %s",
            error_part.rows,
            name,
            error_part.folder,
        )
    return read_parts(spark, [valid_part, error_part], dict(df.dtypes)).drop(
        "unreadable_times"
    )
