"""Dimensional modelling: transform cleaned sources into the ten warehouse tables."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill import schema
from starmill.functions.text import trim_lower
from starmill.functions.times import date_key, as_date, is_weekend
from starmill.operators.dedup import keep_first, keep_first_in_place
from starmill.operators.frames import conform_to_schema
from starmill.operators.integrity import flag_parent_exists
from starmill.operators.joins import lookup_join, should_prefilter
from starmill.operators.nulls import all_not_null
from starmill.plans import cleaning
from starmill.schema import Source, Table
from starmill.sources.extract import Extract, validate_extract

TranslationMode = Literal["exact", "normalized", "none"]

_CLEANERS = {
    schema.CATEGORIES: cleaning.categories,
    schema.CUSTOMERS: cleaning.customers,
    schema.GEOLOCATION: cleaning.geolocation,
    schema.ORDER_ITEMS: cleaning.order_items,
    schema.ORDER_PAYMENTS: cleaning.payments,
    schema.ORDER_REVIEWS: cleaning.reviews,
    schema.ORDERS: cleaning.orders,
    schema.SELLERS: cleaning.sellers,
}

# Sources that grow with order volume and are deduplicated during cleaning.
_WIDE_SOURCES = (schema.CUSTOMERS, schema.ORDER_REVIEWS, schema.ORDERS)

# SQL expressions for the raw row count per cleaned row, for sources whose cleaning accounts for every row with ids.
RAW_ROW_COUNT_EXPRS = {
    schema.GEOLOCATION: "point_count",
    schema.ORDER_ITEMS: "1",
    schema.ORDER_PAYMENTS: "1",
}


@dataclass(frozen=True)
class ModelOptions:
    """Options for cleaning and modelling."""

    imputation: cleaning.Imputation = "exact"
    """The type of category median used to impute missing product measures."""
    translation: TranslationMode = "exact"
    """How product categories are matched to English names: exactly, or ignoring case and surrounding whitespace."""
    numeric_zips: bool = False
    """Strip leading zeros from zip prefixes to match systems that store them as numbers."""


DEFAULT_OPTIONS = ModelOptions()


def get_required_sources(
    tables: Iterable[Table], options: ModelOptions = DEFAULT_OPTIONS
) -> list[Source]:
    """Return the sources required to build the given tables."""
    required = {table.source for table in tables}
    if schema.PRODUCTS in required and options.translation != "none":
        required.add(schema.CATEGORIES)
    return [source for source in schema.SOURCES.values() if source in required]


def clean_source(
    extract: Extract,
    source: Source,
    options: ModelOptions = DEFAULT_OPTIONS,
    size: int | None = None,
) -> DataFrame:
    """Clean a source and, for products, add category translations.

    If ``size`` is given, large sources are eagerly scanned for duplicate keys so rows with unique keys avoid a shuffle.
    """
    raw = extract[source.name]
    if options.numeric_zips:
        zip_columns = [
            column for column in source.columns if column.endswith("_zip_code_prefix")
        ]
        raw = raw.withColumns(
            {
                column: F.regexp_replace(column, r"\A0+(?=\d+\z)", "")
                for column in zip_columns
            }
        )
    if size is not None and source in _WIDE_SOURCES and should_prefilter(size):
        return _CLEANERS[source](raw, first=keep_first_in_place)
    if source is not schema.PRODUCTS:
        return _CLEANERS[source](raw)
    products = cleaning.products(raw, options.imputation)
    if options.translation == "none":
        return products
    categories = cleaning.categories(extract[schema.CATEGORIES.name])
    return translate_products(
        products, categories, normalize=options.translation == "normalized"
    )


def translations(categories: DataFrame) -> DataFrame:
    """Return the first translation for each cleaned category name."""
    return keep_first(categories, schema.CATEGORIES.key).select(
        *schema.CATEGORIES.columns
    )


def translate_products(
    products: DataFrame, categories: DataFrame, normalize: bool = False
) -> DataFrame:
    """Add the English category name, or null if unmatched. Translations are deduplicated to prevent join fan-out."""
    lookup = translations(categories).withColumnRenamed(
        "product_category_name", "_name"
    )
    join_key = (
        trim_lower("product_category_name")
        if normalize
        else F.col("product_category_name")
    )
    return lookup_join(products.withColumn("_name", join_key), lookup, "_name").drop(
        "_name"
    )


def purchase_times(orders: DataFrame) -> DataFrame:
    """Return calendar attributes for each distinct purchase timestamp in the cleaned orders."""
    valid = orders.filter(all_not_null(schema.ORDERS.required))
    times = valid.groupBy(F.col("order_purchase_timestamp").alias("order_date")).agg(
        F.min("row_seq").alias("row_seq")
    )
    return _with_calendar_columns(times)


def purchase_days(orders: DataFrame) -> DataFrame:
    """Build the date dimension: one row per purchase date, with the timestamp of its first order by ``row_seq``."""
    valid = orders.filter(all_not_null(schema.ORDERS.required))
    first_purchase = F.min_by("order_purchase_timestamp", "row_seq").alias("order_date")
    days = valid.groupBy(as_date("order_purchase_timestamp")).agg(first_purchase)
    return conform_to_schema(_with_calendar_columns(days), schema.DIM_DATE.columns)


def add_purchase_dates(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the order's purchase timestamp and date key to each cleaned line, setting ``reason`` if they are missing."""
    joined = flag_parent_exists(
        lines, orders, "order_id", "_has_order", carry=["order_purchase_timestamp"]
    )
    reason = F.when(F.isnull("_has_order"), "unknown_order_id").when(
        F.isnull("order_purchase_timestamp"), "null_order_purchase_timestamp"
    )
    return joined.withColumns(
        {"date_key": date_key("order_purchase_timestamp"), "reason": reason}
    ).drop("_has_order")


def fact_rows(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the cleaned lines that match an order with a non-null purchase timestamp."""
    return (
        add_purchase_dates(lines, orders)
        .filter("order_purchase_timestamp IS NOT NULL")
        .drop("reason")
    )


def build_models(
    extract: Extract, options: ModelOptions = DEFAULT_OPTIONS
) -> dict[str, DataFrame]:
    """Build DataFrames for the ten staging tables, keyed by table name, without writing them."""
    validate_extract(extract, schema.SOURCES.values())
    cleaned = {
        source: clean_source(extract, source, options)
        for source in schema.SOURCES.values()
    }
    models = {table: cleaned[table.source] for table in schema.STAR_TABLES}
    models[schema.DIM_DATE] = purchase_times(cleaned[schema.ORDERS])
    models[schema.FACT_ORDER_ITEMS] = fact_rows(
        cleaned[schema.ORDER_ITEMS], cleaned[schema.ORDERS]
    )
    return {
        table.staging: conform_to_schema(df, table.columns)
        for table, df in models.items()
    }


def _with_calendar_columns(df: DataFrame) -> DataFrame:
    order_date = F.col("order_date")
    return df.withColumns(
        {
            "date_key": date_key(order_date),
            "day": F.day(order_date),
            "month": F.month(order_date),
            "year": F.year(order_date),
            "is_weekend": is_weekend(order_date),
        }
    )
