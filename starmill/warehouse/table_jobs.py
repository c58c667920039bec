"""Jobs that incrementally load a single warehouse table and the parent tables it depends on.

The warehouse, including its quarantine and audit tables, is stored at ``location`` (a scratch directory by default).
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starmill import schema
from starmill.plans.models import get_required_sources
from starmill.schema import Table
from starmill.sources.extract import read_extract
from starmill.storage.scratch import scratch_folder
from starmill.warehouse.loader import DEFAULT_LOAD_OPTIONS, LoadOptions, Warehouse


def merge_dim_date(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Insert each load's new purchase dates; existing dates are never updated."""
    return _apply_missing_loads(spark, data_dir, location, schema.DIM_DATE)


def merge_dim_geolocation(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Insert each load's new zip prefixes; existing prefixes keep the coordinates from their first load."""
    return _apply_missing_loads(spark, data_dir, location, schema.DIM_GEOLOCATION)


def merge_dim_product_name(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Insert each load's new category translations, keeping the first translation of each name."""
    return _apply_missing_loads(spark, data_dir, location, schema.DIM_PRODUCT_NAME)


def merge_dim_products(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert each load's products, imputed and translated within that load; every attribute is overwritten."""
    return _apply_missing_loads(spark, data_dir, location, schema.DIM_PRODUCTS)


def merge_dim_customers(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert each load's customers, overwriting the address and preserving the original buyer ID."""
    return _apply_missing_loads(spark, data_dir, location, schema.DIM_CUSTOMERS)


def merge_dim_sellers(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert each load's sellers, keeping the latest address for each."""
    return _apply_missing_loads(spark, data_dir, location, schema.DIM_SELLERS)


def merge_dim_orders(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert each load's orders that have a purchase time and no unknown customer; only the status is overwritten."""
    return _apply_missing_loads(spark, data_dir, location, schema.DIM_ORDERS)


def merge_dim_orders_details(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert each load's reviews for existing orders, applying edits but preserving each review's order ID."""
    return _apply_missing_loads(spark, data_dir, location, schema.DIM_ORDERS_DETAILS)


def merge_dim_order_payments(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append each load's new payments for existing orders; existing payments are never updated."""
    return _apply_missing_loads(spark, data_dir, location, schema.DIM_ORDER_PAYMENTS)


def merge_fact_order_items(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Append each load's new order lines whose order, product and seller exist; existing lines are never updated."""
    # A scratch warehouse does not expose its products and the fact table needs only their IDs, so skip enrichment.
    options = (
        DEFAULT_LOAD_OPTIONS
        if location
        else LoadOptions(imputation="none", translation="none")
    )
    return _apply_missing_loads(
        spark, data_dir, location, schema.FACT_ORDER_ITEMS, options
    )


def _apply_missing_loads(
    spark: SparkSession,
    data_dir: str,
    location: str | None,
    table: Table,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> DataFrame:
    tables = sorted(_with_ancestors(table), key=schema.STAR_TABLES.index)
    warehouse = Warehouse(spark, location or scratch_folder(spark, table.name))
    warehouse.catch_up(
        read_extract(spark, data_dir, get_required_sources(tables, options)),
        replace(options, tables=tables),
    )
    return warehouse.read(table.name)


def _with_ancestors(table: Table) -> set[Table]:
    return {table}.union(*map(_with_ancestors, table.sourced_parents.values()))
