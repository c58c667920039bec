"""Denormalize the published star schema into one wide table of order lines, for tools that do not support joins."""

from pyspark.sql import DataFrame, SparkSession

from starmill.functions.times import is_weekend
from starmill.operators.integrity import ConstraintViolation
from starmill.operators.joins import lookup_join
from starmill.schema import (
    DIM_CUSTOMERS,
    DIM_GEOLOCATION,
    DIM_ORDERS,
    DIM_PRODUCTS,
    DIM_SELLERS,
    FACT_ORDER_ITEMS,
    PRODUCT_MEASURES,
    PURCHASE_MONTH,
)
from starmill.warehouse.jobs import load_history
from starmill.warehouse.loader import Warehouse

SALES_MART = "sales_mart"

_MEASURE_RENAMES = {
    measure: measure.replace("lenght", "length") for measure in PRODUCT_MEASURES
}


def star_sales_mart(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Load the full history and publish one row per order line, with order, customer, seller and product attributes."""
    return publish_sales_mart(load_history(spark, data_dir, location))


def publish_sales_mart(warehouse: Warehouse) -> DataFrame:
    """Create or overwrite the warehouse's ``sales_mart`` table, partitioned like the fact table, and return it.

    Raises ``ConstraintViolation`` and keeps the previous mart unless there is exactly one row per fact row.
    """
    store = warehouse.store
    mart = denormalize_fact(warehouse)
    with store.transaction():
        store.create(
            SALES_MART, dict(mart.dtypes), FACT_ORDER_ITEMS.key, [PURCHASE_MONTH]
        )
        store.overwrite(SALES_MART, mart)
        # Left joins never drop fact rows, so equal counts also prove that none were duplicated.
        mart_count = store.row_count(SALES_MART)
        fact_count = store.row_count(FACT_ORDER_ITEMS.name)
        if mart_count != fact_count:
            raise ConstraintViolation(
                f"A dimension repeats a key: {fact_count} lines would make {mart_count} rows of the mart"
            )
    return warehouse.read(SALES_MART)


def denormalize_fact(warehouse: Warehouse) -> DataFrame:
    """Return every fact row with its dimension attributes, which are null where there is no match.

    The dimensions are joined to each other first, so the fact table goes through only three joins.
    """
    customers = _with_coordinates(
        warehouse, warehouse.read(DIM_CUSTOMERS.name), "customer"
    )
    sellers = _with_coordinates(warehouse, warehouse.read(DIM_SELLERS.name), "seller")
    orders = warehouse.read(DIM_ORDERS.name).select(
        "order_id", "order_status", "customer_id"
    )
    lines = lookup_join(
        warehouse.store.read(FACT_ORDER_ITEMS.name),
        lookup_join(orders, customers, "customer_id"),
        "order_id",
    )
    lines = lookup_join(
        lookup_join(lines, sellers, "seller_id"),
        warehouse.read(DIM_PRODUCTS.name),
        "product_id",
    )
    return lines.withColumnsRenamed(_MEASURE_RENAMES).select(
        *(
            "order_id",
            "order_item_id",
            "order_status",
            "order_purchase_timestamp",
            "date_key",
        ),
        is_weekend("order_purchase_timestamp").alias("is_weekend"),
        *("price", "freight_value", "total_item_cost"),
        *customers.columns,
        *sellers.columns,
        *(
            "product_id",
            "product_category_name",
            "product_category_name_english",
            *_MEASURE_RENAMES.values(),
        ),
        PURCHASE_MONTH,
    )


def _with_coordinates(
    warehouse: Warehouse, dimension: DataFrame, role: str
) -> DataFrame:
    """Replace the city column of the customer or seller dimension with the coordinates of its zip prefix."""
    select_exprs = (
        f"geolocation_{suffix} AS {role}_{suffix}"
        for suffix in ("zip_code_prefix", "lat", "lng")
    )
    coordinates = warehouse.read(DIM_GEOLOCATION.name).selectExpr(*select_exprs)
    return lookup_join(
        dimension.drop(f"{role}_city"), coordinates, f"{role}_zip_code_prefix"
    )
