"""Reports over the published star schema. Each prunes the fact table to the monthly partitions it needs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.aggregates import sum_or_zero
from starmill.functions.numbers import cents
from starmill.functions.times import is_in_dates
from starmill.operators.joins import lookup_join
from starmill.schema import (
    DIM_CUSTOMERS,
    DIM_DATE,
    DIM_ORDERS,
    DIM_PRODUCTS,
    FACT_ORDER_ITEMS,
    PURCHASE_MONTH,
)
from starmill.sources.extract import read_extract
from starmill.storage.scratch import scratch_folder
from starmill.warehouse.jobs import load_history
from starmill.warehouse.loader import Warehouse


def quarter_revenue_by_category(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Bring the warehouse up to date and compare each category's latest quarter year over year."""
    warehouse = Warehouse(spark, location or scratch_folder(spark, "warehouse"))
    warehouse.catch_up(read_extract(spark, data_dir))
    latest_date = (
        warehouse.read(DIM_DATE.name).agg(F.max(F.to_date("order_date"))).first()[0]
    )
    return year_on_year(warehouse, latest_date or date.max)


def star_quarter_comparison(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    year: int = 2023,
    quarter: int = 4,
) -> DataFrame:
    """Load the full history and compare a quarter's sales year over year, by state and category."""
    return compare_quarters(load_history(spark, data_dir, location), year, quarter)


def compare_quarters(warehouse: Warehouse, year: int, quarter: int) -> DataFrame:
    """Compare a quarter's order count and revenue year over year, by customer state and English category name.

    An unknown state or category forms its own group. An order is counted once for each category it has lines in.
    """
    months = _compared_months(year, quarter)
    lines = warehouse.store.read(FACT_ORDER_ITEMS.name).filter(
        is_in_dates(PURCHASE_MONTH, months)
    )
    categories = warehouse.read(DIM_PRODUCTS.name).selectExpr(
        "product_id", "product_category_name_english AS category"
    )
    order_category_revenue = (
        lookup_join(lines, categories, "product_id")
        .groupBy("order_id", "category", F.year(PURCHASE_MONTH).alias("year"))
        .agg(F.sum("price").alias("revenue"))
    )
    # An order's customer and purchase timestamp never change, and its lines are dated by that timestamp,
    # so the quarter filter can be pushed down to the orders scan.
    ts_col = "order_purchase_timestamp"
    starts = (f"TIMESTAMP_NTZ '{month}'" for month in months[::3])
    quarter_filter = " OR ".join(
        f"{ts_col} >= {start} AND {ts_col} < {start} + INTERVAL 3 MONTHS"
        for start in starts
    )
    orders = warehouse.store.read_as_inserted(DIM_ORDERS.name).filter(quarter_filter)
    states = lookup_join(
        orders, warehouse.read(DIM_CUSTOMERS.name), "customer_id"
    ).select("order_id", "customer_state")
    agg_exprs = []
    for prefix, in_period in (
        ("", F.col("year") == year),
        ("prior_", F.col("year") < year),
    ):
        agg_exprs.append(F.count_if(in_period).alias(f"{prefix}order_count"))
        agg_exprs.append(
            sum_or_zero(F.when(in_period, F.col("revenue"))).alias(f"{prefix}revenue")
        )
    return (
        lookup_join(order_category_revenue, states, "order_id")
        .groupBy("customer_state", "category")
        .agg(*agg_exprs)
    )


def year_on_year(warehouse: Warehouse, day: date) -> DataFrame:
    """Compare units and revenue year over year for the quarter containing ``day``, by category and weekend flag."""
    months = _compared_months(day.year, (day.month + 2) // 3)
    lines = warehouse.store.read(FACT_ORDER_ITEMS.name).filter(
        is_in_dates(PURCHASE_MONTH, months)
    )
    # The date dimension has at most about 213,000 rows, so it is safe to broadcast.
    dated_lines = lines.join(
        F.broadcast(
            warehouse.read(DIM_DATE.name).select("date_key", "year", "is_weekend")
        ),
        "date_key",
    )
    product_sales = dated_lines.groupBy("product_id", "year", "is_weekend").agg(
        F.count("*").alias("units"), F.sum(cents("price")).alias("revenue_cents")
    )
    categories = warehouse.read(DIM_PRODUCTS.name).selectExpr(
        "product_id", "product_category_name AS category"
    )
    agg_exprs = (
        sum_or_zero(F.when(F.col("year") == year, F.col(measure))).alias(
            f"{prefix}{measure}"
        )
        for prefix, year in (("", day.year), ("prior_", day.year - 1))
        for measure in ("units", "revenue_cents")
    )
    quarter = F.lit(months[0].isoformat()).cast("date").alias("quarter_start")
    return (
        lookup_join(product_sales, categories, "product_id")
        .groupBy(quarter, "category", "is_weekend")
        .agg(*agg_exprs)
    )


def _compared_months(year: int, quarter: int) -> list[date]:
    """Return the month start dates of a quarter, followed by those of the same quarter in the prior year."""
    if quarter not in (1, 2, 3, 4):
        raise ValueError(f"A quarter is from 1 to 4, not {quarter}")
    return [
        date(year - years_back, 3 * quarter - 2 + offset, 1)
        for years_back in (0, 1)
        for offset in range(3)
    ]
