"""Reports on revenue by period, category and product."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.functions.aggregates import sum_or_zero
from starmill.functions.numbers import cents
from starmill.functions.times import as_date, date_sequence, is_weekend
from starmill.operators.dedup import top_per_group
from starmill.operators.joins import lookup_join
from starmill.operators.subtotals import with_subtotals
from starmill.plans import cleaning
from starmill.plans.marketplace import PURCHASED, Marketplace
from starmill.schema import WHOLE
from starmill.storage.scratch import materialize

UNTRANSLATED = "untranslated"
TRAILING_DAYS = (7, 28)


def revenue_by_month_and_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, lines, revenue and freight by month, split into weekdays and weekends."""
    market = Marketplace(spark, data_dir)
    order_totals = market.lines.groupBy("order_id").agg(
        F.count("*").alias("line_count"),
        sum_or_zero("price").alias("revenue"),
        sum_or_zero("freight_value").alias("freight"),
        sum_or_zero("total_item_cost").alias("total_item_cost"),
    )
    periods = order_totals.join(market.dated_orders(), "order_id").groupBy(
        F.year(PURCHASED).cast(WHOLE).alias("year"),
        F.month(PURCHASED).cast(WHOLE).alias("month"),
        is_weekend(PURCHASED).alias("is_weekend"),
    )
    return periods.agg(
        F.count("*").alias("order_count"),
        *(F.sum(name).alias(name) for name in order_totals.columns[1:]),
    )


def category_revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by year and English category name, with all subtotals. Order counts are distinct per group."""
    market = Marketplace(spark, data_dir)
    products = market.products.select(
        "product_id", cleaning.category_or_unknown().alias("product_category_name")
    )
    categories = lookup_join(
        products, market.translations, "product_category_name"
    ).drop("product_category_name")
    category = F.coalesce("product_category_name_english", F.lit(UNTRANSLATED))
    order_category_totals = (
        lookup_join(market.lines, categories, "product_id")
        .groupBy("order_id", category.alias("category"))
        .agg(F.count("*").alias("lines"), sum_or_zero("price").alias("price"))
    )
    # An order has one row per translated category. Flagging the first turns the distinct order count into a plain sum.
    is_first_in_order = (
        F.row_number().over(Window.partitionBy("order_id").orderBy("category")) == 1
    )
    dated_totals = order_category_totals.join(
        market.dated_orders(), "order_id"
    ).withColumns(
        {"year": F.year(PURCHASED).cast(WHOLE), "stands_for_order": is_first_in_order}
    )
    measures = {
        "line_count": F.sum("lines"),
        "order_count": F.when(
            F.grouping("category") == 1, F.count_if("stands_for_order")
        ).otherwise(F.count("*")),
        "revenue": F.sum("price"),
    }
    return with_subtotals(
        dated_totals, {"year": "year", "category": "category"}, measures
    )


def top_products_per_category(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` products by units sold per category and year, breaking ties by lowest product id."""
    market = Marketplace(spark, data_dir)
    product_sales = (
        market.sales()
        .groupBy(F.year(PURCHASED).cast(WHOLE).alias("year"), "product_id")
        .agg(F.count("*").alias("units"), sum_or_zero("price").alias("revenue"))
    )
    ranked = top_per_group(
        market.with_category(product_sales),
        ["year", "category"],
        [F.desc("units"), "product_id"],
        count,
    )
    return ranked.select(
        "year", "category", "rank_no", "product_id", "units", "revenue"
    )


def trailing_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per category from the first sale to the last, with trailing 7-day and 28-day totals."""
    market = Marketplace(spark, data_dir)
    sales = market.with_category(market.sales())
    grouped_sales = sales.groupBy("category", as_date(PURCHASED).alias("purchase_date"))
    daily_revenue = materialize(
        grouped_sales.agg(F.sum(cents("price")).alias("cents")), "daily-revenue"
    )
    dates = date_sequence(
        *daily_revenue.agg(F.min("purchase_date"), F.max("purchase_date")).first()
    )
    date_spine = (
        daily_revenue.select("category")
        .distinct()
        .withColumn("purchase_date", F.explode(dates))
    )
    revenue = F.zeroifnull("cents")
    window = Window.partitionBy("category").orderBy("purchase_date")
    trailing_totals = {
        f"revenue_{days}d_cents": F.sum(revenue).over(window.rowsBetween(1 - days, 0))
        for days in TRAILING_DAYS
    }
    gap_filled = date_spine.join(daily_revenue, ["category", "purchase_date"], "left")
    return gap_filled.withColumns({"revenue_cents": revenue, **trailing_totals}).drop(
        "cents"
    )
