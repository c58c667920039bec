"""Reports on shipping routes and freight costs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.aggregates import sum_or_zero
from starmill.functions.geo import great_circle_km
from starmill.operators.joins import lookup_join
from starmill.plans.marketplace import Marketplace
from starmill.schema import REAL

BAND_KM = 100
UNKNOWN_BAND = -1


def state_freight_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line count, revenue, freight and weight by seller state and customer state. Unknown states are null."""
    market = Marketplace(spark, data_dir)
    orders = lookup_join(
        market.dated_orders(),
        market.customers.select("customer_id", "customer_state"),
        "customer_id",
    )
    lines = lookup_join(
        market.sales(orders),
        market.sellers.select("seller_id", "seller_state"),
        "seller_id",
    )
    lines = lookup_join(
        lines, market.products.select("product_id", "product_weight_g"), "product_id"
    )
    return lines.groupBy("seller_state", "customer_state").agg(
        F.count("*").alias("line_count"),
        sum_or_zero("price").alias("revenue"),
        sum_or_zero("freight_value").alias("freight"),
        (sum_or_zero(F.col("product_weight_g").cast(REAL)) / 1000).alias("weight_kg"),
    )


def freight_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean freight per 100 km band of seller-to-customer distance. Unknown distances go in band -1."""
    market = Marketplace(spark, data_dir)
    customers = market.customers.select("customer_id", "customer_zip_code_prefix")
    lines = market.sales(lookup_join(market.dated_orders(), customers, "customer_id"))
    lines = lookup_join(
        lines, market.sellers.select("seller_id", "seller_zip_code_prefix"), "seller_id"
    )
    lines = market.with_position(market.with_position(lines, "seller"), "customer")
    lines = lines.withColumn(
        "km",
        great_circle_km("seller_lat", "seller_lng", "customer_lat", "customer_lng"),
    )
    band = F.coalesce(
        F.floor(F.col("km") / BAND_KM) * BAND_KM, F.lit(UNKNOWN_BAND)
    ).cast("int")
    return lines.groupBy(band.alias("band_km")).agg(
        F.count("*").alias("line_count"),
        F.avg("km").alias("mean_km"),
        F.avg("freight_value").alias("mean_freight"),
    )
