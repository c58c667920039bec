"""Identity resolution: find buyer ids that belong to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.components import connected_components
from starmill.operators.joins import lookup_join
from starmill.schema import CUSTOMERS
from starmill.sources.extract import read_source
from starmill.storage.scratch import materialize


def buyer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyer ids linked directly or transitively by shared customer ids, using connected components.

    Return one row per buyer id, with its group's minimum id, buyer id count and customer id count.
    """
    df = read_source(spark, data_dir, CUSTOMERS).filter(
        "customer_unique_id IS NOT NULL"
    )
    accounts = df.select("customer_id", F.col("customer_unique_id").alias("buyer"))
    customers = (
        accounts.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(
            F.min("buyer").alias("owner"),
            (F.min("buyer") < F.max("buyer")).alias("is_shared"),
        )
    )
    customers = materialize(customers, "customers")
    # Linking each buyer to the customer's minimum buyer id connects them all with only one edge per buyer.
    edges = lookup_join(
        accounts, customers.filter("is_shared"), "customer_id", "inner"
    ).filter("buyer != owner")
    components = connected_components(
        materialize(edges.selectExpr("buyer AS a", "owner AS b").distinct(), "links")
    )
    buyers = (
        accounts.selectExpr("buyer", "0 AS owned")
        .union(customers.selectExpr("owner", "1"))
        .groupBy("buyer")
        .agg(F.sum("owned").alias("owned"))
        .join(components.withColumnRenamed("node", "buyer"), "buyer", "left")
    )
    groups = (
        buyers.filter("component IS NOT NULL")
        .groupBy("component")
        .agg(
            F.min("buyer").alias("group_id"),
            F.count("*").alias("group_size"),
            F.sum("owned").alias("customer_count"),
        )
    )
    return lookup_join(buyers, groups, "component").select(
        F.col("buyer").alias("customer_unique_id"),
        F.coalesce("group_id", "buyer").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce("customer_count", "owned").alias("customer_count"),
    )
