"""Estimate zip prefix centres and select delivery hub locations."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.frames import create_local_df
from starmill.operators.geometric_median import geometric_medians
from starmill.plans.marketplace import Marketplace
from starmill.schema import REAL, WHOLE
from starmill.storage.scratch import materialize

CENTRE_TOLERANCE_DEGREES = 9e-5
HUB_COLUMNS = {
    "hub": "int",
    "hub_lat": REAL,
    "hub_lng": REAL,
    "site_count": WHOLE,
    "customer_count": WHOLE,
}

Position = tuple[float, float]


def robust_zip_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the geometric median of each zip prefix's coordinates, which is robust to outliers.

    Uses Euclidean distance on latitude and longitude in degrees.
    """
    key = "geolocation_zip_code_prefix"
    centres = geometric_medians(
        Marketplace(spark, data_dir).points.toDF(key, "x", "y"),
        key,
        CENTRE_TOLERANCE_DEGREES,
    )
    return centres.withColumnsRenamed(
        {"centre_x": "centre_lat", "centre_y": "centre_lng"}
    )


def delivery_hub_sites(
    spark: SparkSession, data_dir: str, hubs: int = 12, iterations: int = 20
) -> DataFrame:
    """Select hub locations by running k-means on customer zip prefixes, weighted by customer count.

    Centroids are initialized at the sites with the most customers, which makes the result reproducible. MLlib's
    k-means does not accept initial centroids.
    """
    market = Marketplace(spark, data_dir)
    weights = market.customers.groupBy(
        F.col("customer_zip_code_prefix").alias("zip_code_prefix")
    ).count()
    sites = materialize(weights.join(market.zip_positions, "zip_code_prefix"), "sites")
    centroids = [
        (site.lat, site.lng)
        for site in sites.orderBy(F.desc("count"), "zip_code_prefix").take(hubs)
    ]
    agg_exprs = (
        F.expr("sum(lat * count) / sum(count) AS lat"),
        F.expr("sum(lng * count) / sum(count) AS lng"),
        F.struct(F.count("*"), F.sum("count")).alias("load"),
    )
    stats, previous = {}, []
    for _ in range(iterations):
        if centroids == previous:
            break
        stats = {
            row.hub: row
            for row in sites.groupBy(_nearest_position_index(centroids).alias("hub"))
            .agg(*agg_exprs)
            .collect()
        }
        previous = centroids
        centroids = [
            (stats[hub].lat, stats[hub].lng) if hub in stats else pos
            for hub, pos in enumerate(previous, 1)
        ]
    hub_rows = [
        (hub, *pos, *(stats[hub].load if hub in stats else (0, 0)))
        for hub, pos in enumerate(centroids, 1)
    ]
    return create_local_df(spark, hub_rows, HUB_COLUMNS)


def _nearest_position_index(positions: list[Position]) -> Column:
    """Return the 1-based index of the position nearest to each site, breaking ties by lowest index."""
    lats, lngs = (F.lit(np.array(coordinates)) for coordinates in zip(*positions))
    distances = F.zip_with(
        lats, lngs, lambda lat, lng: F.hypot(F.col("lat") - lat, F.col("lng") - lng)
    )
    return F.array_position(distances, F.array_min(distances))
