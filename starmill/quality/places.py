"""Data quality checks for zip prefixes, city names and coordinates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill import schema
from starmill.functions.aggregates import first_non_null, sum_or_zero
from starmill.functions.geo import great_circle_km, is_valid_coordinate
from starmill.functions.numbers import nan_to_null
from starmill.functions.text import ascii_fold
from starmill.operators.frames import union_all, union_labelled
from starmill.operators.joins import lookup_join
from starmill.operators.medians import group_medians
from starmill.plans.marketplace import Marketplace

ZIP = "geolocation_zip_code_prefix"
LAT = "geolocation_lat"
LNG = "geolocation_lng"
CITY_COLUMNS = {
    "geolocation_city": schema.GEOLOCATION,
    "customer_city": schema.CUSTOMERS,
    "seller_city": schema.SELLERS,
}
MAX_TYPO_EDITS = 2
OUTLIER_DISTANCE_KM = 100


def zip_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, by state, the customers and sellers that can be geocoded by zip prefix, and the rest by failure reason."""
    market = Marketplace(spark, data_dir)
    addresses = {
        party: df.selectExpr(
            f"{party}_state AS state", f"{party}_zip_code_prefix AS {ZIP}"
        )
        for party, df in {
            "customer": market.customers,
            "seller": market.sellers,
        }.items()
    }
    party_counts = (
        union_labelled(addresses, "party").groupBy("party", "state", ZIP).count()
    )
    has_position = (F.count(nan_to_null(LAT)) > 0) & (F.count(nan_to_null(LNG)) > 0)
    prefixes = (
        market.raw(schema.GEOLOCATION)
        .groupBy(ZIP)
        .agg(has_position.alias("has_position"))
    )
    conditions = {
        "no_zip": F.isnull(ZIP),
        "unknown_zip": F.isnotnull(ZIP) & F.isnull("has_position"),
        "no_position": ~F.col("has_position"),
        "located": F.col("has_position"),
    }
    counts = (
        sum_or_zero(F.when(condition, F.col("count"))).alias(name)
        for name, condition in conditions.items()
    )
    return (
        lookup_join(party_counts, prefixes, ZIP)
        .groupBy("party", "state")
        .agg(F.sum("count").alias("party_count"), *counts)
    )


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw spellings of each normalized city name and pick the most frequent one for display."""
    market = Marketplace(spark, data_dir)
    raw_cities = union_all(
        market.raw(source).select(column).toDF("spelling")
        for column, source in CITY_COLUMNS.items()
    )
    spelling_counts = (
        raw_cities.filter("spelling IS NOT NULL").groupBy("spelling").count()
    )
    return spelling_counts.groupBy(ascii_fold("spelling").alias("city")).agg(
        F.sum("count").alias("row_count"),
        F.count("*").alias("spelling_count"),
        F.min_by("spelling", F.struct(-F.col("count"), "spelling")).alias(
            "top_spelling"
        ),
        F.max("count").alias("top_spelling_rows"),
    )


def match_misspelt_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer cities that differ from their zip prefix's most frequent city, flagging typos by edit distance."""
    market = Marketplace(spark, data_dir)
    spellings = market.customers.groupBy(
        F.col("customer_zip_code_prefix").alias("zip_code_prefix"), "customer_city"
    )
    joined = lookup_join(
        spellings.count(),
        _most_frequent_cities(market.raw(schema.GEOLOCATION)),
        "zip_code_prefix",
        "inner",
    )
    edit_distance = F.levenshtein("customer_city", "main_city")
    return (
        joined.withColumn("customer_city", ascii_fold("customer_city"))
        .filter("customer_city NOT IN ('', main_city)")
        .groupBy("zip_code_prefix", "customer_city", "main_city")
        .agg(F.sum("count").alias("customer_count"))
        .withColumns(
            {"edit_distance": edit_distance, "is_typo": edit_distance <= MAX_TYPO_EDITS}
        )
    )


def geolocation_outliers(
    spark: SparkSession, data_dir: str, far_km: float = OUTLIER_DISTANCE_KM
) -> DataFrame:
    """Find points that skew their zip prefix's mean position: out of range, or over ``far_km`` from its median."""
    market = Marketplace(spark, data_dir)
    medians = group_medians(market.points, ["zip_code_prefix"], ["lat", "lng"]).toDF(
        ZIP, "centre_lat", "centre_lng"
    )
    points = lookup_join(
        market.raw(schema.GEOLOCATION).dropna(subset=[ZIP, LAT, LNG]), medians, ZIP
    )
    is_valid = is_valid_coordinate(LAT, LNG)
    distances = points.select(
        "row_seq",
        ZIP,
        F.when(is_valid, "far").otherwise("out_of_range").alias("reason"),
        F.when(is_valid, great_circle_km(LAT, LNG, "centre_lat", "centre_lng")).alias(
            "distance_km"
        ),
    )
    return distances.filter(
        (F.col("reason") == "out_of_range") | (F.col("distance_km") > far_km)
    )


def _most_frequent_cities(points: DataFrame) -> DataFrame:
    """Return the most frequent normalized city name for each zip prefix.

    Spellings are counted first, so each is normalized only once per prefix.
    """
    spelling_counts = points.groupBy(
        F.col(ZIP).alias("zip_code_prefix"), "geolocation_city"
    ).count()
    city_counts = spelling_counts.groupBy(
        "zip_code_prefix", ascii_fold("geolocation_city").alias("city")
    ).agg(F.sum("count").alias("points"))
    main_city = first_non_null(
        F.nullif("city", F.lit("")), order=F.struct(-F.col("points"), "city")
    )
    return city_counts.groupBy("zip_code_prefix").agg(main_city.alias("main_city"))
