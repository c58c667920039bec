"""Checks on the product dimension's inputs: category translations and the medians used for imputation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.text import trim_lower
from starmill.operators.frames import melt
from starmill.operators.joins import lookup_join
from starmill.operators.medians import approx_median, group_medians
from starmill.plans import cleaning
from starmill.plans.marketplace import Marketplace
from starmill.schema import PRODUCT_MEASURES, PRODUCTS
from starmill.sources.extract import read_source

CATEGORY = "product_category_name"


def category_translation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each category matches a translation exactly, only after trimming and lowercasing, or neither."""
    market = Marketplace(spark, data_dir)
    categories = market.products.groupBy(CATEGORY).agg(
        F.count("*").alias("product_count")
    )
    for match_kind, join_key in {
        "exact": F.col(CATEGORY),
        "normalized": trim_lower(CATEGORY),
    }.items():
        match = F.struct(
            F.lit(match_kind).alias("match_kind"), "product_category_name_english"
        )
        translations = market.translations.select(
            F.col(CATEGORY).alias("name"), match.alias(match_kind)
        )
        categories = lookup_join(
            categories.withColumn("name", join_key),
            translations,
            "name",
            null_safe=True,
        )
    best_matches = categories.withColumn("best", F.coalesce("exact", "normalized"))
    return best_matches.select(CATEGORY, "product_count", "best.*").fillna(
        {"match_kind": "none"}
    )


def category_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median, non-null count and null count of each measure by category."""
    products = cleaning.normalize_products(read_source(spark, data_dir, PRODUCTS))
    non_null_counts = F.struct(
        *(F.count(measure).alias(measure) for measure in PRODUCT_MEASURES)
    )
    counts = products.groupBy(CATEGORY).agg(
        F.count("*").alias("products"), non_null_counts.alias("known")
    )
    categories = counts.join(
        group_medians(products, [CATEGORY], PRODUCT_MEASURES), CATEGORY
    )
    summaries = {
        measure: F.struct(
            F.col(f"known.{measure}").alias("known_count"),
            F.expr(f"products - known.{measure} AS missing_count"),
            F.col(measure).alias("median_value"),
        )
        for measure in PRODUCT_MEASURES
    }
    return melt(categories, [CATEGORY], summaries, "measure", "summary").select(
        CATEGORY, "measure", "summary.*"
    )


def approx_category_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median of each measure by category in a single pass, regardless of category size."""
    products = cleaning.normalize_products(read_source(spark, data_dir, PRODUCTS))
    summaries = (
        F.struct(
            F.count(measure).alias("known_count"),
            approx_median(measure).alias("approx_median"),
        ).alias(measure)
        for measure in PRODUCT_MEASURES
    )
    categories = products.groupBy(CATEGORY).agg(*summaries)
    return categories.unpivot(CATEGORY, None, "measure", "summary").select(
        CATEGORY, "measure", "summary.*"
    )
