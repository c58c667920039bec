"""Validate raw rows against the warehouse's key and NOT NULL constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill import schema
from starmill.functions.numbers import nan_to_null
from starmill.functions.text import trim_lower
from starmill.functions.times import parse_time
from starmill.operators.dedup import EARLIEST_LOAD_ORDER
from starmill.operators.frames import melt, union_all, union_labelled
from starmill.operators.integrity import find_orphan_keys
from starmill.operators.joins import lookup_join
from starmill.operators.nulls import all_not_null
from starmill.schema import REAL, SOURCES, WHOLE, Source
from starmill.sources.extract import read_source
from starmill.storage.scratch import materialize


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business keys duplicated within a load. A ``version_count`` of 1 means the rows are exact duplicates.

    Most keys are unique, so prefiltering on key hash counts leaves few rows to compare in full.
    """
    sources = [source for source in SOURCES.values() if source.key]
    dfs = {
        source.name: _normalize_for_comparison(
            read_source(spark, data_dir, source), source
        )
        for source in sources
    }
    hash_counts = (
        union_all(df.select("key_hash") for df in dfs.values())
        .groupBy("key_hash")
        .count()
    )
    duplicate_hashes = materialize(
        hash_counts.filter("count > 1").drop("count"), "suspects"
    )
    violations = {
        name: _find_duplicate_keys(
            lookup_join(df, duplicate_hashes, "key_hash", "semi")
        )
        for name, df in dfs.items()
    }
    return union_labelled(violations, "source_name")


def review_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find review ids linked to multiple orders, which violate the warehouse's unique constraint."""
    reviews = read_source(spark, data_dir, schema.ORDER_REVIEWS).filter(
        all_not_null(schema.ORDER_REVIEWS.required)
    )
    by_review = reviews.groupBy("review_id").agg(
        (F.min("order_id") < F.max("order_id")).alias("has_conflict"),
        F.min_by("order_id", F.struct(*EARLIEST_LOAD_ORDER)).alias("first_order_id"),
        (F.min("load_no") < F.max("load_no")).alias("spans_loads"),
    )
    conflicts = materialize(by_review.filter("has_conflict"), "conflicts")
    is_conflicting_order = F.col("order_id") != F.col("first_order_id")
    return (
        lookup_join(reviews, conflicts, "review_id", "inner")
        .groupBy("review_id", "first_order_id", "spans_loads")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            F.min(F.when(is_conflicting_order, F.col("load_no"))).alias(
                "conflict_load_no"
            ),
        )
        .select(
            "review_id",
            "order_count",
            "first_order_id",
            "conflict_load_no",
            "spans_loads",
        )
    )


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values with no parent row in any load, and count the child rows referencing each."""
    aggregates = (
        F.count("*").alias("child_rows"),
        F.min("load_no").alias("first_load_no"),
    )
    violations = {}
    for table in schema.STAR_TABLES:
        for column, parent in table.sourced_parents.items():
            children = read_source(spark, data_dir, table.source)
            parents = read_source(spark, data_dir, parent.source).filter(
                all_not_null(parent.source.ids)
            )
            orphan_keys = find_orphan_keys(children, parents, column, *aggregates)
            violations[f"{table.source.name}.{column}"] = orphan_keys.withColumnRenamed(
                column, "missing_id"
            )
    return union_labelled(violations, "foreign_key")


def required_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per null required value or unparseable timestamp in the raw data."""
    violations = {
        name: _find_invalid_values(read_source(spark, data_dir, source), source)
        for name, source in SOURCES.items()
    }
    return union_labelled(violations, "source_name").distinct()


def _normalize_for_comparison(df: DataFrame, source: Source) -> DataFrame:
    """Filter out null keys, drop ``row_seq``, replace NaN with null, and add standard key columns and a key hash."""
    id_column, *number_column = source.key
    key = {
        "key_id": (
            trim_lower(id_column) if source is schema.CATEGORIES else F.col(id_column)
        ),
        "key_number": F.col(*number_column) if number_column else F.lit(0).cast(WHOLE),
    }
    key_hash = F.xxhash64(F.lit(source.name), "load_no", *key.values())
    amounts = {
        name: nan_to_null(name)
        for name, dtype in source.columns.items()
        if dtype == REAL
    }
    return (
        df.filter(all_not_null(source.key))
        .drop("row_seq")
        .withColumns({**key, "key_hash": key_hash, **amounts})
    )


def _find_duplicate_keys(df: DataFrame) -> DataFrame:
    by_key = df.groupBy(df.columns).count().groupBy("load_no", "key_id", "key_number")
    return by_key.agg(
        F.sum("count").alias("row_count"), F.count("*").alias("version_count")
    ).filter("row_count > 1")


def _find_invalid_values(df: DataFrame, source: Source) -> DataFrame:
    checks = {}
    for column in dict.fromkeys([*source.required, *source.times]):
        check = F.when(F.isnull(column), "null" if column in source.required else None)
        if column in source.times:
            check = check.when(parse_time(column).isNull(), "unreadable")
        checks[column] = check
    violations = melt(
        df, ["row_seq", "load_no"], checks, "column_name", "problem"
    ).filter("problem IS NOT NULL")
    return violations.select("row_seq", "column_name", "load_no", "problem")
