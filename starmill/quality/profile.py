"""Column profiling of the raw sources, to detect a malformed or skewed extract before it is merged."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill import schema
from starmill.concurrency import run_concurrently
from starmill.functions.aggregates import sum_or_zero
from starmill.functions.numbers import nan_to_null
from starmill.operators.frames import union_all, union_labelled
from starmill.schema import REAL, SOURCES, TEXT, WHOLE
from starmill.sources.extract import Extract, read_source

SKEW_PRONE_COLUMNS = {
    "geolocation_zip_code_prefix": schema.GEOLOCATION,
    "seller_id": schema.ORDER_ITEMS,
    "product_id": schema.ORDER_ITEMS,
    "customer_unique_id": schema.CUSTOMERS,
}
HOT_KEY_SHARE = 0.003


def source_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, null count, exact distinct count and maximum string length per source column and load."""
    extract = {
        name: read_source(spark, data_dir, source) for name, source in SOURCES.items()
    }
    return union_all(
        _profile_columns(extract, data_type) for data_type in (TEXT, WHOLE, REAL)
    )


def approx_dominant_keys(
    spark: SparkSession, data_dir: str, min_share: float = HOT_KEY_SHARE
) -> DataFrame:
    """Find hot keys: zip prefixes, sellers, products and buyers with at least ``min_share`` of their table's rows."""
    tasks = (
        partial(
            dominant_values, read_source(spark, data_dir, source), column, min_share
        )
        for column, source in SKEW_PRONE_COLUMNS.items()
    )
    return union_labelled(
        dict(zip(SKEW_PRONE_COLUMNS, run_concurrently(spark, tasks))), "column_name"
    )


def dominant_values(rows: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find values that make up at least ``min_share`` of a column's non-null values, without shuffling the column.

    A frequent-items sketch yields at most ``1 / min_share`` candidates with no false negatives; a second scan counts
    only those candidates.
    """
    values = rows.select(F.col(column).alias("value")).filter("value IS NOT NULL")
    candidates = values.freqItems(["value"], min_share).select(
        F.explode("value_freqItems").alias("key_value")
    )
    counts = (
        values.join(F.broadcast(candidates), F.expr("value = key_value"), "left")
        .groupBy("key_value")
        .count()
    )
    # Small enough to collect: one row per candidate, plus one for all other values combined.
    counts_array = F.collect_list(F.struct("key_value", "count")).alias("counts")
    summary = counts.agg(counts_array, F.sum("count").alias("total_rows"))
    frequencies = summary.select(
        F.inline("counts").alias("key_value", "approx_rows"), "total_rows"
    )
    return frequencies.filter(
        F.isnotnull("key_value")
        & (F.col("approx_rows") >= min_share * F.col("total_rows"))
    )


def _profile_columns(extract: Extract, data_type: str) -> DataFrame:
    """Profile all columns of one data type together.

    Columns are identified by index until the final projection, which keeps the grouping keys short.
    """
    names, unpivoted_dfs = [], []
    for source in SOURCES.values():
        if columns := [
            column
            for column, declared_type in source.raw_columns.items()
            if declared_type == data_type
        ]:
            values = extract[source.name].select(
                "load_no", F.posexplode(F.array(*columns)).alias("number", "value")
            )
            unpivoted_dfs.append(
                values.withColumn("number", F.col("number") + len(names))
            )
            names += [f"{source.name} {column}" for column in columns]
    value = nan_to_null("value") if data_type == REAL else F.col("value")
    length = F.length("value") if data_type == TEXT else F.lit(None).cast("int")
    name_parts = F.split(F.get(F.lit(names), "number"), " ")
    counts = (
        union_all(unpivoted_dfs)
        .groupBy("number", "load_no", value.alias("value"))
        .count()
    )
    profile = counts.groupBy("number", "load_no").agg(
        F.sum("count").alias("row_count"),
        sum_or_zero(F.when(F.isnull("value"), F.col("count"))).alias("null_count"),
        F.count("value").alias("distinct_count"),
        F.max(length).alias("max_length"),
    )
    return profile.select(
        name_parts[0].alias("source_name"),
        "load_no",
        name_parts[1].alias("column_name"),
        *profile.columns[2:],
    )
