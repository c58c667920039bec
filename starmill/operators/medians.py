"""Exact medians for arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.operators.frames import union_all
from starmill.operators.joins import lookup_join
from starmill.storage.scratch import materialize, materialize_if_nonempty

MAX_VALUES_PER_GROUP = 50_000
HISTOGRAM_BINS = 1024
APPROXIMATE_ACCURACY = 1000


def group_medians(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    max_values: int = MAX_VALUES_PER_GROUP,
) -> DataFrame:
    """Return one row per group with the exact median of each column. Nulls are ignored and values must be finite.

    Spark's ``median`` holds all distinct values of a group in memory. For groups with more than ``max_values`` rows,
    histogram passes first find a narrow range around the median. Clamping values to that range preserves the median
    and leaves few distinct values.
    """
    rows = rows.select(
        *keys, *(F.expr(f"double({column}) AS {column}") for column in columns)
    )
    median_exprs = [F.median(column).alias(column) for column in columns]
    is_small = rows.select().offset(max_values).isEmpty()
    if (
        is_small
        or (initial_ranges := _find_large_groups(rows, keys, columns, max_values))
        is None
    ):
        return rows.groupBy(*keys).agg(*median_exprs)
    ranges_by_slot = F.map_from_entries(
        F.collect_list(F.struct("slot", F.struct("low", "high")))
    ).alias("_ranges")
    ranges = materialize(
        _narrow_ranges(initial_ranges, rows, keys, columns, max_values)
        .groupBy(*keys)
        .agg(ranges_by_slot),
        "ranges",
    )
    clamped_cols = {
        column: _clamp(F.col(column), F.col("_ranges")[index])
        for index, column in enumerate(columns)
    }
    rows = lookup_join(rows, ranges, keys, null_safe=True).withColumns(clamped_cols)
    # Materialize so Spark knows the result's size and can join it back without shuffling the much larger input.
    return materialize(rows.groupBy(*keys).agg(*median_exprs), "medians")


def approx_median(column: str) -> Column:
    """Return a value from the column within 0.1% of the median by rank, using a single pass and bounded memory."""
    return F.percentile_approx(column, 0.5, APPROXIMATE_ACCURACY).cast("double")


def approx_group_medians(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per group with the ``approx_median`` of each column. See ``group_medians`` for exact results."""
    return rows.groupBy(*keys).agg(
        *(approx_median(column).alias(column) for column in columns)
    )


def _clamp(value: Column, bounds: Column) -> Column:
    return (
        F.when(value < bounds["low"], bounds["low"])
        .when(value > bounds["high"], bounds["high"])
        .otherwise(value)
    )


def _find_large_groups(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], max_values: int
) -> DataFrame | None:
    """Return the value range per column index (``slot``) of groups over ``max_values`` rows, or None if none exist."""
    range_exprs = (
        F.expr(f"struct({index} AS slot, min({column}) AS low, max({column}) AS high)")
        for index, column in enumerate(columns)
    )
    stats_df = rows.groupBy(*keys).agg(
        F.count("*").alias("_size"), F.array(*range_exprs).alias("_extents")
    )
    return materialize_if_nonempty(
        stats_df.filter(f"_size > {max_values}").select(*keys, F.inline("_extents")),
        "ranges",
    )


def _narrow_ranges(
    pending_ranges: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    max_values: int,
) -> DataFrame:
    """Narrow each range around its median until it contains at most ``max_values`` values."""
    narrowed_dfs = []
    while not pending_ranges.isEmpty():
        values_df = lookup_join(rows, pending_ranges, keys, "inner", null_safe=True)
        values_df = values_df.withColumn(
            "_value", F.get(F.array(*columns), "slot")
        ).filter("_value IS NOT NULL")
        ranges = materialize(_find_median_bin(values_df, [*keys, "slot"]), "ranges")
        narrowed_dfs.append(ranges.filter(f"inside <= {max_values}"))
        pending_ranges = ranges.filter(f"inside > {max_values}")
    return union_all(narrowed_dfs)


def _find_median_bin(values_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Split each group's range into equal-width bins and return the value range of the bin containing the median."""
    histogram = values_df.groupBy(
        *group_cols,
        F.width_bucket("_value", "low", "high", HISTOGRAM_BINS).alias("cell"),
    ).agg(
        F.count("*").alias("size"),
        F.min("_value").alias("smallest"),
        F.max("_value").alias("largest"),
    )
    group_window = Window.partitionBy(*group_cols)
    histogram = histogram.withColumns(
        {
            "through": F.sum("size").over(group_window.orderBy("cell")),
            "total": F.sum("size").over(group_window),
        }
    )
    median_bins = histogram.filter(
        "2 * through >= total AND 2 * (through - size) <= total"
    )
    # If the two middle values fall in different bins, they are the lower bin's maximum and the upper bin's minimum.
    is_single_bin = F.count("*") == 1
    return median_bins.groupBy(*group_cols).agg(
        F.when(is_single_bin, F.min("smallest"))
        .otherwise(F.min("largest"))
        .alias("low"),
        F.when(is_single_bin, F.max("largest"))
        .otherwise(F.max("smallest"))
        .alias("high"),
        F.when(is_single_bin & (F.min("smallest") < F.max("largest")), F.sum("size"))
        .otherwise(0)
        .alias("inside"),
    )
