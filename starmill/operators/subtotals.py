"""Cube aggregation over two dimensions, including all subtotals."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAND_TOTAL = "total"


def with_subtotals(
    df: DataFrame, dimensions: Mapping[str, str], measures: Mapping[str, Column]
) -> DataFrame:
    """Aggregate numeric measures over every combination of ``dimensions``, a mapping of short names to columns.

    ``group_level`` concatenates the names of the dimensions a row is grouped by, which distinguishes a rolled-up
    dimension from a null value. Unlike a plain cube, this returns a grand total row even for empty input.
    """
    grouped_by = F.concat_ws(
        "_",
        *(F.when(F.grouping(column) == 0, name) for name, column in dimensions.items())
    )
    group_level = F.when(grouped_by == "", GRAND_TOTAL).otherwise(grouped_by)
    cube_df = df.cube(*dimensions.values()).agg(
        group_level.alias("group_level"),
        *(measure.alias(name) for name, measure in measures.items())
    )
    zero_total_df = df.sparkSession.range(1, numPartitions=1).select(
        F.lit(GRAND_TOTAL).alias("group_level"),
        *(F.lit(0).alias(name) for name in measures)
    )
    groups = cube_df.unionByName(zero_total_df, allowMissingColumns=True).groupBy(
        "group_level", *dimensions.values()
    )
    return groups.agg(*(F.sum(name).alias(name) for name in measures))
