"""Global running totals and exact quantiles."""

from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.aggregates import sum_or_zero
from starmill.operators.dedup import Order
from starmill.operators.frames import melt, create_local_df
from starmill.storage.scratch import materialize


def running_totals(
    df: DataFrame, order: Order, amounts: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Add an inclusive running total for each integer amount, and return the result with the grand totals.

    ``order`` must have no ties. An unpartitioned window would move the whole table into one task. Instead, the rows are
    range-partitioned by ``order``, each partition is summed independently, and only the subtotals are exchanged.
    """
    # Range boundaries come from sampling, so materialize to keep partition IDs consistent across both reads.
    partitioned_df = df.repartitionByRange(*order).withColumns(
        {"_range": F.spark_partition_id(), **amounts}
    )
    partitioned_df = materialize(partitioned_df, "ranges")
    subtotals = sorted(
        partitioned_df.groupBy("_range")
        .agg(*(sum_or_zero(name).alias(name) for name in amounts))
        .collect()
    )
    prefix_sums = {
        name: list(accumulate((row[name] for row in subtotals), initial=0))
        for name in amounts
    }
    offsets_df = create_local_df(
        df.sparkSession,
        [
            (row["_range"], [prefix_sums[name][index] for name in amounts])
            for index, row in enumerate(subtotals)
        ],
        {"_range": "int", "_offsets": "array<bigint>"},
    )
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    cumulative_df = partitioned_df.join(F.broadcast(offsets_df), "_range").withColumns(
        {
            name: F.sum(name).over(window) + F.col("_offsets")[index]
            for index, name in enumerate(amounts)
        }
    )
    return cumulative_df.drop("_range", "_offsets"), {
        name: prefix_sums[name][-1] for name in amounts
    }


def compute_ntile_upper_bounds(
    df: DataFrame, measures: Mapping[str, Column], tiles: int
) -> dict[str, list]:
    """Split each measure's ascending values into equal-frequency tiles and return the exact upper bound of each.

    For ``n`` values, tile ``k`` ends at rank ``ceil(k * n / tiles)``. The measures must be non-null and have a common
    type. Empty input yields an empty list for each measure.
    """
    value_counts = (
        melt(df, [], measures, "measure", "value").groupBy("measure", "value").count()
    )
    cumulative_df, totals = running_totals(
        value_counts, ["measure", "value"], {"through": F.col("count")}
    )
    row_count = totals["through"] // len(measures)
    # The cumulative count does not reset between measures, and every measure has the same number of values.
    boundary_ranks = {
        name: [
            index * row_count - (-tile * row_count // tiles)
            for tile in range(1, tiles + 1)
        ]
        for index, name in enumerate(sorted(measures))
    }
    target_ranks = F.lit(
        [rank for measure_ranks in boundary_ranks.values() for rank in measure_ranks]
    )
    matched_ranks = F.filter(
        target_ranks,
        lambda rank: rank.between(
            F.col("through") - F.col("count") + 1, F.col("through")
        ),
    )
    value_by_rank = dict(
        cumulative_df.select(F.explode(matched_ranks), "value").collect()
    )
    return {
        name: [value_by_rank[rank] for rank in boundary_ranks[name] if row_count]
        for name in measures
    }
