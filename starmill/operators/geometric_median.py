"""Geometric medians for arbitrarily large groups, with a guaranteed error tolerance."""

from itertools import count

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.frames import union_all
from starmill.operators.joins import lookup_join
from starmill.operators.kernels import weighted_geometric_medians
from starmill.storage.scratch import materialize

RINGS_PER_DOUBLING = 8


def geometric_medians(points: DataFrame, key: str, tolerance: float) -> DataFrame:
    """Return ``point_count``, ``centre_x``, ``centre_y`` and ``mean_distance`` for each group of points.

    ``x`` and ``y`` must be finite. The mean distance from the centre to the points is within ``tolerance`` of the
    minimum.

    A group's points are never collected into one task. They are binned on a grid around an initial estimate, and a
    task computes the weighted median of the cell centroids. Binning can only reduce the mean distance, so this gives a
    lower bound, while the original points give an upper bound. Groups whose bounds differ by more than ``tolerance``
    are retried on a finer grid.
    """
    estimates = materialize(_initial_centres(points, key), "centres")
    has_converged = F.col("mean_distance") - F.col("lower_bound") <= tolerance
    converged_dfs = []
    for iteration in count():
        cells = _aggregate_polar_cells(
            lookup_join(points, estimates, key, "inner"),
            key,
            tolerance,
            fineness=2**iteration,
        )
        centres = materialize(_solve_medians(cells, key, tolerance / 100), "centres")
        aggregates = (
            F.count("*").alias("point_count"),
            F.avg(_distance()).alias("mean_distance"),
        )
        stats_df = materialize(
            lookup_join(points, centres, key, "inner")
            .groupBy(centres.columns)
            .agg(*aggregates),
            "centres",
        )
        converged_dfs.append(stats_df.filter(has_converged))
        estimates = stats_df.filter(~has_converged)
        if estimates.isEmpty():
            break
    return union_all(converged_dfs).select(
        key, "point_count", "centre_x", "centre_y", "mean_distance"
    )


def _initial_centres(points: DataFrame, key: str) -> DataFrame:
    """Return the centroid of each group's densest unit grid cell, an initial estimate that is robust to outliers."""
    centroid = F.struct(F.avg("x").alias("centre_x"), F.avg("y").alias("centre_y"))
    cells = points.groupBy(key, F.floor("x"), F.floor("y")).agg(
        F.count("*").alias("size"), centroid.alias("centre")
    )
    return (
        cells.groupBy(key)
        .agg(F.max(F.struct("size", "centre")).alias("fullest"))
        .select(key, "fullest.centre.*")
    )


def _distance() -> Column:
    dx = F.col("x") - F.col("centre_x")
    dy = F.col("y") - F.col("centre_y")
    return F.sqrt(dx * dx + dy * dy)


def _aggregate_polar_cells(
    points: DataFrame, key: str, tolerance: float, fineness: int
) -> DataFrame:
    """Bin points on a polar grid and return the weight and centroid of each non-empty cell.

    The grid size is independent of the point count. Binning a sector of angle ``a`` at radius ``r`` underestimates the
    distance to the grid centre by at most ``r * a**2 / 8``. Sectors narrow as the radius grows to keep this error near
    a quarter of the tolerance.
    """
    rings_per_doubling = RINGS_PER_DOUBLING * fineness
    binned_df = points.withColumn(
        "ring",
        F.ceil(
            F.log2(F.greatest(_distance() / tolerance, F.lit(0.1))) * rings_per_doubling
        ),
    )
    sectors_per_radian = (
        F.pow(2.0, (F.col("ring") / rings_per_doubling - 1) / 2) * fineness
    )
    sector = F.floor(
        F.atan2(F.col("y") - F.col("centre_y"), F.col("x") - F.col("centre_x"))
        * sectors_per_radian
    )
    cells = binned_df.groupBy(key, "ring", sector)
    return cells.agg(
        F.avg("x").alias("x"), F.avg("y").alias("y"), F.count("*").alias("weight")
    )


def _solve_medians(cells: DataFrame, key: str, tolerance: float) -> DataFrame:
    fields = ["centre_x", "centre_y", "lower_bound"]

    @F.arrow_udf(", ".join(f"{field} double" for field in fields))
    def compute_medians(groups: pa.Array) -> pa.Array:
        x, y, weights = (field.to_numpy() for field in groups.flatten().flatten())
        centres, lower_bounds = weighted_geometric_medians(
            x + 1j * y, weights, groups.value_lengths().to_numpy(), tolerance
        )
        return pa.StructArray.from_arrays(
            [centres.real, centres.imag, lower_bounds], fields
        )

    grouped_df = cells.groupBy(key).agg(
        F.collect_list(F.struct("x", "y", "weight")).alias("cells")
    )
    return grouped_df.select(key, compute_medians("cells").alias("median")).select(
        key, "median.*"
    )
