"""Primary key and foreign key checks on DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.joins import broadcast_if_small, lookup_join
from starmill.operators.nulls import all_not_null


class ConstraintViolation(ValueError):
    """Raised when rows violate a constraint of their target table."""


def require_primary_key(df: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``ConstraintViolation`` unless the key is non-null and unique."""
    key_counts = df.groupBy(*keys).count()
    if (
        violation := key_counts.filter(
            (key_counts["count"] > 1) | ~all_not_null(keys)
        ).first()
    ) is not None:
        raise ConstraintViolation(f"Null or repeated key: {violation.asDict()}")


def flag_parent_exists(
    df: DataFrame,
    parent_df: DataFrame,
    key: str,
    flag_col: str,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Add ``flag_col`` (true if the key exists in the parent, otherwise null) and the parent's ``carry`` columns."""
    return lookup_join(
        df, parent_df.selectExpr(key, f"true AS {flag_col}", *carry), key
    )


def flag_parent_exists_without_row_shuffle(
    df: DataFrame, parent_df: DataFrame, key: str, flag_col: str, source_df: DataFrame
) -> DataFrame:
    """Add the same flag as ``flag_parent_exists``, shuffling only keys instead of full rows.

    ``source_df`` must be materialized and contain every key in ``df``. Keys missing from the parent are broadcast.
    Falls back to a regular lookup join if there are too many of them.
    """
    orphan_keys = broadcast_if_small(
        source_df.select(key)
        .filter(all_not_null([key]))
        .distinct()
        .join(parent_df, key, "anti")
    )
    if orphan_keys is None:
        return flag_parent_exists(df, parent_df, key, flag_col)
    has_parent = all_not_null([key]) & F.isnull("_is_missing")
    return (
        flag_parent_exists(df, orphan_keys, key, "_is_missing")
        .withColumn(flag_col, F.when(has_parent, True))
        .drop("_is_missing")
    )


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Return one row per non-null key missing from the parent, with aggregates over its child rows.

    Both sides are reduced to one row per key before the join, so either may contain any number of duplicate keys.
    """
    child_keys = child_df.filter(all_not_null([key])).groupBy(key).agg(*aggregates)
    return child_keys.join(parent_df.select(key).distinct(), key, "anti")
