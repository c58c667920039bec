"""Null filtering and imputation."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.joins import lookup_join


def all_not_null(columns: Iterable[str]) -> Column:
    """Return a predicate that all columns are non-null. Unlike ``dropna``, it is pushed down to the scan."""
    return F.expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def fill_from_groups(
    df: DataFrame, stats_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Fill nulls with the group's value from the column of the same name in ``stats_df``."""
    fill_cols = {
        column: f"_fill_{column}" for column in stats_df.columns if column not in keys
    }
    joined_df = lookup_join(
        df, stats_df.withColumnsRenamed(fill_cols), keys, null_safe=True
    )
    filled_df = joined_df.withColumns(
        {column: F.coalesce(column, fill_col) for column, fill_col in fill_cols.items()}
    )
    return filled_df.drop(*fill_cols.values())
