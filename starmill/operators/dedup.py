"""Deduplication with an explicit sort order."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.operators.joins import broadcast_if_small, filter_by_key_hash

Order = Sequence[Column | str]
KeepFirst = Callable[[DataFrame, Sequence[str]], DataFrame]

ARRIVAL_ORDER: Order = ("row_seq",)
EARLIEST_LOAD_ORDER: Order = ("load_no", "row_seq")


def latest_load_order() -> Order:
    """Return the sort order that puts each key's current row first: latest load, then earliest arrival."""
    return (F.bitwise_not("load_no").alias("load_age"), "row_seq")


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    n: int,
    rank_col: str = "rank_no",
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``rank_col``.

    Spark applies the limit within each input partition before the shuffle, so a task receives at most ``n`` rows per
    key from each partition, even for skewed keys.
    """
    ranked_df = rows.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(f"{rank_col} <= {n}")


def keep_first(
    rows: DataFrame, keys: Sequence[str], order: Order = ARRIVAL_ORDER
) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order``. Null keys are treated as equal."""
    return top_per_group(rows, keys, order, 1, "_place").drop("_place")


def keep_first_in_place(
    rows: DataFrame, keys: Sequence[str], order: Order = ARRIVAL_ORDER
) -> DataFrame:
    """Deduplicate like ``keep_first``, but shuffle only the key hashes and the rows with a duplicate hash.

    The input is scanned several times, so it should be materialized. Falls back to a full shuffle if there are too
    many duplicate keys to broadcast.
    """
    hash_counts = rows.groupBy(F.xxhash64(*keys).alias("key_hash")).count()
    duplicate_hashes = broadcast_if_small(
        hash_counts.filter("count > 1").select("key_hash")
    )
    if duplicate_hashes is None:
        return keep_first(rows, keys, order)
    deduplicated_df = keep_first(
        filter_by_key_hash(rows, keys, duplicate_hashes), keys, order
    )
    return filter_by_key_hash(rows, keys, duplicate_hashes, "anti").unionByName(
        deduplicated_df
    )
