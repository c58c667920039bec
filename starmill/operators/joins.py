"""Many-to-one lookup joins and join key prefilters."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starmill.storage.scratch import materialize

# Keys are broadcast as 64-bit hashes, so the key count bounds the broadcast size regardless of key length.
MAX_BROADCAST_KEYS = 2**23

# Filtering is only worthwhile if the table is large and has many times more rows than there are keys.
MIN_ROWS_TO_NARROW = 1_000_000
MIN_REDUCTION_FACTOR = 10

# At this row count and above, it is cheaper to find the few affected keys first and avoid shuffling the other rows.
MIN_ROWS_TO_SIFT = 100_000

# A key's size is estimated as its byte length as a string plus the per-entry hash table overhead.
MAX_BROADCAST_BYTES = 2**27
BYTES_PER_ENTRY = 32


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df``, which may have skewed keys, to a lookup table with one or a few rows per key.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. With ``null_safe``, null keys match each other.

    Spark broadcasts the lookup table if its measured size is small, and otherwise splits skewed partitions across
    tasks. However, it skips skew handling when the join shares its partitioning with an adjacent operator, and the
    lookup table has usually just been grouped by the join key. Adding the key's hash to the join condition gives the
    join its own partitioning.
    """
    keys = [on] if isinstance(on, str) else list(on)
    dtypes = dict(df.dtypes)
    lookup_dtypes = dict(lookup_df.dtypes)
    if mismatched_keys := [key for key in keys if dtypes[key] != lookup_dtypes[key]]:
        raise TypeError(
            f"{mismatched_keys} must have the same type on both sides of a lookup"
        )
    key_aliases = {key: f"_table_{key}" for key in keys}
    conditions = [
        f"xxhash64({', '.join(key_aliases)}) = xxhash64({', '.join(key_aliases.values())})",
        *(
            f"{key} {'<=>' if null_safe else '='} {alias}"
            for key, alias in key_aliases.items()
        ),
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(" AND ".join(conditions)), how
    ).drop(*key_aliases.values())


def should_prefilter(row_count: int) -> bool:
    return row_count >= MIN_ROWS_TO_SIFT


def broadcast_if_small(keys_df: DataFrame) -> DataFrame | None:
    """Materialize a single-column DataFrame and return it with a broadcast hint, or None if it is too large."""
    observation = Observation()
    size_bytes = F.sum(
        F.octet_length(keys_df[0].cast("string")) + BYTES_PER_ENTRY
    ).alias("size")
    materialized_df = materialize(
        keys_df.hint("rebalance").observe(observation, size_bytes), "keys"
    )
    return (
        F.broadcast(materialized_df)
        if (observation.get["size"] or 0) <= MAX_BROADCAST_BYTES
        else None
    )


def filter_by_key_hash(
    df: DataFrame, keys: Sequence[str], hashes_df: DataFrame, how: str = "semi"
) -> DataFrame:
    """Keep the rows whose key ``xxhash64`` is in ``hashes_df``, or exclude them if ``how`` is ``anti``."""
    return df.join(
        hashes_df.toDF("_key_hash"), F.xxhash64(*keys) == F.col("_key_hash"), how
    )


class KeyFilter:
    """Uses the join ``keys`` of ``df`` to prefilter potentially much larger tables before a join.

    ``df`` is scanned again, so it should be materialized or cached. It is also counted, unless ``size`` gives its row
    count or an upper bound on it.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], size: int | None = None):
        self._rows = df
        self._keys = keys
        self._size = size

    def narrow(self, table_df: DataFrame, table_rows: int) -> DataFrame:
        """Drop rows that cannot match during the scan, so a small load never shuffles the full table.

        Uses a broadcast semi-join on the key hashes. The table is returned unchanged if there are too many keys to
        broadcast or filtering would gain little. Either way, the caller must still perform the exact join.
        """
        max_keys = min(MAX_BROADCAST_KEYS, table_rows / MIN_REDUCTION_FACTOR)
        if table_rows < MIN_ROWS_TO_NARROW or self._count > max_keys:
            return table_df
        key_hash = F.xxhash64(*self._keys)
        hashes_df = self._rows.select(key_hash.alias("_wanted")).distinct()
        return table_df.join(
            F.broadcast(hashes_df), key_hash == F.col("_wanted"), "semi"
        )

    @cached_property
    def _count(self) -> int:
        return self._rows.count() if self._size is None else self._size
