"""Upserts and change detection for keyed tables."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starmill.operators.dedup import Order, keep_first
from starmill.operators.frames import conform_to_schema
from starmill.operators.integrity import require_primary_key
from starmill.operators.nulls import all_not_null
from starmill.schema import REAL, TEXT, TIME, WHOLE
from starmill.storage.scratch import materialize

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"
REJECTED = "rejected"

# Types that can be cast to string losslessly for hashing.
_DIGESTED_TYPES = {TEXT, WHOLE, REAL, TIME, "int", "boolean", "date"}
_DIGEST_BYTES = 16

# When checksumming a table, each task shuffles at most one small row per bucket, regardless of its input size.
_BUCKETS = 1024


class ChangeSummary(NamedTuple):
    """Result of comparing source rows with the target. Rows with identical keys and compared columns count once."""

    key_hashes: DataFrame
    changed: int
    unchanged: int


def join_target(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] = (),
) -> DataFrame:
    """Add a ``stored`` struct with the ``columns`` of the matching target row, or null if the key is new.

    Keys must be unique on both sides. Only the keys and ``columns`` are read from the target.
    """
    fields = ", ".join(f"`{column}`" for column in columns) or "true"
    return source_df.join(
        target_df.select(*keys, F.expr(f"struct({fields}) AS stored")),
        list(keys),
        "left",
    )


def differs_from_target(columns: Sequence[str]) -> Column:
    """Return a null-safe predicate that a joined row differs from its target row in any of the columns."""
    return F.expr(
        " OR ".join(
            f"`{column}` IS DISTINCT FROM stored.`{column}`" for column in columns
        )
        or "false"
    )


def merge_outcome(update_condition: Column) -> Column:
    """Classify a joined row as inserted (new key), updated (existing key meeting the condition) or unchanged."""
    return (
        F.when(F.isnull("stored"), INSERTED)
        .when(update_condition, UPDATED)
        .otherwise(UNCHANGED)
    )


def preserve_target_columns(merge_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the target's existing values in ``columns`` for rows whose ``outcome`` is an update."""
    is_update = F.col("outcome") == UPDATED
    return merge_df.withColumns(
        {
            column: F.when(is_update, F.col(f"stored.{column}")).otherwise(
                F.col(column)
            )
            for column in columns
        }
    )


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    update_cols: Sequence[str] = (),
    order: Order = (),
) -> DataFrame:
    """Return the target with new keys inserted and ``update_cols`` overwritten for existing keys, even with null.

    Columns are matched by name, and those missing from the source are null. If ``order`` is given, the source is
    deduplicated to the first row per key; otherwise duplicate keys raise ``ConstraintViolation``. Null keys always do.
    """
    if order:
        source_df = keep_first(source_df, keys, order)
    require_primary_key(source_df, keys)
    source_df = conform_to_schema(source_df, dict(target_df.dtypes))
    if not update_cols:
        return target_df.unionByName(source_df.join(target_df, list(keys), "anti"))
    preserved_cols = [
        column for column in target_df.columns if column not in (*keys, *update_cols)
    ]
    merge_df = join_target(source_df, target_df, keys, preserved_cols).withColumn(
        "outcome", merge_outcome(F.lit(True))
    )
    unmatched_target_df = target_df.join(source_df, list(keys), "anti")
    return (
        preserve_target_columns(merge_df, preserved_cols)
        .select(*target_df.columns)
        .unionByName(unmatched_target_df)
    )


def changed_key_hashes(
    source_df: DataFrame,
    target_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] = (),
    unique_keys: bool = False,
) -> ChangeSummary:
    """Return the key ``xxhash64`` of each source row that is new or differs from the target in ``columns``.

    The hashes are materialized eagerly, and rows are counted in the same pass. Target keys must be unique. Unless
    ``unique_keys`` says the source keys are too, source rows are deduplicated first to avoid join skew.
    """
    fingerprint = _row_fingerprint(source_df, target_df, [*keys, *columns])
    source_hashes = source_df.select(
        fingerprint.alias("fingerprint"), F.xxhash64(*keys).alias("key_hash")
    )
    if not unique_keys:
        source_hashes = keep_first(source_hashes, ["fingerprint"], ["key_hash"])
    joined_df = source_hashes.join(
        target_df.select(fingerprint.alias("stored")),
        F.expr("fingerprint = stored"),
        "left",
    )
    observation = Observation()
    count_exprs = ("count_if(stored IS NULL) AS changed", "count(stored) AS unchanged")
    changed_df = joined_df.observe(observation, *map(F.expr, count_exprs)).filter(
        "stored IS NULL"
    )
    key_hashes = materialize(changed_df.select("key_hash"), "changed")
    return ChangeSummary(key_hashes, **observation.get)


def compare_versions(
    before_df: DataFrame,
    after_df: DataFrame,
    keys: Sequence[str],
    unique_keys: bool = False,
) -> DataFrame:
    """Return one row with the newer version's ``row_count`` and the ``changed_rows`` inserted, deleted or updated.

    If the table is known to have ``unique_keys``, row digests are eagerly summed into checksums per key bucket. Only
    mismatched buckets are then read again and joined, so both versions should be materialized.
    """
    if (
        not unique_keys
        or _hashable_columns(before_df, after_df, before_df.columns)
        != before_df.columns
    ):
        return _compare_rows(before_df, after_df, keys)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_BUCKETS))
    observation = Observation()
    buckets_df = _compare_buckets(before_df, after_df, keys, bucket)
    buckets_df = materialize(
        buckets_df.observe(observation, F.expr("count_if(NOT agrees) AS disputed")),
        "buckets",
    )
    # If all buckets match, a literal false filter lets Spark prune the second scan of both versions and their join.
    is_mismatched = "NOT agrees" if observation.get["disputed"] else "false"
    mismatched_buckets = F.broadcast(buckets_df.filter(is_mismatched).select("_bucket"))
    filtered_dfs = (
        df.join(mismatched_buckets, bucket == F.col("_bucket"), "semi")
        for df in (before_df, after_df)
    )
    counts = _compare_rows(*filtered_dfs, keys).union(
        buckets_df.filter("agrees").select("row_count", F.lit(0))
    )
    return counts.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counts.columns)
    )


def _compare_buckets(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    """Return each bucket's new ``row_count`` and whether its checksum ``agrees``. A null key forces a mismatch."""
    digest = F.hex(_row_fingerprint(before_df, after_df, before_df.columns)).alias(
        "digest"
    )
    checksum_cols = (
        bucket.alias("_bucket"),
        all_not_null(keys).alias("has_key"),
        digest,
    )
    old_df, new_df = (
        df.select(*checksum_cols, F.lit(sign).alias("sign"))
        for sign, df in ((-1, before_df), (1, after_df))
    )
    # Split digests into 32-bit words so they can be summed over billions of rows without overflow.
    words = (
        F.conv(F.substring("digest", pos, 8), 16, 10).cast(WHOLE)
        for pos in range(1, 2 * _DIGEST_BYTES, 8)
    )
    sums_match = (F.sum(F.col("sign") * word) == 0 for word in (F.lit(1), *words))
    is_match = F.least(F.every("has_key"), *sums_match).alias("agrees")
    return (
        old_df.union(new_df)
        .groupBy("_bucket")
        .agg(F.count_if(F.col("sign") > 0).alias("row_count"), is_match)
    )


def _compare_rows(
    before_df: DataFrame, after_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    fingerprint = _row_fingerprint(
        before_df, after_df, [name for name in before_df.columns if name not in keys]
    )
    old_df, new_df = (
        df.select(*keys, fingerprint.alias(name))
        for name, df in (("old", before_df), ("new", after_df))
    )
    return old_df.join(new_df, list(keys), "full").agg(
        F.count("new").alias("row_count"),
        F.count_if(~F.equal_null("old", "new")).alias("changed_rows"),
    )


def _hashable_columns(
    left_df: DataFrame, right_df: DataFrame, columns: Sequence[str]
) -> list[str]:
    """Return the columns that have the same hashable type in both DataFrames."""
    common_dtypes = dict(set(left_df.dtypes) & set(right_df.dtypes))
    return [name for name in columns if common_dtypes.get(name) in _DIGESTED_TYPES]


def _row_fingerprint(
    left_df: DataFrame, right_df: DataFrame, columns: Sequence[str]
) -> Column:
    """Build a compact fingerprint of the columns, for comparing two DataFrames without shuffling full rows.

    Hashable values are length-prefixed and hashed with SHA-256, truncated to 128 bits. Others are included unchanged.
    """
    dtypes = dict(left_df.dtypes)
    hashable_cols = _hashable_columns(left_df, right_df, columns)
    # Adding zero normalizes -0.0 to 0.0, so equal values get the same hash.
    strings = (
        (F.col(name) + 0.0 if dtypes[name] == REAL else F.col(name)).cast(TEXT)
        for name in hashable_cols
    )
    fields = (
        F.concat_ws(":", F.octet_length(value).cast(TEXT), value) for value in strings
    )
    digest = F.unhex(
        F.substring(F.sha2(F.concat_ws(",", *fields), 256), 1, 2 * _DIGEST_BYTES)
    )
    # Make the digest non-nullable; otherwise a join computes it a second time just for the null check.
    digest = F.coalesce(digest, F.lit(b""))
    unhashed_cols = [name for name in columns if name not in hashable_cols]
    return (
        F.struct(digest.alias("_digest"), *unhashed_cols) if unhashed_cols else digest
    )
