"""Intermediate tables on shared storage, and joins that avoid shuffling most documents."""

import pickle
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from starmill.operators.joins import lookup_join
from starmill.session import changed_settings
from starmill.storage.scratch import scratch_folder

# Without this, shuffle files stay on executor disks until their query plans are garbage collected.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Maximum size of a join key bitmap in 64-bit words, regardless of the number of keys.
BITMAP_WORDS = 2**20


@dataclass(frozen=True)
class MaterializedTable:
    """A DataFrame and its row count. The data is on shared storage, so it survives executor loss."""

    rows: DataFrame
    count: int


def store(
    df: DataFrame, parent_dir: str | None = None, counting: str = "true"
) -> MaterializedTable:
    """Materialize ``df`` under ``parent_dir``, or by default in scratch storage kept for the application's lifetime.

    The count includes only rows matching the SQL predicate ``counting``. Upstream shuffle files are cleaned up.
    """
    spark = df.sparkSession
    observation = Observation()
    path = (
        f"{parent_dir}/{uuid.uuid4().hex}"
        if parent_dir
        else scratch_folder(spark, "corpus")
    )
    with changed_settings(spark, SHUFFLE_CLEANUP_CONF):
        df.observe(observation, F.expr(f"count_if({counting}) AS n")).write.parquet(
            path, compression="zstd"
        )
    return MaterializedTable(
        spark.read.schema(df.schema).parquet(path), observation.get["n"]
    )


def sample_by_hash(table: MaterializedTable, hash_col: Column, count: int) -> list[Row]:
    """Sample the ``count`` rows with the lowest ``hash_col``, a distinct 64-bit hash, independently of partitioning.

    Rows are prefiltered with a loose threshold; otherwise every task would send ``count`` rows to the driver.
    """
    fraction = (2 * count + 100) / max(table.count, 1)
    return (
        table.rows.filter(hash_col <= (fraction - 0.5) * 2.0**64)
        .orderBy(hash_col)
        .take(count)
    )


def broadcast_by_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object with its class definition, so executors do not need to import the class."""
    return spark.sparkContext.broadcast(_Pickled(cloudpickle.dumps(value)))


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )


def flag_possible_matches(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add a ``possible`` column that is false only for rows whose ``keys`` are definitely not in ``lookup_df``.

    The lookup keys are broadcast as a bounded-size bitmap (a single-hash Bloom filter), so ``df`` is not shuffled.
    The false positive rate grows with the number of keys, so an exact check must follow.
    """
    word_idx = F.pmod(F.shiftright(F.xxhash64(*keys), 6), F.lit(BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.xxhash64(*keys).bitwiseAND(63).cast("int")
    )
    bitmap = lookup_df.groupBy(word_idx.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    might_match = F.coalesce(F.col("_bits").bitwiseAND(bit_mask) != 0, F.lit(False))
    joined = df.join(F.broadcast(bitmap), word_idx == F.col("_word"), "left")
    return joined.withColumn("possible", might_match).drop("_word", "_bits")


def sparse_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Like ``lookup_join``, for wide rows that rarely match the materialized ``lookup_df``.

    Rows that cannot match bypass the shuffle.
    """
    flagged = flag_possible_matches(df, lookup_df, keys)
    joined = lookup_join(
        flagged.filter("possible").drop("possible"), lookup_df, keys, how
    )
    if how in ("inner", "semi"):
        return joined
    return joined.unionByName(
        flagged.filter("NOT possible").drop("possible"), allowMissingColumns=True
    )


@dataclass(frozen=True)
class _Pickled:
    content: bytes

    def __reduce__(self):
        return pickle.loads, (self.content,)
