"""A read-only, string-keyed map that executors query by binary search on 64-bit digests in memory-mapped files."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.arrays import concat_ranges
from starmill.llm.tables import store
from starmill.storage.filesystem import FileSystem, literal_path
from starmill.storage.scratch import scratch_folder, working_folder

# Must match the seed used by Spark's ``xxhash64``.
SEED = 42

SHARD_BYTES = 2**25

# Each executor stores one copy of the files on local disk, and its workers share the memory-mapped pages.
MAX_BYTES = 2**34


@dataclass(frozen=True)
class DigestArray:
    """Arrow files with ``digest``, ``key`` and ``value`` columns, sharded and sorted by digest.

    Empty shards have no file.
    """

    shards: tuple[str | None, ...]
    digest_bits: int

    def get(self, keys: Sequence[bytes]) -> dict:
        """Return a dict of values for ``keys``, omitting missing keys. Call this from within a Spark task."""
        digests = np.fromiter(
            (xxhash.xxh64_intdigest(key, SEED) for key in keys), np.uint64, len(keys)
        )
        digests = digests.view(np.int64) >> (64 - self.digest_bits)
        lookup_keys = pa.array(keys, pa.binary())
        shard_ids = digests % len(self.shards)
        result = {}
        for shard_id in np.unique(shard_ids):
            if self.shards[shard_id] is None:
                continue
            with pa.memory_map(SparkFiles.get(self.shards[shard_id])) as source:
                shard = pa.ipc.open_stream(source).read_all()
                probes, shard_digests = (
                    np.flatnonzero(shard_ids == shard_id),
                    shard["digest"].to_numpy(),
                )
                starts, ends = (
                    np.searchsorted(shard_digests, digests[probes], side)
                    for side in ("left", "right")
                )
                hits = shard.take(concat_ranges(starts, ends - starts))
                hits = hits.filter(
                    pc.equal(
                        hits["key"], lookup_keys.take(np.repeat(probes, ends - starts))
                    )
                )
                result.update(
                    zip(hits["key"].to_pylist(), hits["value"].to_pylist(), strict=True)
                )
        return result


def build_digest_array(
    entries: DataFrame, digest_bits: int = 64, shard_bytes: int = SHARD_BYTES
) -> DigestArray:
    """Write ``entries`` to shard files and distribute them to every executor.

    Each entry must have a unique string ``key`` and a ``value``. Reducing ``digest_bits`` causes more hash
    collisions, which slow down lookups but do not affect results.
    """
    spark = entries.sparkSession
    output_dir = scratch_folder(spark, "digests")
    fs = FileSystem(spark, output_dir)
    digest = F.shiftright(F.xxhash64("key"), 64 - digest_bits).alias("digest")
    with working_folder(spark, "entries") as work_dir:
        hashed_df = store(
            entries.select(digest, F.col("key").cast("binary"), "value"), work_dir
        ).rows
        total_bytes = (
            hashed_df.selectExpr(
                "sum(16 + length(key) + length(string(value)))"
            ).first()[0]
            or 0
        )
        if total_bytes > MAX_BYTES:
            raise ValueError(
                f"Entries of {total_bytes} bytes are too large to copy to every executor; split the list"
            )
        shards = [None] * (total_bytes // shard_bytes + 1)
        sharded_df = hashed_df.withColumn(
            "home", F.pmod("digest", F.lit(len(shards))).cast("int")
        )
        shard_groups = sharded_df.repartitionById(len(shards), "home").groupBy("home")
        serialized_df = shard_groups.applyInArrow(
            _serialize_shard, "home int, content binary"
        )
        # The text writer supports any file system and preserves raw bytes. Its trailing newline is harmless because
        # it follows the Arrow end-of-stream marker.
        serialized_df.selectExpr("home", "string(content)").write.partitionBy(
            "home"
        ).text(output_dir, compression="none")
    for path in fs.glob(f"{literal_path(output_dir)}/home=*/part-*"):
        # Executors store all distributed files in one directory, so file names must be unique.
        file_name = f"digests-{uuid.uuid4().hex}.arrows"
        shards[int(path.split("/")[-2].removeprefix("home="))] = file_name
        fs.rename(path, f"{output_dir}/{file_name}")
        spark.sparkContext.addFile(f"{output_dir}/{file_name}")
    return DigestArray(tuple(shards), digest_bits)


def _serialize_shard(entries: pa.Table) -> pa.Table:
    """Return one row with the shard id (``home``) and an Arrow stream of its entries sorted by digest (``content``)."""
    table = entries.drop_columns("home").sort_by("digest").combine_chunks()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return pa.table(
        {"home": entries["home"][:1], "content": [sink.getvalue().to_pybytes()]}
    )
