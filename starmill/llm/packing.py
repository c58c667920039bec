"""Pack documents into training sequences so that related documents share a context window.

A first pass computes BM25 statistics over the whole corpus. Documents are then ordered by a MinHash-based shard key, so
that those with many words in common tend to be adjacent, and range-partitioned into shards of bounded size. Each shard
has an inverted index. A window starts with a seed document and is filled with its top-ranked unused neighbours. A
neighbour that overflows is split and its remainder seeds the next window, so only a shard's last window needs padding.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.arrays import lengths_to_offsets, splitmix64
from starmill.llm.bm25 import (
    TERM_HASH_BUCKETS,
    CorpusStatistics,
    InvertedIndex,
    Postings,
)
from starmill.llm.tables import doc_id, broadcast_by_value, store, text_bytes
from starmill.llm.vocabulary import Encoder
from starmill.llm.words import NORMALIZATION_TABLE, Words, iter_chunks
from starmill.operators.running import running_totals
from starmill.storage.scratch import working_folder

SHARD_BYTES = 2**22

# A shard key (the "route" column) is this many 16-bit MinHash values followed by 32 bits of the row hash, which salts
# groups of duplicates.
MIN_HASHES = 6
SHARD_KEY_DTYPE = np.dtype(f"S{2 * MIN_HASHES + 4}")

# Per-row overhead added to the text size, so that shards of empty documents are also bounded.
ROW_BYTES = 256

PIECE_SCHEMA = "doc_id long, start long, length long, sequence_id long, offset long, doc_tokens long, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 1024,
    separator_id: int = 0,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each document, append ``separator_id``, and pack the result into sequences of ``window`` tokens.

    Returns one row per document piece: ``doc_id``, its ``start`` and ``length`` in the document, its ``sequence_id``
    and ``offset`` in that sequence, the document's token count ``doc_tokens``, and its token ``ids`` as little-endian
    uint32. Other input columns are ignored.

    Rows with null or duplicate ids are packed too. A null or empty text produces only the separator. Ties between
    neighbours are broken by the smallest id.
    """
    if window < 1:
        raise ValueError("A window needs room for an id")
    texts = docs.select(doc_id(), text_bytes()).withColumn(
        "row_hash", F.xxhash64("doc_id", "text")
    )
    corpus_stats, shard_bounds = _compute_stats_and_shard_bounds(texts, shard_bytes)
    partitioner_bc = broadcast_by_value(
        docs.sparkSession, ShardPartitioner(shard_bounds)
    )
    packer_bc = broadcast_by_value(
        docs.sparkSession,
        SequencePacker(Encoder(tokenizer_path), corpus_stats, window, separator_id),
    )
    shard_udf = F.arrow_udf(
        lambda texts, row_hashes: partitioner_bc.value.shards(texts, row_hashes), "long"
    )
    # Shards are equally sized, so round-robin assignment balances partitions better than hash partitioning.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sharded = texts.withColumn(
        "shard", shard_udf("text", "row_hash").cast("int")
    ).repartitionById(num_partitions, "shard")
    return sharded.groupBy("shard").applyInArrow(
        lambda shard: packer_bc.value.pack(shard), PIECE_SCHEMA
    )


@dataclass(frozen=True)
class ShardPartitioner:
    """Range-partitions documents by shard key. ``last_routes`` holds the sorted upper bounds of the full shards."""

    last_routes: np.ndarray

    def shards(self, texts: pa.Array, row_hashes: pa.Array) -> pa.Array:
        chunks = iter_chunks([pa.record_batch({"text": texts, "row_hash": row_hashes})])
        shard_keys = np.concatenate(
            [
                _compute_shard_keys(chunk_texts, chunk["row_hash"])
                for chunk, chunk_texts in chunks
            ]
        )
        return pa.array(np.searchsorted(self.last_routes, shard_keys))


@dataclass(frozen=True)
class SequencePacker:
    encoder: Encoder
    corpus: CorpusStatistics
    window: int
    separator_id: int

    def pack(self, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = shard["text"].to_pylist()
        separator = np.array([self.separator_id], "<u4")
        token_ids = [
            np.concatenate([tokens, separator]) for tokens in self.encoder.encode(texts)
        ]
        token_counts = [len(tokens) for tokens in token_ids]
        pieces = list(self._fill(token_counts, InvertedIndex(texts, self.corpus)))
        doc_indices, starts, lengths = np.array(pieces).T
        sequence_indices, offsets = np.divmod(
            lengths_to_offsets(lengths)[:-1], self.window
        )
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "sequence_id": (shard["shard"][0].as_py() << 32) + sequence_indices,
                "offset": offsets,
                "doc_tokens": np.array(token_counts)[doc_indices],
                "ids": [
                    token_ids[doc_index][start : start + length].tobytes()
                    for doc_index, start, length in pieces
                ],
            }
        )

    def _fill(
        self, token_counts: list[int], index: InvertedIndex
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(doc_index, start, length)`` for each piece, in packing order."""
        unused = np.ones(len(token_counts), bool)
        remaining = self.window
        neighbours = [0]
        while len(neighbours):
            for doc_index in map(int, neighbours):
                starts_window = (
                    remaining == self.window or token_counts[doc_index] > remaining
                )
                unused[doc_index], start = False, 0
                while length := min(token_counts[doc_index] - start, remaining):
                    yield doc_index, start, length
                    start = start + length
                    remaining = remaining - length or self.window
                if starts_window:
                    break
            neighbours = index.neighbours(doc_index, np.flatnonzero(unused))


def _compute_stats_and_shard_bounds(
    texts: DataFrame, shard_bytes: int
) -> tuple[CorpusStatistics, np.ndarray]:
    """Return the BM25 corpus statistics and the last shard key of each full shard, in sorted order."""
    with working_folder(texts.sparkSession, "packing") as work_dir:
        counts = store(
            texts.mapInArrow(_count, "slot long, route binary, amount long"), work_dir
        ).rows
        slot_sums = (
            counts.filter("route IS NULL")
            .groupBy("slot")
            .agg(F.sum("amount"))
            .toArrow()
        )
        key_sizes = (
            counts.filter("slot IS NULL")
            .groupBy("route")
            .agg(F.sum("amount").alias("size"))
        )
        cumulative, _ = running_totals(key_sizes, ["route"], {"through": F.col("size")})
    bounds = (
        cumulative.filter(
            f"through div {shard_bytes} > (through - size) div {shard_bytes}"
        )
        .select("route")
        .toArrow()
    )
    totals = np.zeros(TERM_HASH_BUCKETS + 2, np.int64)
    totals[slot_sums[0].to_numpy()] = slot_sums[1].to_numpy()
    doc_freqs, (num_docs, num_words) = np.split(totals, [TERM_HASH_BUCKETS])
    return CorpusStatistics(num_docs, num_words, doc_freqs), np.sort(
        np.array(bounds["route"].to_pylist(), SHARD_KEY_DTYPE)
    )


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each document's shard key and size in bytes, followed by the partition's BM25 counts.

    The counts are keyed by array slot: document frequency per term bucket, then document count, then word count.
    """
    totals = np.zeros(TERM_HASH_BUCKETS + 2, np.int64)
    doc_freqs, corpus_counts = np.split(totals, [TERM_HASH_BUCKETS])
    for chunk, texts in iter_chunks(batches):
        postings = Postings.of(texts)
        np.add.at(doc_freqs, postings.terms % TERM_HASH_BUCKETS, 1)
        corpus_counts += len(texts), postings.lengths.sum()
        shard_keys = _compute_shard_keys(texts, chunk["row_hash"]).tolist()
        row_sizes = [len(text) + ROW_BYTES for text in texts]
        yield pa.record_batch(
            {
                "slot": pa.nulls(len(texts), pa.int64()),
                "route": shard_keys,
                "amount": row_sizes,
            }
        )
    slots = np.flatnonzero(totals)
    yield pa.record_batch(
        {
            "slot": slots,
            "route": pa.nulls(len(slots), pa.binary()),
            "amount": totals[slots],
        }
    )


def _compute_shard_keys(texts: list[bytes], row_hashes: pa.Array) -> np.ndarray:
    """Build each text's shard key from its MinHash signature and row hash.

    Two texts match on each MinHash value with probability at least the Jaccard similarity of their words.
    """
    words = Words.split(texts, NORMALIZATION_TABLE)
    hashes = words.hashes()
    has_words = words.counts > 0
    shard_keys = np.zeros((len(texts), MIN_HASHES + 2), ">u2")
    for i, multiplier in enumerate(
        splitmix64(np.arange(MIN_HASHES, dtype=np.uint64)) | 1
    ):
        shard_keys[has_words, i] = (
            np.minimum.reduceat(hashes * multiplier, words.bounds[:-1][has_words])
            % 2**16
        )
    shard_keys[:, -2], shard_keys[:, -1] = np.divmod(
        row_hashes.to_numpy() % 2**32, 2**16
    )
    return shard_keys.view(SHARD_KEY_DTYPE).ravel()
