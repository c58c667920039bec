"""SentencePiece encoding and decoding of a corpus.

Each distinct word is segmented once using its lattice. A bounded number of the most frequent words are broadcast. The
remaining words, a few percent of all occurrences, get their token ids from a join and are merged back into their texts.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.arrays import find_run_offsets
from starmill.llm.lattice import segment_words
from starmill.llm.piece_model import PieceModel
from starmill.llm.tables import broadcast_by_value, store, text_bytes
from starmill.llm.words import iter_chunks
from starmill.operators.joins import lookup_join
from starmill.storage.scratch import working_folder

MAX_FREQUENT_WORDS = 2**18
WORDS_PER_TASK = 20_000
CHUNK_BYTES = 2**21

# Longer unsplittable words, such as a row of dashes, fall back to the library's encoder, which gives the same ids.
MAX_LATTICE_CHARACTERS = 100


def encode_pieces(
    docs: DataFrame, model: PieceModel, frequent_words: int = MAX_FREQUENT_WORDS
) -> DataFrame:
    """Replace each row's text with its token ``ids`` and a ``round_trip`` flag for whether they decode to that text.

    Null and empty texts produce no tokens. Encoding depends only on the text, so ``doc_id`` may be null or duplicated.
    Other columns are passed through unless their names collide with an output column.
    """
    # Salt the join key with doc_id so that a large group of duplicate texts does not skew one partition.
    spark = docs.sparkSession
    salt = F.xxhash64("doc_id").alias("salt")
    texts = docs.select(text_bytes(), salt)
    with working_folder(spark, "pieces") as work_dir:
        lexicon = _build_lexicon(texts, model, work_dir)
        frequent = lexicon.filter(F.length("word") <= MAX_LATTICE_CHARACTERS)
        frequent = frequent.filter(
            F.col("count") > _find_frequency_cutoff(frequent, frequent_words)
        ).toArrow()
        words = frequent["word"].combine_chunks().cast(pa.large_binary())
        ids = frequent["ids"].combine_chunks()
        assembler_bc = broadcast_by_value(
            spark, TokenAssembler(model, words, ids.cast(pa.list_(pa.int32())))
        )
        rare = texts.mapInArrow(
            lambda batches: assembler_bc.value.rare_words(batches),
            "key binary, words array<binary>",
        )
        rare = rare.select("key", F.posexplode("words").alias("place", "word"))
        ordered_ids = F.sort_array(F.collect_set(F.struct("place", "ids")))[
            "ids"
        ].alias("rare_ids")
        rare_ids = store(
            lookup_join(rare, lexicon, "word", "inner").groupBy("key").agg(ordered_ids)
        ).rows
    compress_udf = F.arrow_udf(_compress_with_keys, "key binary, packed binary")
    result_schema = "ids array<int>, round_trip boolean"
    assemble_udf = F.arrow_udf(
        lambda frames, rare: assembler_bc.value.assemble(frames, rare), result_schema
    )
    # A struct needs at least one field, so add a placeholder for ids before dropping text.
    passthrough = (
        F.struct("*").withField("ids", F.lit(0)).dropFields("text").alias("row")
    )
    compressed = docs.select(
        passthrough, compress_udf(text_bytes(), salt).alias("text")
    ).select("row", "text.*")
    encoded = lookup_join(compressed, rare_ids, "key").select(
        "row", assemble_udf("packed", "rare_ids").alias("result")
    )
    row = (
        F.col("row")
        .withField("ids", F.col("result.ids"))
        .withField("round_trip", F.col("result.round_trip"))
    )
    return encoded.select(row.alias("row")).select("row.*")


def decode_pieces(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, replacing it if it exists.

    A null list decodes to null. Control ids are skipped, null and out-of-vocabulary ids are treated as unknown, and
    invalid UTF-8 becomes U+FFFD. A model with identity normalisation round-trips text exactly, except that its
    whitespace marker "▁" decodes to a space.
    """
    model_bc = broadcast_by_value(encoded.sparkSession, model)

    def decode(ids: pa.Array) -> pa.Array:
        bounds = find_run_offsets(
            np.cumsum(ids.value_lengths().fill_null(0).to_numpy()) // 2**18
        )
        return pa.concat_arrays(
            [
                pa.array(model_bc.value.decode(ids[a:b]), pa.string())
                for a, b in pairwise(bounds)
            ]
        )

    return encoded.withColumn("text", F.arrow_udf(decode, "string")("ids"))


@dataclass(frozen=True)
class TokenAssembler:
    """Assembles each text's token ids from the frequent-word lookup (``words``, ``ids``) and joined rare-word ids."""

    model: PieceModel
    words: pa.Array
    ids: pa.Array

    def rare_words(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each text's join key and, in order, its words that are not in the frequent-word lookup."""
        for chunk, texts in iter_chunks(batches, CHUNK_BYTES):
            words, bounds = self.model.words(texts)
            rare_indices = np.flatnonzero(
                ~pc.is_in(words, self.words).to_numpy(zero_copy_only=False)
            )
            rare_by_text = pa.ListArray.from_arrays(
                np.searchsorted(rare_indices, bounds),
                words.take(rare_indices).cast(pa.binary()),
            )
            yield pa.record_batch(
                {"key": _keys(texts, chunk["salt"]), "words": rare_by_text}
            )

    def assemble(self, frames: pa.Array, rare_ids: pa.Array) -> pa.Array:
        frames, decompressor, chunks = (
            frames.to_pylist(),
            zstandard.ZstdDecompressor(),
            [],
        )
        sizes = [zstandard.frame_content_size(frame) for frame in frames]
        for start, end in pairwise(find_run_offsets(np.cumsum(sizes) // CHUNK_BYTES)):
            texts = [decompressor.decompress(frame) for frame in frames[start:end]]
            ids = self._ids(texts, rare_ids[start:end].flatten())
            round_trip = [
                decoded.encode() == text
                for decoded, text in zip(self.model.decode(ids), texts, strict=True)
            ]
            chunks.append(
                pa.StructArray.from_arrays([ids, round_trip], ["ids", "round_trip"])
            )
        return pa.concat_arrays(chunks)

    def _ids(self, texts: list[bytes], rare_ids: pa.Array) -> pa.Array:
        words, bounds = self.model.words(texts)
        lookup_indices = pc.index_in(words, self.words).fill_null(-1).to_numpy().copy()
        lookup_indices[lookup_indices < 0] = len(self.words) + np.arange(len(rare_ids))
        ids_by_word = pa.concat_arrays([self.ids, rare_ids.cast(self.ids.type)]).take(
            lookup_indices
        )
        offsets = ids_by_word.offsets.to_numpy()[bounds]
        ids = ids_by_word.values.to_numpy()
        unknown_indices = np.flatnonzero(ids == self.model.unknown_id)
        # Collapse consecutive unknown tokens within a text into one.
        drop_indices = np.setdiff1d(
            unknown_indices[1:][np.diff(unknown_indices) == 1], offsets
        )
        return pa.ListArray.from_arrays(
            offsets - np.searchsorted(drop_indices, offsets),
            np.delete(ids, drop_indices),
        )


def _build_lexicon(texts: DataFrame, model: PieceModel, work_dir: str) -> DataFrame:
    """Return each distinct ``word`` in the texts with its ``count`` and token ``ids``."""
    model_bc = broadcast_by_value(texts.sparkSession, model)

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunk_texts in iter_chunks(batches, CHUNK_BYTES):
            words, counts = pc.value_counts(
                model_bc.value.words(chunk_texts)[0]
            ).flatten()
            yield pa.record_batch({"word": words.cast(pa.string()), "count": counts})

    encode_udf = F.arrow_udf(
        lambda words: model_bc.value.encode_words(words), "array<int>"
    )
    partial_counts = texts.mapInArrow(count_words, "word string, count long")
    words = store(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), work_dir
    )
    fits_lattice = F.length("word") <= MAX_LATTICE_CHARACTERS
    segmented = segment_words(
        words.rows.filter(fits_lattice).repartition(
            words.count // WORDS_PER_TASK + 1, "word"
        ),
        model,
    )
    long_words = words.rows.filter(~fits_lattice).withColumn("ids", encode_udf("word"))
    return store(
        segmented.union(long_words).withColumn("word", F.col("word").cast("binary")),
        work_dir,
    ).rows


def _find_frequency_cutoff(lexicon: DataFrame, frequent_words: int) -> int:
    """Return the lowest count exceeded by at most ``frequent_words`` words, using a histogram to avoid sorting them."""
    histogram = (
        lexicon.groupBy("count")
        .agg(F.count("*").alias("words"))
        .orderBy(F.desc("count"))
    )
    buckets = histogram.take(frequent_words + 1)
    totals = accumulate(bucket["words"] for bucket in buckets)
    return next(
        (
            bucket["count"]
            for bucket, total in zip(buckets, totals, strict=True)
            if total > frequent_words
        ),
        0,
    )


def _compress_with_keys(texts: pa.Array, salts: pa.Array) -> pa.Array:
    """Return each text's join key and zstd-compressed bytes, which are smaller than with shuffle compression alone."""
    texts, compressor = texts.to_pylist(), zstandard.ZstdCompressor(level=1)
    frames = pa.array((compressor.compress(text) for text in texts), pa.binary())
    return pa.StructArray.from_arrays([_keys(texts, salts), frames], ["key", "packed"])


def _keys(texts: list[bytes], salts: pa.Array) -> pa.Array:
    return pa.array(
        map(xxhash.xxh3_128_digest, texts, salts.view(pa.uint64()).to_pylist()),
        pa.binary(),
    )
