"""Near-duplicate detection with b-bit MinHash (Li and König, 2010), verified against the full shingle sets.

1. Sketch every text in one pass. Group texts with identical shingle sets and keep one representative per group.
2. Bucket the representatives by LSH band. Within each bucket, estimate similarity from packed signatures that keep
   two bits of each MinHash value, and connect candidate pairs into clusters.
3. Reread only the clustered texts and link them by their exact Jaccard similarity.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from itertools import accumulate, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    splitmix64,
)
from starmill.llm.linking import build_match_edges, label_components_by_min_node
from starmill.llm.tables import doc_id, sparse_lookup_join, store, text_bytes
from starmill.llm.words import LOWERCASE_TABLE, Words, iter_chunks, hash_ngrams
from starmill.operators.joins import lookup_join
from starmill.storage.scratch import working_folder

NUM_PERMUTATIONS = 256
BITS_PER_HASH = 2

# Probability that banding, or the estimate, misses a pair exactly at the threshold. It drops quickly above it.
MAX_FALSE_NEGATIVE_RATE = 1e-6

SIGNATURES_PER_BLOCK = 512
TEXTS_PER_BLOCK = 128
TEXT_BYTES_PER_BLOCK = 2**21


def mark_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row. Other columns are ignored.

    Texts are split on ASCII whitespace, with A-Z lowercased. Documents are linked if the Jaccard similarity of their
    shingle sets is at least ``threshold``. The smallest id in each connected component is its ``component_id`` and is
    kept. A text shorter than one shingle forms a single shingle; a text that is null or has no words has no links.
    Rows with the same id form one document, which can link through any of its texts. Null ids are kept and never link.
    """
    hasher = MinHasher(threshold, shingle_words)
    texts = docs.select(doc_id(), text_bytes())
    with working_folder(docs.sparkSession, "minhash") as work_dir:
        sketches = store(
            texts.mapInArrow(hasher.sketch, MinHasher.SCHEMA), work_dir
        ).rows
        valid_sketches = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
        min_ids = valid_sketches.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node")
        )
        assigned = store(
            lookup_join(valid_sketches, min_ids, "fingerprint", "inner").distinct(),
            work_dir,
        ).rows
        representatives = assigned.where("doc_id = node")

        buckets = representatives.selectExpr(
            "explode(bands) AS group", "node", "1 AS weight"
        )
        signatures = representatives.selectExpr("node", "signature AS payload")
        candidate_edges = build_match_edges(
            buckets, signatures, hasher.estimate_matcher, SIGNATURES_PER_BLOCK, work_dir
        )
        clusters = label_components_by_min_node(candidate_edges, work_dir).toDF(
            "node", "group"
        )

        weight = F.greatest(
            F.length("payload"), F.lit(TEXT_BYTES_PER_BLOCK // TEXTS_PER_BLOCK)
        )
        candidates = sparse_lookup_join(
            texts.toDF("node", "payload"), clusters, ["node"], "inner"
        ).distinct()
        candidates = store(candidates.withColumn("weight", weight), work_dir).rows
        members = candidates.drop("payload")
        payloads = candidates.select("node", "payload")
        verified_edges = build_match_edges(
            members, payloads, hasher.exact_matcher, TEXT_BYTES_PER_BLOCK, work_dir
        )

        duplicate_edges = assigned.where("doc_id != node").select("node", "doc_id")
        components = label_components_by_min_node(
            verified_edges.union(duplicate_edges), work_dir
        ).toDF("doc_id", "component_id")
        marked = lookup_join(
            sketches.select("doc_id", "n_shingles"), components, "doc_id"
        )
        marked = marked.withColumn("component_id", F.coalesce("component_id", "doc_id"))
        return store(marked.withColumn("kept", F.expr("doc_id <=> component_id"))).rows


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Return the rows ``mark_near_duplicates`` keeps, unchanged. Rows with the same id are kept or dropped together."""
    duplicate_ids = (
        mark_near_duplicates(docs, threshold, shingle_words)
        .where("NOT kept")
        .select("doc_id")
        .distinct()
    )
    return sparse_lookup_join(
        docs.select(F.struct("*").alias("row"), doc_id()),
        duplicate_ids,
        ["doc_id"],
        "anti",
    ).select("row.*")


def estimate_jaccard(signature: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimate Jaccard similarities from b-bit signatures, each holding one bit-packed row per retained bit."""
    mismatches = np.bitwise_count(
        np.bitwise_or.reduce(signature ^ others, axis=-2)
    ).sum(axis=-1)
    return _correct_for_collisions(1 - mismatches / NUM_PERMUTATIONS)


class MinHasher:
    """Executor-side sketching and matching, with LSH bands and a similarity cutoff derived from the threshold."""

    SCHEMA = "doc_id long, n_shingles long, fingerprint binary, signature binary, bands array<long>"

    def __init__(self, threshold: float, shingle_words: int):
        if not 0.1 <= threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "The threshold must be from 0.1 to 1, and a shingle needs a word"
            )
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.shingle_words = shingle_words
        self.band_width, self.bands = _choose_lsh_bands(threshold)
        self.least_estimate = _compute_similarity_cutoff(threshold)
        self._seeds = splitmix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64))

    def sketch(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, texts in iter_chunks(batches):
            shingle_sets = self._hashed_sets(texts)
            sizes = np.array([len(shingles) for shingles in shingle_sets])
            minhashes = self._minima(np.concatenate(shingle_sets), sizes)
            low_bits = np.hstack(
                [
                    (minhashes >> bit).astype(np.uint8) & 1
                    for bit in range(BITS_PER_HASH)
                ]
            )
            band_hashes = (
                minhashes[:, : self.bands * self.band_width]
                .reshape(-1, self.band_width)
                .sum(axis=1)
                .view(np.int64)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": sizes,
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles.tobytes())
                        for shingles in shingle_sets
                    ],
                    "signature": [
                        row.tobytes() for row in np.packbits(low_bits, axis=1)
                    ],
                    "bands": pa.ListArray.from_arrays(
                        np.arange(len(texts) + 1) * self.bands, band_hashes
                    ),
                }
            )

    def estimate_matcher(
        self, signatures: list[bytes]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        packed = np.frombuffer(b"".join(signatures), np.uint64).reshape(
            len(signatures), BITS_PER_HASH, -1
        )
        return (
            lambda member, others: estimate_jaccard(packed[member], packed[others])
            >= self.least_estimate
        )

    def exact_matcher(
        self, texts: list[bytes]
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        shingle_sets = self._numbered_sets(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        shingle_ids = np.concatenate(shingle_sets)
        starts = lengths_to_offsets(sizes)
        member_mask = np.zeros(shingle_ids.max(initial=0) + 1, bool)

        def matches(member: int, others: np.ndarray) -> np.ndarray:
            member_mask[shingle_sets[member]] = True
            cum_hits = lengths_to_offsets(
                member_mask[shingle_ids[concat_ranges(starts[others], sizes[others])]]
            )
            member_mask[shingle_sets[member]] = False
            intersection = np.diff(cum_hits[lengths_to_offsets(sizes[others])])
            union = sizes[member] + sizes[others] - intersection
            return (intersection > 0) & (
                intersection * self.threshold.denominator
                >= union * self.threshold.numerator
            )

        return matches

    def _hashed_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        words = Words.split(texts, LOWERCASE_TABLE)
        padded, offsets = self._padded(words.hashes(), words.counts)
        return self._distinct(hash_ngrams(padded, self.shingle_words), offsets)

    def _numbered_sets(self, texts: list[bytes]) -> list[np.ndarray]:
        """Return each text's set of shingle ids, dictionary-encoded rather than hashed to rule out collisions."""
        words = [text.lower().split() for text in texts]
        word_ids = (
            pd.factorize(
                np.array([word for text_words in words for word in text_words], object)
            )[0]
            + 1
        )
        padded, offsets = self._padded(
            word_ids, np.array([len(text_words) for text_words in words])
        )
        ngrams = padded
        for shift in range(1, self.shingle_words):
            ngrams = pd.factorize(ngrams[:-1] * (len(padded) + 1) + padded[shift:])[0]
        return self._distinct(ngrams, offsets)

    def _padded(
        self, words: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Zero-pad short, non-empty texts to one shingle. Return the padded words and the text offsets."""
        offsets = lengths_to_offsets(
            np.where(counts > 0, np.maximum(counts, self.shingle_words), 0)
        )
        padded = np.zeros(offsets[-1], words.dtype)
        padded[concat_ranges(offsets[:-1], counts)] = words
        return padded, offsets

    def _distinct(self, ngrams: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
        sorted_shingles = (
            np.sort(ngrams[start : max(start, end - self.shingle_words + 1)])
            for start, end in pairwise(offsets)
        )
        return [
            shingles[find_run_offsets(shingles)[:-1]] for shingles in sorted_shingles
        ]

    def _minima(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return each set's minimum under each permutation, rehashed so that unequal minima share bits only by chance."""
        values = shingles.astype(np.uint32) | 1
        starts = lengths_to_offsets(sizes[sizes > 0])[:-1]
        minhashes = np.zeros((len(sizes), NUM_PERMUTATIONS), np.uint64)
        multipliers = self._seeds.astype(np.uint32) | 1
        minhashes[sizes > 0] = np.stack(
            [np.minimum.reduceat(values * factor, starts) for factor in multipliers],
            axis=1,
        )
        return splitmix64(minhashes + self._seeds)


def _correct_for_collisions(match_rate: np.ndarray | float) -> np.ndarray | float:
    """Estimate the fraction of equal MinHash values from the fraction whose low bits match."""
    collision_prob = 2.0**-BITS_PER_HASH
    return (match_rate - collision_prob) / (1 - collision_prob)


def _choose_lsh_bands(threshold: float) -> tuple[int, int]:
    """Return the largest band width, then the fewest bands, that meet ``MAX_FALSE_NEGATIVE_RATE`` at the threshold."""
    return next(
        (band_width, n_bands)
        for band_width in range(NUM_PERMUTATIONS, 0, -1)
        for n_bands in range(1, NUM_PERMUTATIONS // band_width + 1)
        if (1 - threshold**band_width) ** n_bands <= MAX_FALSE_NEGATIVE_RATE
    )


def _compute_similarity_cutoff(threshold: float) -> float:
    """Return the cutoff on estimated similarity that meets ``MAX_FALSE_NEGATIVE_RATE`` for a pair at the threshold."""
    match_prob = threshold + (1 - threshold) * 2.0**-BITS_PER_HASH
    counts = range(NUM_PERMUTATIONS + 1)
    binomial_pmf = (
        math.comb(NUM_PERMUTATIONS, n)
        * match_prob**n
        * (1 - match_prob) ** (NUM_PERMUTATIONS - n)
        for n in counts
    )
    min_matches = next(
        n
        for n, cdf in enumerate(accumulate(binomial_pmf))
        if cdf > MAX_FALSE_NEGATIVE_RATE
    )
    return _correct_for_collisions(min_matches / NUM_PERMUTATIONS)
