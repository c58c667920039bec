"""Executor-side BM25 retrieval within a single shard, using corpus-wide statistics."""

from dataclasses import dataclass

import numpy as np

from starmill.llm.arrays import lengths_to_offsets, concat_ranges, find_run_offsets
from starmill.llm.words import NORMALIZATION_TABLE, Words

K1 = 1.2
B = 0.75

# Document frequencies are counted per hash bucket, so memory use is independent of vocabulary size.
TERM_HASH_BUCKETS = 2**18

DOC_INDEX_BITS = 24


@dataclass(frozen=True)
class Postings:
    """Distinct (term, document index) pairs with their term frequencies, sorted by term."""

    terms: np.ndarray
    owners: np.ndarray
    counts: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: list[bytes]) -> "Postings":
        words = Words.split(texts, NORMALIZATION_TABLE)
        pairs = np.sort(
            (words.hashes().view(np.int64) << DOC_INDEX_BITS) | words.owners
        )
        offsets = find_run_offsets(pairs)
        pairs = pairs[offsets[:-1]]
        return cls(
            pairs >> DOC_INDEX_BITS,
            pairs & (2**DOC_INDEX_BITS - 1),
            np.diff(offsets),
            words.counts,
        )


@dataclass(frozen=True)
class CorpusStatistics:
    documents: int
    words: int
    frequencies: np.ndarray

    def idf(self, terms: np.ndarray) -> np.ndarray:
        """Return the Robertson-Sparck Jones IDF, which is zero for terms in at least half of the documents."""
        doc_freqs = np.minimum(
            self.frequencies[terms % TERM_HASH_BUCKETS], self.documents / 2
        )
        return np.log((self.documents - doc_freqs + 0.5) / (doc_freqs + 0.5))


class InvertedIndex:
    """An inverted index that uses its own documents as queries."""

    def __init__(self, texts: list[bytes], corpus: CorpusStatistics):
        postings = Postings.of(texts)
        relative_lengths = (
            postings.lengths[postings.owners] * corpus.documents / max(corpus.words, 1)
        )
        saturation = (
            postings.counts
            * (K1 + 1)
            / (postings.counts + K1 * (1 - B + B * relative_lengths))
        )
        weights = corpus.idf(postings.terms) * saturation
        self._size = self._indexed = len(texts)
        self._terms = postings.terms
        self._owners = postings.owners
        self._weights = weights
        self._keep(weights > 0)

    def neighbours(self, query_doc: int, candidates: np.ndarray) -> np.ndarray:
        """Return ``candidates`` sorted by descending BM25 score against all terms in ``query_doc``.

        Other documents may be pruned from the index and must not be used in later calls.
        """
        if 3 * len(candidates) < 2 * self._indexed:
            self._keep(
                np.isin(self._owners, np.append(candidates, query_doc), kind="table")
            )
            self._indexed = len(candidates)
        terms = self._terms_by_owner[
            self._owner_bounds[query_doc] : self._owner_bounds[query_doc + 1]
        ]
        posting_indices = concat_ranges(self._starts[terms], self._sizes[terms])
        scores = np.bincount(
            self._owners.take(posting_indices),
            self._weights.take(posting_indices),
            self._size,
        )
        return candidates[np.argsort(-scores[candidates], kind="stable")]

    def _keep(self, mask: np.ndarray) -> None:
        """Filter postings by ``mask``, then drop terms left in only one document, as they cannot match another."""
        indices = np.flatnonzero(mask)
        sizes = np.diff(find_run_offsets(self._terms[indices]))
        indices, self._sizes = indices[np.repeat(sizes > 1, sizes)], sizes[sizes > 1]
        self._terms, self._owners, self._weights = (
            self._terms[indices],
            self._owners[indices],
            self._weights[indices],
        )
        self._starts = lengths_to_offsets(self._sizes)
        doc_term_pairs = np.sort(
            (self._owners << 32) | np.repeat(np.arange(len(self._sizes)), self._sizes)
        )
        self._terms_by_owner = doc_term_pairs & (2**32 - 1)
        self._owner_bounds = lengths_to_offsets(
            np.bincount(self._owners, minlength=self._size)
        )
