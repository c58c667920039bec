"""Vectorized word splitting and hashing for batches of texts, run on executors."""

import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starmill.llm.arrays import lengths_to_offsets, find_run_offsets, splitmix64

# Small enough for the arrays derived from one chunk of text to fit in the CPU cache.
CHUNK_BYTES = 2**19

# Spans longer than this are hashed one at a time.
SHORT_SPAN_BYTES = 64

# Tables for ``bytes.translate``. Both lowercase A-Z; the second also replaces ASCII punctuation with spaces.
LOWERCASE_TABLE = bytes(range(256)).lower()
NORMALIZATION_TABLE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
).lower()

ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """Word spans in ``data``, which ends in eight padding bytes. Text ``i`` has spans ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: Sequence[bytes], translation: bytes | None = None) -> "Words":
        """Split texts into words on ASCII whitespace."""
        data = b" ".join([b"", *texts, b" " * 8]).translate(translation)
        codes = np.frombuffer(data, np.uint8)
        is_space = (codes == 32) | (codes - np.uint8(9) <= 4)
        starts, ends = (
            (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T.copy()
        )
        return cls(
            data,
            starts,
            ends,
            np.searchsorted(
                starts, lengths_to_offsets([len(text) + 1 for text in texts])
            ),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span's content. ``data`` must end in eight padding bytes."""
    u64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = splitmix64(
        (u64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype("u8") * ODD_MULTIPLIER
    )
    active = np.flatnonzero(lengths > 8)
    for offset in range(8, SHORT_SPAN_BYTES, 8):
        remaining = lengths[active] - offset
        hashes[active] = splitmix64(
            hashes[active]
            ^ (
                u64_view[starts[active] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        active = active[remaining > 8]
    for span in active:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


def split_texts(
    texts: Sequence[bytes], mergeable_pairs: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts between adjacent bytes ``a`` and ``b`` wherever ``mergeable_pairs[a, b]`` is false.

    Returns a flat array of segments and each text's offset into it.
    """
    data = b"".join([*texts, b" "])
    text_starts = lengths_to_offsets([len(text) for text in texts])
    is_boundary = np.ones(len(data), bool)
    is_boundary[1:] = ~mergeable_pairs.T.reshape(-1)[
        np.ndarray(len(data) - 1, "<u2", data, strides=(1,))
    ]
    is_boundary[text_starts] = True
    offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ), np.searchsorted(offsets, text_starts)


def slice_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    return [
        data[start:end]
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]


def hash_ngrams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Return the hash of every n-gram of ``size`` consecutive words."""
    count = max(len(hashes) - size + 1, 0)
    ngram_hashes = hashes[:count].copy()
    for offset in range(1, size):
        ngram_hashes *= ODD_MULTIPLIER
        ngram_hashes += hashes[offset : offset + count]
    return splitmix64(ngram_hashes)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Yield ``(chunk, texts)`` pairs with about ``size`` bytes of binary ``text`` each. Texts are never split."""
    for batch in batches:
        lengths = pc.binary_length(batch["text"]).to_numpy()
        for start, end in pairwise(
            find_run_offsets(np.cumsum(lengths, dtype=np.int64) // size)
        ):
            chunk = batch.slice(start, end - start)
            yield chunk, chunk["text"].to_pylist()
