"""NumPy helpers for contiguous runs and ranges."""

import numpy as np


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    ends = np.cumsum(lengths, dtype=np.int64)
    indices = np.repeat(starts - ends + lengths, lengths)
    indices += np.arange(len(indices))
    return indices


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sum_range_coverage(
    size: int, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray | int = 1
) -> np.ndarray:
    """Return the total weight of the ranges covering each of ``size`` positions."""
    deltas = np.zeros(size + 1, np.int64)
    np.add.at(deltas, starts, weights)
    np.subtract.at(deltas, ends, weights)
    return np.cumsum(deltas[:-1])


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
