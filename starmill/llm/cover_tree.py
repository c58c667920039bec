"""Executor-side cover trees over unit vectors (Beygelzimer et al., 2006) and dual-tree traversal."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from starmill.llm.arrays import lengths_to_offsets, concat_ranges

MAX_LEVELS = 12

# Tolerance added to distance bounds so that a match depends on the pair's cosine, never on rounding in a bound.
EPSILON = 1e-6

PAIRS_PER_STEP = 2**16

# Gathering and scoring one vector pair costs at least as much as scoring this many pairs in a matrix multiplication.
SINGLE_PAIR_COST = 32


class RangePairs(NamedTuple):
    """Paired index ranges from two trees. Every point in a left range matches every point in its right range."""

    left_starts: np.ndarray
    left_ends: np.ndarray
    right_starts: np.ndarray
    right_ends: np.ndarray


@dataclass(frozen=True)
class CoverTree:
    """A cover tree stored so that each node is a contiguous range of points, starting with its centre.

    ``levels`` holds the node offsets for each level. A node at level ``i`` has covering radius ``2 ** -i``, sibling
    centres are separated by more than that radius, and a centre remains a centre at all deeper levels. The last
    level has one leaf per point.
    """

    points: np.ndarray
    levels: list[np.ndarray]

    def centres(self, level: int) -> np.ndarray:
        return self.points[self.levels[level][:-1]]

    def radii(self, level: int) -> np.ndarray:
        """Return the maximum distance from each node's centre to its points."""
        offsets = self.levels[level]
        deltas = self.points - np.repeat(
            self.points[offsets[:-1]], np.diff(offsets), axis=0
        )
        return np.sqrt(
            np.maximum.reduceat(np.einsum("ij,ij->i", deltas, deltas), offsets[:-1])
        )


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def build_tree(points: np.ndarray, min_cosine: float) -> tuple[CoverTree, np.ndarray]:
    """Build a tree deep enough for ``min_cosine`` and return it with the permutation applied to ``points``."""
    radii = [
        2.0**-level
        for level in range(MAX_LEVELS)
        if 2.0**-level > cosine_to_distance(min_cosine) / 4
    ]
    order, offsets, levels = np.arange(len(points)), np.array([0, len(points)]), []
    for radius in radii:
        nodes = [
            node
            for start, end in pairwise(offsets)
            for node in _greedy_cover(points, order[start:end], radius)
        ]
        order, offsets = np.concatenate(nodes), lengths_to_offsets(
            [len(node) for node in nodes]
        )
        levels.append(offsets)
    return CoverTree(points[order], [*levels, np.arange(len(points) + 1)]), order


def find_near_ball_pairs(
    centres: np.ndarray,
    radii: np.ndarray,
    other_centres: np.ndarray,
    other_radii: np.ndarray,
    max_distance: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for balls, centred on unit vectors, that are within ``max_distance`` of each other.

    With half of ``max_distance`` added to both radii ``r`` and ``s``, the condition is ``2 - 2 cos <= (r + s) ** 2``.
    Appending three coordinates reduces it to a single matrix multiplication. This runs in float32 with a margin for
    worst-case rounding error, so there are no false negatives, but there may be false positives near the threshold.
    """
    r = radii + max_distance / 2 + EPSILON
    s = other_radii + max_distance / 2 + EPSILON
    left = np.column_stack([centres, r, r * r / 2, np.ones(len(r))]).astype(np.float32)
    right = (
        np.column_stack([other_centres, s, np.ones(len(s)), s * s / 2])
        .astype(np.float32)
        .T
    )
    # The terms of a dot product total at most 1 + (r + s) ** 2 / 2, and each contributes one rounding error.
    threshold = np.float32(
        1 - len(right) * np.finfo(np.float32).eps * (1 + (r.max() + s.max()) ** 2 / 2)
    )
    batch_size = max(8 * PAIRS_PER_STEP // len(s), 1)
    for start in range(0, len(r), batch_size):
        rows, columns = np.divmod(
            np.flatnonzero(left[start : start + batch_size] @ right >= threshold),
            len(s),
        )
        yield rows + start, columns


def find_near_range_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[RangePairs]:
    """Yield ranges covering each (left, right) point pair with similarity of at least ``min_cosine`` exactly once.

    Uses dual-tree traversal. A node pair is pruned if its covering balls are too far apart, and accepted in full if
    even its furthest points are within the distance threshold. Levels whose radius exceeds that threshold are only
    useful for pruning, so the traversal skips them unless they prune enough pairs.
    """
    max_distance, depth, start_level = (
        cosine_to_distance(min_cosine),
        len(left.levels),
        0,
    )
    while (
        start_level < depth - 2
        and 2.0**-start_level > max_distance
        and not _prunes_enough(left, right, start_level, max_distance)
    ):
        start_level += 1
    radii = {
        level: (left.radii(level), right.radii(level))
        for level in range(start_level, depth - 1)
    }

    def traverse(level: int, a: np.ndarray, b: np.ndarray) -> Iterator[RangePairs]:
        a_offsets = left.levels[level]
        b_offsets = right.levels[level]
        cosines = _cosines(left.points, a_offsets[a], right.points, b_offsets[b])
        if level == depth - 1:
            accepted = cosines >= min_cosine
        else:
            distances = cosine_to_distance(cosines)
            margin = radii[level][0][a] + radii[level][1][b] + EPSILON
            accepted = distances + margin <= max_distance
            undecided = ~accepted & (distances - margin <= max_distance)
            for children in _cartesian_products(
                *_child_ranges(left, level, a[undecided]),
                *_child_ranges(right, level, b[undecided])
            ):
                yield from traverse(level + 1, *children)
        if accepted.any():
            yield RangePairs(
                a_offsets[a[accepted]],
                a_offsets[a[accepted] + 1],
                b_offsets[b[accepted]],
                b_offsets[b[accepted] + 1],
            )

    for pairs in find_near_ball_pairs(
        left.centres(start_level),
        radii[start_level][0],
        right.centres(start_level),
        radii[start_level][1],
        max_distance,
    ):
        yield from traverse(start_level, *pairs)


def expand_range_pairs(
    range_pairs: RangePairs,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return _cartesian_products(*range_pairs)


def _greedy_cover(
    points: np.ndarray, members: np.ndarray, radius: float
) -> list[np.ndarray]:
    """Partition ``members`` greedily, grouping the first uncovered point with all uncovered ones within ``radius``."""
    if len(members) == 1:
        return [members]
    vectors = points[members]
    uncovered = np.ones(len(members), bool)
    nodes = []
    batch_size = max(16 * PAIRS_PER_STEP // len(members), 1)
    for start in range(0, len(members), batch_size):
        centres = start + np.flatnonzero(uncovered[start : start + batch_size])
        for centre, in_radius in zip(
            centres, vectors[centres] @ vectors.T >= 1 - radius**2 / 2, strict=True
        ):
            if uncovered[centre]:
                nodes.append(members[uncovered & in_radius])
                uncovered &= ~in_radius
    return nodes


def _prunes_enough(
    left: CoverTree, right: CoverTree, level: int, max_distance: float
) -> bool:
    """Return whether scoring a level's unpruned child pairs individually is cheaper than a full matrix product."""
    a_counts, b_counts = (
        np.diff(_child_offsets(tree, level)) for tree in (left, right)
    )
    total_pairs = a_counts.sum() * b_counts.sum()
    # With so few children per node, the check would cost more than pruning could save.
    if total_pairs <= 2 * len(a_counts) * len(b_counts):
        return False
    near_pairs = find_near_ball_pairs(
        left.centres(level),
        left.radii(level),
        right.centres(level),
        right.radii(level),
        max_distance,
    )
    return (
        SINGLE_PAIR_COST * sum(a_counts[a] @ b_counts[b] for a, b in near_pairs)
        < total_pairs
    )


def _child_offsets(tree: CoverTree, level: int) -> np.ndarray:
    return np.searchsorted(tree.levels[level + 1], tree.levels[level])


def _child_ranges(
    tree: CoverTree, level: int, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    offsets = _child_offsets(tree, level)
    return offsets[nodes], offsets[nodes + 1]


def _cartesian_products(
    a_starts: np.ndarray, a_ends: np.ndarray, b_starts: np.ndarray, b_ends: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the Cartesian product of each pair of index ranges, in batches of bounded size."""
    widths = b_ends - b_starts
    offsets = lengths_to_offsets((a_ends - a_starts) * widths)
    for start in range(0, offsets[-1], PAIRS_PER_STEP):
        clipped = np.clip(offsets, start, start + PAIRS_PER_STEP)
        range_ids = np.repeat(np.arange(len(widths)), np.diff(clipped))
        rows, columns = np.divmod(
            concat_ranges(clipped[:-1] - offsets[:-1], np.diff(clipped)),
            widths[range_ids],
        )
        yield a_starts[range_ids] + rows, b_starts[range_ids] + columns


def _cosines(
    left: np.ndarray, a: np.ndarray, right: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Compute row-wise dot products of ``left[a]`` and ``right[b]`` in batches that fit in the CPU cache."""
    cosines = np.empty(len(a))
    batch_size = max(2**15 // left.shape[1], 1)
    for start in range(0, len(a), batch_size):
        batch = slice(start, start + batch_size)
        cosines[batch] = np.einsum(
            "ij,ij->i", left.take(a[batch], axis=0), right.take(b[batch], axis=0)
        )
    return cosines
