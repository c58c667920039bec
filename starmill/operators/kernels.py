"""Numeric kernels that run on Arrow batches on the executors.

This module is pickled by value, so executors need numpy and pandas but do not need this library installed.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Enough iterations to shrink an Earth-sized ellipse to the limit of double precision.
MAX_ELLIPSOID_ITERATIONS = 400

# A rank key is ``score * ITEM_SPAN - item``: one integer that ranks by highest score, then by lowest item ID.
ITEM_SPAN = 2**31
RANK_KEY_SENTINEL = -(2**62)

# Pads the upper bound on a dot product by far more than the product's floating-point rounding error.
NORM_TOLERANCE_FACTOR = 1 + 1e-9


def local_roots(edges: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Map each node in a batch of ``a``-``b`` edges to the lowest node, by seeded hash, in its connected component."""
    endpoint_codes, nodes = pd.factorize(np.concatenate([edges["a"], edges["b"]]))
    node_names = nodes.astype(str).astype(object)
    ranks = pd.util.hash_array(
        node_names, hash_key=f"{seed:016d}", categorize=False
    ).view("int64")
    rank_order = np.argsort(ranks)
    a, b = np.argsort(rank_order)[endpoint_codes].reshape(2, -1)
    parent = np.arange(len(nodes))
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return pd.DataFrame(
        {
            "node": nodes[rank_order],
            "root": nodes[rank_order][parent],
            "rank": ranks[rank_order][parent],
        }
    )


def weighted_geometric_medians(
    points: np.ndarray, weights: np.ndarray, group_sizes: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's weighted geometric median and a lower bound on its minimum mean distance.

    Points are complex numbers, stored in contiguous groups of ``group_sizes``. Uses the ellipsoid method, vectorized
    over all groups: an ellipse containing the median is cut through its centre, perpendicular to the gradient, and
    replaced by the smallest ellipse enclosing the remaining half. Unlike iterative reweighting (Weiszfeld's algorithm),
    it does not stall when the median coincides with a data point or the objective is nearly flat.
    """
    starts = np.cumsum(group_sizes) - group_sizes
    group_ids = np.repeat(np.arange(len(group_sizes)), group_sizes)
    weights = weights / np.add.reduceat(weights, starts)[group_ids]
    best_centres = centres = np.add.reduceat(weights * points, starts)
    radii = np.maximum.reduceat(np.abs(points - centres[group_ids]), starts)
    axes = np.stack([radii, radii * 1j])
    upper = np.full(len(group_sizes), np.inf)
    lower = np.zeros(len(group_sizes))
    for _ in range(MAX_ELLIPSOID_ITERATIONS):
        offsets = centres[group_ids] - points
        distances = np.abs(offsets)
        mean_distances = np.add.reduceat(weights * distances, starts)
        gradients = np.add.reduceat(offsets * _safe_divide(weights, distances), starts)
        axis_gradients = (axes.conj() * gradients).real
        max_improvement = np.hypot(*axis_gradients)
        best_centres = np.where(mean_distances < upper, centres, best_centres)
        upper = np.minimum(upper, mean_distances)
        lower = np.maximum(lower, mean_distances - max_improvement)
        unconverged = upper - lower > tolerance
        if not unconverged.any():
            break
        direction = _safe_divide(axis_gradients, max_improvement)
        step = (axes * direction).sum(axis=0)
        centres = np.where(unconverged, centres - step / 3, centres)
        axes = np.where(
            unconverged,
            2 / 3**0.5 * (axes - step * direction) + 2 / 3 * step * direction,
            axes,
        )
    return best_centres, lower


def top_rank_keys(
    user_factors: np.ndarray,
    item_factors: np.ndarray,
    item_ids: np.ndarray,
    excluded: tuple[np.ndarray, np.ndarray],
    thresholds: np.ndarray,
    k: int,
    scale: int,
    block_shape: tuple[int, int],
) -> np.ndarray:
    """Return each user's top ``k`` item rank keys, floored at the user's threshold, with the smallest key first.

    A score is the dot product of the user and item factors, multiplied by ``scale`` and rounded to an integer.
    ``excluded`` holds the user and item indices of the pairs to omit. Scores are computed in blocks of ``block_shape``.
    A user skips blocks whose item norms are too small to improve their current top ``k``, so ``item_factors`` should be
    sorted by descending norm.
    """
    user_factors, item_factors, (height, width) = (
        user_factors.astype(float),
        item_factors.astype(float),
        block_shape,
    )
    scaled_user_norms = (
        np.linalg.norm(user_factors, axis=1) * scale * NORM_TOLERANCE_FACTOR
    )
    top_keys = np.repeat(thresholds[:, None], k, axis=1)
    for item_start in range(0, len(item_factors), width):
        block = item_factors[item_start : item_start + width]
        block_ids = item_ids[item_start : item_start + width]
        upper_bounds = _encode_rank_keys(
            scaled_user_norms * np.linalg.norm(block, axis=1).max(), block_ids.min()
        )
        candidate_users = np.flatnonzero(upper_bounds > top_keys[:, 0])
        excluded_users, excluded_items = (
            indices[excluded[1] // width == item_start // width] for indices in excluded
        )
        for user_start in range(0, len(candidate_users), height):
            users = candidate_users[user_start : user_start + height]
            scores = user_factors[users] @ block.T
            in_batch = np.isin(excluded_users, users)
            scores[
                np.searchsorted(users, excluded_users[in_batch]),
                excluded_items[in_batch] - item_start,
            ] = (
                RANK_KEY_SENTINEL / ITEM_SPAN / scale
            )
            can_improve = (
                _encode_rank_keys(scores.max(axis=1) * scale, block_ids.min())
                > top_keys[users, 0]
            )
            rank_keys = np.hstack(
                [
                    top_keys[users[can_improve]],
                    _encode_rank_keys(scores[can_improve] * scale, block_ids),
                ]
            )
            rank_keys.partition(-k)
            top_keys[users[can_improve]] = rank_keys[:, -k:]
    return top_keys


def _encode_rank_keys(scores: np.ndarray, item_ids: np.ndarray) -> np.ndarray:
    return np.rint(scores).astype(np.int64) * ITEM_SPAN - item_ids


def _safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros_like(numerator), where=denominator > 0
    )
