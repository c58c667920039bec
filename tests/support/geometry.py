"""Reference solver for the geometric median objective, using nested golden-section search."""

from collections.abc import Callable

import numpy as np

GOLDEN_SECTION = (5**0.5 - 1) / 2


def mean_distance(points: np.ndarray, x: float, y: float) -> float:
    return np.hypot(points[:, 0] - x, points[:, 1] - y).mean()


def min_mean_distance(points: np.ndarray) -> float:
    (x_min, y_min), (x_max, y_max) = points.min(axis=0), points.max(axis=0)
    return _golden_section_search(
        lambda x: _golden_section_search(
            lambda y: mean_distance(points, x, y), y_min, y_max
        ),
        x_min,
        x_max,
    )


def _golden_section_search(
    convex_fn: Callable[[float], float], start: float, end: float
) -> float:
    best_x = start + (end - start) * (1 - GOLDEN_SECTION)
    min_value = convex_fn(best_x)
    while abs(end - start) > 1e-6:
        trial_x = start + (end - start) * GOLDEN_SECTION
        if (value := convex_fn(trial_x)) < min_value:
            start, best_x, min_value = best_x, trial_x, value
        else:
            start, end = trial_x, start
    return min_value
