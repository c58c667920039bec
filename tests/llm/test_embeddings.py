import math
from collections import Counter
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pytest

from starmill.llm import cover_tree, embeddings
from starmill.llm.cover_tree import (
    build_tree,
    find_near_range_pairs,
    expand_range_pairs,
)
from starmill.llm.embeddings import (
    mark_near_duplicate_vectors,
    find_similar_vector_pairs,
)
from starmill.operators.frames import create_local_df
from tests.llm.support import connected_components, sorted_tuples, with_clashing_columns


def table(spark, rows):
    return create_local_df(
        spark, rows, {"vec_id": "bigint", "embedding": "array<double>"}
    ).repartition(3)


def make_clustered_vectors(dimensions: int) -> np.ndarray:
    """Generate unit vectors in clusters of increasing spread, plus outliers. Loose clusters have many near-threshold pairs."""
    rng = np.random.default_rng(dimensions)
    std_devs = (1e-9, 0.02, 0.1, 0.2, 0.25, 0.3, 10)
    points = np.vstack(
        [
            rng.normal(rng.normal(size=dimensions), std_dev, (80, dimensions))
            for std_dev in std_devs
        ]
    )
    return rng.permutation(points / np.linalg.norm(points, axis=1, keepdims=True))


@pytest.mark.parametrize(("dimensions", "tree_size"), [(3, 40), (64, 100), (16, 4096)])
def test_similar_pairs_and_components_match_brute_force(spark, dimensions, tree_size):
    points = make_clustered_vectors(dimensions)
    points = np.vstack([points, *[points[:3]] * 60])
    adjacency = (points @ points.T >= 0.95) & ~np.eye(len(points), dtype=bool)
    roots = connected_components(range(len(points)), np.argwhere(adjacency).tolist())
    vectors_df = table(spark, enumerate((7 * points).tolist()))
    expected = [
        (i, int(adjacency[i].sum()), root, i == root) for i, root in roots.items()
    ]
    assert sorted_tuples(
        mark_near_duplicate_vectors(vectors_df, 0.95, tree_size)
    ) == sorted_tuples(expected)
    pairs_df, members_df = find_similar_vector_pairs(vectors_df, 0.95, tree_size)
    assert sorted_tuples(pairs_df) == sorted_tuples(
        np.argwhere(np.triu(adjacency[:560, :560])).tolist()
    )
    assert dict(members_df.collect()) == {
        i: i if i < 560 else (i - 560) % 3 for i in roots
    }


def test_trees_per_task_are_bounded_and_unique_even_for_large_cells(spark):
    trees = [(0, block) for block in range(10)] + [(cell, 0) for cell in range(1, 16)]
    tree_pairs = list(combinations_with_replacement(trees, 2))
    tree_id_type = "struct<cell: bigint, block: bigint>"
    assignments = embeddings._trees_by_group_pair(
        create_local_df(spark, tree_pairs, {"a": tree_id_type, "b": tree_id_type})
    ).collect()
    assert (
        sorted(
            ((row.cell, row.block), tuple(partner))
            for row in assignments
            for partner in row.partners
        )
        == tree_pairs
    )
    assert (
        max(Counter((row.grove, row.other_grove) for row in assignments).values())
        == 2 * embeddings.TREES_PER_GROUP
    )
    assert len(assignments) == len(trees) * len({row.grove for row in assignments})


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    tree, _ = build_tree(make_clustered_vectors(4), 0.99)
    for level, (bounds, child_bounds) in enumerate(pairwise(tree.levels)):
        assert (
            set(bounds) <= set(child_bounds)
            and tree.radii(level).max() <= 2.0**-level + 1e-9
        )
    centres = tree.points[tree.levels[0][:-1]]
    assert np.triu(centres @ centres.T, 1).max() < 0.5


def test_bounds_prune_most_cosine_computations(monkeypatch):
    tree, _ = build_tree(make_clustered_vectors(3), 0.95)
    original_cosines = cover_tree._cosines
    batch_sizes = []
    monkeypatch.setattr(
        cover_tree,
        "_cosines",
        lambda *args: batch_sizes.append(len(args[1])) or original_cosines(*args),
    )
    list(find_near_range_pairs(tree, tree, 0.95))
    assert sum(batch_sizes) < len(tree.points) ** 2 / 4


@pytest.mark.parametrize(("dimensions", "shared"), [(32, 0), (64, 0), (128, 1.5)])
def test_avoids_pairwise_cosines_for_dissimilar_high_dimensional_vectors(
    monkeypatch, dimensions, shared
):
    points = np.random.default_rng(dimensions).normal(shared, size=(2000, dimensions))
    tree, _ = build_tree(points / np.linalg.norm(points, axis=1, keepdims=True), 0.95)
    original_cosines = cover_tree._cosines
    batch_sizes = []
    monkeypatch.setattr(
        cover_tree,
        "_cosines",
        lambda *args: batch_sizes.append(len(args[1])) or original_cosines(*args),
    )
    assert sum(
        len(a)
        for range_pairs in find_near_range_pairs(tree, tree, 0.95)
        for a, _ in expand_range_pairs(range_pairs)
    ) == len(points)
    assert sum(batch_sizes) < 5 * len(points)


@pytest.mark.parametrize("dimensions", [2, 64, 1536])
@pytest.mark.parametrize("min_cosine", [-0.5, 0.3, 0.95, 0.999999])
def test_pairs_within_float32_precision_of_threshold_are_classified_exactly(
    dimensions, min_cosine
):
    planes = np.linalg.qr(
        np.random.default_rng(dimensions).normal(size=(100, dimensions, 2))
    ).Q
    angles = np.arccos(min_cosine + np.tile([1e-12, -1e-12], 50))[:, None]
    points = planes[..., 0]
    rotated_points = np.cos(angles) * points + np.sin(angles) * planes[..., 1]
    (left, _), (right, _) = build_tree(points, min_cosine), build_tree(
        rotated_points, min_cosine
    )
    batches = (
        batch
        for range_pairs in find_near_range_pairs(left, right, min_cosine)
        for batch in expand_range_pairs(range_pairs)
    )
    actual_pairs = sorted(
        pair for batch in batches for pair in np.column_stack(batch).tolist()
    )
    assert (
        actual_pairs == np.argwhere(left.points @ right.points.T >= min_cosine).tolist()
    )


def test_handles_edge_case_vectors_ids_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1e300, 0.0]),
        (3, [1e-320, 0.0]),
        (None, [1.0, 0.0]),
    ]
    rows += [
        (4, [1.0, 0.0, 0.0]),
        (5, [2.0, 0.0, 0.0]),
        (5, [0.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    expected = [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (3, 3, 1, False),
        (None, 0, None, True),
    ]
    expected += [
        (4, 1, 4, True),
        (5, 1, 4, False),
        (5, 0, 4, False),
        *((i, 0, i, True) for i in range(10, 22)),
    ]
    assert sorted_tuples(
        mark_near_duplicate_vectors(with_clashing_columns(table(spark, rows)))
    ) == sorted_tuples(expected)


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicate_vectors(table(spark, [])).count() == 0
