"""Exact near-duplicate search over embeddings using a forest of cover trees.

Each distinct vector is assigned to the cell of its nearest sampled centre. Cells are split into blocks of bounded size,
and a cover tree is built for each block. Cell pairs are pruned by their covering radii. Each task then traverses the
remaining tree pairs (tiles) between two small groups of trees (the ``grove`` columns), so a tree is shuffled once per
group it is compared with. The sample only affects how much is pruned, never the result. Vectors spread uniformly over
many dimensions allow little pruning, in which case the cost is that of comparing all pairs of blocks.
"""

from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.arrays import lengths_to_offsets, sum_range_coverage
from starmill.llm.cover_tree import (
    CoverTree,
    build_tree,
    cosine_to_distance,
    find_near_ball_pairs,
    find_near_range_pairs,
    expand_range_pairs,
)
from starmill.llm.linking import find_component_roots, label_components_by_min_node
from starmill.llm.tables import MaterializedTable, sample_by_hash, store
from starmill.operators.frames import create_local_df
from starmill.operators.joins import lookup_join
from starmill.storage.scratch import working_folder

TREE_SIZE = 4096
TREE_BYTES = 2**24
TREES_PER_GROUP = 4
MAX_CELLS = 2048


def mark_near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = 0.95, tree_size: int = TREE_SIZE
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row. Other columns are ignored.

    Rows are linked if the cosine similarity of their ``embedding`` is at least ``min_cosine`` in double precision. The
    smallest id in each connected component is its ``component_id`` and is kept. A row has no links if its id is null or
    its vector is null, empty, zero or has a null or non-finite element. Vectors of different dimensions never link.
    Rows with the same id each count as a link and belong to the same component.
    """
    with working_folder(vectors.sparkSession, "vectors") as work_dir:
        classes, members = _deduplicate_vectors(vectors, work_dir)
        schema = "node long, vector_hash int, n_links long, root long"
        summaries = store(
            _map_tree_pairs(
                classes, min_cosine, tree_size, work_dir, _summarise_tile, schema
            ),
            work_dir,
        ).rows
        link_counts = summaries.groupBy("node", "vector_hash").agg(
            F.sum("n_links").alias("n_links")
        )
        edges = (
            summaries.select("node", "root")
            .union(members.select("vec_id", "node"))
            .toDF("a", "b")
            .filter("a != b")
        )
        components = label_components_by_min_node(edges, work_dir).toDF(
            "vec_id", "component_id"
        )
        marked = lookup_join(
            lookup_join(members, link_counts, ["node", "vector_hash"]),
            components,
            "vec_id",
        ).selectExpr(
            "vec_id",
            "coalesce(n_links, 0) + coalesce(weight - 1, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        return store(marked.withColumn("kept", F.expr("vec_id <=> component_id"))).rows


def find_similar_vector_pairs(
    vectors: DataFrame, min_cosine: float = 0.95, tree_size: int = TREE_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Return the pairs that ``mark_near_duplicate_vectors`` links, with identical vectors grouped into classes.

    The first DataFrame holds every linked pair of classes, with ``a`` < ``b``. The second maps each ``vec_id`` to its
    ``class_id``: the smallest id with the same vector, or null if the row's id or vector is invalid.
    """
    with working_folder(vectors.sparkSession, "vectors") as work_dir:
        classes, members = _deduplicate_vectors(vectors, work_dir)
        pairs = _map_tree_pairs(
            classes, min_cosine, tree_size, work_dir, _list_pairs, "a long, b long"
        )
        return (
            store(pairs).rows,
            store(members.selectExpr("vec_id", "node AS class_id")).rows,
        )


def _deduplicate_vectors(
    vectors: DataFrame, work_dir: str
) -> tuple[MaterializedTable, DataFrame]:
    """Return the distinct valid vectors with their min id (``node``) and count (``weight``), and each row's class."""
    is_valid = "vec_id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) AND exists(vector, x -> x != 0)"
    rows = vectors.selectExpr(
        "cast(vec_id AS long) AS vec_id", "cast(embedding AS array<double>) AS vector"
    )
    rows = rows.withColumn("vector", F.expr(f"if({is_valid}, vector, NULL)"))
    classes = (
        rows.dropna()
        .groupBy("vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("weight"))
    )
    # The hash distinguishes different vectors that share an id.
    classes = store(classes.withColumn("vector_hash", F.hash("vector")), work_dir)
    return (
        classes,
        store(lookup_join(rows, classes.rows, "vector").drop("vector"), work_dir).rows,
    )


def _map_tree_pairs(
    classes: MaterializedTable,
    min_cosine: float,
    tree_size: int,
    work_dir: str,
    tile_fn: Callable,
    schema: str,
) -> DataFrame:
    """Apply ``tile_fn`` to every pair of trees that may contain a match, including each tree paired with itself."""
    # Target a cell size of three quarters of a tree.
    n_cells = min(classes.count * 4 // (3 * tree_size) + 1, MAX_CELLS)
    sample = sample_by_hash(classes, F.xxhash64("vector"), n_cells)
    by_dim = groupby(sorted((row["vector"] for row in sample), key=len), key=len)
    centres = {dim: _l2_normalize(np.array(list(vectors))) for dim, vectors in by_dim}
    nearest_cell_udf = F.arrow_udf(
        lambda vectors: _assign_cells(vectors, centres), "cell long, distance double"
    )
    assigned = store(
        classes.rows.withColumn("home", nearest_cell_udf("vector"))
        .select("*", "home.*")
        .drop("home"),
        work_dir,
    ).rows

    vectors_per_tree = F.greatest(
        F.least(F.lit(tree_size), TREE_BYTES / 8 / F.max(F.size("vector"))), F.lit(1)
    )
    cells = assigned.groupBy("cell").agg(
        F.max("distance").alias("radius"),
        F.ceil(F.count("*") / vectors_per_tree).alias("n"),
    )
    cells = store(cells, work_dir).rows
    blocks = lookup_join(assigned, cells, "cell", "inner").withColumn(
        "block", F.expr("pmod(xxhash64(vector), n)")
    )
    trees = blocks.groupBy("cell", "block").applyInArrow(
        lambda block: _build_tree_row(block, min_cosine), _TREE_SCHEMA
    )
    trees = store(trees, work_dir).rows

    tree_keys = trees.select("cell", "block")
    neighbours = lookup_join(
        tree_keys, _find_neighbour_cells(cells, centres, min_cosine), "cell"
    ).selectExpr(
        "struct(cell, block) AS a", "explode(coalesce(others, array(cell))) AS cell"
    )
    tiles = lookup_join(neighbours, cells, "cell", "inner").selectExpr(
        "a", "cell", "explode(sequence(0L, n - 1)) AS block"
    )
    tiles = tiles.selectExpr("a", "struct(cell, block) AS b").filter("a <= b")
    group_pair_trees = lookup_join(
        _trees_by_group_pair(tiles), trees, ["cell", "block"], "inner"
    )

    def process_group_pair(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile in _iter_tiles(pa.Table.from_batches(batches)):
            yield from tile_fn(tile, min_cosine)

    return group_pair_trees.groupBy("grove", "other_grove").applyInArrow(
        process_group_pair, schema
    )


def _trees_by_group_pair(tiles: DataFrame) -> DataFrame:
    """Return the distinct trees needed by each pair of tree groups.

    For each tile ``a``-``b``, tree ``a`` lists ``b`` in its ``partners``. A group holds the blocks with the same index
    in a few consecutive cells, so its size is bounded regardless of cell size.
    """
    group_keys = [
        F.expr(f"struct({side}.cell div {TREES_PER_GROUP} AS cells, {side}.block)")
        for side in "ab"
    ]
    group_pair = F.least(*group_keys).alias("grove"), F.greatest(*group_keys).alias(
        "other_grove"
    )
    tile_trees = tiles.select(
        *group_pair, "a", "b", F.inline(F.array_distinct(F.array("a", "b")))
    )
    partners = F.expr("collect_list(if(struct(cell, block) = a, b, NULL)) AS partners")
    return tile_trees.groupBy("grove", "other_grove", "cell", "block").agg(partners)


def _iter_tiles(trees: pa.Table) -> Iterator[pa.Table]:
    """Yield a two-row table for each tree and partner, or a single row when a tree is paired with itself."""
    tree_keys = trees.select(["cell", "block"]).to_pylist()
    for tree_idx, partners in enumerate(trees["partners"].to_pylist()):
        for partner_idx in map(tree_keys.index, partners):
            yield trees.take(
                [tree_idx] if partner_idx == tree_idx else [tree_idx, partner_idx]
            )


def _find_neighbour_cells(
    cells: DataFrame, centres: dict[int, np.ndarray], min_cosine: float
) -> DataFrame:
    """For each ``cell`` with a centre, list the ``others`` (id >= ``cell``) whose covering balls may hold a match."""
    radius_by_cell = dict(
        cells.filter(F.expr(f"cell div {MAX_CELLS}").isin(*centres))
        .select("cell", "radius")
        .collect()
    )
    neighbours: dict[int, list[int]] = {}
    for dim, points in centres.items():
        cell_ids = dim * MAX_CELLS + np.arange(len(points))
        radii = np.array([radius_by_cell.get(cell, 0) for cell in cell_ids.tolist()])
        for a, b in find_near_ball_pairs(
            points, radii, points, radii, cosine_to_distance(min_cosine)
        ):
            for cell, neighbour in zip(
                cell_ids[a[a <= b]].tolist(), cell_ids[b[a <= b]].tolist(), strict=True
            ):
                neighbours.setdefault(cell, []).append(neighbour)
    return create_local_df(
        cells.sparkSession,
        neighbours.items(),
        {"cell": "bigint", "others": "array<bigint>"},
    )


def _assign_cells(vectors: pa.Array, centres: dict[int, np.ndarray]) -> pa.Array:
    """Return each vector's nearest cell and the distance to its centre.

    Each vector dimension has its own range of cell ids. A dimension missing from the sample gets a single cell.
    """
    dims = vectors.value_lengths().to_numpy()
    cells = dims.astype(np.int64) * MAX_CELLS
    distances = np.zeros(len(dims))
    for dim, points in centres.items():
        row_indices = np.flatnonzero(dims == dim)
        for chunk in np.array_split(row_indices, len(row_indices) // 1024 + 1):
            cosines = (
                _l2_normalize(vectors.take(chunk).flatten().to_numpy().reshape(-1, dim))
                @ points.T
            )
            cells[chunk] += cosines.argmax(axis=1)
            distances[chunk] = cosine_to_distance(cosines.max(axis=1))
    return pa.StructArray.from_arrays([cells, distances], ["cell", "distance"])


_POINT_COLUMNS = ("node", "vector_hash", "weight")
_TREE_SCHEMA = (
    "cell long, block long, node array<long>, vector_hash array<int>, weight array<long>, "
    "points binary, levels array<array<long>>"
)


def _build_tree_row(block: pa.Table, min_cosine: float) -> pa.Table:
    block = block.sort_by([("vector_hash", "ascending"), ("node", "ascending")])
    vectors = (
        block["vector"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
    )
    tree, order = build_tree(_l2_normalize(vectors), min_cosine)
    return pa.table(
        {name: block[name][:1] for name in ("cell", "block")}
        | {name: [block[name].to_numpy()[order]] for name in _POINT_COLUMNS}
        | {"points": [tree.points.tobytes()], "levels": [tree.levels]}
    )


def _deserialize_tile(
    tile: pa.Table,
) -> tuple[CoverTree, CoverTree, int, dict[str, np.ndarray]]:
    """Return a tile's two trees (possibly the same), the second tree's point offset and the combined point columns."""
    trees = []
    for points, levels in zip(tile["points"], tile["levels"], strict=True):
        levels = [bounds.values.to_numpy() for bounds in levels]
        trees.append(
            CoverTree(np.frombuffer(points.as_py()).reshape(levels[-1][-1], -1), levels)
        )
    columns = {
        name: tile[name].combine_chunks().flatten().to_numpy()
        for name in _POINT_COLUMNS
    }
    return trees[0], trees[-1], len(columns["node"]) - len(trees[-1].points), columns


def _summarise_tile(tile: pa.Table, min_cosine: float) -> Iterator[pa.RecordBatch]:
    """Yield each linked point's link count and component root within the tile."""
    left, right, offset, points = _deserialize_tile(tile)
    n_points = len(points["node"])
    cum_weights = lengths_to_offsets(points["weight"])
    link_counts = np.zeros(n_points, np.int64) if offset else -points["weight"]
    roots = np.arange(n_points)
    for a, a_end, b, b_end in find_near_range_pairs(left, right, min_cosine):
        b, b_end = b + offset, b_end + offset
        link_counts += sum_range_coverage(
            n_points, a, a_end, cum_weights[b_end] - cum_weights[b]
        )
        if offset:
            link_counts += sum_range_coverage(
                n_points, b, b_end, cum_weights[a_end] - cum_weights[a]
            )
        linked_to_next = np.flatnonzero(
            sum_range_coverage(n_points, np.append(a, b), np.append(a_end, b_end) - 1)
        )
        roots = find_component_roots(
            n_points,
            roots[np.append(a, linked_to_next)],
            roots[np.append(b, linked_to_next + 1)],
        )[roots]
    summary = {
        "node": points["node"],
        "vector_hash": points["vector_hash"],
        "n_links": link_counts,
    }
    yield pa.record_batch(summary | {"root": points["node"][roots]}).filter(
        link_counts > 0
    )


def _list_pairs(tile: pa.Table, min_cosine: float) -> Iterator[pa.RecordBatch]:
    left, right, offset, points = _deserialize_tile(tile)
    for range_pairs in find_near_range_pairs(left, right, min_cosine):
        for a, b in expand_range_pairs(range_pairs):
            endpoints = np.stack([a, b + offset])[:, a < b + offset]
            yield pa.record_batch(
                list(np.sort(points["node"][endpoints], axis=0)), ["a", "b"]
            )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale rows to unit length. Prescaling by a power of two is exact and avoids overflow or underflow in squares."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
