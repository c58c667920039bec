"""Find connected components of matching members in groups of any size, without enumerating all pairs."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.llm.tables import store
from starmill.operators.components import connected_components
from starmill.operators.joins import lookup_join

# Graphs with up to this many edges (16 MB) are resolved in a single task.
EDGES_PER_TASK = 2**20
EDGES_PER_BATCH = 2**16

# Takes a tile's payloads and returns a predicate that tests one member against several others, by index in the tile.
Matcher = Callable[[list[bytes]], Callable[[int, np.ndarray], np.ndarray]]


def label_components_by_min_node(
    edges: DataFrame, work_dir: str, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with the smallest node in its connected ``component``."""
    distinct_edges = store(
        edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct(),
        work_dir,
    )
    if distinct_edges.count <= edges_per_task:
        return store(
            distinct_edges.rows.coalesce(1).mapInArrow(
                _resolve_local_components, "node long, component long"
            ),
            work_dir,
        ).rows
    labelled = connected_components(distinct_edges.rows).withColumnRenamed(
        "component", "name"
    )
    min_nodes = labelled.groupBy("name").agg(F.min("node").alias("component"))
    return store(
        lookup_join(labelled, min_nodes, "name", "inner").drop("name"), work_dir
    ).rows


def find_component_roots(n_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each node in ``range(n_nodes)``, return the smallest node connected to it by the edges ``a``-``b``."""
    parent = np.arange(n_nodes)
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent != parent[parent]).any():
            parent = parent[parent]
    return parent


def build_match_edges(
    members: DataFrame,
    payloads: DataFrame,
    matcher: Matcher,
    block_weight: int,
    work_dir: str,
) -> DataFrame:
    """Return enough edges ``a``-``b`` to give the same connected components as all matching pairs within groups.

    ``members`` has ``group``, ``node`` and ``weight``, and ``payloads`` has ``node`` and the ``payload`` passed to the
    matcher; both are read several times. Groups are split into blocks of about ``block_weight``, and a task holds
    one tile (a pair of blocks) at a time.

    The first pass compares only adjacent blocks. This fully resolves small groups and connects nearly all members of
    a large duplicate group at linear cost. Pairs within the group's largest component are then redundant, so the
    second pass compares only the members outside it against every block.
    """
    group_sizes = members.groupBy("group").agg(
        F.count("*").alias("size"), F.ceil(F.sum("weight") / block_weight).alias("n")
    )
    candidates = store(
        lookup_join(
            members, group_sizes.filter("size > 1").drop("size"), "group", "inner"
        ),
        work_dir,
        counting="n > 2",
    )
    adjacent_tiles_sql = "array_distinct(array(greatest(block - 1, 0), greatest(least(block, n - 2), 0)))"
    blocks = candidates.rows.withColumn(
        "block", F.expr("pmod(xxhash64(node, group), n)")
    )
    edges = _build_tile_edges(
        blocks.selectExpr("group", "node", f"explode({adjacent_tiles_sql}) AS tile"),
        payloads,
        matcher,
    )
    if not candidates.count:
        return edges
    edges = store(edges, work_dir).rows
    large_groups = lookup_join(
        candidates.rows.filter("n > 2"),
        label_components_by_min_node(edges, work_dir),
        "node",
    )
    large_groups = store(
        large_groups.withColumn("component", F.coalesce("component", "node")), work_dir
    ).rows
    return edges.union(
        _build_tile_edges(
            _remaining_tiles(large_groups, block_weight), payloads, matcher
        )
    )


def _remaining_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Build tiles for all block pairs except those entirely within the group's largest component (``core``)."""
    components = members.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    largest_components = components.groupBy("group").agg(
        F.expr("max(struct(weight, component)).component AS core"),
        F.expr(f"ceil(max(weight) / {block_weight}) AS inside"),
        F.expr(f"ceil((sum(weight) - max(weight)) / {block_weight}) AS outside"),
    )
    blocks = lookup_join(
        members, largest_components.filter("outside > 0"), "group", "inner"
    ).selectExpr(
        "group",
        "node",
        "if(component = core, outside + pmod(xxhash64(node), inside), pmod(xxhash64(node), outside)) AS block",
        "explode(sequence(0L, outside + if(component = core, 0, inside) - 1)) AS other",
    )
    tile_sql = "shiftleft(least(block, other), 32) + greatest(block, other) AS tile"
    return blocks.filter("block != other").selectExpr("group", "node", tile_sql)


def _build_tile_edges(
    tiles: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    return (
        lookup_join(tiles, payloads, "node", "inner")
        .select("group", "tile", "node", "payload")
        .repartition("group", "tile")
        .sortWithinPartitions("group", "tile", "node")
        .mapInArrow(partial(_match_tile_batches, matcher=matcher), "a long, b long")
    )


def _match_tile_batches(
    batches: Iterable[pa.RecordBatch], matcher: Matcher
) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    tiles = (
        zip(*tile, strict=True) for _, tile in groupby(rows, key=lambda row: row[:2])
    )
    edges = (
        (nodes[a], nodes[b])
        for _, _, nodes, payloads in tiles
        for a, b in _spanning_forest(len(nodes), matcher(list(payloads)))
    )
    while edge_batch := set(islice(edges, EDGES_PER_BATCH)):
        yield pa.record_batch(list(np.array(list(edge_batch), np.int64).T), ["a", "b"])


def _spanning_forest(
    n_nodes: int, matches: Callable[[int, np.ndarray], np.ndarray]
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest of the match graph, testing each node only against unvisited nodes."""
    unvisited, stack = np.arange(n_nodes), []
    while len(unvisited):
        if not stack:
            stack, unvisited = [unvisited[0]], unvisited[1:]
            continue
        node = stack.pop()
        is_match = matches(node, unvisited)
        neighbours, unvisited = unvisited[is_match].tolist(), unvisited[~is_match]
        stack += neighbours
        yield from ((node, neighbour) for neighbour in neighbours)


def _resolve_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_arrays := [np.stack([batch["a"], batch["b"]]) for batch in batches]:
        nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
        yield pa.record_batch(
            {
                "node": nodes,
                "component": nodes[
                    find_component_roots(len(nodes), *endpoints.reshape(2, -1))
                ],
            }
        )
