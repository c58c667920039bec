"""Connected components for graphs of any size and topology."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.joins import lookup_join
from starmill.operators.kernels import local_roots
from starmill.storage.scratch import materialize, materialize_if_nonempty


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in the edge list (``a``, ``b``) with its ``component``, identified by a member node.

    Each iteration contracts nodes with their neighbours, producing a smaller graph with the same connectivity.
    Representatives are chosen by a new random ranking each time, so every iteration eliminates a constant fraction of
    the nodes and even a long chain converges in a logarithmic number of iterations.
    """
    mappings = []
    while edges is not None:
        roots = materialize(_local_roots(edges, seed=len(mappings)), "roots")
        mapping = roots.groupBy("node").agg(
            F.min(F.struct("rank", "root"))["root"].alias("component")
        )
        mappings.append(mapping)
        contracted = lookup_join(roots, mapping, "node", "inner").where(
            "root != component"
        )
        edges = materialize_if_nonempty(
            contracted.selectExpr("root AS a", "component AS b").distinct(), "links"
        )
    components = mappings.pop()
    for mapping in reversed(mappings):
        joined = lookup_join(
            mapping, components.toDF("component", "final"), "component"
        )
        component = F.coalesce("final", "component").alias("component")
        components = materialize(joined.select("node", component), "components")
    return components


def _local_roots(edges: DataFrame, seed: int) -> DataFrame:
    """Co-locate each node's edges and find roots per batch. Range partitioning spreads high-degree nodes over tasks."""
    symmetric_edges = edges.select("a", "b").union(edges.select("b", "a"))
    node_type = dict(edges.dtypes)["a"]
    schema = f"node {node_type}, root {node_type}, rank bigint"
    return (
        symmetric_edges.repartitionByRange("a", "b")
        .sortWithinPartitions("a")
        .mapInPandas(
            lambda batches: (local_roots(batch, seed) for batch in batches), schema
        )
    )
