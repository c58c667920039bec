"""A random forest trained with MLlib and evaluated as a plain SQL expression.

Unlike a model's ``transform``, an expression can score array elements without exploding them into rows.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Row

from starmill.storage.scratch import working_folder


@dataclass(frozen=True)
class Forest:
    """A random forest stored as one SQL template per tree, with ``{0}`` as the placeholder for the feature struct."""

    trees: tuple[str, ...]

    def probability(self, features: str) -> str:
        return f"({' + '.join(self.trees).format(features)}) / {len(self.trees)}"


def fit_forest(
    examples: DataFrame, label_col: str, n_trees: int, max_depth: int
) -> Forest:
    """Learn the 0/1 column ``label`` from all other columns, which must be numbers and not null."""
    spark = examples.sparkSession
    feature_cols = [name for name in examples.columns if name != label_col]
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        examples
    )
    classifier = RandomForestClassifier(
        labelCol=label_col,
        numTrees=n_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="0.5",
        seed=1,
    )
    with working_folder(spark, "forest") as model_dir:
        classifier.fit(assembled).save(model_dir)
        node_rows = (
            spark.read.parquet(f"{model_dir}/data")
            .select("treeID", "nodeData.*")
            .collect()
        )
    nodes = {(node["treeID"], node["id"]): node for node in node_rows}
    return Forest(
        tuple(
            _tree_to_sql(nodes, tree_id, 0, feature_cols) for tree_id in range(n_trees)
        )
    )


def _tree_to_sql(
    nodes: Mapping[tuple[int, int], Row],
    tree_id: int,
    node_id: int,
    feature_cols: list[str],
) -> str:
    node = nodes[tree_id, node_id]
    if node["leftChild"] < 0:
        class_counts = node["impurityStats"]
        return f"{sum(class_counts[1:]) / max(sum(class_counts), 1):.4f}D"
    split = node["split"]
    left, right = (
        _tree_to_sql(nodes, tree_id, node[side], feature_cols)
        for side in ("leftChild", "rightChild")
    )
    return f"if({{0}}.{feature_cols[split['featureIndex']]} <= {split['leftCategoriesOrThreshold'][0]!r}D, {left}, {right})"
