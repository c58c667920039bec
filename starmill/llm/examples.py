"""Sample labelled documents for classifier training."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.llm.tables import doc_id, sample_by_hash, store, text_bytes
from starmill.operators.frames import create_local_df
from starmill.operators.joins import lookup_join
from starmill.storage.scratch import working_folder


def is_held_out() -> Column:
    """Flag a deterministic third of the documents as an evaluation-only holdout set. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_cols: Sequence[str],
    max_examples: int,
    max_bytes: int,
) -> DataFrame:
    """Sample up to ``max_examples`` distinct, untruncated texts totalling at most ``max_bytes``.

    The result has ``key``, ``text`` and ``labels``, an array of the 0/1 values in ``label_cols``. Other values are
    treated as null, texts with only null labels are dropped, and conflicting labels resolve to 1. Texts are taken in
    hash order, so the sample does not depend on partitioning or row order.
    """
    label_values = [
        F.when(F.col(name).cast("int").isin(0, 1), F.col(name).cast("int"))
        for name in label_cols
    ]
    doc_labels = labels.groupBy(doc_id()).agg(
        F.array(*map(F.max, label_values)).alias("labels")
    )
    texts = docs.select(doc_id(), text_bytes(), F.xxhash64(text_bytes()).alias("key"))
    metadata = lookup_join(
        texts.select("doc_id", "key", F.length("text").alias("size")),
        doc_labels,
        "doc_id",
        "inner",
    )
    candidates = (
        metadata.filter(
            F.array_max("labels").isNotNull() & (F.col("size") <= max_bytes)
        )
        .groupBy("key", "size")
        .agg(
            F.array(*(F.max(F.col("labels")[i]) for i in range(len(label_cols)))).alias(
                "labels"
            )
        )
    )
    with working_folder(docs.sparkSession, "examples") as work_dir:
        sample = sample_by_hash(store(candidates, work_dir), F.col("key"), max_examples)
    cumulative_bytes = accumulate(row["size"] for row in sample)
    within_budget = [
        (row["key"], row["labels"])
        for row, total in zip(sample, cumulative_bytes, strict=True)
        if total <= max_bytes
    ]
    selected = create_local_df(
        docs.sparkSession, within_budget, {"key": "bigint", "labels": "array<int>"}
    )
    return texts.drop("doc_id").join(F.broadcast(selected), "key").distinct()
