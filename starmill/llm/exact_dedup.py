"""Exact deduplication by progressive refinement, using only built-in Spark functions.

Texts are grouped by length and then by a hash of their prefix. Only the remaining duplicate candidates are read again
and hashed in full. Every step counts with partial aggregation, so one heavily skewed group costs no more than many
small ones.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.llm.tables import flag_possible_matches, store, text_bytes
from starmill.operators.joins import lookup_join
from starmill.storage.scratch import working_folder

PREFIX_BYTES = 256


def mark_exact_copies(docs: DataFrame, prefix_bytes: int = PREFIX_BYTES) -> DataFrame:
    """Return every row without its text, adding ``keep_id``, ``group_size`` and ``kept`` for its duplicate group.

    The largest ``doc_id`` in each group is kept, with null ids ranked last. Null texts are treated as empty. Repeated
    rows are each counted and get the same result. Other columns are passed through unless their names collide with
    an output column.
    """
    rows = _with_digests(docs, prefix_bytes).select(
        F.col("row").dropFields("text").alias("row"), "digest"
    )
    rows = store(rows).rows
    hashed = rows.filter("digest IS NOT NULL")
    groups = hashed.groupBy("digest").agg(
        F.max("row.doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    singletons = rows.filter("digest IS NULL").selectExpr(
        "*", "row.doc_id AS keep_id", "1L AS group_size"
    )
    marked = (
        F.col("row")
        .withField("keep_id", F.col("keep_id"))
        .withField("group_size", F.col("group_size"))
        .withField("kept", F.expr("row.doc_id <=> keep_id"))
    )
    return (
        lookup_join(hashed, groups, "digest", "inner")
        .unionByName(singletons)
        .select(marked.alias("row"))
        .select("row.*")
    )


def drop_exact_copies(docs: DataFrame, prefix_bytes: int = PREFIX_BYTES) -> DataFrame:
    """Deduplicate by text, returning the row with the largest ``doc_id`` unchanged, and only once if it is repeated."""
    rows = _with_digests(docs, prefix_bytes)
    # Spark also applies the rank limit before the shuffle, so each task sends at most one row per digest.
    dedup_window = Window.partitionBy("digest").orderBy(
        F.desc("row.doc_id"), F.to_json(F.col("row").dropFields("text"))
    )
    deduplicated = (
        rows.filter("possible")
        .withColumn("rank", F.row_number().over(dedup_window))
        .filter("rank = 1")
    )
    return (
        rows.filter("NOT possible").select("row.*").union(deduplicated.select("row.*"))
    )


def _with_digests(docs: DataFrame, prefix_bytes: int) -> DataFrame:
    """Flag each ``row`` that is a ``possible`` duplicate by length and prefix, and compute a ``digest`` for those."""
    rows = docs.select(
        F.struct("*").alias("row"),
        text_bytes(),
        F.length(text_bytes()).alias("length"),
        F.xxhash64(F.substring(text_bytes(), 1, prefix_bytes)).alias("prefix"),
    )
    with working_folder(docs.sparkSession, "copies") as work_dir:
        blocking_keys = store(rows.select("length", "prefix"), work_dir).rows
        same_length = lookup_join(
            blocking_keys,
            _find_duplicate_keys(blocking_keys, "length"),
            "length",
            "semi",
        )
        same_prefix = store(_find_duplicate_keys(same_length, "length", "prefix")).rows
    flagged = flag_possible_matches(rows, same_prefix, ["length", "prefix"])
    return flagged.select(
        "row",
        "possible",
        F.when(F.col("possible"), F.unhex(F.sha2("text", 256))).alias("digest"),
    )


def _find_duplicate_keys(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).count().filter("count > 1").drop("count")
