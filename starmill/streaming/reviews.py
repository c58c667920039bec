"""Count review scores from a stream in which edits supersede earlier versions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.functions.times import is_in_dates, month_start, parse_time
from starmill.operators.dedup import keep_first, latest_load_order
from starmill.operators.upsert import UNCHANGED, UPDATED
from starmill.schema import ORDER_REVIEWS, REAL, REVIEW_SCORE_RANGE, TEXT, WHOLE
from starmill.storage.store import TableStore
from starmill.streaming.stream import (
    DEFAULT_TRIGGER,
    TriggerOptions,
    TableStream,
    keep_first_by_key,
    on_stored_copy,
)

VERSIONS = "review_versions"
SCORE_COUNTS = "review_score_counts"
VERSION_COLUMNS = {
    "review_id": TEXT,
    "review_month": "date",
    "review_score": WHOLE,
    "precedence": "struct<load_age:bigint,row_seq:bigint>",
}
SCORE_COUNT_COLUMNS = {
    "review_month": "date",
    "review_score": "int",
    "review_count": WHOLE,
    "month_share": REAL,
}


def stream_review_scores(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    pace: TriggerOptions = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain the count and share of each score per creation month, using the latest version of each review."""
    stream = TableStream(spark, data_dir, location, pace)
    stream.store.create(VERSIONS, VERSION_COLUMNS, partition_by=["review_month"])
    stream.store.create(SCORE_COUNTS, SCORE_COUNT_COLUMNS)
    reviews = stream.source(ORDER_REVIEWS).select(
        "review_id",
        month_start(parse_time("review_creation_date")).alias("review_month"),
        "review_score",
        F.struct(*latest_load_order()).alias("precedence"),
    )
    # The collect_set state is bounded by the number of distinct months, regardless of how many versions a review has.
    stream.run(
        keep_first_by_key(
            reviews, ORDER_REVIEWS.key, F.collect_set("review_month").alias("months")
        ),
        _update_score_counts,
    )
    return stream.store.read(SCORE_COUNTS)


@on_stored_copy
def _update_score_counts(store: TableStore, batch: DataFrame) -> None:
    """Add new review versions to the counts and retract superseded ones, even if the new version is invalid.

    Stored versions are read only for updated reviews, with partitions pruned to the months they have appeared in.
    """
    current = batch.filter(F.col("outcome") != UNCHANGED)
    updated = batch.filter(F.col("outcome") == UPDATED)
    months = [
        month for (month,) in updated.select(F.explode("months")).distinct().collect()
    ]
    stored_versions = store.read(VERSIONS).filter(
        is_in_dates("review_month", months and [*months, None])
    )
    superseded = keep_first(
        stored_versions.join(updated, "review_id", "semi"),
        ORDER_REVIEWS.key,
        ["precedence"],
    )
    store.append(VERSIONS, current)
    counts_with_deltas = (
        store.read(SCORE_COUNTS)
        .select("review_month", "review_score", "review_count")
        .union(current.selectExpr("review_month", "review_score", "1"))
        .union(superseded.selectExpr("review_month", "review_score", "-1"))
    )
    counts = (
        counts_with_deltas.filter(
            F.isnotnull("review_month")
            & F.col("review_score").between(*REVIEW_SCORE_RANGE)
        )
        .groupBy("review_month", "review_score")
        .agg(F.sum("review_count").alias("review_count"))
        .filter("review_count > 0")
    )
    month_share = F.col("review_count") / F.sum("review_count").over(
        Window.partitionBy("review_month")
    )
    store.overwrite(SCORE_COUNTS, counts.withColumn("month_share", month_share))
