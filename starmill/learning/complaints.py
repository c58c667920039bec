"""Language-agnostic extraction of complaint themes from low-score reviews, without a stop-word list."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.functions.aggregates import sum_or_zero
from starmill.learning.low_reviews import tokenize_comment, is_low_score
from starmill.operators.dedup import keep_first, top_per_group
from starmill.operators.frames import melt
from starmill.operators.joins import lookup_join
from starmill.operators.running import running_totals
from starmill.plans.marketplace import Marketplace
from starmill.storage.scratch import materialize, materialize_if_nonempty

TOP_WORDS_PER_THEME = 6
UNASSIGNED_THEME = 0
UNASSIGNED_NAME = "unassigned"

# Thresholds for a complaint word: its frequency in low-score comments relative to other comments (lift), and the
# number of standard deviations by which it exceeds the count expected by chance (z-score).
MIN_WORD_LIFT = 2
MIN_WORD_Z_SCORE = 3

# Two word clusters can merge if their ratio of observed to expected co-occurrences exceeds this threshold.
MIN_AFFINITY = 1.25


def review_complaint_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the themes of low-score comments, and count each theme's reviews for every seller and category.

    A theme is a cluster of co-occurring complaint words, named after the most frequent ones. Each comment is assigned
    the most common theme among its complaint words, falling back to theme 0, ``unassigned``. ``subject_share`` is the
    theme's share of the complaints about a seller or category, and ``lift`` divides that by its overall share.
    """
    market = Marketplace(spark, data_dir)
    comments = market.scored_reviews(tokenize_comment().alias("words")).filter(
        "size(words) > 0"
    )
    comments = materialize(comments.withColumn("is_low", is_low_score()), "comments")
    low_reviews = comments.filter("is_low")
    review_words = low_reviews.select(
        "review_id", F.explode(F.array_distinct("words")).alias("word")
    )
    review_words = materialize(
        lookup_join(review_words, find_complaint_words(comments), "word", "semi"),
        "uses",
    )
    clusters = cluster_words(review_words, low_reviews.count())
    labels = (
        lookup_join(review_words, clusters, "word")
        .groupBy("review_id")
        .agg(F.mode("label", deterministic=True).alias("label"))
    )
    review_themes = lookup_join(
        low_reviews.join(labels, "review_id", "left"),
        _summarise_themes(clusters),
        "label",
    )
    review_themes = review_themes.fillna(
        {"theme": UNASSIGNED_THEME, "top_words": UNASSIGNED_NAME}
    )
    complaints = review_themes.groupBy("order_id", "theme", "top_words").agg(
        F.count("*").alias("reviews")
    )
    complaints = materialize(complaints, "complaints")
    theme_counts = complaints.groupBy("theme", "top_words").agg(
        F.sum("reviews").alias("theme_reviews")
    )
    share = F.col("review_count") / F.sum("review_count").over(
        Window.partitionBy("subject_kind", "subject")
    )
    return lookup_join(
        _complaints_by_subject(market, complaints.drop("top_words")),
        theme_counts,
        "theme",
    ).select(
        *theme_counts.columns,
        "subject_kind",
        "subject",
        "review_count",
        share.alias("subject_share"),
        (
            share * complaints.agg(F.sum("reviews")).scalar() / F.col("theme_reviews")
        ).alias("lift"),
    )


def find_complaint_words(comments: DataFrame) -> DataFrame:
    """Return each ``word`` that is significantly overrepresented in low-score comments."""
    n_words, is_low = F.size("words"), F.col("is_low")
    low_total, other_total = comments.agg(
        sum_or_zero(F.when(is_low, n_words)) + 1,
        sum_or_zero(F.when(~is_low, n_words)) + 1,
    ).first()
    word_counts = (
        comments.select(is_low, F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count_if(is_low).alias("low"), F.count_if(~is_low).alias("other"))
    )
    n_low = F.col("low")
    n_other = F.col("other")
    base_rate = low_total / (low_total + other_total)
    # Subtract one occurrence, since the normal approximation overstates the significance of rare words.
    z_score = (n_low - 1 - (n_low + n_other) * base_rate) / F.sqrt(
        (n_low + n_other) * base_rate * (1 - base_rate)
    )
    is_complaint_word = (n_low / low_total >= MIN_WORD_LIFT * n_other / other_total) & (
        z_score >= MIN_WORD_Z_SCORE
    )
    return word_counts.filter(is_complaint_word).select("word")


def cluster_words(review_words: DataFrame, n_comments: int) -> DataFrame:
    """Cluster words by co-occurrence, returning each ``word`` with its comment count (``size``) and cluster ``label``.

    ``review_words`` should already be materialized. Each word starts in its own cluster. In each iteration, a comment
    links its clusters to the largest of them, and a cluster merges into the larger one with which it has the most links
    above the expected count. Word pairs are never enumerated, so an iteration is linear in the size of
    ``review_words``. Iteration stops when no clusters merge.
    """
    clusters = (
        review_words.groupBy("word")
        .agg(F.count("*").alias("size"))
        .withColumn("label", F.col("word"))
    )
    review_clusters = review_words.withColumnRenamed("word", "label")
    while (
        merges := materialize_if_nonempty(
            _find_cluster_merges(review_clusters, n_comments), "moves"
        )
    ) is not None:
        new_label = F.coalesce("leader", "label")
        clusters = materialize(
            lookup_join(clusters, merges, "label")
            .withColumn("label", new_label)
            .drop("leader"),
            "words",
        )
        review_clusters = materialize(
            lookup_join(review_words, clusters, "word")
            .select("label", "review_id")
            .distinct(),
            "present",
        )
    return clusters


def _find_cluster_merges(review_clusters: DataFrame, n_comments: int) -> DataFrame:
    with_sizes = lookup_join(
        review_clusters,
        review_clusters.groupBy("label").agg(F.count("*").alias("size")),
        "label",
        "inner",
    )
    top_clusters = with_sizes.groupBy("review_id").agg(
        F.max(F.struct("size", "label")).alias("leader")
    )
    links = (
        lookup_join(with_sizes, top_clusters, "review_id", "inner")
        .groupBy("label", "size", "leader")
        .count()
    )
    expected_count = F.col("size") / max(n_comments, 1) * F.col("leader.size")
    candidates = links.filter(
        F.expr("label != leader.label")
        & (F.col("count") > MIN_AFFINITY * expected_count)
    )
    return keep_first(
        candidates, ["label"], [expected_count - F.col("count"), "leader"]
    ).selectExpr("label", "leader.label leader")


def _summarise_themes(clusters: DataFrame) -> DataFrame:
    """Return each cluster ``label`` with its ``top_words`` and a ``theme`` id, from 1 in descending frequency."""
    top_words = top_per_group(
        clusters, ["label"], [F.desc("size"), "word"], TOP_WORDS_PER_THEME
    )
    theme_name = F.array_join(
        F.sort_array(F.collect_list(F.struct("rank_no", "word")))["word"], " "
    )
    themes = top_words.groupBy("label").agg(
        theme_name.alias("top_words"), F.sum("size").alias("size")
    )
    ranked_themes, _ = running_totals(
        themes, [F.desc("size"), "label"], {"theme": F.lit(1)}
    )
    return ranked_themes.select("label", "top_words", F.col("theme").cast("int"))


def _complaints_by_subject(market: Marketplace, complaints: DataFrame) -> DataFrame:
    """Count each review once per seller and category in its order. Orders without lines use the unknown category."""
    order_lines = market.lines.select("order_id", "product_id", "seller_id")
    unmatched = complaints.join(
        order_lines.select("order_id").distinct(), "order_id", "anti"
    )
    lines = lookup_join(order_lines, complaints, "order_id", "inner").unionByName(
        unmatched, allowMissingColumns=True
    )
    subject_columns = {"seller": F.col("seller_id"), "category": F.col("category")}
    subjects = melt(
        market.with_category(lines),
        complaints.columns,
        subject_columns,
        "subject_kind",
        "subject",
    )
    subjects = subjects.filter("subject IS NOT NULL").distinct()
    return subjects.groupBy("theme", "subject_kind", "subject").agg(
        F.sum("reviews").alias("review_count")
    )
