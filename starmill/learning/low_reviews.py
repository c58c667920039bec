"""Predict low review scores from review text and delivery features."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.text import words
from starmill.functions.times import parse_time
from starmill.learning.training import TRAINING_END, fit_and_save, is_before
from starmill.operators.joins import lookup_join
from starmill.plans.cleaning import delivery_days
from starmill.plans.marketplace import (
    DELIVERED,
    PROMISED,
    PURCHASED,
    Marketplace,
    delay_days,
)
from starmill.schema import LOW_SCORE_THRESHOLD, REVIEW_COMMENTS
from starmill.storage.scratch import materialize, scratch_folder

HASHED_FEATURES = 2**16


def predict_low_reviews(
    spark: SparkSession,
    data_dir: str,
    training_end: date = TRAINING_END,
    location: str | None = None,
) -> DataFrame:
    """Return the low-score label and predicted probability for each review created on or after ``training_end``.

    Trains a logistic regression on the comment tokens and delivery features of earlier reviews and saves it to
    ``location`` (a scratch directory by default). If the training set is empty or has a single class, every review
    is assigned the training set's smoothed low-score rate instead.
    """
    reviews = materialize(
        _build_review_features(Marketplace(spark, data_dir), training_end), "reviews"
    )
    train_df = reviews.filter("is_past")
    test_df = reviews.filter("NOT is_past")
    num_low, num_train = train_df.agg(F.count_if("is_low"), F.count("*")).first()
    if num_low in (0, num_train):
        return test_df.select(
            "review_id",
            "is_low",
            F.lit((num_low + 1) / (num_train + 2)).alias("low_probability"),
        )
    stages = [
        HashingTF(
            inputCol="clues",
            outputCol="features",
            numFeatures=HASHED_FEATURES,
            binary=True,
        ),
        LogisticRegression(
            regParam=2 / num_train, standardization=False, maxIter=30, tol=1e-4
        ),
    ]
    labeled_df = train_df.withColumn("label", F.col("is_low").cast("double"))
    model = fit_and_save(
        stages, labeled_df, location or scratch_folder(spark, "review-model")
    )
    low_probability = vector_to_array(F.col("probability"))[1]
    return model.transform(test_df).select(
        "review_id", "is_low", low_probability.alias("low_probability")
    )


def tokenize_comment() -> Column:
    """Return the distinct tokens in a review's title and message."""
    return F.array_distinct(words(F.concat_ws(" ", *REVIEW_COMMENTS)))


def is_low_score() -> Column:
    return F.col("review_score") <= LOW_SCORE_THRESHOLD


def _build_review_features(market: Marketplace, training_end: date) -> DataFrame:
    """Build the feature tokens (``clues``) for each review that has a creation date.

    Delivery features are encoded as ``name=value`` so they cannot collide with comment tokens.
    """
    is_past = is_before(parse_time("review_creation_date"), training_end).alias(
        "is_past"
    )
    reviews = market.scored_reviews(is_past, tokenize_comment().alias("words")).filter(
        "is_past IS NOT NULL"
    )
    features = {
        "status": F.col("order_status"),
        "delay": _bucketize_days(delay_days()),
        "days": _bucketize_days(delivery_days()),
    }
    tokens = F.concat(
        "words",
        F.array(
            *(F.concat_ws("", F.lit(f"{name}="), col) for name, col in features.items())
        ),
    )
    return lookup_join(
        reviews, market.current_orders(PURCHASED, DELIVERED, PROMISED), "order_id"
    ).select(
        "review_id", "is_past", is_low_score().alias("is_low"), tokens.alias("clues")
    )


def _bucketize_days(days: Column) -> Column:
    """Bucket a signed day count on an asinh scale, so buckets widen with distance from zero."""
    return F.rint(2 * F.asinh(days)).cast("int").cast("string")
