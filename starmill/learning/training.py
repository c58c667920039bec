"""Shared model training utilities."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions import ColumnOrName
from starmill.functions.times import as_date

# Default training cutoff: models train on data before this date and score data on or after it.
TRAINING_END = date(2023, 10, 1)


def is_before(timestamp: ColumnOrName, cutoff: date) -> Column:
    return as_date(timestamp) < F.lit(cutoff)


def fit_and_save(stages: list, train_df: DataFrame, path: str) -> PipelineModel:
    """Fit a pipeline, save it to a new directory and reload it, so that scoring and serving use the same model."""
    Pipeline(stages=stages).fit(train_df).save(path)
    return PipelineModel.load(path)
