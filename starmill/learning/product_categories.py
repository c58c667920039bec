"""Predict product categories from numeric product attributes."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.text import trim_lower
from starmill.plans.marketplace import Marketplace
from starmill.schema import PRODUCT_MEASURES, PRODUCTS, TEXT
from starmill.storage.scratch import materialize


def predict_product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each product that is uncategorized or was added after the initial load.

    Trains Gaussian naive Bayes in a single pass on the log-scaled (asinh) features of the categorized products in
    the initial load. Missing values are imputed with the training set mean.
    """
    market = Marketplace(spark, data_dir)
    first_load = market.raw(PRODUCTS).agg(F.min("load_no")).scalar()
    category = trim_lower("product_category_name")
    products = market.products.select(
        "product_id",
        category.alias("known_category"),
        (category.isNotNull() & (F.col("load_no") == first_load)).alias("is_example"),
        *(F.asinh(col_name).alias(col_name) for col_name in PRODUCT_MEASURES),
    )
    products = materialize(products, "products")
    num_train, *means = (
        products.filter("is_example")
        .agg(F.count("*"), *map(F.avg, PRODUCT_MEASURES))
        .first()
    )
    products = products.fillna(
        {col_name: mean or 0.0 for col_name, mean in zip(PRODUCT_MEASURES, means)}
    )
    inference_df = products.filter("NOT is_example")
    if num_train:
        inference_df = _classify(inference_df, examples=products.filter("is_example"))
    else:
        inference_df = inference_df.withColumn(
            "predicted_category", F.lit(None).cast(TEXT)
        )
    return inference_df.select("product_id", "known_category", "predicted_category")


def _classify(products: DataFrame, examples: DataFrame) -> DataFrame:
    stages = [
        StringIndexer(inputCol="category", outputCol="label"),
        VectorAssembler(inputCols=list(PRODUCT_MEASURES), outputCol="features"),
        NaiveBayes(modelType="gaussian", probabilityCol="", rawPredictionCol=""),
    ]
    model = Pipeline(stages=stages).fit(
        examples.withColumnRenamed("known_category", "category")
    )
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_category",
        labels=model.stages[0].labels,
    )
    return label_decoder.transform(model.transform(products))
