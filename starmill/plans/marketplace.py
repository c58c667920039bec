"""Business entities shared by quality checks, reports and predictions, built from all loads of an extract."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill import schema
from starmill.functions import ColumnOrName
from starmill.functions.geo import is_valid_coordinate
from starmill.functions.text import trim_upper
from starmill.functions.times import as_date
from starmill.operators.dedup import keep_first, latest_load_order
from starmill.operators.joins import lookup_join
from starmill.operators.nulls import all_not_null
from starmill.plans import cleaning, models
from starmill.schema import Source
from starmill.sources.extract import read_source
from starmill.storage.scratch import materialize

# Column names of the five order lifecycle timestamps.
PURCHASED, APPROVED, HANDED_OVER, DELIVERED, PROMISED = schema.ORDERS.times


def delay_days() -> Column:
    """Return the calendar days from estimated to actual delivery, negative for early deliveries."""
    return F.datediff(as_date(DELIVERED), as_date(PROMISED))


class Marketplace:
    """Lazy views with one row per non-null key. Spark prunes any columns that a job does not use."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._data_dir = data_dir

    def raw(self, source: Source) -> DataFrame:
        """Read the source's raw rows."""
        return read_source(self._spark, self._data_dir, source)

    def keyed(self, source: Source) -> DataFrame:
        """Return the source rows whose key columns are all non-null."""
        return self.raw(source).filter(all_not_null(source.key))

    @cached_property
    def customers(self) -> DataFrame:
        """The first row with a buyer id for each customer. The state is the only normalized address field."""
        with_buyer = self.raw(schema.CUSTOMERS).filter(
            all_not_null(schema.CUSTOMERS.required)
        )
        return keep_first(with_buyer, schema.CUSTOMERS.key).withColumn(
            "customer_state", trim_upper("customer_state")
        )

    @cached_property
    def sellers(self) -> DataFrame:
        """The first row per seller. The state is the only normalized address field."""
        sellers = keep_first(self.keyed(schema.SELLERS), schema.SELLERS.key)
        return sellers.withColumn("seller_state", trim_upper("seller_state"))

    @cached_property
    def products(self) -> DataFrame:
        """The first row per product, without imputation."""
        return keep_first(self.keyed(schema.PRODUCTS), schema.PRODUCTS.key)

    @cached_property
    def translations(self) -> DataFrame:
        return models.translations(cleaning.categories(self.raw(schema.CATEGORIES)))

    def dated_orders(self, *ts_cols: str) -> DataFrame:
        """Return the customer id, purchase timestamp and additional ``ts_cols`` from each order's first row.

        Orders whose first row has no valid purchase timestamp are dropped.
        """
        df = self.keyed(schema.ORDERS).select(
            "row_seq", "order_id", "customer_id", PURCHASED, *ts_cols
        )
        orders = keep_first(
            cleaning.parse_timestamps(df, [PURCHASED, *ts_cols]), schema.ORDERS.key
        )
        return orders.filter(all_not_null([PURCHASED])).drop("row_seq")

    def current_orders(self, *ts_cols: str) -> DataFrame:
        """Return each order's customer id, status and parsed ``ts_cols`` from its latest load."""
        orders = keep_first(
            cleaning.parse_timestamps(self.keyed(schema.ORDERS), ts_cols),
            schema.ORDERS.key,
            latest_load_order(),
        )
        return orders.select("order_id", "customer_id", "order_status", *ts_cols)

    @cached_property
    def buyer_orders(self) -> DataFrame:
        """``dated_orders`` inner-joined to customers to add the buyer id and customer state."""
        buyers = self.customers.select(
            "customer_id", "customer_unique_id", "customer_state"
        )
        return lookup_join(self.dated_orders(), buyers, "customer_id", "inner")

    @cached_property
    def lines(self) -> DataFrame:
        """Cleaned order lines, keeping the first row with a product id per key. Each line represents one unit."""
        return keep_first(
            cleaning.order_items(self.keyed(schema.ORDER_ITEMS)), schema.ORDER_ITEMS.key
        )

    def sales(self, orders: DataFrame | None = None) -> DataFrame:
        """Inner-join order lines to ``orders`` (default: ``dated_orders``), regardless of order status."""
        return lookup_join(
            self.lines,
            self.dated_orders() if orders is None else orders,
            "order_id",
            "inner",
        )

    def with_category(self, df: DataFrame) -> DataFrame:
        """Add the product ``category``, using ``unknown`` for null categories and unmatched products."""
        joined = lookup_join(
            df,
            self.products.select("product_id", "product_category_name"),
            "product_id",
        )
        return joined.withColumn("category", cleaning.category_or_unknown()).drop(
            "product_category_name"
        )

    @cached_property
    def payments(self) -> DataFrame:
        return cleaning.payments(
            keep_first(self.keyed(schema.ORDER_PAYMENTS), schema.ORDER_PAYMENTS.key)
        )

    def reviews(self, *columns: ColumnOrName) -> DataFrame:
        """Return the order id, score and additional ``columns`` from each review's first raw row.

        Columns are projected before deduplication, so long comments are shuffled only when requested.
        """
        df = self.keyed(schema.ORDER_REVIEWS).select(
            "row_seq", "review_id", "order_id", "review_score", *columns
        )
        return keep_first(df, schema.ORDER_REVIEWS.key)

    def scored_reviews(self, *columns: ColumnOrName) -> DataFrame:
        """Return the ``reviews`` with a valid score."""
        return self.reviews(*columns).filter(
            F.col("review_score").between(*schema.REVIEW_SCORE_RANGE)
        )

    @cached_property
    def points(self) -> DataFrame:
        """Geolocation rows with a zip prefix and valid coordinates, as ``zip_code_prefix``, ``lat`` and ``lng``."""
        points = self.raw(schema.GEOLOCATION).selectExpr(
            "geolocation_zip_code_prefix AS zip_code_prefix",
            "geolocation_lat AS lat",
            "geolocation_lng AS lng",
        )
        return points.filter(
            all_not_null(["zip_code_prefix"]) & is_valid_coordinate("lat", "lng")
        )

    @cached_property
    def zip_positions(self) -> DataFrame:
        """The centroid of each zip prefix's ``points``, materialized so Spark has size statistics for join planning."""
        centroids = self.points.groupBy("zip_code_prefix").agg(
            F.avg("lat").alias("lat"), F.avg("lng").alias("lng")
        )
        return materialize(centroids, "zip-positions")

    def with_position(self, df: DataFrame, entity: str) -> DataFrame:
        """Add ``<entity>_lat`` and ``<entity>_lng`` by joining zip centroids on ``<entity>_zip_code_prefix``."""
        centroids = self.zip_positions.toDF(
            *(f"{entity}_{column}" for column in self.zip_positions.columns)
        )
        return lookup_join(df, centroids, f"{entity}_zip_code_prefix")
