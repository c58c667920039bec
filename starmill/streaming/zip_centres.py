"""Incrementally update the centroid of each zip code prefix from a stream of geolocation points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.functions.aggregates import first_non_null
from starmill.functions.numbers import nan_to_null
from starmill.functions.text import ascii_fold
from starmill.operators.upsert import INSERTED, UPDATED
from starmill.schema import GEOLOCATION, TEXT, WHOLE
from starmill.storage.store import TableStore
from starmill.streaming.stream import (
    DEFAULT_TRIGGER,
    TriggerOptions,
    TableStream,
    group_by_key,
    is_new,
    upsert_changes,
)

CENTRES = "zip_centres"
CENTRE_COLUMNS = {
    "geolocation_zip_code_prefix": TEXT,
    "point_count": WHOLE,
    **GEOLOCATION.columns,
}


def stream_zip_centres(
    spark: SparkSession,
    data_dir: str,
    location: str | None = None,
    pace: TriggerOptions = DEFAULT_TRIGGER,
) -> DataFrame:
    """Maintain the point count, mean coordinates, and first non-null city and state for each zip code prefix.

    The state store holds one row of running sums and counts per prefix, so earlier points are never reread.
    """
    stream = TableStream(spark, data_dir, location, pace)
    stream.store.create(CENTRES, CENTRE_COLUMNS, GEOLOCATION.ids)
    centres = group_by_key(stream.source(GEOLOCATION), *GEOLOCATION.ids).agg(
        F.count("*").alias("point_count"),
        *(
            F.avg(nan_to_null(name)).alias(name)
            for name in ("geolocation_lat", "geolocation_lng")
        ),
        *(
            first_non_null(name).alias(name)
            for name in ("geolocation_city", "geolocation_state")
        ),
        F.when(is_new(), INSERTED).otherwise(UPDATED).alias("outcome"),
    )
    stream.run(centres, _upsert_centres)
    return stream.store.read(CENTRES)


def _upsert_centres(store: TableStore, centres: DataFrame) -> None:
    upsert_changes(
        store,
        CENTRES,
        centres.withColumn("geolocation_city", ascii_fold("geolocation_city")),
    )
