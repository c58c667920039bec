"""Write a file stream to tables with exactly-once semantics.

Streaming state, such as the first row per order, is kept in Spark's RocksDB state store, so each micro-batch looks up
only its own keys. The state also distinguishes inserts from updates, which avoids scanning the target table on write.
"""

import json
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from starmill.operators.frames import conform_to_schema
from starmill.operators.nulls import all_not_null
from starmill.operators.upsert import INSERTED, UNCHANGED, UPDATED
from starmill.schema import TEXT, Columns, Source, to_ddl
from starmill.session import changed_settings
from starmill.sources.extract import stored_columns, table_name
from starmill.storage.filesystem import FileSystem
from starmill.storage.parquet import read_parts, write_part
from starmill.storage.scratch import scratch_folder, working_folder
from starmill.storage.store import TableStore

# Keep state on disk and checkpoint only each batch's changes. A query captures these settings when it starts.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# In a streaming query, this is constant within a micro-batch and stable across replays.
BATCH_TIMESTAMP_EXPR = "current_timestamp()"

BatchHandler = Callable[[TableStore, DataFrame], None]

_start_lock = threading.Lock()


class CheckpointMismatchError(RuntimeError):
    """Raised when the tables are out of sync with the ``progress`` checkpoint, which would lose or duplicate rows."""


@dataclass(frozen=True)
class TriggerOptions:
    """Trigger and retention options for a file stream."""

    files_per_batch: int = 10_000
    interval: str | None = None
    """Trigger interval, such as ``5 minutes``. If unset, the query processes all available files and stops."""
    batches_kept: int = 100
    """Number of batches for which superseded table versions are retained for concurrent readers."""


DEFAULT_TRIGGER = TriggerOptions()


class TableStream:
    """Streams source tables from ``data_dir`` into ``store``, located at ``location`` or in a scratch directory."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        location: str | None,
        trigger_options: TriggerOptions,
    ):
        self.store = TableStore(spark, location or scratch_folder(spark, "stream"))
        self._data_dir = data_dir
        self._pace = trigger_options

    def read(self, name: str, columns: Columns) -> DataFrame:
        """Read a Parquet table as a stream. The braces make the path a glob, so it can match a file or a directory."""
        # Raise maxFileAge: by default, Spark ignores files more than a week older than the newest file.
        options = {
            "maxFilesPerTrigger": self._pace.files_per_batch,
            "maxFileAge": "100000d",
        }
        reader = self.store.spark.readStream.schema(to_ddl(columns)).options(**options)
        return reader.parquet(f"{self._data_dir}/{{{name}}}")

    def source(self, source: Source) -> DataFrame:
        """Read a source as a stream, dropping rows with null IDs."""
        return self.read(table_name(source), stored_columns(source)).filter(
            all_not_null(source.ids)
        )

    def run(self, changes: DataFrame, apply_batch: BatchHandler) -> None:
        """Run a streaming aggregation in update mode and apply each micro-batch to the store.

        Changes are committed atomically with the batch ID, so replays after a restart are idempotent: a batch that
        was already committed is skipped. ``apply_batch`` must evaluate the batch exactly once.
        """
        store = self.store
        if store.notes.get("stream_id") not in (None, self._stream_id()):
            raise CheckpointMismatchError(
                f"The tables at {store.location} were made with a progress folder that is gone"
            )

        def commit_batch(batch: DataFrame, batch_id: int) -> None:
            last_id = store.notes.get("last_batch", -1)
            if batch_id not in (last_id, last_id + 1):
                raise CheckpointMismatchError(
                    f"The tables at {store.location} end with batch {last_id}, but {batch_id} is next"
                )
            if batch_id == last_id:
                # Spark commits its state only if the batch is evaluated, so write it to the noop sink.
                batch.write.format("noop").mode("append").save()
                return
            with store.transaction():
                apply_batch(store, batch)
                store.notes |= {"last_batch": batch_id, "stream_id": self._stream_id()}
            store.reclaim(self._pace.batches_kept)

        trigger = (
            {"processingTime": self._pace.interval}
            if self._pace.interval
            else {"availableNow": True}
        )
        writer = (
            changes.writeStream.outputMode("update")
            .foreachBatch(commit_batch)
            .trigger(**trigger)
        )
        with _start_lock, changed_settings(store.spark, STATE_SETTINGS):
            query = writer.option(
                "checkpointLocation", f"{store.location}/progress"
            ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _stream_id(self) -> str | None:
        fs = FileSystem(self.store.spark, self.store.location)
        path = f"{self.store.location}/progress/metadata"
        return json.loads(fs.read_text(path))["id"] if fs.exists(path) else None


def on_stored_copy(apply_batch: BatchHandler) -> BatchHandler:
    """Materialize each batch so the handler can read it multiple times without repeating Spark's state updates."""

    def wrapper(store: TableStore, batch: DataFrame) -> None:
        with working_folder(store.spark, "batch") as temp_dir:
            apply_batch(
                store,
                read_parts(
                    store.spark, [write_part(batch, temp_dir)], dict(batch.dtypes)
                ),
            )

    return wrapper


def group_by_key(df: DataFrame, *key: str) -> GroupedData:
    """Add the micro-batch timestamp as a ``batch`` column and group the stream by ``key``."""
    return df.withColumn("batch", F.expr(BATCH_TIMESTAMP_EXPR)).groupBy(*key)


def is_new(condition: str = "true") -> Column:
    """Check if all rows matching ``condition`` in a ``group_by_key`` group are from this batch; null if none match."""
    batch_timestamp = f"if({condition}, batch, NULL)"
    return F.expr(
        f"min({batch_timestamp}) = {BATCH_TIMESTAMP_EXPR} AND max({batch_timestamp}) = {BATCH_TIMESTAMP_EXPR}"
    )


def keep_first_by_key(
    df: DataFrame, key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Deduplicate a stream by key, keeping the lowest ``precedence`` value so far, and compute any extra ``aggregates``.

    ``outcome`` indicates whether the batch inserted the row, updated it or left it unchanged. Rows with a null
    precedence are never selected; they only trigger a state lookup so that their key appears in the batch output.
    """
    value_columns = ", ".join(
        f"`{name}`" for name in df.columns if name not in (*key, "precedence")
    )
    first_row = F.expr(
        f"min(if(precedence IS NULL, NULL, struct(precedence, batch, {value_columns}))) AS first"
    )
    grouped = group_by_key(df, *key).agg(
        first_row, is_new("precedence IS NOT NULL").alias("is_new"), *aggregates
    )
    outcome = (
        F.when(F.col("is_new"), INSERTED)
        .when(F.expr(f"batch = {BATCH_TIMESTAMP_EXPR}"), UPDATED)
        .otherwise(UNCHANGED)
    )
    return (
        grouped.select("*", "first.*")
        .withColumn("outcome", outcome)
        .drop("first", "is_new", "batch")
    )


def upsert_changes(store: TableStore, name: str, changes: DataFrame) -> None:
    """Upsert rows according to their ``outcome`` column. Keys must be unique within ``changes``."""
    store.merge(
        name,
        conform_to_schema(changes, {**store.tables[name].columns, "outcome": TEXT}),
    )
