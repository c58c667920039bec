"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from starmill.session import MissingSetting, is_local_mode
from starmill.storage.filesystem import FileSystem
from starmill.storage.parquet import write_part

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique folder path on shared storage that is cleaned up when the application exits."""
    return f"{_application_folder(spark)}/{label}-{uuid.uuid4().hex}"


@contextmanager
def working_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a unique folder path on shared storage that is cleaned up when the ``with`` block exits."""
    parent = _application_folder(spark)
    fs = FileSystem(spark, parent)
    folder = fs.new_folder(parent, label)
    try:
        yield folder
    finally:
        fs.discard(folder)


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode falls back to the system temp directory."""
    if (
        folder := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return folder
    if not is_local_mode(spark):
        raise MissingSetting(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, truncating its lineage.

    Downstream reads benefit from column pruning, and Spark plans joins using the table's actual size.
    """
    folder = scratch_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize_if_nonempty(df: DataFrame, label: str) -> DataFrame | None:
    """Like ``materialize``, but return None if ``df`` is empty. Useful for the rows remaining after an iteration."""
    part = write_part(df, scratch_folder(df.sparkSession, label))
    return (
        df.sparkSession.read.schema(df.schema).parquet(part.folder)
        if part.rows
        else None
    )


def _application_folder(spark: SparkSession) -> str:
    root = shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    with _lock:
        if cache_key not in _application_folders:
            _application_folders[cache_key] = FileSystem(
                spark, root
            ).new_temporary_folder(root, "starmill")
        return _application_folders[cache_key]
