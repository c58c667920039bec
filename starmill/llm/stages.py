"""Run corpus pipeline stages with checkpointing so that an interrupted run can resume."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starmill.llm.queries import read_table
from starmill.llm.tables import SHUFFLE_CLEANUP_CONF
from starmill.session import changed_settings
from starmill.storage.store import TableStore

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


class RunMismatchError(RuntimeError):
    """Raised when a location holds results produced from different inputs or stages."""


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    location: str,
) -> DataFrame:
    """Run the stages in order on the documents in ``data_dir`` and return the final output.

    Each stage's output is committed atomically at ``location`` as a table named after the stage, and is never
    recomputed. Raises ``RunMismatchError`` if the documents, labels or order of completed stages have since changed.
    """
    table_store = TableStore(spark, location)
    fingerprint = _fingerprint_inputs(spark, data_dir)
    stage_names = [name for name, _ in stages]
    completed = table_store.notes.get("finished", [])
    if len(set(stage_names)) < len(stage_names):
        raise ValueError(f"Each stage needs a name of its own: {stage_names}")
    if (
        table_store.notes.get("origin", fingerprint) != fingerprint
        or completed != stage_names[: len(completed)]
    ):
        raise RunMismatchError(
            f"{location} holds the results of other input or other stages; choose a new location"
        )
    docs = read_table(spark, data_dir, "documents")
    for stage_number, (name, stage) in enumerate(stages, 1):
        if name not in completed:
            output = stage(spark, docs, data_dir)
            with table_store.transaction(), changed_settings(
                spark, SHUFFLE_CLEANUP_CONF
            ):
                table_store.create(name, dict(output.dtypes))
                table_store.append(name, output)
                table_store.notes |= {
                    "origin": fingerprint,
                    "finished": stage_names[:stage_number],
                }
        folders = [part.folder for part in table_store.tables[name].parts]
        log.info(
            "Stage %s has %d rows in %s", name, table_store.row_count(name), folders
        )
        docs = table_store.read(name)
    return docs


def _fingerprint_inputs(spark: SparkSession, data_dir: str) -> int:
    """Hash the input files' paths, sizes and modification times without reading their contents."""
    files = spark.read.load(
        f"{data_dir}/{{documents,labels}}.parquet",
        "binaryFile",
        recursiveFileLookup=True,
    )
    return files.selectExpr(
        "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()[0]
