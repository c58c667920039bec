"""Write Parquet folders and collect their row counts in the same pass."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from starmill.operators.frames import create_empty_df, union_all
from starmill.schema import Columns, to_ddl


@dataclass(frozen=True)
class Part:
    """A folder of Parquet files and its row count. The folder may not exist if the count is zero."""

    folder: str
    rows: int


EMPTY_PART = Part("", 0)
DROPPED = "dropped"

# Spark's default codec relies on long repeated sequences, so it barely compresses IDs and free text.
DENSE_CODEC = "zstd"


def read_parts(
    spark: SparkSession,
    parts: Iterable[Part],
    columns: Columns,
    partitioned: bool = False,
) -> DataFrame:
    """Read parts into one DataFrame. Spark's partition discovery handles one ``partitioned`` folder at a time."""
    reader = spark.read.schema(to_ddl(columns))
    folders = [part.folder for part in parts if part.rows]
    if not folders:
        return create_empty_df(spark, columns)
    if partitioned:
        return union_all(map(reader.parquet, folders)).select(*columns)
    return reader.parquet(*folders, recursiveFileLookup=True)


def write_part(
    df: DataFrame,
    folder: str,
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> Part:
    """Write ``df`` to a new folder. ``codec`` defaults to the session's compression codec."""
    observation = Observation()
    observed_df = _rebalance_for_write(df, partition_by).observe(
        observation, F.expr("count(*) AS written")
    )
    observed_df.write.partitionBy(*partition_by).parquet(folder, compression=codec)
    return Part(folder, observation.get["written"])


def observe_counts(
    df: DataFrame, by: str, labels: Iterable[str]
) -> tuple[DataFrame, Observation]:
    """Return ``df`` and an attached observation of its row count per label, available after the write."""
    observation = Observation()
    count_exprs = (F.expr(f"count_if({by} = '{label}') AS {label}") for label in labels)
    return df.observe(observation, *count_exprs), observation


def write_split(
    df: DataFrame,
    folder: str,
    by: str,
    labels: Iterable[str],
    partition_by: Sequence[str] = (),
    codec: str | None = None,
) -> dict[str, Part]:
    """Write ``df`` in a single pass, partitioned by the label column ``by``.

    Rows with a null label are not written; they are counted under ``DROPPED``.
    """
    labelled_df = _rebalance_for_write(df, partition_by).withColumn(
        by, F.coalesce(by, F.lit(DROPPED))
    )
    observed_df, observation = observe_counts(labelled_df, by, [*labels, DROPPED])
    observed_df.filter(f"{by} != '{DROPPED}'").write.partitionBy(
        by, *partition_by
    ).parquet(folder, compression=codec)
    return {
        label: Part(f"{folder}/{by}={label}", count)
        for label, count in observation.get.items()
    }


def write_split_by_condition(
    df: DataFrame, condition: Column, folder: str, label: str
) -> tuple[Part, Part]:
    """Write ``df`` in one pass as two parts: rows not matching ``condition``, then matching rows under ``label``."""
    labelled_df = df.withColumn("part", F.when(condition, label).otherwise("passed"))
    parts = write_split(labelled_df, folder, "part", ["passed", label])
    return parts["passed"], parts[label]


def _rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance to avoid one small file per task in every partition. Spark still splits oversized partitions."""
    return df.hint("rebalance", *partition_by) if partition_by else df
