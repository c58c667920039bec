"""An extract maps each of the nine source names to its raw rows. Each source is stored as a ``raw_<source>`` table."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.concurrency import run_concurrently
from starmill.operators.frames import union_all, union_labelled
from starmill.operators.nulls import all_not_null
from starmill.schema import SOURCES, WHOLE, Columns, Source, to_ddl

Extract = Mapping[str, DataFrame]


class UnusableExtract(ValueError):
    """Raised when a source is missing or does not match its declared schema."""


class SourceCounts(NamedTuple):
    rows: int = 0
    unidentified: int = 0
    """Number of rows with a null in any ID column."""


def table_name(source: Source) -> str:
    return f"raw_{source.name}.parquet"


def stored_columns(source: Source) -> Columns:
    return {"row_seq": WHOLE, "load_no": WHOLE, **source.raw_columns}


def read_source(spark: SparkSession, data_dir: str, source: Source) -> DataFrame:
    """Read all loads of one source using its declared schema."""
    return spark.read.schema(to_ddl(stored_columns(source))).parquet(
        f"{data_dir}/{table_name(source)}"
    )


def read_extract(
    spark: SparkSession, data_dir: str, sources: Iterable[Source] = SOURCES.values()
) -> Extract:
    """Read all loads of the given sources, inferring schemas from the files so ``validate_extract`` can check them."""
    paths = {source.name: f"{data_dir}/{table_name(source)}" for source in sources}
    return dict(
        zip(
            paths,
            run_concurrently(
                spark, (partial(spark.read.parquet, path) for path in paths.values())
            ),
        )
    )


def validate_extract(extract: Extract, sources: Iterable[Source]) -> None:
    """Raise ``UnusableExtract`` listing all errors if any source is missing or fails schema validation."""
    errors = []
    for source in sources:
        if source.name not in extract:
            errors.append(f"{source.name} is absent")
            continue
        actual_types = dict(extract[source.name].dtypes)
        if "row_seq" not in actual_types:
            errors.append(f"{source.name} has no row_seq")
        errors += [
            f"{source.name}.{column} should be {expected_type} but is {actual_types.get(column, 'absent')}"
            for column, expected_type in source.raw_columns.items()
            if actual_types.get(column) != expected_type
        ]
    if errors:
        raise UnusableExtract("; ".join(errors))


def load_numbers(extract: Extract) -> list[int]:
    """Return the distinct load numbers across all sources, in ascending order."""
    loads_df = union_all(df.select("load_no") for df in extract.values()).distinct()
    return sorted(row.load_no for row in loads_df.collect())


def split_loads(extract: Extract) -> Iterator[tuple[int, Extract]]:
    """Yield each load number and the extract filtered to that load, in ascending order."""
    for load_no in load_numbers(extract):
        yield load_no, {
            name: df.filter(f"load_no = {load_no}") for name, df in extract.items()
        }


def count_source_rows(
    extract: Extract, sources: Sequence[Source]
) -> dict[str, SourceCounts]:
    """Count total rows and rows with a null ID per source, in a single pass over the ID columns."""

    def flag_ids(source: Source) -> DataFrame:
        return extract[source.name].select(all_not_null(source.ids).alias("has_ids"))

    aggs = ("count(*) AS rows", "count_if(NOT has_ids) AS unidentified")
    flags = union_labelled(
        {source.name: flag_ids(source) for source in sources}, "name"
    )
    totals = {
        name: SourceCounts(*counts)
        for name, *counts in flags.groupBy("name").agg(*map(F.expr, aggs)).collect()
    }
    return {source.name: totals.get(source.name, SourceCounts()) for source in sources}
