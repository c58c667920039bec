"""Read the CSV files in a folder based on a list of expected files, with no required naming convention.

The list provides each file's source and arrival order and identifies missing files. It is never collected to the
driver. Small files are read whole in a single scan across all sources. Large files are split across tasks.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.concurrency import run_concurrently
from starmill.operators.frames import conform_to_schema, union_all
from starmill.operators.integrity import require_primary_key
from starmill.operators.joins import lookup_join
from starmill.schema import SOURCES, TEXT, WHOLE, to_ddl
from starmill.session import changed_settings
from starmill.sources import csv_folder, landing
from starmill.sources.csv_folder import SourceFiles, list_files, join_file_metadata
from starmill.sources.extract import Extract, UnusableExtract
from starmill.storage.filesystem import FileSystem, literal_path
from starmill.storage.parquet import read_parts, write_split

EXPECTED_COLUMNS = {"file_seq": WHOLE, "source_name": TEXT, "file_name": TEXT}
REPORT_COLUMNS = {**EXPECTED_COLUMNS, "status": TEXT, "record_count": WHOLE}

# By default, Spark adds a 4 MB open cost per file when packing files into tasks, so each task reads only a few tiny
# files and the output is tiny files too. A lower cost makes task and output file counts scale with the input size.
SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "8k"}

_SIZE_CLASSES = _NO_BYTES, _SMALL, _LARGE = ("no_bytes", "small", "large")
_FILE_HASH_EXPR = "xxhash64(_metadata.file_path) AS file"
_ROW_SEQ_TYPE = "struct<file_seq: bigint, place: decimal(38)>"


@dataclass(frozen=True)
class ExpectedFiles:
    """The result of ``read_expected_files``. The input files must stay in place while these DataFrames are in use."""

    extract: Extract
    """Raw rows from all well-formed files. ``row_seq`` combines ``file_seq`` and the row's position in the file."""
    report: DataFrame
    """One row per expected file, with the ``REPORT_COLUMNS`` schema."""


def read_file_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the expected file list from CSV. Fails unless the header and all records match ``EXPECTED_COLUMNS``."""
    return spark.read.csv(
        path,
        to_ddl(EXPECTED_COLUMNS),
        header=True,
        escape='"',
        enforceSchema=False,
        mode="FAILFAST",
    )


def read_expected_files(
    folder: str, expected_df: DataFrame, work_dir: str
) -> ExpectedFiles:
    """Validate each expected file independently and read the well-formed ones, staging data under ``work_dir``.

    ``expected_df`` has a unique ``file_seq``, a ``source_name`` and a ``file_name`` relative to ``folder``. Unlisted
    files are ignored. Spark skips names starting with a dot or an underscore, so those are reported as missing.
    """
    spark = expected_df.sparkSession
    expected_df = conform_to_schema(expected_df, EXPECTED_COLUMNS)
    require_primary_key(expected_df, ["file_seq"])
    located_df = _locate_files(folder, expected_df)
    with changed_settings(spark, SMALL_FILE_SETTINGS):
        parts = write_split(located_df, f"{work_dir}/listed", "size", _SIZE_CLASSES)
    files = {
        size: read_parts(spark, [parts[size]], dict(located_df.drop("size").dtypes))
        for size in _SIZE_CLASSES
    }

    scan_df = spark.read.text(
        literal_path(folder), wholetext=True, recursiveFileLookup=True
    )
    text_df = scan_df.filter(
        F.col("_metadata.file_size") <= csv_folder.MAX_WHOLE_FILE_BYTES
    )
    metadata_df = files[_SMALL].select("file", "file_seq", "source_name")
    content_dfs = [
        join_file_metadata(
            text_df.selectExpr(_FILE_HASH_EXPR, "value AS content"),
            metadata_df,
            parts[_SMALL].rows,
        ),
        files[_NO_BYTES].withColumn("content", F.when(F.isnotnull("file"), "")),
    ]
    large_paths = _paths_by_source(files[_LARGE])
    if unknown_source_paths := large_paths.pop(None, None):
        content_dfs.append(_with_sample_line(unknown_source_paths, files[_LARGE]))
    landing_df = conform_to_schema(
        union_all(content_dfs, fill_missing=True), landing.LANDING_COLUMNS
    )
    with changed_settings(spark, SMALL_FILE_SETTINGS):
        small_files = landing.unpack(landing_df, f"{work_dir}/records")

    row_seq = F.col("row_seq").cast(_ROW_SEQ_TYPE)
    extract = {
        name: df.withColumn("row_seq", row_seq)
        for name, df in small_files.extract().items()
    }
    reports = [small_files.report().join(expected_df.drop("source_name"), "file_seq")]
    tasks = (
        partial(SourceFiles, spark, paths, SOURCES[name])
        for name, paths in large_paths.items()
    )
    for name, large_files in zip(
        large_paths, run_concurrently(spark, tasks), strict=True
    ):
        listing_df = files[_LARGE].filter(F.col("source_name") == name)
        df = join_file_metadata(
            large_files.rows, listing_df.select("file", "file_seq"), parts[_LARGE].rows
        )
        df = df.withColumn(
            "row_seq", F.struct("file_seq", "row_seq").cast(_ROW_SEQ_TYPE)
        )
        extract[name] = extract[name].unionByName(df.drop("file", "file_seq"))
        reports.append(large_files.report.join(listing_df, "file"))
    return ExpectedFiles(
        extract,
        union_all(conform_to_schema(report, REPORT_COLUMNS) for report in reports),
    )


def _locate_files(folder: str, expected_df: DataFrame) -> DataFrame:
    """Add each file's ``size`` class and, if it exists, its ``file`` and ``full_name``, without reading its content."""
    spark = expected_df.sparkSession
    if not (matches := FileSystem(spark, folder).glob(literal_path(folder))):
        raise UnusableExtract(f"There is no folder {folder}")
    scan_df = spark.read.load(
        literal_path(folder), "binaryFile", recursiveFileLookup=True
    )
    full_name_expr = (
        "replace(url_decode(replace(path, '+', '%2B')), ':///', ':/') AS full_name"
    )
    existing_df = (
        list_files(scan_df)
        .selectExpr("file", full_name_expr)
        .withColumn(
            "file_name", F.substr("full_name", F.lit(len(matches[0].rstrip("/")) + 2))
        )
        .join(scan_df.selectExpr(_FILE_HASH_EXPR, "length"), "file", "left")
    )
    length = F.col("length")
    size = (
        F.when(length.isNull(), _NO_BYTES)
        .when(length <= csv_folder.MAX_WHOLE_FILE_BYTES, _SMALL)
        .otherwise(_LARGE)
    )
    return (
        lookup_join(expected_df, existing_df, "file_name")
        .withColumn("size", size)
        .drop("length")
    )


def _paths_by_source(large_files_df: DataFrame) -> dict[str | None, list[str]]:
    """Collect paths by source, as Spark's readers need a list. This is smaller than Spark's own folder listing."""
    known_source = F.when(F.col("source_name").isin(*SOURCES), F.col("source_name"))
    return dict(
        large_files_df.groupBy(known_source).agg(F.collect_set("full_name")).collect()
    )


def _with_sample_line(paths: list[str], large_files_df: DataFrame) -> DataFrame:
    """Use one line as the content of each large unknown-source file, enough to classify it as empty or malformed."""
    lines_df = large_files_df.sparkSession.read.text(list(map(literal_path, paths)))
    samples_df = lines_df.groupBy(F.expr(_FILE_HASH_EXPR)).agg(
        F.max("value").alias("content")
    )
    return large_files_df.filter(
        ~F.col("source_name").isin(*SOURCES).eqNullSafe(True)
    ).join(samples_df, "file")
