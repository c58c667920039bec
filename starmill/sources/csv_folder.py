"""Read a folder of CSV files, with any number of files of any size per source.

An initial line scan profiles each file: its header, its record counts and whether Spark's CSV reader can parse it.
Compatible files use that reader. The remaining "irregular" files, typically those with free text, are parsed with
column expressions: small files whole, and large files block by block, which is slower but runs fully in parallel.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from starmill.concurrency import run_concurrently
from starmill.operators.frames import (
    conform_to_schema,
    create_empty_df,
    create_local_df,
    union_all,
    union_labelled,
)
from starmill.operators.joins import lookup_join
from starmill.schema import SOURCES, TEXT, WHOLE, Source, to_ddl
from starmill.sources import csv_format, csv_lines
from starmill.sources.csv_format import EMPTY, MALFORMED, MISSING, OK
from starmill.sources.extract import Extract, UnusableExtract
from starmill.storage.filesystem import FileSystem, literal_path
from starmill.storage.parquet import observe_counts
from starmill.storage.scratch import materialize

log = logging.getLogger(__name__)

DEFAULT_PATTERNS = {name: f"*{name}*.csv" for name in SOURCES} | {
    "categories": "*categor*.csv"
}
REPORT_COLUMNS = {"path": TEXT, "status": TEXT, "record_count": WHOLE}
BAD_RECORD_COLUMNS = {"path": TEXT, "record_text": TEXT}

# The broadcast metadata takes about 100 bytes per file.
MAX_BROADCAST_FILES = 1_000_000

MAX_WHOLE_FILE_BYTES = 2**25

PATHS_PER_TASK = 2**15

# First-pass statuses for files that Spark's CSV reader cannot parse correctly.
_SMALL_IRREGULAR, _LARGE_IRREGULAR = _IRREGULAR = ("small_irregular", "large_irregular")

# Orders records by block offset across all the source's files, then by position within the block and the line.
_ROW_SEQ_EXPR = "cast(cast(origin + block AS decimal(17)) * 1e20BD + place * 1e10BD + in_line AS decimal(38)) AS row_seq"


@dataclass(frozen=True)
class CsvOptions:
    """Options for reading CSV files."""

    patterns: Mapping[str, str] = field(default_factory=dict)
    """Per-source glob patterns for files or folders, overriding the name-based defaults."""
    salvage: bool = False
    """Quarantine records with too many fields instead of marking the whole file as malformed."""
    loose_numbers: bool = False
    """Also accept scientific notation and integers ending in ``.0``."""


DEFAULT_CSV_OPTIONS = CsvOptions()


@dataclass(frozen=True)
class CsvFolder:
    """The result of reading a CSV folder. The input files must remain in place while its DataFrames are in use."""

    extract: Extract
    """The raw rows of all well-formed files, with arrival order determined by file path."""
    report: DataFrame
    """``source_name`` and ``REPORT_COLUMNS`` for each file. A pattern that matches no files is reported as missing."""
    bad_records: DataFrame
    """``source_name`` and ``BAD_RECORD_COLUMNS`` for each record quarantined in salvage mode."""
    files_read: int
    files_left_out: int


def read_csv_folder(
    spark: SparkSession, folder: str, options: CsvOptions = DEFAULT_CSV_OPTIONS
) -> CsvFolder:
    """Read each source from the files that match its pattern, skipping empty and malformed files."""
    patterns = {**DEFAULT_PATTERNS, **options.patterns}
    if unknown := patterns.keys() - SOURCES.keys():
        raise UnusableExtract(
            f"{', '.join(sorted(unknown))} is not among the sources {', '.join(SOURCES)}"
        )
    tasks = (
        partial(
            _matching_files, spark, f"{folder}/{patterns[name]}", SOURCES[name], options
        )
        for name in SOURCES
    )
    results = dict(zip(SOURCES, run_concurrently(spark, tasks), strict=True))
    if skipped_counts := {
        name: result.files_left_out
        for name, result in results.items()
        if result.files_left_out
    }:
        log.warning(
            "Missing, empty or malformed files were left out: %s", skipped_counts
        )
    return CsvFolder(
        extract={name: result.rows.drop("file") for name, result in results.items()},
        report=union_labelled(
            {name: result.report for name, result in results.items()}, "source_name"
        ).drop("file"),
        bad_records=union_labelled(
            {name: result.bad_records for name, result in results.items()},
            "source_name",
        ),
        files_read=sum(result.files_read for result in results.values()),
        files_left_out=sum(skipped_counts.values()),
    )


class SourceFiles:
    """Reader for one source's CSV files. The ``file`` column in ``rows`` and ``report`` is a hash of the file path."""

    def __init__(
        self,
        spark: SparkSession,
        paths: list[str],
        source: Source,
        options: CsvOptions = DEFAULT_CSV_OPTIONS,
    ):
        self._spark = spark
        self._source = source
        self._options = options
        self._paths = list(map(literal_path, paths))
        self._fields = [f"field_{index}" for index in range(len(source.columns))]
        self.rows = create_empty_df(
            spark, {"file": WHOLE, "row_seq": "decimal(38)", **source.raw_columns}
        )
        self.bad_records = create_empty_df(spark, BAD_RECORD_COLUMNS)
        self.files_read, self.files_left_out = 0, 0
        self.report = (
            self._read() if self._paths else create_empty_df(spark, REPORT_COLUMNS)
        )

    def _read(self) -> DataFrame:
        scan = self._spark.read.text(self._paths)
        lines = (
            _with_scan_position(scan, F.col("_metadata.file_size"))
            .filter("text != ''")
            .withColumn("in_line", F.lit(0))
        )
        file_stats = self._tally(
            lines,
            is_regular=csv_format.is_spark_parsable(F.col("text")),
            file_size=F.col("file_size"),
        )
        offset = F.sum("file_size").over(
            Window.partitionBy(F.isnull("file_size")).orderBy("path")
        ) - F.col("file_size")
        # Spark's reader only looks for the header in a file's first block, and truncates records with extra fields.
        is_parsable = F.expr(
            f"is_regular AND header_at.block = 0 AND NOT (overlong > 0 AND {self._options.salvage})"
        )
        irregular_status = F.when(
            F.expr("file_size <= small_size"), _SMALL_IRREGULAR
        ).otherwise(_LARGE_IRREGULAR)
        listing = (
            list_files(scan)
            .join(file_stats, "file", "left")
            .withColumn("origin", offset)
        )
        metrics = Observation()
        listing = listing.withColumn("small_size", _small_file_threshold()).observe(
            metrics, F.min("small_size").alias("small")
        )
        files, counts = self._judge(listing, F.when(~is_parsable, irregular_status))
        if counts[OK]:
            self._take(
                _filter_by_file_status(self._parsed_by_spark(), files, OK, counts)
            )
        if counts[_SMALL_IRREGULAR] or counts[_LARGE_IRREGULAR]:
            irregular_files = self._read_irregular(files, counts, metrics.get["small"])
            files = files.filter(~F.col("status").isin(*_IRREGULAR)).union(
                irregular_files
            )
        return conform_to_schema(files, {"file": WHOLE, **REPORT_COLUMNS})

    def _read_irregular(
        self, files: DataFrame, counts: Mapping[str, int], size_threshold: int
    ) -> DataFrame:
        record_dfs = []
        is_small = F.col("_metadata.file_size") <= size_threshold
        for status, size_filter, options, to_records in (
            (_SMALL_IRREGULAR, is_small, {"wholetext": True}, _records_of_whole_files),
            (_LARGE_IRREGULAR, ~is_small, {"lineSep": "\n"}, csv_lines.to_records),
        ):
            if counts[status]:
                text_df = _with_scan_position(
                    self._spark.read.text(self._paths, **options).filter(size_filter)
                )
                record_dfs.append(
                    to_records(
                        _filter_by_file_status(text_df, files, status, counts).select(
                            text_df.columns
                        )
                    )
                )
        records = union_all(record_dfs)
        listing = files.filter(F.col("status").isin(*_IRREGULAR))
        files, counts = self._judge(
            listing.select("file", "path", "origin").join(
                self._tally(records), "file", "left"
            )
        )
        records = _filter_by_file_status(records, files, OK, counts).filter(
            "struct(block, place, in_line) != header_at"
        )
        if self._options.salvage:
            is_bad = self._is_overlong(F.col("text"))
            bad_records = lookup_join(
                records.filter(is_bad), files.select("file", "path"), "file"
            )
            self.bad_records, records = bad_records.selectExpr(
                "path", "text AS record_text"
            ), records.filter(~is_bad)
        self._take(self._split_by_expressions(records))
        return files

    def _tally(self, records: DataFrame, **min_columns: Column) -> DataFrame:
        """Aggregate each non-empty file's counts, ``min_columns`` minimums and first record if it could be the header.

        Grouping by candidate header keeps the aggregates numeric, so Spark can count records with hash aggregation.
        """
        text = F.col("text")
        names = list(self._source.columns)
        matches_header_length = F.octet_length(
            F.replace(text, F.lit('"'), F.lit(""))
        ) == len(",".join(names))
        header = F.when(text.contains(names[-1]) & matches_header_length, text).alias(
            "header"
        )
        partial_stats = records.groupBy("file", "block", "in_line", header).agg(
            *map(
                F.expr,
                (
                    "min(place) AS place",
                    "count(*) AS records",
                    "count_if(text IS NULL) AS open_quotes",
                ),
            ),
            F.count_if(self._is_overlong(text)).alias("overlong"),
            F.sum(F.octet_length(text)).alias("text_size"),
            *(F.min(column).alias(name) for name, column in min_columns.items()),
        )
        return partial_stats.groupBy("file").agg(
            F.expr("min_by(header, struct(block, place, in_line)) AS header"),
            F.expr("min(struct(block, place, in_line)) AS header_at"),
            *(
                F.expr(f"sum({name}) AS {name}")
                for name in ("records", "open_quotes", "overlong", "text_size")
            ),
            *(F.expr(f"min({name}) AS {name}") for name in min_columns),
        )

    def _judge(
        self, file_stats: DataFrame, status_override: Column | None = None
    ) -> tuple[DataFrame, dict[str, int]]:
        """Return each file's ``status``, ``record_count`` and column positions (``places``), plus counts by status."""
        names = tuple(self._source.columns)
        has_valid_header = F.sort_array("header").eqNullSafe(F.lit(sorted(names)))
        status = (
            F.when(F.isnull("records"), EMPTY)
            .when(
                ~has_valid_header
                | F.expr(
                    f"open_quotes > 0 OR overlong > 0 AND NOT {self._options.salvage}"
                ),
                MALFORMED,
            )
            .when(F.col("records") == 1, EMPTY)
            .otherwise(OK)
        )
        classified_df = (
            file_stats.withColumn("header", csv_format.split_fields(F.col("header")))
            .withColumn("status", F.coalesce(F.lit(status_override), status))
            .selectExpr(
                *("file", "path", "origin", "status", "header_at"),
                f"if(status = '{OK}', records - overlong - 1, 0) AS record_count",
                f"transform(array{names}, name -> int(array_position(header, name))) AS places",
            )
        )
        classified_df, observation = observe_counts(
            classified_df, "status", [OK, EMPTY, MALFORMED, *_IRREGULAR]
        )
        materialized_df = materialize(classified_df, "files")
        counts = observation.get
        self.files_read += counts[OK]
        self.files_left_out += counts[EMPTY] + counts[MALFORMED]
        return materialized_df, counts

    def _parsed_by_spark(self) -> DataFrame:
        records = self._spark.read.csv(
            self._paths,
            to_ddl(dict.fromkeys(self._fields, TEXT)),
            header=True,
            escape='"',
        )
        return records.select(
            *csv_lines.scan_position(), F.lit(0).alias("in_line"), *self._fields
        )

    def _split_by_expressions(self, records: DataFrame) -> DataFrame:
        split_df = records.withColumn("fields", csv_format.split_fields(F.col("text")))
        field_exprs = (
            f"get(fields, {index}) AS {name}" for index, name in enumerate(self._fields)
        )
        return split_df.selectExpr("*", *field_exprs)

    def _take(self, records: DataFrame) -> None:
        """Append records to ``rows``, mapping fields to columns according to each file's header."""
        columns = self._source.raw_columns
        column_exprs = (
            f"elt(places[{index}], {', '.join(self._fields)}) AS {name}"
            for index, name in enumerate(columns)
        )
        parsed_df = (
            records.selectExpr("file", _ROW_SEQ_EXPR, *column_exprs)
            .withColumns(
                {name: csv_format.null_if_token(F.col(name)) for name in columns}
            )
            .select(
                "file",
                "row_seq",
                *csv_format.parse_columns(columns, self._options.loose_numbers),
            )
        )
        self.rows = self.rows.union(parsed_df)

    def _is_overlong(self, record: Column) -> Column:
        """Check for extra fields. The regex only runs on records with enough commas, quoted or not."""
        field_count = len(self._fields)
        return (
            F.substring_index(record, ",", field_count) != record
        ) & ~csv_format.is_complete(record, field_count)


def list_files(scan: DataFrame) -> DataFrame:
    """Return each ``file`` and ``path`` in Spark's file index, including the zero-byte files that a scan would skip.

    The listing stays in the JVM because PySpark's ``inputFiles`` would make one Py4J round trip per path.
    """
    spark = scan.sparkSession
    input_files = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(scan._jdf.inputFiles())
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    paths_rdd = spark._jsc.sc().parallelize(
        input_files, input_files.length() // PATHS_PER_TASK + 1, encoder.clsTag()
    )
    paths_df = DataFrame(
        spark._jsparkSession.createDataset(paths_rdd, encoder).toDF(), spark
    ).toDF("path")
    return paths_df.selectExpr("xxhash64(replace(path, ':///', ':/')) AS file", "path")


def join_file_metadata(df: DataFrame, files: DataFrame, file_count: int) -> DataFrame:
    """Inner join ``files`` on ``file``. ``file_count`` is an upper bound used to decide whether to broadcast."""
    if file_count <= MAX_BROADCAST_FILES:
        return df.join(F.broadcast(files), "file")
    return lookup_join(df, files, "file", "inner")


def _matching_files(
    spark: SparkSession, pattern: str, source: Source, options: CsvOptions
) -> SourceFiles:
    paths = FileSystem(spark, pattern).glob(pattern)
    files = SourceFiles(spark, paths, source, options)
    if not paths:
        files.report, files.files_left_out = (
            create_local_df(spark, [(pattern, MISSING, 0)], REPORT_COLUMNS),
            1,
        )
    return files


def _small_file_threshold() -> Column:
    """Return the on-disk size limit for whole-file reads, allowing for compressed files that expand when read."""
    oversized_file_size = F.when(
        F.col("text_size") > MAX_WHOLE_FILE_BYTES, F.col("file_size")
    )
    return F.least(
        F.min(oversized_file_size).over(Window.partitionBy(F.isnull("file_size"))) - 1,
        F.lit(MAX_WHOLE_FILE_BYTES),
    )


def _with_scan_position(scan: DataFrame, *others: Column) -> DataFrame:
    return scan.select(
        *csv_lines.scan_position(), F.col("value").alias("text"), *others
    )


def _records_of_whole_files(files: DataFrame) -> DataFrame:
    """Split whole files into records. Equivalent to ``csv_lines.to_records``, but without a shuffle."""
    text = csv_format.strip_byte_order_mark(F.col("text"))
    records = F.when(
        csv_format.is_complete(text), csv_format.split_records(text)
    ).otherwise(F.array(F.lit(None)))
    exploded_df = files.select(
        "file", "block", F.posexplode(records).alias("place", "text")
    )
    return exploded_df.selectExpr("file", "block", "place", "0 AS in_line", "text")


def _filter_by_file_status(
    df: DataFrame, files: DataFrame, status: str, counts: Mapping[str, int]
) -> DataFrame:
    """Keep rows from files with the given status and add the file metadata needed for parsing."""
    files = files.filter(F.col("status") == status).select(
        "file", "origin", "places", "header_at"
    )
    return join_file_metadata(df, files, counts[status])
