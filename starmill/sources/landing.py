"""Read the landing table, which stores the storefronts' many small CSV files as one row per file.

Spark's CSV reader cannot read from a column, handle a different header per file or detect an unterminated quote, so
files are parsed with column expressions. This needs no shuffle, and a malformed file never affects other files.
"""

import logging
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.concurrency import run_concurrently
from starmill.operators.frames import union_all
from starmill.schema import SOURCES, TEXT, TIME, WHOLE, Source, to_ddl
from starmill.sources import csv_format
from starmill.sources.csv_format import EMPTY, MALFORMED, MISSING, OK
from starmill.sources.extract import Extract
from starmill.storage.parquet import (
    Part,
    read_parts,
    write_split_by_condition,
    write_part,
    write_split,
)

log = logging.getLogger(__name__)

LANDING_TABLE = "landing_files.parquet"
FILE_COLUMNS = {"file_seq": WHOLE, "drop_id": WHOLE, "source_name": TEXT}
LANDING_COLUMNS = {**FILE_COLUMNS, "content": TEXT}
REPORT_COLUMNS = {**FILE_COLUMNS, "status": TEXT, "record_count": WHOLE}

_POSITION_COLUMNS = {"file_seq": WHOLE, "record_no": WHOLE}
_RECORD_COLUMNS = {
    **_POSITION_COLUMNS,
    "values": "array<string>",
    "too_long": "boolean",
    "record_text": TEXT,
}
_PARSE_ERROR_TYPE = "struct<reason: string, column_name: string, field_text: string, record_text: string>"
_FILES_READ = "files_read"
_FILES_LEFT_OUT = "files_left_out"


def read_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(to_ddl(LANDING_COLUMNS)).parquet(
        f"{data_dir}/{LANDING_TABLE}"
    )


def inspect_files(files_df: DataFrame, lenient: bool = False) -> DataFrame:
    """Add each file's ``status``, its parsed ``header`` and the columns ``declared`` for its source.

    A record with more fields than the header makes the file malformed, unless ``lenient`` is set.
    """
    content = F.col("content")
    columns_by_source = F.create_map(
        *(
            F.lit(text)
            for name, source in SOURCES.items()
            for text in (name, ",".join(source.columns))
        )
    )
    files_df = (
        files_df.withColumn(
            "declared", F.split(F.try_element_at(columns_by_source, "source_name"), ",")
        )
        .withColumn("content", csv_format.strip_byte_order_mark(content))
        .withColumn("header", csv_format.first_record(content))
        .withColumn("header", csv_format.split_fields(F.col("header")))
    )
    header_matches = F.sort_array("header").eqNullSafe(F.sort_array("declared"))
    is_complete = (
        csv_format.is_complete(content)
        if lenient
        else _fits_header(content, F.size("header"))
    )
    status = (
        F.when(content.isNull(), MISSING)
        .when(~csv_format.has_header(content), EMPTY)
        .when(~header_matches | ~is_complete, MALFORMED)
        .when(~csv_format.has_record_after_header(content), EMPTY)
        .otherwise(OK)
    )
    return files_df.withColumn("status", status)


def drop_completeness(files_df: DataFrame) -> DataFrame:
    """For each drop folder, count how many of the nine sources have a valid file and list those that do not."""
    usable_sources = F.collect_set(F.when(F.col("status") == OK, F.col("source_name")))
    drops_df = (
        inspect_files(files_df).groupBy("drop_id").agg(usable_sources.alias("usable"))
    )
    return drops_df.select(
        "drop_id",
        F.size("usable").alias("usable_sources"),
        F.array_join(F.array_except(F.lit(list(SOURCES)), "usable"), ",").alias(
            "lacking_sources"
        ),
        (F.size("usable") == len(SOURCES)).alias("is_complete"),
    )


@dataclass(frozen=True)
class UnpackedFiles:
    """The output of one pass over the landed files: a per-file report and valid files' records, split by source."""

    spark: SparkSession
    parts: Mapping[str, Part]

    def report(self) -> DataFrame:
        """Return one row per file with its status and record count."""
        return read_parts(
            self.spark,
            [self.parts[_FILES_READ], self.parts[_FILES_LEFT_OUT]],
            REPORT_COLUMNS,
        )

    def table(self, source: Source) -> DataFrame:
        """Return a source's fully typed records with their file and position. Unparseable values become null."""
        return self._fields(source).select(
            *_POSITION_COLUMNS, *csv_format.parse_columns(source.columns)
        )

    def raw(self, source: Source) -> DataFrame:
        """Return a source's records as raw rows, with a ``row_seq`` that orders them by file, then by position."""
        return self._fields(source).select(
            F.struct(*_POSITION_COLUMNS).alias("row_seq"),
            *csv_format.parse_columns(source.raw_columns),
        )

    def extract(self) -> Extract:
        return {name: self.raw(source) for name, source in SOURCES.items()}

    def write_tables_and_quarantine(self, folder: str) -> DataFrame:
        """Write each record to its source's typed table or the quarantine table, and return the quarantined records."""
        bad_df = union_all(
            run_concurrently(
                self.spark,
                (partial(self._sift, source, folder) for source in SOURCES.values()),
            )
        )
        quarantine = write_part(bad_df, f"{folder}/quarantine")
        log.info(
            "%d bad records are quarantined in %s", quarantine.rows, quarantine.folder
        )
        return read_parts(self.spark, [quarantine], dict(bad_df.dtypes))

    def _sift(self, source: Source, folder: str) -> DataFrame:
        records_df = self._fields(source).withColumn(
            "typed", F.struct(*csv_format.parse_columns(source.columns))
        )
        validated_df = records_df.select(
            *_POSITION_COLUMNS, "typed.*", _first_parse_error(source).alias("fault")
        )
        _, bad_part = write_split_by_condition(
            validated_df, F.isnotnull("fault"), f"{folder}/{source.name}", "bad"
        )
        errors_df = read_parts(
            self.spark, [bad_part], {**_POSITION_COLUMNS, "fault": _PARSE_ERROR_TYPE}
        )
        return errors_df.select(
            *_POSITION_COLUMNS, F.lit(source.name).alias("source_name"), "fault.*"
        )

    def _fields(self, source: Source) -> DataFrame:
        records_df = read_parts(self.spark, [self.parts[source.name]], _RECORD_COLUMNS)
        return with_field_columns(records_df, source)


def unpack(files_df: DataFrame, folder: str, lenient: bool = False) -> UnpackedFiles:
    """Parse the landed files once into ``folder``, partitioned so that each source scans only its own records."""
    return UnpackedFiles(
        files_df.sparkSession, _write_by_source(split_files(files_df, lenient), folder)
    )


def write_typed_tables(files_df: DataFrame, folder: str) -> DataFrame:
    """Write typed records from all valid files in a single pass, and return the per-file report.

    The output is partitioned by source. In each partition, columns that belong to other sources are null.
    """
    cases_by_column, columns = defaultdict(list), {}
    for name, source in SOURCES.items():
        columns |= source.columns
        for index, column in enumerate(source.columns):
            cases_by_column[column].append(f"WHEN '{name}' THEN values[{index}]")
    field_exprs = (
        f"CASE source_name {' '.join(cases)} END AS {column}"
        for column, cases in cases_by_column.items()
    )
    records_df = split_files(files_df).selectExpr(
        *REPORT_COLUMNS, "record_no", *field_exprs
    )
    typed_df = records_df.select(
        *REPORT_COLUMNS, "record_no", *csv_format.parse_columns(columns)
    )
    return UnpackedFiles(
        files_df.sparkSession, _write_by_source(typed_df, f"{folder}/tables")
    ).report()


def read_typed_table(spark: SparkSession, folder: str, source: Source) -> DataFrame:
    """Read one source's records, with their file and position, from the output of ``write_typed_tables``."""
    reader = spark.read.schema(
        to_ddl({**_POSITION_COLUMNS, **source.columns, "part": TEXT})
    )
    return (
        reader.parquet(f"{folder}/tables")
        .filter(F.col("part") == source.name)
        .drop("part")
    )


def split_files(files_df: DataFrame, lenient: bool = False) -> DataFrame:
    """Explode each valid file into one row per record, with ``values`` in declared column order.

    Null tokens and missing fields become null. Every file, valid or not, also gets a row with ``record_no`` 0 that
    holds its report. The original ``record_text`` is kept only if ``lenient`` is set.
    """
    records = F.when(
        F.col("status") == OK, csv_format.split_records(F.col("content"))
    ).otherwise(F.array(F.lit("")))
    field_indexes = F.transform(
        "declared", lambda name: F.array_position("header", name).cast("int") - 1
    )
    files_df = inspect_files(files_df, lenient).withColumns(
        {"records": records, "places": field_indexes}
    )
    records_df = files_df.withColumn(
        "record_count", F.size("records").cast(WHOLE) - 1
    ).select(
        *REPORT_COLUMNS,
        "places",
        F.posexplode_outer("records").alias("record_no", "record_text"),
    )
    return records_df.withColumn(
        "fields", csv_format.split_fields(F.col("record_text"))
    ).select(
        *REPORT_COLUMNS,
        F.col("record_no").cast(WHOLE),
        F.transform(
            "places", lambda index: csv_format.null_if_token(F.get("fields", index))
        ).alias("values"),
        (F.size("fields") > F.size("places")).alias("too_long"),
        *(["record_text"] if lenient else []),
    )


def with_field_columns(records_df: DataFrame, source: Source) -> DataFrame:
    """Add one string column for each element of the ``values`` array."""
    return records_df.selectExpr(
        "*",
        *(f"values[{index}] AS {name}" for index, name in enumerate(source.columns)),
    )


def _write_by_source(records_df: DataFrame, folder: str) -> dict[str, Part]:
    is_record = F.col("record_no") > 0
    is_valid_file = F.col("status") == OK
    part = (
        F.when(is_record, F.col("source_name"))
        .when(is_valid_file, _FILES_READ)
        .otherwise(_FILES_LEFT_OUT)
    )
    parts = write_split(
        records_df.withColumn("part", part),
        folder,
        "part",
        [_FILES_READ, _FILES_LEFT_OUT, *SOURCES],
    )
    if (skipped := parts[_FILES_LEFT_OUT]).rows:
        log.warning(
            "%d missing, empty or malformed files were left out; see %s",
            skipped.rows,
            skipped.folder,
        )
    return parts


def _fits_header(content: Column, header_size: Column) -> Column:
    column_counts = sorted({len(source.columns) for source in SOURCES.values()})
    return F.coalesce(
        *(
            F.when(header_size == n, csv_format.is_complete(content, n))
            for n in column_counts
        )
    )


def _first_parse_error(source: Source) -> Column:
    """Return a record's first parse error, or null if it is valid, by comparing raw fields with ``typed`` values.

    If several fields fail to parse, the alphabetically first is reported, so a file's column order does not matter.
    """

    def build_error(reason: str, column: str | None = None) -> Column:
        return F.struct(
            F.lit(reason), F.lit(column), column or F.lit(None), "record_text"
        ).cast(_PARSE_ERROR_TYPE)

    error = F.when(F.col("too_long"), build_error("too_many_fields"))
    for column, dtype in sorted(source.columns.items()):
        if dtype != TEXT:
            parse_failed = F.expr(f"{column} IS NOT NULL AND typed.{column} IS NULL")
            error = error.when(
                parse_failed,
                build_error("bad_time" if dtype == TIME else "bad_number", column),
            )
    return error
