"""End-to-end pipeline from a directory of CSV files to the published star schema."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.concurrency import run_concurrently
from starmill.schema import TEXT, WHOLE
from starmill.sources.csv_folder import (
    BAD_RECORD_COLUMNS,
    DEFAULT_CSV_OPTIONS,
    CsvOptions,
    read_csv_folder,
)
from starmill.sources.csv_format import OK
from starmill.sources.expected_files import read_expected_files
from starmill.sources.extract import Extract, UnusableExtract
from starmill.sources.landing import LANDING_TABLE, REPORT_COLUMNS, read_landing, unpack
from starmill.storage.filesystem import FileSystem
from starmill.storage.parquet import DENSE_CODEC, read_parts, write_part
from starmill.storage.scratch import working_folder
from starmill.warehouse.loader import DEFAULT_LOAD_OPTIONS, LoadOptions, Warehouse

FILE_REPORT = "file_report"
BAD_RECORDS = "bad_records"

# Files in the landing table are identified by sequence number and drop; all others are identified by path.
REPORTS = {
    FILE_REPORT: {**REPORT_COLUMNS, "path": TEXT},
    BAD_RECORDS: {"source_name": TEXT, **BAD_RECORD_COLUMNS},
}


def load_folder(
    spark: SparkSession,
    source_folder: str,
    location: str,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
    reading: CsvOptions = DEFAULT_CSV_OPTIONS,
) -> Warehouse:
    """Read, clean, model, stage, merge and publish source files as a single load into the warehouse at ``location``.

    Reads the landing table in ``source_folder`` if it exists, and otherwise reads the CSV files directly. All well-formed
    files are loaded, and each file's status is written to ``file_report``. When reading directly, at least one file must
    be valid, or all of them in strict mode. Malformed records skipped in salvage mode are written to ``bad_records``.
    """
    warehouse = Warehouse(spark, location)
    warehouse.require_idle()
    with working_folder(spark, "parsed") as parsed_dir:
        if FileSystem(spark, source_folder).exists(f"{source_folder}/{LANDING_TABLE}"):
            files = unpack(read_landing(spark, source_folder), parsed_dir)
            _write_report(warehouse, FILE_REPORT, files.report())
            extract = files.extract()
        else:
            extract = _materialize_extract(
                spark,
                _read_csv_extract(warehouse, source_folder, reading, options.strict),
                parsed_dir,
            )
        warehouse.stage(extract, options=options)
    warehouse.finish()
    return warehouse


def load_expected_files(
    source_folder: str,
    manifest: DataFrame,
    location: str,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> Warehouse:
    """Like ``load_folder``, but load the files listed in ``manifest`` by ``file_seq``, ``source_name`` and ``file_name``.

    Each file's read status and stored row count are written to ``file_lineage``. A ``file_seq`` must identify the same
    file for the lifetime of the warehouse. In strict mode, the load fails unless all files are valid.
    """
    warehouse = Warehouse(manifest.sparkSession, location)
    warehouse.require_idle()
    with working_folder(manifest.sparkSession, "parsed") as parsed_dir:
        files = read_expected_files(source_folder, manifest, parsed_dir)
        if options.strict and (
            invalid_count := files.report.filter(F.col("status") != OK).count()
        ):
            _write_report(
                warehouse,
                FILE_REPORT,
                files.report.withColumnRenamed("file_name", "path"),
            )
            raise UnusableExtract(
                f"{invalid_count} files are missing, empty or malformed; see {FILE_REPORT}"
            )
        warehouse.stage(files.extract, options=options, files=files.report)
    warehouse.finish()
    return warehouse


def _read_csv_extract(
    warehouse: Warehouse, source_folder: str, reading: CsvOptions, strict: bool
) -> Extract:
    files = read_csv_folder(warehouse.store.spark, source_folder, reading)
    _write_report(warehouse, FILE_REPORT, files.report)
    if reading.salvage or BAD_RECORDS in warehouse.store.tables:
        _write_report(warehouse, BAD_RECORDS, files.bad_records)
    if not files.files_read or (strict and files.files_left_out):
        raise UnusableExtract(
            f"{files.files_left_out} files are missing, empty or malformed; see {FILE_REPORT}"
        )
    return files.extract


def _materialize_extract(
    spark: SparkSession, extract: Extract, output_dir: str
) -> Extract:
    """Materialize the extract as Parquet so that downstream steps do not reparse the CSV files."""

    def materialize(name: str, df: DataFrame) -> DataFrame:
        return read_parts(
            spark,
            [write_part(df, f"{output_dir}/{name}", codec=DENSE_CODEC)],
            dict(df.dtypes),
        )

    return dict(
        zip(
            extract,
            run_concurrently(
                spark, (partial(materialize, *source) for source in extract.items())
            ),
            strict=True,
        )
    )


def _write_report(warehouse: Warehouse, name: str, report: DataFrame) -> None:
    """Commit an ingestion report immediately so it is available even if the load fails. A retry overwrites it."""
    store = warehouse.store
    load_no = warehouse.next_load
    with store.transaction():
        store.create(name, {**REPORTS[name], "load_no": WHOLE})
        if store.notes.get(f"{name}_load") == load_no:
            store.overwrite(name, store.read(name).filter(F.col("load_no") != load_no))
        store.append(name, report.withColumn("load_no", F.lit(load_no)))
        store.notes[f"{name}_load"] = load_no
