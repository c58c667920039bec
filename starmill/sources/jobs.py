"""Ingestion jobs for landed CSV files. Tables are written under ``location``, which defaults to scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.schema import ORDER_REVIEWS
from starmill.sources.landing import (
    drop_completeness,
    read_landing,
    unpack,
    write_typed_tables,
)
from starmill.storage.scratch import scratch_folder


def extract_source_files(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Write the records of all valid files to one typed table per source, and return the status of every file."""
    return write_typed_tables(
        read_landing(spark, data_dir), location or scratch_folder(spark, "extracted")
    )


def check_required_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether all nine sources are readable in each drop folder, so incomplete drops can be skipped."""
    return drop_completeness(read_landing(spark, data_dir))


def read_review_files(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Return typed records from all well-formed review files, which may contain multiline text.

    A list of skipped files is written alongside the records.
    """
    review_files_df = read_landing(spark, data_dir).filter(
        F.col("source_name") == ORDER_REVIEWS.name
    )
    return unpack(review_files_df, location or scratch_folder(spark, "reviews")).table(
        ORDER_REVIEWS
    )


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Parse in lenient mode, write valid records to typed tables, and return bad records with the failure reason.

    A record is bad if it has too many fields or an unparseable number or timestamp. The stored quarantine table also
    includes the original record text.
    """
    folder = location or scratch_folder(spark, "sifted")
    files = unpack(read_landing(spark, data_dir), f"{folder}/unpacked", lenient=True)
    return files.write_tables_and_quarantine(folder).drop("record_text")
