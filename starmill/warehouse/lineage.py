"""File-level lineage: the read status and published row count of each expected file."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.frames import union_all
from starmill.schema import STAR_TABLES, WHOLE
from starmill.sources.expected_files import REPORT_COLUMNS
from starmill.storage.store import TableStore
from starmill.warehouse.feed import feed_of

STAGED_FILES = "stage_files"
FILE_LINEAGE = "file_lineage"
LINEAGE_COLUMNS = {**REPORT_COLUMNS, "rows_stored": WHOLE, "load_no": WHOLE}


def source_file_seq(df: DataFrame) -> Column:
    """Return the ``file_seq`` of each row's source file, or null if the rows were not read from numbered files."""
    has_file_seq = dict(df.dtypes).get("row_seq", "").startswith("struct<file_seq:")
    return (
        F.col("row_seq.file_seq") if has_file_seq else F.lit(None).cast(WHOLE)
    ).alias("file_seq")


def stage_files(store: TableStore, report: DataFrame) -> None:
    store.create(FILE_LINEAGE, LINEAGE_COLUMNS, ["file_seq"])
    store.create(STAGED_FILES, REPORT_COLUMNS)
    store.append(STAGED_FILES, report.hint("rebalance"))


def record_lineage(store: TableStore, load_no: int) -> None:
    """Upsert each staged file's count of inserted and updated rows within the current transaction.

    Each file has one lineage record. Counts come from the change feeds across all loads, so a reload that changes no
    rows leaves them unchanged. The ``file_seq`` range filter uses Parquet statistics to skip other files' changes.
    """
    staged_files = store.read(STAGED_FILES)
    min_seq, max_seq = staged_files.agg(F.min("file_seq"), F.max("file_seq")).first()
    changes = union_all(
        store.read(feed_of(table)).select("file_seq") for table in STAR_TABLES
    )
    counts = (
        changes.filter(F.col("file_seq").between(min_seq, max_seq))
        .groupBy("file_seq")
        .count()
    )
    new_entries = staged_files.join(counts, "file_seq", "left").selectExpr(
        *REPORT_COLUMNS, "coalesce(count, 0) AS rows_stored", f"{load_no}L AS load_no"
    )
    unchanged_entries = store.read(FILE_LINEAGE).join(staged_files, "file_seq", "anti")
    store.overwrite(
        FILE_LINEAGE, unchanged_entries.unionByName(new_entries).hint("rebalance")
    )
