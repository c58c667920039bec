"""Tests that streaming jobs produce the same tables regardless of batching and restarts."""

import shutil
from concurrent.futures import ThreadPoolExecutor, wait
from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from starmill.catalog import JOBS_BY_TOPIC
from starmill.schema import SOURCES
from starmill.sources.extract import stored_columns, table_name
from starmill.sources.landing import LANDING_COLUMNS, LANDING_TABLE
from starmill.statements import build_statement
from starmill.storage.filesystem import FileSystem
from starmill.storage.store import TableStore
from starmill.streaming.orders import stream_daily_orders
from starmill.streaming.stream import TriggerOptions, CheckpointMismatchError
from tests.support.compare import assert_same_table, run_sql
from tests.support.extracts import read_rows, write_rows

BATCH_COUNT = 4


def write_input_batch(data_dir: str, input_dir: Path, batch_index: int) -> None:
    """Write one file per table with a random subset of its rows. Together, the batches cover every row."""
    tables = {table_name(source): stored_columns(source) for source in SOURCES.values()}
    for name, columns in {**tables, LANDING_TABLE: LANDING_COLUMNS}.items():
        rows = read_rows(data_dir, name)
        Random(0).shuffle(rows)
        temp_file = input_dir / name / "_arriving"
        write_rows(temp_file, rows[batch_index::BATCH_COUNT], columns)
        temp_file.rename(input_dir / name / f"{batch_index}.parquet")


def raise_storage_error(*args) -> None:
    raise OSError("lost the storage")


@pytest.mark.parametrize("job", JOBS_BY_TOPIC["Streams"])
def test_small_batch_does_not_scan_unbounded_tables(spark, awkward_dir, tmp_path, job):
    input_dir = tmp_path / "inbox"
    location = tmp_path / "tables"
    write_input_batch(awkward_dir, input_dir, 0)
    job(spark, str(input_dir), str(location))
    for table_dir in (location / "data").iterdir():
        if not table_dir.name.startswith(("daily_orders", "review_score_counts")):
            for path in set(table_dir.rglob("*.parquet")) - set(
                table_dir.glob("outcome=rejected/*/*.parquet")
            ):
                path.write_text("Deliberately damaged, so that reading it fails.")
    order = {"row_seq": 9000, "load_no": 11, "order_id": "new"}
    new_rows = {
        "orders": {**order, "order_purchase_timestamp": "2023-10-05"},
        "order_items": {**order, "order_item_id": 1, "product_id": "p1"},
        "order_payments": {**order, "payment_sequential": 1},
        "order_reviews": {
            **order,
            "review_id": "new",
            "review_score": 3,
            "review_creation_date": "2023-10-09",
        },
        "geolocation": {
            "row_seq": 9000,
            "load_no": 11,
            "geolocation_zip_code_prefix": "22222",
        },
    }
    for name, row in new_rows.items():
        write_rows(
            input_dir / table_name(SOURCES[name]) / "small.parquet",
            [row],
            stored_columns(SOURCES[name]),
        )
    landing_row = {
        "file_seq": 9000,
        "source_name": "orders",
        "content": ",".join(SOURCES["orders"].columns) + "\nnew",
    }
    write_rows(
        input_dir / LANDING_TABLE / "small.parquet", [landing_row], LANDING_COLUMNS
    )
    job(spark, str(input_dir), str(location))
    assert TableStore(spark, str(location)).version == 2


def test_rejects_mismatched_tables_and_checkpoint(spark, awkward_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    location = tmp_path / "tables"
    write_input_batch(awkward_dir, input_dir, 0)
    stream_daily_orders(spark, str(input_dir), str(location))
    write_input_batch(awkward_dir, input_dir, 1)
    for missing_dir, expected_error in {
        "progress": CheckpointMismatchError,
        "manifests": StreamingQueryException,
    }.items():
        restored_location = shutil.copytree(
            location, tmp_path / missing_dir, ignore=shutil.ignore_patterns(missing_dir)
        )
        with pytest.raises(expected_error, match="The tables at"):
            stream_daily_orders(spark, str(input_dir), str(restored_location))


def test_stream_removes_superseded_data_directories(spark, awkward_dir, tmp_path):
    for batch_index in range(BATCH_COUNT):
        write_input_batch(awkward_dir, tmp_path / "inbox", batch_index)
    result_df = stream_daily_orders(
        spark,
        f"{tmp_path}/inbox",
        f"{tmp_path}/tables",
        TriggerOptions(1, batches_kept=2),
    )
    assert len(TableStore(spark, f"{tmp_path}/tables").unused_folders()) == 1
    assert_same_table(
        result_df.toArrow(), run_sql(build_statement(stream_daily_orders), awkward_dir)
    )


def test_running_stream_ingests_new_files(spark, awkward_dir, tmp_path):
    input_dir = tmp_path / "inbox"
    location = str(tmp_path / "tables")
    write_input_batch(awkward_dir, input_dir, 0)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            stream_daily_orders,
            spark,
            str(input_dir),
            location,
            TriggerOptions(1, interval="100 milliseconds"),
        )
        while not (spark.streams.active or future.done()):
            wait([future], timeout=0.1)
        [query] = spark.streams.active
        try:
            for batch_index in range(1, BATCH_COUNT):
                write_input_batch(awkward_dir, input_dir, batch_index)
            query.processAllAvailable()
        finally:
            query.stop()
    assert TableStore(spark, location).version == BATCH_COUNT
    assert_same_table(
        future.result().toArrow(),
        run_sql(build_statement(stream_daily_orders), awkward_dir),
    )
