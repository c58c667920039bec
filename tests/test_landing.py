"""Tests that the landing jobs match a character-by-character reference CSV parser."""

from collections import defaultdict

import pytest

from starmill import schema
from starmill.schema import SOURCES, TEXT, TIME
from starmill.sources.jobs import (
    check_required_sources,
    extract_source_files,
    quarantine_bad_records,
    read_review_files,
)
from starmill.sources.landing import LANDING_TABLE, read_typed_table
from starmill.streaming.orders import stream_order_files
from tests.support.compare import sorted_rows
from tests.support.extracts import read_rows, write_extract
from tests.support.plain_csv import order_table, read_file, parse_value, typed_records


@pytest.fixture
def files(data_dir) -> list[dict]:
    return read_rows(data_dir, LANDING_TABLE)


def file_report(files: list[dict]) -> list[tuple]:
    return sorted(
        (file["file_seq"], file["drop_id"], file["source_name"], status, len(records))
        for file, (status, records) in zip(files, map(read_file, files))
    )


def test_extract_reports_every_file_and_writes_typed_tables(
    spark, data_dir, files, tmp_path
):
    assert sorted_rows(
        extract_source_files(spark, data_dir, str(tmp_path))
    ) == file_report(files)
    for name, source in SOURCES.items():
        expected = [tuple(record.values()) for record in typed_records(files, source)]
        assert sorted_rows(read_typed_table(spark, str(tmp_path), source)) == expected


def test_check_required_sources(spark, data_dir, files):
    valid_sources = defaultdict(set)
    for file in files:
        valid_sources[file["drop_id"]] |= (
            {file["source_name"]} if read_file(file)[0] == "ok" else set()
        )
    missing_sources = {
        drop_id: sorted(set(SOURCES) - present)
        for drop_id, present in valid_sources.items()
    }
    expected = [
        (drop_id, 9 - len(names), ",".join(names), not names)
        for drop_id, names in missing_sources.items()
    ]
    assert sorted_rows(check_required_sources(spark, data_dir)) == sorted(expected)


def test_read_review_files(spark, data_dir, files):
    expected = [
        tuple(record.values()) for record in typed_records(files, schema.ORDER_REVIEWS)
    ]
    assert sorted_rows(read_review_files(spark, data_dir)) == expected


def test_every_checked_record_passes_or_is_quarantined(
    spark, data_dir, files, tmp_path
):
    expected_quarantined, expected_passed = [], []
    for file in files:
        for record_no, record in enumerate(read_file(file, lenient=True)[1], 1):
            errors = (
                [("too_many_fields", None, None)]
                if record is None
                else [
                    (
                        "bad_time" if data_type == TIME else "bad_number",
                        name,
                        record[name],
                    )
                    for name, data_type in sorted(
                        SOURCES[file["source_name"]].columns.items()
                    )
                    if data_type != TEXT
                    and record[name] is not None
                    and parse_value(record[name], data_type) is None
                ]
            )
            if errors:
                expected_quarantined.append(
                    (file["file_seq"], record_no, file["source_name"], *errors[0])
                )
            else:
                expected_passed.append((file["file_seq"], record_no))
    assert sorted_rows(
        quarantine_bad_records(spark, data_dir, str(tmp_path))
    ) == sorted(expected_quarantined)
    passed_rows = [
        row
        for path in tmp_path.glob("*/part=passed")
        for row in read_rows(str(path.parent), path.name)
    ]
    assert sorted((row["file_seq"], row["record_no"]) for row in passed_rows) == sorted(
        expected_passed
    )
    assert all(row["record_text"] for row in read_rows(str(tmp_path), "quarantine"))


def test_stream_order_files(spark, data_dir, files):
    assert sorted_rows(stream_order_files(spark, data_dir)) == order_table(files)


def test_large_files_and_long_fields_are_not_truncated(spark, tmp_path):
    message = 'say ""so"",\n' * 100_000
    header = ",".join(schema.ORDER_REVIEWS.columns)
    content = f'{header}\nr0,o0,1,,"{message}"\n' + "r,o,5\n" * 100_000
    file = {
        "file_seq": 1,
        "drop_id": 1,
        "source_name": "order_reviews",
        "content": content,
    }
    reviews_df = read_review_files(spark, write_extract(tmp_path, files=[file]))
    assert reviews_df.count() == 100_001
    assert reviews_df.filter(
        "record_no = 1"
    ).first().review_comment_message == message.replace('""', '"')
