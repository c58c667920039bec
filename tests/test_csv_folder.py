"""Tests for reading and loading folders of CSV exports. All records, including malformed ones, are synthetic."""

import gzip
from datetime import datetime
from pathlib import Path
from random import Random

import pytest

from starmill.schema import SOURCES, STAR_TABLES
from starmill.sources import csv_folder
from starmill.sources.csv_folder import CsvOptions, read_csv_folder
from starmill.sources.extract import UnusableExtract
from starmill.sources.landing import LANDING_TABLE
from starmill.warehouse.files import BAD_RECORDS, FILE_REPORT, load_folder
from starmill.warehouse.loader import LoadOptions
from tests.support.awkward import EDGE_CASE_FIELDS
from tests.support.compare import assert_same_table, sorted_rows
from tests.support.exports import write_exports
from tests.support.extracts import read_rows
from tests.support.plain_csv import read_file


@pytest.fixture
def folder(tmp_path) -> Path:
    return write_exports(tmp_path / "exports")


@pytest.fixture(params=["whole", "in blocks"])
def either_way(request, monkeypatch) -> None:
    """Run the test with both read paths for irregular files: whole (small files) and in blocks (large files)."""
    if request.param == "in blocks":
        monkeypatch.setattr(csv_folder, "MAX_WHOLE_FILE_BYTES", 0)


def header(source_name: str) -> str:
    return ",".join(SOURCES[source_name].columns) + "\n"


def read_records(spark, folder: Path, source_name: str, **options) -> list[tuple]:
    df = read_csv_folder(spark, str(folder), CsvOptions(**options)).extract[source_name]
    return [tuple(row) for row in df.orderBy("row_seq").drop("row_seq").collect()]


def test_load_folder_populates_warehouse_tables(spark, folder, tmp_path):
    warehouse = load_folder(
        spark, str(folder), str(tmp_path / "warehouse"), LoadOptions(strict=True)
    )
    assert sorted_rows(warehouse.read("dim_customers")) == [
        ("c1", "b1", "01037", "sao tel", "KE")
    ]
    products_df = warehouse.read("dim_products").select(
        "product_id", "product_weight_g", "product_category_name_english"
    )
    assert sorted_rows(products_df) == [("p1", 500.0, "lamps"), ("p2", 500.0, "lamps")]
    purchased_at = datetime(2023, 1, 7, 10)
    assert sorted_rows(warehouse.read("fact_order_items")) == [
        (
            "o1",
            1,
            "p1",
            "s1",
            None,
            datetime(2023, 1, 9),
            10.5,
            2.0,
            12.5,
            purchased_at,
            20230107,
        ),
        ("o1", 2, "p2", None, None, None, 4.0, None, None, purchased_at, 20230107),
    ]


def test_parses_free_text_null_tokens_and_short_records(spark, folder, either_way):
    long_text = "word,\n" * 300_000
    text = f'r1,o1,5,NA,"one, ""two""\nthree\\",2023-01-01,\n\nr2,"NULL",x, NA\nr3,o3,1,"a"b,"{long_text}"\n'
    (folder / "shop_order_reviews.csv").write_text(
        "\N{BYTE ORDER MARK}" + header("order_reviews") + text
    )
    assert read_records(spark, folder, "order_reviews") == [
        ("r1", "o1", 5, None, 'one, "two"\nthree\\', "2023-01-01", None),
        ("r2", None, None, " NA", None, None, None),
        ("r3", "o3", 1, "ab", long_text, None, None),
    ]


def test_csv_files_and_landing_table_produce_same_statuses_and_tables(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_folder, "MAX_WHOLE_FILE_BYTES", 300)
    for file in read_rows(awkward_dir, LANDING_TABLE):
        if file["content"] is not None:
            (
                tmp_path / f"{file['file_seq']:06d} {file['source_name']}.csv"
            ).write_bytes(file["content"].encode())
    from_landing = load_folder(spark, awkward_dir, f"{tmp_path}/a")
    from_csv = load_folder(spark, str(tmp_path), f"{tmp_path}/b")
    columns = ("source_name", "status", "record_count")
    expected_df = from_landing.read(FILE_REPORT).filter(
        "status != 'missing' AND source_name = lower(source_name)"
    )
    actual_df = from_csv.read(FILE_REPORT).selectExpr(
        "bigint(left(substring_index(path, '/', -1), 6))", *columns
    )
    assert sorted_rows(actual_df) == sorted_rows(
        expected_df.select("file_seq", *columns)
    )
    assert not from_csv.read("fact_order_items").isEmpty()
    for table in STAR_TABLES:
        assert_same_table(
            from_csv.read(table.name).toArrow(), from_landing.read(table.name).toArrow()
        )


@pytest.mark.parametrize(("loose", "first"), [(False, (None, None)), (True, (1, 0.05))])
def test_exponents_require_loose_numbers_and_invalid_numbers_are_always_null(
    spark, folder, loose, first
):
    text = "o1,1.0,,,5e-2\no2,one,,,12d\no3,2.5,,,0x1p3\no4,+1,,,Infinity\n"
    (folder / "shop_order_payments.csv").write_text(header("order_payments") + text)
    numbers = [
        record[1::3]
        for record in read_records(spark, folder, "order_payments", loose_numbers=loose)
    ]
    assert numbers == [first, *[(None, None)] * 3]


@pytest.mark.parametrize("city", ["Tel", '"São\nTel"'])
def test_keeps_record_identical_to_header(spark, folder, either_way, city):
    (folder / "shop_sellers.csv").write_text(
        header("sellers") * 2 + f"s1,1,{city},KE\n"
    )
    assert [record[0] for record in read_records(spark, folder, "sellers")] == [
        "seller_id",
        "s1",
    ]


def test_maps_columns_by_file_header_above_broadcast_file_limit(
    spark, folder, monkeypatch, like_a_cluster
):
    monkeypatch.setattr(csv_folder, "MAX_BROADCAST_FILES", 1)
    text = 'seller_state,"seller_id",seller_city,seller_zip_code_prefix\r\nKE,s0,Tel,007\r\n'
    (folder / "100% São+Tel #2 sellers.csv").write_text(text)
    assert read_records(spark, folder, "sellers") == [
        ("s0", "007", "Tel", "KE"),
        ("s1", "01037", "Fivan", "ke"),
    ]


@pytest.mark.parametrize(
    "fields",
    [
        pytest.param(
            [
                "NA",
                '"NULL"',
                ' "a"',
                'a"b',
                '"x,y"',
                '""',
                '""""',
                "#",
                '"a\\"',
                '"""a"", b"',
            ],
            id="regular",
        ),
        pytest.param(
            [
                *EDGE_CASE_FIELDS,
                '"\n"',
                '"\n,"',
                '"\n""\n\n"',
                '"' + "a line\n" * 300 + '"',
            ],
            id="irregular",
        ),
    ],
)
def test_preserves_records_and_order_across_input_splits(
    spark, folder, settings, either_way, fields
):
    settings(
        {"spark.sql.files.maxPartitionBytes": 700, "spark.sql.files.openCostInBytes": 1}
    )
    rng, expected = Random(4), []
    (folder / "parts").mkdir()
    for part, num_records in enumerate([5, 120, 30]):
        lines = (
            ",".join(rng.choices(fields, k=4)) + rng.choice(["\n", "\r\n", "\r"])
            for _ in range(num_records)
        )
        text = header("sellers") + "".join(lines)
        (folder / "parts" / f"{part}.csv").write_text(text)
        expected += [
            tuple(record.values())
            for record in read_file({"source_name": "sellers", "content": text})[1]
        ]
    assert len(expected) == 155
    assert (
        read_records(spark, folder, "sellers", patterns={"sellers": "parts"})
        == expected
    )


def test_whole_file_limit_applies_to_uncompressed_size(spark, tmp_path, monkeypatch):
    limit = 2000
    parse_whole_files = csv_folder._records_of_whole_files
    size_check = f"assert_true(octet_length(text) <= {limit}) IS NULL"
    monkeypatch.setattr(csv_folder, "MAX_WHOLE_FILE_BYTES", limit)
    monkeypatch.setattr(
        csv_folder,
        "_records_of_whole_files",
        lambda df: parse_whole_files(df.filter(size_check)),
    )
    cities = ["São\nTel", "a line\n" * limit, "Fivan"]
    parts_dir = tmp_path / "sellers.csv"
    parts_dir.mkdir()
    for part, city in enumerate(cities):
        text = header("sellers") + f's{part},1,"{city}",KE\n'
        assert (parts_dir / f"{part}.csv.gz").write_bytes(
            gzip.compress(text.encode())
        ) < limit
    assert read_records(spark, tmp_path, "sellers") == [
        (f"s{part}", "1", city, "KE") for part, city in enumerate(cities)
    ]


@pytest.mark.parametrize("lines", [1, 200_000])
def test_unclosed_quote_marks_file_malformed_at_any_size(
    spark, folder, settings, either_way, lines
):
    settings({"spark.sql.files.maxPartitionBytes": 100_000})
    (folder / "shop_sellers.csv").write_text(
        header("sellers") + 's,1,a,b\ns0,"stray\n' + "s,1,a,b\n" * lines
    )
    result = read_csv_folder(spark, str(folder), CsvOptions(salvage=True))
    assert result.extract["sellers"].isEmpty()
    assert sorted_rows(result.report.filter("status != 'ok'").drop("path")) == [
        ("sellers", "malformed", 0)
    ]


def test_invalid_files_are_reported_once_and_skipped_but_fail_strict_load(
    spark, folder, tmp_path
):
    (folder / "more_orders.csv").write_text("")
    (folder / "more_products.csv").write_text(header("products"))
    (folder / "more_sellers.csv").write_text(
        header("sellers") + "s2,1,a,b\ns3,1,a,b,\n"
    )
    (folder / "more_customers.csv").write_text("id,name\n1,x\n")
    (folder / "shop_order_reviews.csv").write_text(
        header("order_reviews") + 'r1,o1,5,,"cut\r\noff'
    )
    location = str(tmp_path / "warehouse")
    csv_options = CsvOptions({"geolocation": "absent.csv"})
    with pytest.raises(
        UnusableExtract, match="6 files are missing, empty or malformed"
    ):
        load_folder(spark, str(folder), location, LoadOptions(strict=True), csv_options)
    warehouse = load_folder(spark, str(folder), location, reading=csv_options)
    expected_statuses = {
        "geolocation": "missing",
        "orders": "empty",
        "products": "empty",
    }
    expected_statuses |= dict.fromkeys(
        ["sellers", "customers", "order_reviews"], "malformed"
    )
    skipped_df = (
        warehouse.read(FILE_REPORT)
        .filter("status != 'ok'")
        .select("source_name", "status")
    )
    assert sorted_rows(skipped_df) == sorted(expected_statuses.items())
    expected_counts = {"dim_sellers": 1, "dim_geolocation": 0, "fact_order_items": 2}
    assert {
        name: warehouse.read(name).count() for name in expected_counts
    } == expected_counts


def test_rejects_folder_without_valid_files(spark, tmp_path):
    with pytest.raises(UnusableExtract):
        load_folder(spark, str(tmp_path / "mistyped"), str(tmp_path / "warehouse"))


def test_rejects_pattern_for_unknown_source(spark, folder):
    with pytest.raises(UnusableExtract, match="seller is not among the sources"):
        read_csv_folder(spark, str(folder), CsvOptions({"seller": "x.csv"}))


def test_salvage_quarantines_only_malformed_records(spark, folder, tmp_path):
    (folder / "shop_sellers.csv").write_text(
        header("sellers") + "s1,1,a\ns2,1,a,b,extra\n"
    )
    (folder / "more_sellers.csv").write_text(
        header("sellers") + 's3,1,"a\nb"\ns4,,,,\n'
    )
    warehouse = load_folder(
        spark,
        str(folder),
        str(tmp_path / "warehouse"),
        reading=CsvOptions(salvage=True),
    )
    assert sorted_rows(warehouse.read("dim_sellers").select("seller_id")) == [
        ("s1",),
        ("s3",),
    ]
    bad_records_df = warehouse.of_last_load(BAD_RECORDS).select(
        "source_name", "record_text"
    )
    assert sorted_rows(bad_records_df) == [
        ("sellers", "s2,1,a,b,extra"),
        ("sellers", "s4,,,,"),
    ]
