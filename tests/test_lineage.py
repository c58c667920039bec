"""Tests for manifest-driven loads and file-level lineage. All records, including malformed ones, are synthetic."""

import pytest

from starmill.operators.frames import create_local_df
from starmill.operators.integrity import ConstraintViolation
from starmill.schema import DIM_SELLERS, SELLERS
from starmill.sources import csv_folder
from starmill.sources.expected_files import EXPECTED_COLUMNS, read_expected_files
from starmill.sources.extract import UnusableExtract
from starmill.sources.landing import LANDING_TABLE
from starmill.warehouse import loader
from starmill.warehouse.files import FILE_REPORT, load_expected_files
from starmill.warehouse.lineage import FILE_LINEAGE
from starmill.warehouse.loader import LoadOptions, Warehouse
from tests.support.compare import sorted_rows
from tests.support.extracts import read_rows
from tests.support.plain_csv import file_lineage

SELLERS_ONLY = LoadOptions(tables=[DIM_SELLERS])


def test_lineage_matches_reference_for_any_file_size_or_name(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_folder, "MAX_WHOLE_FILE_BYTES", 300)
    files = read_rows(awkward_dir, LANDING_TABLE)
    files += [
        {"file_seq": -n, "source_name": "other", "content": text * 400}
        for n, text in enumerate("x\n", 1)
    ]
    input_dir, manifest = tmp_path / "drop [1]", []
    for file in files:
        name = f"{file['file_seq'] % 3}/é {-file['file_seq']}+50% [a].csv"
        manifest.append((file["file_seq"], file["source_name"], name))
        if file["content"] is not None:
            (input_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (input_dir / name).write_bytes(file["content"].encode())
    warehouse = load_expected_files(
        str(input_dir),
        create_local_df(spark, manifest, EXPECTED_COLUMNS),
        f"{tmp_path}/warehouse",
    )
    assert sorted_rows(
        warehouse.of_last_load(FILE_LINEAGE).drop("file_name")
    ) == file_lineage(files)


def test_lineage_is_committed_with_its_load_without_duplicates(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "drop"
    location = str(tmp_path / "warehouse")
    input_dir.mkdir()
    for name, ids in {"a": "s1\ns2\ns2", "b": "s1", "unlisted": "s3"}.items():
        (input_dir / name).write_text(f"{','.join(SELLERS.columns)}\n{ids}")
    manifest_df = create_local_df(
        spark,
        [(1, "sellers", "b"), (2, "sellers", "a"), (3, "sellers", "c")],
        EXPECTED_COLUMNS,
    )
    expected_lineage = [
        (1, "b", "ok", 1, 1),
        (2, "a", "ok", 3, 1),
        (3, "c", "missing", 0, 0),
    ]

    def simulate_cluster_failure(*args):
        raise OSError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(loader, "record_load", simulate_cluster_failure)
        load_expected_files(str(input_dir), manifest_df, location, SELLERS_ONLY)
    restarted = Warehouse(spark, location)
    assert restarted.read(FILE_LINEAGE).isEmpty()
    restarted.finish()
    for warehouse in (
        restarted,
        load_expected_files(str(input_dir), manifest_df, location, SELLERS_ONLY),
    ):
        assert (
            sorted_rows(warehouse.read(FILE_LINEAGE).drop("source_name", "load_no"))
            == expected_lineage
        )


def test_load_rejects_missing_folder_duplicate_file_seq_and_missing_file_in_strict_mode(
    spark, tmp_path
):
    manifest_df = create_local_df(spark, [(1, "sellers", "a")], EXPECTED_COLUMNS)
    location = str(tmp_path / "warehouse")
    with pytest.raises(UnusableExtract, match="no folder"):
        load_expected_files(str(tmp_path / "mistyped"), manifest_df, location)
    with pytest.raises(ConstraintViolation):
        load_expected_files(str(tmp_path), manifest_df.union(manifest_df), location)
    with pytest.raises(UnusableExtract, match="1 files are missing"):
        load_expected_files(
            str(tmp_path), manifest_df, location, LoadOptions(strict=True)
        )
    assert sorted_rows(
        Warehouse(spark, location).read(FILE_REPORT).select("path", "status")
    ) == [("a", "missing")]


def test_small_files_are_partitioned_by_size_not_file_count(spark, tmp_path, settings):
    settings(
        {"spark.sql.files.minPartitionNum": 2, "spark.sql.files.openCostInBytes": "4m"}
    )
    input_dir = tmp_path / "drop"
    work_dir = tmp_path / "work"
    file_seqs = range(640)
    input_dir.mkdir()
    for seq in file_seqs:
        (input_dir / f"{seq}.csv").write_text(f"{','.join(SELLERS.columns)}\ns{seq}")
    manifest_df = create_local_df(
        spark, [(seq, "sellers", f"{seq}.csv") for seq in file_seqs], EXPECTED_COLUMNS
    )
    files = read_expected_files(str(input_dir), manifest_df, str(work_dir))
    assert sorted_rows(
        files.extract["sellers"].select("row_seq.file_seq", "seller_id")
    ) == [(n, f"s{n}") for n in file_seqs]
    assert 0 < len(list(work_dir.glob("records/part=sellers/*.parquet"))) <= 3
    assert spark.conf.get("spark.sql.files.openCostInBytes") == "4m"
