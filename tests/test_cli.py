import pytest

from starmill import cli
from starmill.catalog import JOBS
from starmill.sources.database import SETTINGS_PREFIX, Database
from tests.support.exports import write_exports
from tests.support.extracts import read_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)


def test_list_describes_every_job(capsys):
    assert cli.main(["list"]) == 0
    output = capsys.readouterr().out
    assert all(f"  {name}: " in output for name in JOBS)


def test_run_writes_job_output(awkward_dir, tmp_path):
    assert (
        cli.main(
            ["run", "build_dim_date", awkward_dir, "--output", str(tmp_path / "dates")]
        )
        == 0
    )
    assert read_rows(str(tmp_path), "dates")


def test_abandon_load_sql_and_export_after_failed_strict_load(
    spark, settings, tmp_path, capsys
):
    folder = write_exports(tmp_path / "exports")
    warehouse = str(tmp_path / "warehouse")
    with (folder / "shop_order_payments.csv").open("a") as payments_file:
        payments_file.write("absent,1,wallet,1,5\n")
    assert cli.main(["load", str(folder), warehouse, "--strict"]) == 1
    assert "break constraints" in capsys.readouterr().err
    assert cli.main(["finish", warehouse]) == 1
    assert cli.main(["abandon", warehouse]) == 0
    assert cli.main(["load", str(folder), warehouse]) == 0

    query = "SELECT is_weekend, sum(price) AS revenue FROM fact_order_items JOIN dim_date USING (date_key) GROUP BY 1"
    assert (
        cli.main(["sql", warehouse, query, "--output", str(tmp_path / "report")]) == 0
    )
    assert read_rows(str(tmp_path), "report") == [{"is_weekend": True, "revenue": 14.5}]

    assert cli.main(["export", warehouse]) == 1
    database = Database.from_settings(spark)
    settings({f"{SETTINGS_PREFIX}url": database.options["url"]})
    for options in ([], [], ["--replace"]):
        assert cli.main(["export", warehouse, *options]) == 0
        assert database.count("fact_order_items") == 2


def test_load_uses_expected_files_manifest(tmp_path):
    folder = write_exports(tmp_path / "exports")
    warehouse = str(tmp_path / "warehouse")
    manifest = tmp_path / "list.csv"
    manifest.write_text(
        "file_seq,source_name,file_name\n1,customers,shop_customers.csv\n2,orders,late.csv\n"
    )
    assert cli.main(["load", str(folder), warehouse, "--expected", str(manifest)]) == 0
    query = "SELECT status, record_count, rows_stored FROM file_lineage"
    assert (
        cli.main(["sql", warehouse, query, "--output", str(tmp_path / "report")]) == 0
    )
    assert {tuple(row.values()) for row in read_rows(str(tmp_path), "report")} == {
        ("missing", 0, 0),
        ("ok", 2, 1),
    }
