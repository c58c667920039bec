"""Tests for loading a relational database, using in-memory Derby in the test JVM."""

import pytest
from py4j.protocol import Py4JJavaError

from starmill.operators.frames import create_local_df
from starmill.schema import DIM_PRODUCT_NAME, DIM_SELLERS, REAL, TEXT
from starmill.sources.database import SETTINGS_PREFIX, Database, RowCountMismatchError
from tests.support.compare import sorted_rows

COLUMNS = {"name": TEXT, "amount": REAL}
RECORDS = [(None, 1.5), ("", None), (" São 📦 ", -0.1), ("x" * 40_000, 1e300)]


@pytest.fixture
def rows(spark):
    return create_local_df(spark, RECORDS, COLUMNS)


def duplicate_transfers(monkeypatch, times: int) -> None:
    """Duplicate the first `times` non-empty writes to simulate losing an executor just after it commits."""
    original_write = Database._write
    remaining = iter(range(times))

    def write_twice(self, df, table, mode):
        original_write(self, df, table, mode)
        if not df.isEmpty() and next(remaining, None) is not None:
            original_write(self, df, table, mode)

    monkeypatch.setattr(Database, "_write", write_twice)


def test_append_matches_columns_by_name_and_round_trips_values(spark, rows, settings):
    settings({f"{SETTINGS_PREFIX}url": Database.from_settings(spark).options["url"]})
    assert Database.from_settings(spark).append("amounts", rows, COLUMNS) == len(
        RECORDS
    )
    Database.from_settings(spark).append(
        "amounts", rows.select("amount", "name"), COLUMNS
    )
    assert sorted_rows(
        Database.from_settings(spark).read("amounts", split=("amount", 0, 2))
    ) == sorted_rows(rows.union(rows))


def test_append_stores_rows_once_after_duplicate_write(spark, rows, monkeypatch):
    duplicate_transfers(monkeypatch, times=1)
    database = Database.from_settings(spark)
    database.append("amounts", rows, COLUMNS)
    assert sorted_rows(database.read("amounts")) == RECORDS


def test_append_stores_nothing_on_persistent_row_count_mismatch(
    spark, rows, monkeypatch
):
    duplicate_transfers(monkeypatch, times=10)
    database = Database.from_settings(spark)
    with pytest.raises(RowCountMismatchError):
        database.append("amounts", rows, COLUMNS)
    assert database.count("amounts") == 0


def test_merge_is_atomic_across_tables(spark):
    def build_tables(*names: tuple[str, str], seller_id: str) -> dict:
        sellers_df = create_local_df(spark, [(seller_id,)], {"seller_id": TEXT})
        return {
            DIM_PRODUCT_NAME: create_local_df(spark, names, DIM_PRODUCT_NAME.columns),
            DIM_SELLERS: sellers_df,
        }

    database = Database.from_settings(spark)
    database.merge(build_tables(("a", "old"), ("b", "old"), seller_id="s1"))
    database.merge(build_tables(("b", "new"), seller_id="s1"))
    database._execute("""ALTER TABLE dim_sellers ADD CHECK ("seller_id" <> 'barred')""")
    with pytest.raises(Py4JJavaError):
        database.merge(build_tables(("c", "lost"), seller_id="barred"), replace=True)
    assert sorted_rows(database.read("dim_product_name")) == [
        ("a", "old"),
        ("b", "new"),
    ]
