"""Tests that large loads avoid shuffling most rows and match small-load results. Invalid rows are synthetic."""

from datetime import datetime

import pytest

from starmill.operators import joins
from starmill.operators.dedup import keep_first, keep_first_in_place
from starmill.operators.frames import create_local_df
from starmill.operators.integrity import (
    flag_parent_exists,
    flag_parent_exists_without_row_shuffle,
)
from starmill.operators.upsert import compare_versions
from starmill.schema import (
    DIM_ORDER_PAYMENTS,
    DIM_ORDERS,
    DIM_ORDERS_DETAILS,
    REAL,
    STAR_TABLES,
    TABLES,
    TEXT,
)
from starmill.sources.extract import read_extract
from starmill.warehouse.loader import (
    AUDIT,
    OUTCOME_COUNTS,
    QUARANTINE,
    LoadOptions,
    Warehouse,
)
from tests.support.compare import assert_same_table, sorted_rows
from tests.support.extracts import write_extract
from tests.support.traffic import scanned_rows, shuffled_bytes

LONG_TEXT = (
    "concat(sha2(string(id), 512), sha2(string(-id), 512), sha2(string(id + 0.5), 512))"
)
TEXT_BYTES = 384

ORDERS_AND_PAYMENTS = LoadOptions(tables=[DIM_ORDERS, DIM_ORDER_PAYMENTS])


def test_load_reload_and_compare_do_not_shuffle_review_comments(
    spark, tmp_path, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    num_rows, table = 100_000, DIM_ORDERS_DETAILS
    order = {"order_id": "o1", "order_purchase_timestamp": "2023-01-07"}
    extract = dict(
        read_extract(spark, write_extract(tmp_path / "extract", orders=[order]))
    )
    reviews_df = spark.range(num_rows).selectExpr(
        "id AS row_seq",
        "string(id) AS review_id",
        "'o1' AS order_id",
        f"{LONG_TEXT} AS review_comment_message",
    )
    extract["order_reviews"] = extract["order_reviews"].unionByName(
        reviews_df, allowMissingColumns=True
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    def load_twice():
        versions = []
        for _ in range(2):
            warehouse.load(extract, options=LoadOptions(tables=[DIM_ORDERS, table]))
            versions.append(warehouse.read(table.name))
        assert sorted_rows(compare_versions(*versions, table.key)) == [(num_rows, 0)]

    assert 0 < shuffled_bytes(spark, load_twice) < num_rows * TEXT_BYTES / 2
    assert (table.name, num_rows) in sorted_rows(
        warehouse.of_last_load(AUDIT).select("table_name", "rows_unchanged")
    )


def test_prefiltered_loads_match_baseline_tables_quarantine_and_audit(
    spark, awkward_dir, tmp_path, monkeypatch
):
    extract = read_extract(spark, awkward_dir)

    def run_overlapping_loads(location: str) -> list:
        warehouse = Warehouse(spark, str(tmp_path / location))
        for predicate in ("load_no <= 2", "load_no >= 2"):
            warehouse.load({name: df.filter(predicate) for name, df in extract.items()})
        return [
            df.toArrow()
            for df in (
                *map(warehouse.read, [*TABLES, AUDIT, QUARANTINE]),
                warehouse.changes(),
            )
        ]

    baseline = run_overlapping_loads("plain")
    monkeypatch.setattr(joins, "MIN_ROWS_TO_SIFT", 0)
    for actual, expected in zip(run_overlapping_loads("sifted"), baseline, strict=True):
        assert_same_table(actual, expected)


def test_reload_merge_scans_staged_and_stored_rows_at_most_twice(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(joins, "MIN_ROWS_TO_SIFT", 1000)
    monkeypatch.setattr(joins, "MIN_ROWS_TO_NARROW", 0)
    num_rows = 5000
    orders = [{"order_id": "o1", "order_purchase_timestamp": "2023-01-07"}]
    payments = [
        {"order_id": "o1" if i else "unknown", "payment_sequential": i}
        for i in range(num_rows)
    ]
    extract = read_extract(
        spark,
        write_extract(tmp_path / "extract", orders=orders, order_payments=payments),
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.load(extract, options=ORDERS_AND_PAYMENTS)
    warehouse.stage(extract, options=ORDERS_AND_PAYMENTS)
    assert 2 * num_rows <= scanned_rows(spark, warehouse.finish) < 4.1 * num_rows


@pytest.mark.parametrize("limit", [0, 2**20])
def test_prefiltered_reload_counts_duplicate_null_and_changed_keys_once(
    spark, tmp_path, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MIN_ROWS_TO_SIFT", 10)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    def load_and_count_outcomes(
        orders: list[dict], payments: list[dict]
    ) -> list[tuple]:
        folder = write_extract(
            tmp_path / str(warehouse.next_load), orders=orders, order_payments=payments
        )
        warehouse.load(read_extract(spark, folder), options=ORDERS_AND_PAYMENTS)
        audit = {row.table_name: row for row in warehouse.of_last_load(AUDIT).collect()}
        return [
            tuple(audit[table.name][outcome] for outcome in OUTCOME_COUNTS)
            for table in ORDERS_AND_PAYMENTS.tables
        ]

    orders = [
        {"order_id": f"o{i}", "order_purchase_timestamp": "2023-01-07"}
        for i in range(30)
    ]
    payments = [
        {"order_id": order["order_id"], "payment_sequential": 1} for order in orders
    ]
    late_payments = [
        {"order_id": "o0", "payment_sequential": 2},
        {"order_id": "unknown", "payment_sequential": 1},
        {},
    ]
    assert load_and_count_outcomes(orders, payments) == [(0, 0, 0, 0, 30, 0)] * 2
    assert (
        load_and_count_outcomes(orders * 2, payments * 2) == [(0, 30, 0, 30, 0, 0)] * 2
    )
    shipped_order = {**orders[0], "order_status": "shipped"}
    assert load_and_count_outcomes(
        [shipped_order, *orders, {}], (payments + late_payments) * 2
    ) == [(1, 1, 0, 29, 0, 1), (2, 32, 1, 30, 1, 0)]
    assert load_and_count_outcomes([], [{}] * 20) == [
        (0, 0, 0, 0, 0, 0),
        (20, 0, 0, 0, 0, 0),
    ]


def test_updatable_tables_stage_each_key_once():
    assert not [
        table.name for table in STAR_TABLES if table.updates and not table.staged_once
    ]


@pytest.mark.parametrize("limit", [0, 2**20])
def test_detects_duplicate_and_orphan_keys_with_and_without_broadcast(
    spark, monkeypatch, limit
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", limit)
    df = spark.createDataFrame(
        enumerate(["a", None, "b", "a", None, "c"]), "row_seq long, k string"
    )
    parent_df = spark.createDataFrame([("a",), ("d",)], "k string")
    assert sorted_rows(keep_first_in_place(df, ["k"])) == sorted_rows(
        keep_first(df, ["k"])
    )
    assert sorted_rows(
        flag_parent_exists_without_row_shuffle(df, parent_df, "k", "has", df)
    ) == sorted_rows(flag_parent_exists(df, parent_df, "k", "has"))


def test_compare_versions_uses_values_not_string_representations(spark):
    noon = datetime(2023, 1, 7, 12)
    later = datetime(2023, 1, 7, 12, 0, 0, 1)
    pairs = [
        (("a", "b", 0.0, noon, ["x"]), ("a", "b", -0.0, noon, ["x"])),
        (("a,1:b", "c", 0.0, noon, []), ("a", "b,1:c", 0.0, noon, [])),
        (("a", None, 0.0, noon, []), (None, "a", 0.0, noon, [])),
        (("", "b", 0.0, noon, []), (None, "b", 0.0, noon, [])),
        (("a", "b", 0.0, noon, []), ("a", "b", 0.0, later, [])),
        (("a", "b", 0.0, noon, ["x, y"]), ("a", "b", 0.0, noon, ["x", "y"])),
    ]
    schema = "k long, a string, b string, x double, t timestamp_ntz, tags array<string>"
    before_df, after_df = (
        spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], schema)
        for rows in zip(*pairs)
    )
    assert sorted_rows(compare_versions(before_df, after_df, ["k"])) == [(6, 5)]


def test_compare_versions_avoids_shuffling_most_unchanged_rows(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    num_rows = 200_000
    before_df = spark.range(0, num_rows, numPartitions=2).selectExpr(
        "md5(string(id)) AS k", "id AS v"
    )
    after_df = spark.range(1, num_rows + 2, numPartitions=2).selectExpr(
        "md5(string(id)) AS k", "nullif(id, 7) AS v"
    )

    def compare():
        assert sorted_rows(
            compare_versions(before_df, after_df, ["k"], unique_keys=True)
        ) == [(num_rows + 1, 4)]

    assert 0 < shuffled_bytes(spark, compare) < 4 * num_rows


def test_compare_versions_does_not_rescan_identical_inputs(spark, tmp_path):
    for name in ("before", "after"):
        spark.range(100).write.parquet(str(tmp_path / name))
    before_df, after_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("before", "after")
    )
    comparison_df = compare_versions(before_df, after_df, ["id"], unique_keys=True)
    assert not set(comparison_df.inputFiles()) & {
        *before_df.inputFiles(),
        *after_df.inputFiles(),
    }
    assert sorted_rows(comparison_df) == [(100, 0)]


@pytest.mark.parametrize(
    "old, new, expected",
    [
        ([("a", 1.0), ("b", 2.0)], [("a", 2.0), ("b", 1.0)], (2, 2)),
        (
            [("a", 0.0), ("b", float("nan")), ("c", None)],
            [("c", None), ("b", float("nan")), ("a", -0.0)],
            (3, 0),
        ),
        ([("a", 1.0), (None, 2.0)], [("a", 1.0), (None, 2.0)], (2, 2)),
        ([("a", 1.0)], [], (0, 1)),
        ([], [], (0, 0)),
    ],
)
def test_single_bucket_comparison_matches_row_level_comparison(
    spark, monkeypatch, old, new, expected
):
    monkeypatch.setattr("starmill.operators.upsert._BUCKETS", 1)
    before_df, after_df = (
        create_local_df(spark, rows, {"k": TEXT, "v": REAL}) for rows in (old, new)
    )
    for unique_keys in (False, True):
        assert sorted_rows(
            compare_versions(before_df, after_df, ["k"], unique_keys)
        ) == [expected]
