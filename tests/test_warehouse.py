"""Tests for load staging, quarantine, auditing, rejection and recovery. Invalid rows are synthetic."""

import json
from dataclasses import replace
from pathlib import Path

import pytest

from starmill import schema
from starmill.schema import STAR_TABLES
from starmill.sources.extract import read_extract, read_source
from starmill.storage.store import TableStore
from starmill.warehouse import address_history, held_lines, loader, table_jobs
from starmill.warehouse.ledger import LoadOutOfOrder
from starmill.warehouse.loader import (
    AUDIT,
    QUARANTINE,
    VIOLATIONS,
    LoadOptions,
    LoadPending,
    LoadRejectedError,
    NothingPending,
    Warehouse,
)
from tests.support.compare import sorted_rows
from tests.support.extracts import write_extract

STRICT = LoadOptions(strict=True)

ORDER = {
    "order_id": "o1",
    "customer_id": "c1",
    "order_status": "created",
    "order_purchase_timestamp": "2023-01-07",
}
LINE = {"order_id": "o1", "order_item_id": 1, "product_id": "p1", "seller_id": "s1"}
REVIEW = {"review_id": "r1", "order_id": "o1", "review_score": 1}
VALID_ROWS = {
    "customers": [{"customer_id": "c1", "customer_unique_id": "b1"}],
    "orders": [ORDER, {**ORDER, "order_id": "o2", "customer_id": None}],
    "products": [{"product_id": "p1"}],
    "sellers": [{"seller_id": "s1"}],
    "order_items": [LINE, LINE],
    "order_reviews": [REVIEW],
}


@pytest.fixture(scope="module")
def extract_of(spark, tmp_path_factory):
    return lambda **rows: read_extract(
        spark, write_extract(tmp_path_factory.mktemp("extract"), **rows)
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="module")
def sound_warehouse(spark, extract_of, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    warehouse.load(extract_of(**VALID_ROWS), options=STRICT)
    return warehouse


def reopen_warehouse(warehouse: Warehouse) -> Warehouse:
    return Warehouse(warehouse.store.spark, warehouse.store.location)


def test_incremental_load_writes_only_changes_and_quarantines_invalid_rows(
    extract_of, warehouse
):
    warehouse.load(extract_of(**VALID_ROWS))
    initial_files = set(warehouse.read("dim_orders").inputFiles())
    warehouse.load(
        extract_of(
            orders=[
                {**ORDER, "order_status": "shipped"},
                {**ORDER, "order_id": "o3", "customer_id": "stranger"},
            ],
            order_items=[
                *({**LINE, "order_item_id": item_id} for item_id in (1, 2, 2, None)),
                {**LINE, "order_id": "o3"},
            ],
            order_reviews=[{**REVIEW, "order_id": "o2"}],
        )
    )
    changes_df = warehouse.of_last_load(AUDIT).filter(
        "rows_inserted + rows_updated > 0"
    )
    assert sorted_rows(changes_df) == [
        ("dim_orders", 2, 2, 0, 0, 1, 0, 0, 1, 2),
        ("fact_order_items", 5, 5, 1, 1, 1, 1, 1, 0, 2),
    ]
    assert initial_files < set(warehouse.read("dim_orders").inputFiles())
    quarantined_rows = sorted_rows(warehouse.of_last_load(QUARANTINE))
    assert [
        (table, reason, json.loads(record)["order_id"])
        for table, reason, record in quarantined_rows
    ] == [
        ("dim_orders", "unknown_customer_id", "o3"),
        ("dim_orders_details", "changed_order_id", "o2"),
        ("fact_order_items", "null_order_item_id", "o1"),
        ("fact_order_items", "unknown_order_id", "o3"),
    ]


def test_load_reads_only_affected_fact_partitions(extract_of, warehouse):
    orders = [
        ORDER,
        {**ORDER, "order_id": "o2", "order_purchase_timestamp": "2023-02-01"},
    ]
    warehouse.load(
        extract_of(
            **VALID_ROWS
            | {"orders": orders, "order_items": [LINE, {**LINE, "order_id": "o2"}]}
        )
    )
    [january_file] = Path(warehouse.store.location).glob(
        "data/*/*/purchase_month=2023-01-01/*.parquet"
    )
    january_file.write_text("Deliberately damaged, so that reading it fails.")
    warehouse.load(
        extract_of(
            order_items=[
                {**LINE, "order_id": "o2", "order_item_id": n} for n in range(1, 5001)
            ]
        )
    )
    fact_audit_df = warehouse.of_last_load(AUDIT).filter(
        "table_name = 'fact_order_items'"
    )
    assert sorted_rows(fact_audit_df.select("rows_unchanged", "rows_inserted")) == [
        (1, 4999)
    ]


@pytest.mark.parametrize(
    "job",
    [
        table_jobs.merge_dim_sellers,
        address_history.customer_address_history,
        held_lines.release_quarantined_lines,
    ],
)
def test_rejects_out_of_order_load(spark, tmp_path, job):
    def run_loads(*load_numbers: int) -> None:
        rows = {
            name: [
                {**VALID_ROWS[name][0], "load_no": load_no} for load_no in load_numbers
            ]
            for name in ("customers", "sellers")
        }
        job(
            spark,
            write_extract(tmp_path / f"of-{len(load_numbers)}", **rows),
            str(tmp_path / "tables"),
        )

    run_loads(1, 3)
    with pytest.raises(LoadOutOfOrder, match="Load 2"):
        run_loads(1, 2, 3)


def test_catch_up_rejects_load_number_used_by_auto_numbered_load(
    sound_warehouse, extract_of
):
    with pytest.raises(LoadOutOfOrder):
        sound_warehouse.catch_up(
            extract_of(
                sellers=[{"seller_id": "new", "load_no": sound_warehouse.last_load}]
            )
        )


def test_single_table_catch_up_preserves_quarantine_and_does_not_block_other_tables(
    spark, tmp_path
):
    data_dir = write_extract(
        tmp_path / "extract",
        **VALID_ROWS | {"sellers": [*VALID_ROWS["sellers"], {"seller_city": "Tel"}]},
    )
    table_jobs.merge_dim_sellers(spark, data_dir, str(tmp_path / "warehouse"))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.catch_up(read_extract(spark, data_dir))
    assert [
        warehouse.read(name).count()
        for name in ("dim_sellers", "dim_customers", "fact_order_items")
    ] == [1, 1, 1]
    assert sorted_rows(warehouse.read(QUARANTINE).drop("record")) == [
        (1, "dim_sellers", "null_seller_id")
    ]


def test_pending_load_cannot_resume_with_different_rows_or_options(
    extract_of, warehouse
):
    sellers_only = LoadOptions(tables=[schema.DIM_SELLERS])
    staged, corrected = (
        extract_of(sellers=[{"seller_id": "s1", "seller_city": city}])
        for city in ("tell", "tel")
    )
    warehouse.stage(staged, 1, sellers_only)
    for extract, options in [
        (corrected, sellers_only),
        (staged, replace(sellers_only, numeric_zips=True)),
    ]:
        with pytest.raises(LoadPending, match="other rows or options"):
            reopen_warehouse(warehouse).load(extract, 1, options)
    warehouse.abandon()
    warehouse.load(corrected, 1, sellers_only)
    assert sorted_rows(warehouse.read("dim_sellers").select("seller_city")) == [
        ("tel",)
    ]


def test_staging_is_cleared_after_publishing(sound_warehouse):
    assert all(sound_warehouse.read(table.staging).isEmpty() for table in STAR_TABLES)
    assert not list(Path(sound_warehouse.store.location).glob("data/stage_*"))


def test_failed_fact_merge_publishes_nothing_and_resumes_from_failed_table(
    extract_of, warehouse, monkeypatch
):
    original_merge_table = loader.merge_table
    merge_calls = []

    def fail_first_fact_merge(store, table, *args):
        merge_calls.append(table)
        if merge_calls.count(schema.FACT_ORDER_ITEMS) == 1:
            raise OSError("lost the cluster")
        return original_merge_table(store, table, *args)

    monkeypatch.setattr(loader, "merge_table", fail_first_fact_merge)
    with pytest.raises(OSError):
        warehouse.load(extract_of(**VALID_ROWS), 5)
    reopened = reopen_warehouse(warehouse)
    assert reopened.pending_load == 5
    assert (
        reopened.read("dim_orders").isEmpty()
        and reopened.read("stage_order_items").count() == 2
    )
    with pytest.raises(LoadPending):
        reopened.load(extract_of(), 6)
    reopened.load(extract_of(**VALID_ROWS), 5)
    assert len(merge_calls) == len(STAR_TABLES) + 1
    assert sorted_rows(reopened.of_last_load(AUDIT))[-1] == (
        "fact_order_items",
        2,
        2,
        0,
        1,
        0,
        0,
        1,
        0,
        1,
    )
    with pytest.raises(NothingPending):
        reopened.finish()


@pytest.mark.parametrize(
    ("rows", "reason"),
    [
        (
            {"categories": [{"product_category_name_english": "lamps"}]},
            "null_product_category_name",
        ),
        ({"customers": [{"customer_unique_id": "b2"}]}, "null_customer_id"),
        (
            {"orders": [{**ORDER, "order_purchase_timestamp": None}]},
            "null_order_purchase_timestamp",
        ),
        ({"orders": [{**ORDER, "order_approved_at": "soon"}]}, "unreadable_time"),
        (
            {
                "orders": [{**ORDER, "customer_id": "c2"}],
                "customers": [{"customer_id": "c2"}],
            },
            "unknown_customer_id",
        ),
        ({"order_items": [LINE, {**LINE, "seller_id": "s2"}]}, "unknown_seller_id"),
        ({"order_items": [{**LINE, "product_id": "p2"}]}, "unknown_product_id"),
        ({"order_payments": [{"order_id": "o1"}]}, "null_payment_sequential"),
        ({"order_reviews": [{**REVIEW, "order_id": "o2"}]}, "changed_order_id"),
    ],
)
def test_strict_load_is_rejected_on_single_violation(
    sound_warehouse, extract_of, rows, reason
):
    with pytest.raises(LoadRejectedError):
        sound_warehouse.load(
            extract_of(sellers=[{"seller_id": "new"}], **rows), options=STRICT
        )
    reopened = reopen_warehouse(sound_warehouse)
    actual = (
        sorted_rows(reopened.read(VIOLATIONS).select("reason")),
        reopened.read("stage_sellers").count(),
    )
    sound_warehouse.abandon()
    assert actual == ([(reason,)], 1)
    assert reopen_warehouse(sound_warehouse).read("dim_sellers").count() == 1


def test_strict_load_ignores_violations_in_rows_dropped_by_cleaning(
    extract_of, warehouse
):
    warehouse.load(extract_of(**VALID_ROWS), options=STRICT)
    incremental_extract = extract_of(
        orders=[
            ORDER,
            {**ORDER, "customer_id": "stranger", "order_approved_at": "soon"},
        ],
        order_items=[
            {**LINE, "order_id": "o2"},
            {"order_id": "absent", "shipping_limit_date": "soon"},
        ],
        geolocation=[{"geolocation_city": "nowhere"}],
    )
    warehouse.load(incremental_extract, options=STRICT)
    fact_df = warehouse.read("fact_order_items")
    assert sorted_rows(fact_df.select("order_id", "date_key")) == [
        ("o1", 20230107),
        ("o2", 20230107),
    ]


def test_merge_addresses_is_idempotent(spark, awkward_dir, tmp_path):
    history = sorted_rows(
        address_history.customer_address_history(spark, awkward_dir, str(tmp_path))
    )
    store = TableStore(spark, str(tmp_path))
    last_load = store.notes["last_load"]
    with store.transaction():
        raw_df = read_source(spark, awkward_dir, schema.CUSTOMERS).filter(
            f"load_no = {last_load}"
        )
        address_history.merge_addresses(store, raw_df, last_load)
    assert (
        sorted_rows(
            address_history.customer_address_history(spark, awkward_dir, str(tmp_path))
        )
        == history
    )


def test_each_order_item_is_quarantined_or_released_exactly_once(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        held_lines.release_quarantined_lines(spark, awkward_dir, str(tmp_path))
    store = TableStore(spark, str(tmp_path))
    key_columns = list(schema.ORDER_ITEMS.key)
    order_items_df = read_source(spark, awkward_dir, schema.ORDER_ITEMS).dropna(
        subset=list(schema.ORDER_ITEMS.ids)
    )
    stored_df = store.read(held_lines.HELD).union(store.read(held_lines.RELEASED))
    assert sorted_rows(stored_df.select(key_columns)) == sorted_rows(
        order_items_df.select(key_columns).distinct()
    )
