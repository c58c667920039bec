"""Tests for cleaning and modelling behaviour not covered by the jobs' output rows. Malformed values are synthetic."""

import json

import pytest

from starmill import schema
from starmill.plans import cleaning, models
from starmill.plans.jobs import build_fact_order_items, clean_orders
from starmill.plans.models import ModelOptions
from starmill.sources.extract import UnusableExtract, read_extract, read_source
from starmill.storage.store import TableStore
from starmill.warehouse.staging import STAGING_AUDIT, stage_models
from tests.support.compare import assert_same_table, sorted_rows
from tests.support.extracts import read_rows, write_extract


@pytest.mark.parametrize(
    ("source", "clean"),
    [
        (schema.CUSTOMERS, cleaning.customers),
        (schema.SELLERS, cleaning.sellers),
        (schema.PRODUCTS, cleaning.products),
        (schema.CATEGORIES, cleaning.categories),
        (schema.ORDER_PAYMENTS, cleaning.payments),
    ],
)
def test_cleaning_is_idempotent_and_independent_of_partitioning(
    spark, awkward_dir, source, clean
):
    raw_df = read_source(spark, awkward_dir, source)
    assert sorted_rows(clean(clean(raw_df.repartition(7)))) == sorted_rows(
        clean(raw_df)
    )


def test_retained_rows_with_unparseable_timestamps_are_reported(spark, tmp_path):
    orders = [
        {"order_id": "sound", "order_purchase_timestamp": "2023-01-01"},
        {
            "order_id": "damaged",
            "order_purchase_timestamp": "2023-01-01",
            "order_approved_at": "2023-02-30",
        },
        {"order_id": "sound", "order_approved_at": "not kept"},
    ]
    assert (
        clean_orders(
            spark, write_extract(tmp_path, orders=orders), str(tmp_path / "clean")
        ).count()
        == 2
    )
    [error_row] = read_rows(str(tmp_path), "clean/part=unreadable")
    assert error_row["order_id"] == "damaged"
    assert json.loads(error_row["unreadable_times"]) == {
        "order_approved_at": "2023-02-30"
    }


def test_order_items_with_missing_or_undated_orders_are_quarantined(spark, tmp_path):
    data_dir = write_extract(
        tmp_path,
        orders=[
            {"order_id": "dated", "order_purchase_timestamp": "2023-01-01"},
            {"order_id": "undated"},
        ],
        order_items=[
            {"order_id": order, "product_id": "p"}
            for order in ("dated", "undated", "absent")
        ],
    )
    assert sorted_rows(
        build_fact_order_items(spark, data_dir, str(tmp_path / "fact")).select(
            "order_id"
        )
    ) == [("dated",)]
    reasons = {
        row["order_id"]: row["reason"]
        for row in read_rows(data_dir, "fact/part=quarantine")
    }
    assert reasons == {
        "undated": "null_order_purchase_timestamp",
        "absent": "unknown_order_id",
    }


@pytest.mark.parametrize(
    ("options", "weight", "english"),
    [
        (ModelOptions(), 15.0, None),
        (
            ModelOptions(imputation="approximate", translation="normalized"),
            10.0,
            "lamps",
        ),
        (ModelOptions(imputation="none"), None, None),
    ],
)
def test_product_imputation_and_translation_options(
    spark, tmp_path, options, weight, english
):
    product = {"product_id": "p", "product_category_name": "Luzes "}
    category = {"product_category_name": "luzes"}
    data_dir = write_extract(
        tmp_path,
        products=[{**product, "product_weight_g": grams} for grams in (None, 10, 20)],
        categories=[
            {**category, "product_category_name_english": name}
            for name in ("Lamps", "later")
        ],
    )
    products_df = models.clean_source(
        read_extract(spark, data_dir), schema.PRODUCTS, options
    )
    assert sorted_rows(
        products_df.select("product_weight_g", "product_category_name_english")
    ) == [(weight, english)]


def test_numeric_zips_option_strips_leading_zeros(spark, tmp_path):
    points = [
        {"geolocation_zip_code_prefix": prefix}
        for prefix in ("01037", "1037", "00000", "0a")
    ]
    extract = read_extract(spark, write_extract(tmp_path, geolocation=points))
    prefixes_df = models.clean_source(
        extract, schema.GEOLOCATION, ModelOptions(numeric_zips=True)
    )
    assert sorted_rows(
        prefixes_df.select("geolocation_zip_code_prefix", "point_count")
    ) == [("0", 1), ("0a", 1), ("1037", 2)]


def test_extract_with_invalid_schema_is_rejected(spark, awkward_dir):
    extract = dict(read_extract(spark, awkward_dir))
    extract["order_items"] = extract["order_items"].withColumnRenamed("price", "cost")
    del extract["sellers"]
    with pytest.raises(
        UnusableExtract,
        match="order_items.price should be double but is absent; sellers is absent",
    ):
        models.build_models(extract)


def test_staging_writes_models_and_appends_on_every_run(spark, awkward_dir, tmp_path):
    extract = read_extract(spark, awkward_dir)
    location = str(tmp_path)
    first_audit = sorted_rows(stage_models(spark, extract, location).drop("run_no"))
    for name, df in models.build_models(extract).items():
        assert_same_table(
            TableStore(spark, location).read(name).select(df.columns).toArrow(),
            df.toArrow(),
        )
    assert (
        sorted_rows(stage_models(spark, extract, location).drop("run_no"))
        == first_audit
    )
    store = TableStore(spark, location)
    assert [store.row_count(name) for name, _, _ in first_audit] == [
        2 * rows_out for _, _, rows_out in first_audit
    ]
    assert store.row_count(STAGING_AUDIT) == 20


def test_staging_is_atomic(spark, awkward_dir, tmp_path):
    extract = dict(read_extract(spark, awkward_dir))
    extract["sellers"] = extract["sellers"].filter(
        "assert_true(row_seq IS NULL, 'unreadable block') IS NULL"
    )
    with pytest.raises(Exception, match="unreadable block"):
        stage_models(spark, extract, str(tmp_path))
    assert TableStore(spark, str(tmp_path)).tables == {}
