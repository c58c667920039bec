"""Test that staging counts source rows without an extra scan. Invalid rows are synthetic."""

import pytest

from starmill.schema import (
    DIM_CUSTOMERS,
    DIM_GEOLOCATION,
    DIM_ORDER_PAYMENTS,
    FACT_ORDER_ITEMS,
)
from starmill.sources.extract import read_extract
from starmill.warehouse.loader import AUDIT, QUARANTINE, LoadOptions, Warehouse
from tests.support.compare import sorted_rows
from tests.support.extracts import write_extract
from tests.support.traffic import scanned_rows

TABLES_COUNTED_INLINE = [DIM_GEOLOCATION, DIM_ORDER_PAYMENTS, FACT_ORDER_ITEMS]
VALID_ROWS = {
    "customers": {"customer_id": "c1", "customer_unique_id": "b1"},
    "geolocation": {"geolocation_zip_code_prefix": "01000"},
    "order_payments": {"order_id": "o1", "payment_sequential": 1},
    "order_items": {"order_id": "o1", "order_item_id": 1, "product_id": "p1"},
}


@pytest.mark.parametrize(
    "table, scans",
    [*((table, 1) for table in TABLES_COUNTED_INLINE), (DIM_CUSTOMERS, 2)],
)
def test_valid_source_is_not_rescanned_for_row_count(spark, tmp_path, table, scans):
    num_rows, name = 1000, table.source.name
    extract = read_extract(
        spark,
        write_extract(tmp_path / "extract", **{name: [VALID_ROWS[name]] * num_rows}),
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert (
        scanned_rows(
            spark, lambda: warehouse.stage(extract, options=LoadOptions(tables=[table]))
        )
        == scans * num_rows
    )


@pytest.mark.parametrize("sound, faulty", [(3, 2), (3, 0), (0, 2), (0, 0)])
def test_row_counts_handle_duplicates_null_ids_and_empty_sources(
    spark, tmp_path, sound, faulty
):
    rows = {
        name: [row] * sound + [{**row, column: None} for column in row] * faulty
        for name, row in VALID_ROWS.items()
    }
    extract = read_extract(spark, write_extract(tmp_path, **rows))
    options = LoadOptions(tables=TABLES_COUNTED_INLINE)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.stage(extract, 1, options)
    # A resubmitted load is recounted, and rejected if its row counts differ from the original ones.
    warehouse.load(extract, 1, options)
    null_id_counts = {
        table.name: faulty * len(table.source.ids) for table in TABLES_COUNTED_INLINE
    }
    audit_df = warehouse.of_last_load(AUDIT).select(
        "table_name", "rows_read", "rows_unidentified"
    )
    assert sorted_rows(audit_df) == [
        (name, sound + count, count) for name, count in null_id_counts.items()
    ]
    assert warehouse.read(QUARANTINE).filter("reason LIKE 'null%'").count() == sum(
        null_id_counts.values()
    )
