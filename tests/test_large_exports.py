"""Tests that loading a large CSV folder keeps I/O low. The customer records are synthetic."""

from hashlib import md5

from starmill.schema import CUSTOMERS, DIM_CUSTOMERS
from starmill.warehouse.files import load_folder
from starmill.warehouse.loader import LoadOptions, Warehouse
from tests.support.compare import sorted_rows
from tests.support.traffic import total_io_bytes


def test_total_load_io_is_less_than_twice_the_input_size(spark, tmp_path):
    num_rows, num_duplicates = 100_000, 100
    ids = [md5(str(i).encode()).hexdigest() for i in range(2 * num_rows)]
    records = [
        f"{customer_id},{unique_id},01037,First,KE"
        for customer_id, unique_id in zip(ids[:num_rows], ids[num_rows:], strict=True)
    ]
    records += [
        f"{customer_id},{customer_id},01037,Later,KE"
        for customer_id in ids[:num_duplicates]
    ]
    csv_path = tmp_path / "exports" / "customers.csv"
    location = str(tmp_path / "warehouse")
    csv_path.parent.mkdir()
    csv_path.write_text("\n".join([",".join(CUSTOMERS.columns), *records]) + "\n")

    options = LoadOptions(tables=[DIM_CUSTOMERS])
    io_bytes = total_io_bytes(
        spark, lambda: load_folder(spark, str(csv_path.parent), location, options)
    )

    customers_df = Warehouse(spark, location).read(DIM_CUSTOMERS.name)
    assert sorted_rows(customers_df.groupBy("customer_city").count()) == [
        ("first", num_rows)
    ]
    assert 0 < io_bytes < 2 * csv_path.stat().st_size
