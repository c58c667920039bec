"""Customer address history (SCD Type 2). The customer dimension itself keeps only the latest address."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.joins import KeyFilter
from starmill.operators.nulls import all_not_null
from starmill.operators.upsert import (
    INSERTED,
    UNCHANGED,
    UPDATED,
    differs_from_target,
    join_target,
)
from starmill.plans import cleaning
from starmill.schema import CUSTOMER_ADDRESS, CUSTOMERS, TEXT, WHOLE
from starmill.sources.extract import read_source
from starmill.storage.scratch import scratch_folder
from starmill.storage.store import TableStore
from starmill.warehouse.ledger import find_missing_loads, record_load

HISTORY = "customer_address_history"
HISTORY_COLUMNS = {
    "customer_id": TEXT,
    "valid_from_load": WHOLE,
    "valid_to_load": WHOLE,
    "is_current": "boolean",
    **dict.fromkeys(CUSTOMER_ADDRESS, TEXT),
}


def customer_address_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Merge unapplied loads into the history table at ``location`` and return one row per address version.

    Each version is valid from ``valid_from_load`` (inclusive) to ``valid_to_load`` (exclusive).
    """
    store = TableStore(spark, location or scratch_folder(spark, HISTORY))
    store.create(HISTORY, HISTORY_COLUMNS, key=("customer_id", "valid_from_load"))
    extract = {CUSTOMERS.name: read_source(spark, data_dir, CUSTOMERS)}
    for load_no, load, _ in find_missing_loads(store, extract, [HISTORY]):
        with store.transaction():
            merge_addresses(store, load[CUSTOMERS.name], load_no)
            record_load(store, load_no, [HISTORY])
    return store.read(HISTORY)


def merge_addresses(store: TableStore, raw_customers: DataFrame, load_no: int) -> None:
    """Insert a version for each new customer or changed address, and expire the previous version, if any."""
    customers = cleaning.customers(raw_customers.filter(all_not_null(CUSTOMERS.key)))
    current = store.read(HISTORY, KeyFilter(raw_customers, CUSTOMERS.key)).filter(
        "is_current"
    )
    joined = join_target(
        customers, current, CUSTOMERS.key, ["valid_from_load", *CUSTOMER_ADDRESS]
    )
    is_new = F.isnull("stored")
    current_load = F.lit(load_no)
    new_version = _version_struct(
        F.lit(INSERTED), current_load, F.lit(None), CUSTOMER_ADDRESS
    )
    expired_version = _version_struct(
        F.when(is_new, UNCHANGED).otherwise(UPDATED),
        F.col("stored.valid_from_load"),
        current_load,
        tuple(f"stored.{column}" for column in CUSTOMER_ADDRESS),
    )
    changed = joined.filter(is_new | differs_from_target(CUSTOMER_ADDRESS))
    store.merge(
        HISTORY,
        changed.select("customer_id", F.inline(F.array(new_version, expired_version))),
    )


def _version_struct(
    outcome: Column,
    valid_from: Column,
    valid_to: Column,
    address_columns: tuple[str, ...],
) -> Column:
    return F.struct(
        outcome.alias("outcome"),
        valid_from.cast(WHOLE).alias("valid_from_load"),
        valid_to.cast(WHOLE).alias("valid_to_load"),
        valid_to.isNull().alias("is_current"),
        *address_columns,
    )
