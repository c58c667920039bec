"""Dry runs that compute the outcome of merging loads sequentially, in one pass and without a warehouse."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill import schema
from starmill.functions.aggregates import sum_or_zero
from starmill.functions.numbers import nan_to_null
from starmill.operators.dedup import keep_first
from starmill.operators.frames import union_labelled
from starmill.operators.joins import lookup_join
from starmill.operators.nulls import all_not_null
from starmill.operators.upsert import (
    INSERTED,
    UNCHANGED,
    UPDATED,
    differs_from_target,
    merge_outcome,
)
from starmill.plans import cleaning
from starmill.plans.marketplace import PURCHASED, Marketplace
from starmill.schema import ORDER_ITEMS, Source, Table
from starmill.storage.parquet import read_parts, write_part
from starmill.storage.scratch import materialize, scratch_folder

log = logging.getLogger(__name__)


def preview_upsert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer and seller rows each load would insert, update, leave unchanged or drop during cleaning."""
    market = Marketplace(spark, data_dir)
    cleaners = {
        schema.DIM_CUSTOMERS: cleaning.customers,
        schema.DIM_SELLERS: cleaning.sellers,
    }
    previews = {
        table.name: _preview_merge(market.raw(table.source), table, clean)
        for table, clean in cleaners.items()
    }
    return union_labelled(previews, "table_name")


def account_for_order_lines(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Compute control totals by load and outcome (``fate``) that reconcile to all raw order lines.

    Lines that would not be inserted into the fact table are written with their outcome to ``location``, which
    defaults to a scratch directory.
    """
    market = Marketplace(spark, data_dir)
    candidates = materialize(_candidate_outcomes(market), "fates")
    outcome = (
        F.when(~all_not_null(["order_id", "product_id"]), "dropped")
        .when(F.isnull("order_item_id"), "null_key")
        .otherwise(F.coalesce("fate", F.lit("repeat")))
    )
    lines = market.raw(ORDER_ITEMS).join(
        candidates.select("row_seq", "fate"), "row_seq", "left"
    )
    lines = lines.withColumn("fate", outcome)
    rejected = write_part(
        lines.filter(F.col("fate") != INSERTED),
        location or scratch_folder(spark, "lines-left-out"),
    )
    log.info(
        "%d lines that are not inserted are listed in %s",
        rejected.rows,
        rejected.folder,
    )
    inserted = candidates.filter(F.col("fate") == INSERTED)
    all_outcomes = read_parts(spark, [rejected], dict(inserted.dtypes)).union(inserted)
    return all_outcomes.groupBy("load_no", "fate").agg(
        F.count("*").alias("row_count"),
        sum_or_zero(nan_to_null("price")).alias("price_total"),
    )


def _preview_merge(
    raw: DataFrame, table: Table, clean: Callable[..., DataFrame]
) -> DataFrame:
    staged = clean(raw.filter(all_not_null(table.key)), per_load=True)
    previous = F.lag(F.struct(*table.updates)).over(
        Window.partitionBy(*table.key).orderBy("load_no")
    )
    outcome = merge_outcome(differs_from_target(table.updates))
    counts = (
        F.count_if(outcome == name).alias(name)
        for name in (INSERTED, UPDATED, UNCHANGED)
    )
    outcomes = staged.withColumn("stored", previous).groupBy("load_no").agg(*counts)
    loads = raw.groupBy("load_no").count().join(outcomes, "load_no", "left").fillna(0)
    return loads.withColumn(
        "dropped", F.expr(f"count - {INSERTED} - {UPDATED} - {UNCHANGED}")
    ).drop("count")


def _candidate_outcomes(market: Marketplace) -> DataFrame:
    """Deduplicate order lines within each load and compute the merge outcome of each remaining row."""
    lines = keep_first(
        market.raw(ORDER_ITEMS).filter(all_not_null(ORDER_ITEMS.ids)),
        [*ORDER_ITEMS.key, "load_no"],
    )
    parent_first_loads = {
        "order": _first_stored_load_by_order(market),
        "product": _first_stored_load_by_key(
            market.raw(schema.PRODUCTS), schema.PRODUCTS
        ),
        "seller": _first_stored_load_by_key(market.raw(schema.SELLERS), schema.SELLERS),
    }
    foreign_key_checks = []
    for entity, parents in parent_first_loads.items():
        lines = lookup_join(
            lines,
            parents.withColumnRenamed("stored_from", f"{entity}_from"),
            f"{entity}_id",
        )
        is_orphan = F.expr(
            f"{entity}_id IS NOT NULL AND ({entity}_from IS NULL OR {entity}_from > load_no)"
        )
        foreign_key_checks.append(F.when(is_orphan, f"no_{entity}"))
    lines = lines.withColumn("fate", F.coalesce(*foreign_key_checks, F.lit(INSERTED)))
    insert_load = F.min(F.when(F.col("fate") == INSERTED, F.col("load_no"))).over(
        Window.partitionBy(*ORDER_ITEMS.key)
    )
    outcome = F.when(insert_load < F.col("load_no"), "already_stored").otherwise(
        F.col("fate")
    )
    return lines.select("row_seq", "load_no", "price", outcome.alias("fate"))


def _first_stored_load_by_order(market: Marketplace) -> DataFrame:
    """Find the load that inserts each order: the earliest in which its first row satisfies the table's constraints."""
    candidates = keep_first(
        cleaning.parse_timestamps(market.keyed(schema.ORDERS), [PURCHASED]),
        ["order_id", "load_no"],
    )
    customers = _first_stored_load_by_key(
        market.raw(schema.CUSTOMERS), schema.CUSTOMERS
    )
    joined = lookup_join(
        candidates.filter(all_not_null([PURCHASED])), customers, "customer_id"
    )
    return _first_stored_load_by_key(
        joined.filter("customer_id IS NULL OR stored_from <= load_no"), schema.ORDERS
    )


def _first_stored_load_by_key(df: DataFrame, source: Source) -> DataFrame:
    return (
        df.filter(all_not_null(source.ids))
        .groupBy(*source.key)
        .agg(F.min("load_no").alias("stored_from"))
    )
