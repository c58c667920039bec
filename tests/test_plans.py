"""Tests for the physical plan properties that the jobs rely on to scale."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.dedup import keep_first
from starmill.operators.joins import lookup_join
from starmill.reports.published import quarter_revenue_by_category
from starmill.reports.revenue import revenue_by_month_and_weekend


def executed_plan(df: DataFrame, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


def test_duplicates_are_dropped_before_shuffle(spark, capsys):
    plan = executed_plan(
        keep_first(spark.range(1000).selectExpr("id AS row_seq", "id % 2 AS k"), ["k"]),
        capsys,
    )
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_skew_join_applies_between_dedup_and_aggregation_on_join_key(
    spark, settings, capsys
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    skewed_df = spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "rand(1) AS amount"
    )
    lookup_df = keep_first(
        spark.range(1000).selectExpr("id AS row_seq", "id AS k"), ["k"]
    )
    result_df = (
        lookup_join(skewed_df, lookup_df, "k", "inner")
        .groupBy("k")
        .agg(F.sum("amount"))
    )
    assert "skew=true" in executed_plan(result_df, capsys)


def test_report_uses_column_pruning_and_predicate_pushdown(
    spark, sample_dir, settings, capsys
):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    plan = executed_plan(revenue_by_month_and_weekend(spark, sample_dir), capsys)
    assert (
        "ReadSchema: struct<row_seq:bigint,order_id:string,order_purchase_timestamp:string>"
        in plan
    )
    assert (
        "PushedFilters: [IsNotNull(order_id), IsNotNull(order_item_id), IsNotNull(product_id)]"
        in plan
    )
    assert "shipping_limit_date" not in plan and "Python" not in plan


def test_report_on_published_fact_table_prunes_month_partitions(
    spark, sample_dir, settings, capsys
):
    settings({"spark.sql.maxMetadataStringLength": 1000})
    plan = executed_plan(quarter_revenue_by_category(spark, sample_dir), capsys)
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "fact_order_items" in line
    ]
    months = "2023-10-01,2023-11-01,2023-12-01,2022-10-01,2022-11-01,2022-12-01"
    partition_filter_pattern = re.compile(
        rf"PartitionFilters: \[purchase_month#\d+ IN \(.*{months}\)"
    )
    assert scans and all(map(partition_filter_pattern.search, scans))
