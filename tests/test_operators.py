import math
import statistics
from collections import Counter, defaultdict
from itertools import accumulate, combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmill.operators import joins, pairs
from starmill.operators.components import connected_components
from starmill.operators.dedup import keep_first, latest_load_order
from starmill.operators.frames import conform_to_schema, count_rows, create_local_df
from starmill.operators.geometric_median import geometric_medians
from starmill.operators.integrity import ConstraintViolation, find_orphan_keys
from starmill.operators.joins import KeyFilter, lookup_join
from starmill.operators.medians import group_medians
from starmill.operators.running import running_totals, compute_ntile_upper_bounds
from starmill.operators.upsert import compare_versions, upsert
from starmill.schema import REAL, TEXT, WHOLE
from tests.support.compare import sorted_rows
from tests.support.geometry import min_mean_distance, mean_distance

KEYED_COLUMNS = {"k": WHOLE, "v": TEXT, "w": TEXT}


@pytest.fixture
def target(spark):
    return create_local_df(spark, [(1, "a", "p"), (2, "b", "q")], KEYED_COLUMNS)


@pytest.mark.parametrize(
    ("updates", "second_row"),
    [((), (2, "b", "q")), (("v", "w"), (2, None, "r")), (("w",), (2, "b", "r"))],
)
def test_upsert_policies_write_nulls_and_are_idempotent(
    spark, target, updates, second_row
):
    source_df = create_local_df(spark, [(2, None, "r"), (3, "c", "s")], KEYED_COLUMNS)
    merged_df = upsert(target, source_df, ["k"], updates)
    assert sorted_rows(merged_df) == [(1, "a", "p"), second_row, (3, "c", "s")]
    assert sorted_rows(upsert(merged_df, source_df, ["k"], updates)) == sorted_rows(
        merged_df
    )


def test_upsert_keeps_first_duplicate_and_fills_missing_columns_with_null(
    spark, target
):
    source_df = create_local_df(
        spark, [(2, "d", 3), (1, "c", 3)], {"row_seq": WHOLE, "v": TEXT, "k": WHOLE}
    )
    assert sorted_rows(upsert(target, source_df, ["k"], order=["row_seq"]))[-1] == (
        3,
        "c",
        None,
    )


@pytest.mark.parametrize("keys", [(3, 3), (None, 4)])
def test_upsert_rejects_duplicate_and_null_keys(spark, target, keys):
    with pytest.raises(ConstraintViolation):
        upsert(
            target,
            create_local_df(spark, [(key, "x", "y") for key in keys], KEYED_COLUMNS),
            ["k"],
            ["v"],
        )


def test_compare_versions_counts_inserted_deleted_and_updated_rows(spark, target):
    assert sorted_rows(compare_versions(target, target, ["k"])) == [(2, 0)]
    after_df = create_local_df(
        spark, [(2, None, "q"), (3, "c", "s"), (4, None, None)], KEYED_COLUMNS
    )
    assert sorted_rows(compare_versions(target, after_df, ["k"])) == [(3, 4)]


def test_keep_first_preserves_whole_rows_and_deduplicates_null_keys(spark):
    columns = {"k": TEXT, "row_seq": WHOLE, "load_no": WHOLE}
    records = [("a", 5, 2), ("a", 1, 1), ("a", 4, 2), (None, 3, 1), (None, 2, 1)]
    df = create_local_df(spark, records, columns).repartition(4)
    assert sorted_rows(keep_first(df, ["k"])) == [(None, 2, 1), ("a", 1, 1)]
    assert sorted_rows(keep_first(df, ["k"], latest_load_order())) == [
        (None, 2, 1),
        ("a", 4, 2),
    ]


def test_conform_to_schema_matches_columns_by_name(spark, target):
    assert sorted_rows(
        conform_to_schema(target, {"w": TEXT, "absent": REAL, "k": TEXT})
    ) == [("p", None, "1"), ("q", None, "2")]


def test_count_rows_includes_empty_dataframes(target):
    assert count_rows({"full": target, "empty": target.filter("false")}) == {
        "full": 2,
        "empty": 0,
    }


def test_lookup_join_matches_null_keys_only_when_null_safe(spark):
    df = create_local_df(spark, [(1,), (2,), (None,)], {"k": WHOLE})
    lookup_df = create_local_df(
        spark, [(1, "one"), (None, "none")], {"k": WHOLE, "v": TEXT}
    )
    assert sorted_rows(lookup_join(df, lookup_df, "k")) == [
        (None, None),
        (1, "one"),
        (2, None),
    ]
    assert sorted_rows(lookup_join(df, lookup_df, "k", "inner", null_safe=True)) == [
        (None, "none"),
        (1, "one"),
    ]
    with pytest.raises(TypeError):
        lookup_join(conform_to_schema(df, {"k": "int"}), lookup_df, "k")


def test_find_orphan_keys_allows_null_and_duplicate_keys(spark):
    child_df = create_local_df(spark, [(1,), (2,), (2,), (None,)], {"k": WHOLE})
    parent_df = create_local_df(spark, [(1,), (1,), (None,)], {"k": WHOLE})
    assert sorted_rows(find_orphan_keys(child_df, parent_df, "k", F.count("*"))) == [
        (2, 2)
    ]


def test_key_filter_keeps_only_matching_keys_using_broadcast_join(
    spark, like_a_cluster, capsys
):
    df = spark.range(50_000)
    keys_df = spark.range(1000)
    filtered_df = KeyFilter(keys_df, ["id"]).narrow(df, table_rows=10**9)
    assert filtered_df.filter("id < 1000").count() == 1000
    assert filtered_df.count() == 1000
    filtered_df.explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out


def test_key_filter_is_skipped_for_small_table_or_too_many_keys(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 2048)
    df = spark.range(50_000)
    assert KeyFilter(spark.range(5), ["id"]).narrow(df, table_rows=50_000) is df
    assert KeyFilter(spark.range(5000), ["id"]).narrow(df, table_rows=10**9) is df


@pytest.mark.parametrize("max_values", [3, 10_000])
def test_group_medians_are_exact_for_any_group_size(spark, like_a_cluster, max_values):
    rng = Random(3)
    groups = {
        None: [rng.gauss(0, 1) for _ in range(2001)],
        "outliers": [rng.gauss(5, 1e-6) for _ in range(500)] + [-1e18, 1e18],
        "two heaps": [1.0] * 20 + [1000.0] * 20,
        "constant": [7.0] * 9,
        "mostly null": [None] * 9 + [2.0],
        "all null": [None] * 9,
        "small": [1.0, 2.0],
    }
    records = [
        (key, value, value and -value)
        for key, values in groups.items()
        for value in values
    ]
    df = create_local_df(spark, records, {"k": TEXT, "x": REAL, "y": REAL})
    medians_df = group_medians(df, ["k"], ["x", "y"], max_values)
    actual = {key: (x, y) for key, x, y in medians_df.collect()}
    non_null_values = {
        key: [value for value in values if value is not None]
        for key, values in groups.items()
    }
    expected_medians = {
        key: statistics.median(values) if values else None
        for key, values in non_null_values.items()
    }
    assert actual == {
        key: (median, median and -median) for key, median in expected_medians.items()
    }


def test_running_totals_continue_across_partitions(spark, like_a_cluster):
    result_df, totals = running_totals(
        spark.range(500).repartition(5), [F.desc("id")], {"so_far": F.col("id") - 100}
    )
    expected = list(accumulate(i - 100 for i in reversed(range(500))))
    assert [
        running_total for _, running_total in reversed(sorted_rows(result_df))
    ] == expected
    assert totals == {"so_far": expected[-1]}


@pytest.mark.parametrize("size", [0, 1, 3, 203])
def test_ntile_upper_bounds_are_exact(spark, like_a_cluster, size):
    bounds = compute_ntile_upper_bounds(
        spark.range(size), {"tied": F.col("id") % 3, "falling": -F.col("id")}, tiles=5
    )
    values = {"tied": sorted(i % 3 for i in range(size)), "falling": range(1 - size, 1)}
    ranks = [math.ceil(tile * size / 5) for tile in range(1, 6) if size]
    assert bounds == {
        name: [sorted_values[rank - 1] for rank in ranks]
        for name, sorted_values in values.items()
    }


def test_cooccurring_pairs_match_brute_force(spark, like_a_cluster):
    rng = Random(5)
    baskets = [
        rng.sample(range(60), size)
        for size in [50, 40, 40, 20, *rng.choices([1, 2, 3, 5], k=120)]
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    records = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs_df = pairs.find_cooccurring_pairs(
        create_local_df(spark, records, {"basket": WHOLE, "item": WHOLE}),
        items_per_block=7,
    )
    assert sorted_rows(pairs_df) == sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count > 1
    )


def test_cooccurring_pairs_avoid_enumerating_all_pairs_in_large_basket(spark):
    large_basket_df = spark.range(300_000).selectExpr("-1L AS basket", "id AS item")
    small_baskets_df = spark.range(300_000).selectExpr(
        "id div 2 AS basket", "id AS item"
    )
    assert sorted_rows(
        pairs.find_cooccurring_pairs(large_basket_df.union(small_baskets_df))
        .groupBy("shared")
        .count()
    ) == [(2, 150_000)]


def test_connected_components_handle_long_chains_and_hubs(
    spark, like_a_cluster, settings
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 200})
    rng = Random(7)
    chain = [f"chain{i}" for i in rng.sample(range(3000), 3000)]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub500", f"hub{i}") for i in range(1000)),
        ("pair1", "pair2"),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        create_local_df(spark, edges, {"a": TEXT, "b": TEXT})
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(map(len, nodes_by_component.values())) == [2, 1000, 3000]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_geometric_medians_are_within_tolerance_for_edge_cases(spark):
    normal = np.random.default_rng(2).normal
    groups = {
        "single": [[3, 4]],
        "identical": [[1, 1]] * 5,
        "two": [[0, 0], [90, 180]],
        "on a line": [[step**2 / 10, 0] for step in range(30)],
        "on a heavy point": [[5, 5]] * 6 + [[0, 0], [10, 0], [0, 10], [-80, 170]],
        "flat valley": np.concatenate(
            [normal(-40, 0.01, (200, 2)), normal(40, 0.01, (201, 2))]
        ),
        "wide": normal(0, 40, (3000, 2)),
        "triangle": np.concatenate(
            [normal(corner, 3, (400, 2)) for corner in ([0, 0], [80, 0], [0, 150])]
        ),
        "hot": np.concatenate(
            [normal(-20, 0.02, (20_000, 2)), normal(20, 30, (300, 2))]
        ),
    }
    groups = {key: np.array(points, dtype=float) for key, points in groups.items()}
    records = [(key, x, y) for key, points in groups.items() for x, y in points]
    medians = geometric_medians(
        create_local_df(spark, records, {"k": TEXT, "x": REAL, "y": REAL}), "k", 1e-4
    ).collect()
    assert sorted(row.k for row in medians) == sorted(groups)
    for key, point_count, x, y, distance in medians:
        assert point_count == len(groups[key])
        assert distance == pytest.approx(mean_distance(groups[key], x, y), abs=1e-9)
        assert distance <= min_mean_distance(groups[key]) + 1e-4
