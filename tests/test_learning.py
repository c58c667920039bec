"""Validate ML jobs against brute-force reference implementations where available, otherwise against held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date
from functools import cache
from random import Random

import numpy as np
import pytest

from starmill.learning import recommendations
from starmill.learning.complaints import review_complaint_themes
from starmill.learning.delivery_days import predict_delivery_days
from starmill.learning.demand import (
    FORECAST_START,
    forecast_category_demand,
    project_trend,
)
from starmill.learning.low_reviews import predict_low_reviews
from starmill.learning.positions import delivery_hub_sites, robust_zip_centres
from starmill.learning.product_categories import predict_product_categories
from starmill.learning.recommendations import fit_factors, recommend_products
from tests.support.awkward import generate_edge_case_extract
from tests.support.compare import sorted_rows, run_job_statement
from tests.support.extracts import write_extract
from tests.support.geometry import min_mean_distance, mean_distance
from tests.support.traffic import shuffled_bytes

BEFORE_ANY_DATA = date(2000, 1, 1)


def purchases(data_dir: str, past: bool) -> dict[str, list[str]]:
    """Return each buyer's products before or after the training cutoff, ordered by first purchase."""
    products_by_buyer = defaultdict(list)
    for is_past, buyer, _, product in run_job_statement(
        recommend_products, "first_purchases", data_dir
    ):
        if is_past == past:
            products_by_buyer[buyer].append(product)
    return products_by_buyer


@cache
def factors(spark, data_dir: str) -> list[dict[str, np.ndarray]]:
    """Return the buyer and product latent factors fitted on the training purchases."""
    interactions = [
        (buyer, product)
        for buyer, products in purchases(data_dir, past=True).items()
        for product in products
    ]
    keys = ["customer_unique_id", "product_id"]
    factor_dfs = zip(
        keys, fit_factors(spark.createDataFrame(interactions, keys)), strict=True
    )
    return [
        {row[key]: np.array(row["factors"]) for row in df.collect()}
        for key, df in factor_dfs
    ]


def delivery_days(data_dir: str, past: bool) -> dict[str, float]:
    deliveries = run_job_statement(
        predict_delivery_days, "actual_delivery_days", data_dir
    )
    return {order: days for order, is_past, days in deliveries if is_past == past}


def weekly_units(data_dir: str) -> dict[tuple[str, int], int]:
    weekly_sales = run_job_statement(forecast_category_demand, "weekly_units", data_dir)
    return {(category, week): units for category, week, units in weekly_sales}


def test_zip_centres_are_geometric_medians(spark, data_dir):
    prefixes = run_job_statement(robust_zip_centres, "points_by_prefix", data_dir)
    centres = sorted_rows(robust_zip_centres(spark, data_dir))
    for (prefix, point_count, lat, lng, distance), (key, points) in zip(
        centres, prefixes, strict=True
    ):
        assert (prefix, point_count) == (key, len(points))
        assert distance == pytest.approx(
            mean_distance(np.array(points), lat, lng), abs=1e-9
        )
        assert distance <= min_mean_distance(np.array(points)) + 1e-4


@pytest.mark.parametrize("count", [3, 12])
def test_hubs_match_reference_k_means(spark, data_dir, count):
    sites = sorted(
        run_job_statement(delivery_hub_sites, "customer_sites", data_dir),
        key=lambda site: -site[1],
    )
    weights = np.array([site[1] for site in sites])
    coords = np.array([site[2:] for site in sites])
    hubs, cluster_masks = coords[:count].copy(), []
    for _ in range(20 if sites else 0):
        nearest = np.linalg.norm(coords[:, None] - hubs, axis=2).argmin(axis=1)
        cluster_masks = [nearest == hub for hub in range(len(hubs))]
        for hub, mask in enumerate(cluster_masks):
            if mask.any():
                hubs[hub] = np.average(coords[mask], axis=0, weights=weights[mask])
    expected = [
        (hub + 1, *hubs[hub], mask.sum(), weights[mask].sum())
        for hub, mask in enumerate(cluster_masks)
    ]
    np.testing.assert_allclose(
        sorted_rows(delivery_hub_sites(spark, data_dir, hubs=count)),
        expected,
        rtol=1e-9,
    )


def test_every_holdout_delivery_gets_a_prediction(spark, data_dir):
    actual = sorted_rows(predict_delivery_days(spark, data_dir))
    expected = delivery_days(data_dir, past=False)
    assert len(actual) == len(expected) and {
        order: days for order, days, _ in actual
    } == pytest.approx(expected)
    assert all(math.isfinite(predicted) for *_, predicted in actual)


def test_delivery_predictions_beat_median_baseline(spark, large_dir, tmp_path):
    median = np.median(list(delivery_days(large_dir, past=True).values()))
    pdf = predict_delivery_days(spark, large_dir, location=str(tmp_path)).toPandas()
    assert (pdf.actual_days - pdf.predicted_days).abs().mean() <= 0.85 * (
        pdf.actual_days - median
    ).abs().mean()
    assert {path.name for path in tmp_path.iterdir()} == {
        "regression",
        "seller_records",
        "usual_pace",
    }


def test_every_holdout_review_gets_a_probability(spark, data_dir):
    actual = sorted_rows(predict_low_reviews(spark, data_dir))
    assert [row[:2] for row in actual] == run_job_statement(
        predict_low_reviews, "later_reviews", data_dir
    )
    assert all(0 <= probability <= 1 for *_, probability in actual)


def test_low_review_predictions_meet_auc_threshold(spark, large_dir):
    pdf = predict_low_reviews(spark, large_dir).toPandas()
    num_pos = pdf.is_low.sum()
    num_neg = (~pdf.is_low).sum()
    roc_auc = (
        pdf.low_probability.rank()[pdf.is_low].sum() - num_pos * (num_pos + 1) / 2
    ) / (num_pos * num_neg)
    assert roc_auc >= 0.85


@pytest.mark.parametrize("job", [predict_delivery_days, predict_low_reviews])
def test_predictions_handle_empty_training_set(spark, awkward_dir, job):
    actual = sorted_rows(job(spark, awkward_dir, BEFORE_ANY_DATA))
    assert len({key for key, *_ in actual}) == len(actual) > 0
    assert all(math.isfinite(predicted) for *_, predicted in actual)


@pytest.mark.parametrize(
    ("job", "source", "key", "answers"),
    [
        (
            predict_delivery_days,
            "orders",
            "order_id",
            {"order_delivered_customer_date": "2024-06-01", "order_status": "lost"},
        ),
        (predict_low_reviews, "order_reviews", "review_id", {"review_score": 1}),
    ],
)
def test_predictions_have_no_label_leakage(spark, tmp_path, job, source, key, answers):
    extract = generate_edge_case_extract(seed=2)
    before = {
        row[0]: row[2]
        for row in job(spark, write_extract(tmp_path / "before", **extract)).collect()
    }
    extract[source] = [
        row | answers if row[key] in before else row for row in extract[source]
    ]
    after = {
        row[0]: row[2]
        for row in job(spark, write_extract(tmp_path / "after", **extract)).collect()
    }
    assert before and after == pytest.approx(before, rel=1e-4)


def test_delivery_model_trains_on_a_single_example(spark, tmp_path):
    orders = [
        {
            "order_id": month,
            "order_purchase_timestamp": f"{month}-01",
            "order_delivered_customer_date": f"{month}-05",
        }
        for month in ("2023-09", "2023-10")
    ]
    predictions_df = predict_delivery_days(
        spark, write_extract(tmp_path, orders=orders)
    )
    assert sorted_rows(predictions_df) == [("2023-10", 4, pytest.approx(4))]


def test_multi_year_delivery_predictions_are_not_capped(spark, tmp_path):
    orders = [
        {
            "order_id": day,
            "order_purchase_timestamp": f"2023-{day}",
            "order_delivered_customer_date": f"2025-{day}",
        }
        for day in ("09-01", "10-01")
    ]
    predictions_df = predict_delivery_days(
        spark, write_extract(tmp_path, orders=orders)
    )
    assert sorted_rows(predictions_df) == [("10-01", 731, pytest.approx(731))]


def test_every_non_training_product_gets_a_category_seen_in_training(spark, data_dir):
    products = run_job_statement(
        predict_product_categories, "known_categories", data_dir
    )
    actual = sorted_rows(predict_product_categories(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (product, category) for product, category, is_train in products if not is_train
    ]
    assert {predicted for *_, predicted in actual} <= {
        category for _, category, is_train in products if is_train
    }


@pytest.mark.parametrize("category", [None, "", "lamps"])
def test_category_predictions_handle_zero_or_one_training_example(
    spark, tmp_path, category
):
    products = [
        {"product_id": "old", "product_category_name": category},
        {"product_id": "new", "product_weight_g": 5},
    ]
    predictions_df = predict_product_categories(
        spark, write_extract(tmp_path, products=products)
    )
    assert sorted_rows(predictions_df)[0] == ("new", None, category)


def test_category_predictions_meet_accuracy_threshold(spark, large_dir):
    labelled_pdf = predict_product_categories(spark, large_dir).dropna().toPandas()
    assert (
        labelled_pdf.known_category == labelled_pdf.predicted_category
    ).mean() >= 0.65


def test_every_category_with_history_gets_four_forecasts(spark, data_dir):
    units = weekly_units(data_dir)
    categories = sorted({category for category, week in units if week < 0})
    forecasts = sorted_rows(forecast_category_demand(spark, data_dir))
    assert [
        (category, (start - FORECAST_START).days, sold)
        for category, start, sold, _ in forecasts
    ] == [
        (category, 7 * week, units.get((category, week), 0))
        for category in categories
        for week in range(4)
    ]
    assert all(0 <= forecast < math.inf for *_, forecast in forecasts)


def test_forecasts_beat_naive_baseline(spark, large_dir):
    units = weekly_units(large_dir)
    forecasts = sorted_rows(forecast_category_demand(spark, large_dir))
    naive_error = sum(
        abs(sold - units.get((category, -1), 0)) for category, _, sold, _ in forecasts
    )
    assert (
        sum(abs(sold - forecast) for *_, sold, forecast in forecasts)
        <= 0.8 * naive_error
    )


def test_trend_ignores_outliers_and_is_clipped_at_zero():
    assert project_trend(
        {week: 100 + week for week in range(-9, 0)} | {-2: 900}, weeks=2
    ) == [100, 101]
    assert project_trend({-2: 10, -1: 4}, weeks=2) == [0, 0]


def test_trend_uses_full_sales_history():
    assert project_trend(dict.fromkeys(range(-300, -200), 40), weeks=2) == [40, 40]


@pytest.mark.parametrize(("count", "partitions"), [(2, 1), (10, 13)])
def test_recommendations_match_brute_force_scoring(
    spark, data_dir, monkeypatch, settings, like_a_cluster, count, partitions
):
    history = purchases(data_dir, past=True)
    popularity = Counter(
        product for products in history.values() for product in products
    )
    buyer_factors, product_factors = factors(spark, data_dir) if history else ({}, {})
    expected = []
    for buyer, purchased in history.items():
        candidates = popularity.keys() - set(purchased)
        scores = {
            product: round(
                buyer_factors[buyer]
                @ product_factors[product]
                * recommendations.SCORE_SCALE
            )
            for product in candidates
        }
        ranked = sorted(
            (-scores[product], -popularity[product], product) for product in candidates
        )
        expected += [
            (buyer, rank, product)
            for rank, (*_, product) in enumerate(ranked[:count], 1)
        ]
    settings({"spark.sql.shuffle.partitions": partitions})
    monkeypatch.setattr(recommendations, "BUYERS_PER_TILE", 300)
    monkeypatch.setattr(recommendations, "PRODUCTS_PER_BLOCK", 11)
    assert sorted_rows(recommend_products(spark, data_dir, count=count)) == expected


def test_recommendations_are_independent_of_product_partitioning(
    spark, sample_dir, monkeypatch
):
    expected = sorted_rows(recommend_products(spark, sample_dir))
    for name, size in {
        "BUYERS_PER_TILE": 200,
        "TILES_PER_PARTY": 3,
        "PRODUCTS_PER_BLOCK": 5,
    }.items():
        monkeypatch.setattr(recommendations, name, size)
    monkeypatch.setattr(recommendations, "BLOCKS_PER_SHELF", 2)
    assert sorted_rows(recommend_products(spark, sample_dir)) == expected


def test_factors_are_not_reshuffled_per_product_block(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "PRODUCTS_PER_BLOCK", 16)
    monkeypatch.setattr(recommendations, "BUYERS_PER_TILE", 500)
    # Use equal-norm vectors with random directions so that no block can be pruned.
    factors_expr = "transform(sequence(1, 64), axis -> if(hash(id, axis) > 0, 0.1F, -0.1F)) AS factors"
    buyers_df = spark.range(1000, 3000).selectExpr(
        "id AS user", "string(id) AS customer_unique_id", factors_expr
    )
    buyers_df = buyers_df.selectExpr("*", "array(1L) AS items")
    products_df = spark.range(1, 501).selectExpr(
        "id AS item", "string(id) AS product_id", factors_expr
    )
    num_bytes = shuffled_bytes(
        spark,
        lambda: recommendations._generate_candidates(
            buyers_df, products_df, 2
        ).collect(),
    )
    assert num_bytes < 2 * 2500 * 64 * 4


def test_recommends_co_purchased_products_despite_shared_best_seller(spark, tmp_path):
    baskets = [
        ["hot", "a"],
        ["hot", "c"],
        *[["hot", "a", "b"], ["hot", "c", "d"]] * 20,
        *[["hot", "other"]] * 60,
    ]
    customers, orders, order_items = [], [], []
    for i, basket in enumerate(baskets):
        customer, order = {"customer_id": f"c{i}"}, {"order_id": f"o{i}"}
        customers.append({**customer, "customer_unique_id": f"buyer{i}"})
        orders.append(
            {**customer, **order, "order_purchase_timestamp": "2017-03-01 10:00:00"}
        )
        order_items += [
            {**order, "order_item_id": item, "product_id": product}
            for item, product in enumerate(basket, 1)
        ]
    extract_dir = write_extract(
        tmp_path, customers=customers, orders=orders, order_items=order_items
    )
    top_products = {
        buyer: product
        for buyer, _, product in recommend_products(
            spark, extract_dir, count=1
        ).collect()
    }
    assert (top_products["buyer0"], top_products["buyer1"]) == ("b", "d")


def test_recommendations_beat_popularity_baseline(spark, large_dir):
    history = purchases(large_dir, past=True)
    holdout = purchases(large_dir, past=False)
    popularity = Counter(
        product for products in history.values() for product in products
    )
    best_sellers = sorted(
        popularity, key=lambda product: (-popularity[product], product)
    )
    baseline_hits = 0
    for buyer in history.keys() & holdout.keys():
        candidates = [
            product
            for product in best_sellers[: 10 + len(history[buyer])]
            if product not in history[buyer]
        ]
        baseline_hits += any(product in holdout[buyer] for product in candidates[:10])
    recommended = sorted_rows(recommend_products(spark, large_dir))
    hits = {
        buyer for buyer, _, product in recommended if product in holdout.get(buyer, ())
    }
    assert len(hits) >= 1.5 * baseline_hits


def test_synthetic_complaint_themes_are_detected_and_attributed_to_sellers(
    spark, tmp_path
):
    # Synthetic comments: negative reviews use seller-specific words, and all reviews use the shared filler words.
    themes = {
        "slow": ["late", "waiting", "weeks"],
        "rough": ["broken", "cracked", "dented"],
        "mixed": ["colour", "size", "wrong"],
    }
    filler = ["the", "parcel", "was", "it", "very"]
    rng = Random(1)
    reviews, order_items = [], []
    for i in range(600):
        seller, score = rng.choice(list(themes)), rng.choice([1, 5])
        words = rng.sample(filler, 3) + rng.sample(
            themes[seller] if score == 1 else ["fine", "thanks"], 2
        )
        order, message = {"order_id": f"o{i}"}, " ".join(words)
        reviews.append(
            {
                **order,
                "review_id": f"r{i}",
                "review_score": score,
                "review_comment_message": message,
            }
        )
        order_items += [
            {**order, "order_item_id": item, "product_id": "p", "seller_id": seller}
            for item in (1, 2)
        ]
    themes_df = review_complaint_themes(
        spark, write_extract(tmp_path, order_reviews=reviews, order_items=order_items)
    )
    sellers = themes_df.where("subject_kind = 'seller'").collect()
    assert {row.subject: sorted(row.top_words.split()) for row in sellers} == themes
    assert all(
        row.review_count == row.theme_reviews
        and row.subject_share == 1
        and row.lift > 2
        for row in sellers
    )


def test_detects_rare_theme_in_large_vocabulary_and_counts_all_complaints(
    spark, tmp_path
):
    # Synthetic comments: each of the 1,200 common complaint words is more frequent than the rare theme's two words.
    common_complaints = [
        " ".join(f"w{theme}x{word}" for word in range(300)) for theme in range(4)
    ]
    complaints = [*common_complaints * 40, *["mouldy smell"] * 25, "fine"]
    positive_comment = " ".join(["fine", *(f"good{word}" for word in range(500))])
    comments = [
        *((1, message) for message in complaints),
        *[(5, positive_comment)] * 100,
    ]
    reviews = [
        {"review_id": f"r{i}", "review_score": score, "review_comment_message": message}
        for i, (score, message) in enumerate(comments)
    ]
    themes_df = review_complaint_themes(
        spark, write_extract(tmp_path, order_reviews=reviews)
    )
    theme_counts = dict(themes_df.select("top_words", "theme_reviews").collect())
    assert (
        theme_counts["mouldy smell"],
        theme_counts["unassigned"],
        len(theme_counts),
    ) == (25, 1, 6)
    assert sum(theme_counts.values()) == len(complaints)


def test_complaint_shares_sum_to_one_per_subject(spark, data_dir):
    shares_df = (
        review_complaint_themes(spark, data_dir)
        .groupBy("subject_kind", "subject")
        .sum("subject_share")
    )
    assert all(share == pytest.approx(1) for *_, share in shares_df.collect())
