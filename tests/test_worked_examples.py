"""Edge-case tests for reports and data quality checks, using synthetic rows and hand-calculated results."""

from datetime import date, timedelta

import pytest

from starmill.quality.keys import foreign_key_violations, review_id_conflicts
from starmill.quality.orders import order_timeline_faults, payment_reconciliation
from starmill.reports.buyers import buyer_cohort_retention, buyer_value_scores
from starmill.reports.delivery import delivery_performance_by_state, open_order_backlog
from starmill.reports.revenue import trailing_category_revenue
from starmill.reports.sellers import seller_revenue_concentration
from tests.support.compare import sorted_rows
from tests.support.extracts import write_extract


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **rows: job(spark, write_extract(tmp_path, **rows))


def day_to_timestamp(day: int | None) -> str | None:
    """Convert a day number to an ISO date string, where day 1 is 2023-01-01."""
    return None if day is None else (date(2022, 12, 31) + timedelta(day)).isoformat()


def make_order(
    order_id: str,
    purchase_day: int = 1,
    delivered: int | None = None,
    promised: int | None = None,
    **overrides,
) -> dict:
    delivery_dates = {
        "order_delivered_customer_date": day_to_timestamp(delivered),
        "order_estimated_delivery_date": day_to_timestamp(promised),
    }
    return {
        "order_id": order_id,
        "order_purchase_timestamp": day_to_timestamp(purchase_day),
        **delivery_dates,
        **overrides,
    }


def make_order_item(order_id: str, item_id: int = 1, **overrides) -> dict:
    return {
        "order_id": order_id,
        "order_item_id": item_id,
        "product_id": "p",
        **overrides,
    }


def make_customers(customer_ids: str) -> list[dict]:
    return [
        {"customer_id": customer_id, "customer_unique_id": customer_id}
        for customer_id in customer_ids
    ]


def test_half_cents_round_away_from_zero_before_summing(run):
    order_items = [
        make_order_item("a", price=1.005, freight_value=2.675),
        make_order_item("b", price=-0.285),
        make_order_item("c", price=1.0),
    ]
    amounts = {"a": 3.69, "b": -0.28, "d": 8.345}
    payments = [
        {"order_id": order_id, "payment_sequential": 1, "payment_value": amount}
        for order_id, amount in amounts.items()
    ]
    assert sorted_rows(
        run(payment_reconciliation, order_items=order_items, order_payments=payments)
    ) == [
        ("a", 369, 369, 0, "matched"),
        ("b", -29, -28, 1, "overpaid"),
        ("c", 100, 0, -100, "no_payments"),
        ("d", 0, 835, 835, "no_lines"),
    ]


def test_seller_abc_class_changes_after_exactly_80_or_95_percent_of_revenue(run):
    revenues = {"a": 40.0, "b": 40.0, "c": 15.0, "d": 5.0, "e": 0.0}
    order_items = [
        make_order_item("o", ord(seller_id), seller_id=seller_id, price=price)
        for seller_id, price in revenues.items()
    ]
    assert sorted_rows(
        run(
            seller_revenue_concentration,
            orders=[make_order("o")],
            order_items=order_items,
        )
    ) == [
        ("a", 4000, 1, 0.4, "A"),
        ("b", 4000, 2, 0.8, "A"),
        ("c", 1500, 3, 0.95, "B"),
        ("d", 500, 4, 1.0, "C"),
    ]


def test_tied_buyers_share_the_lower_score(run):
    purchases = {
        "a": (1, 10.0),
        "b": (2, 10.0),
        "c": (2, 10.0),
        "d": (2, 20.0),
        "e": (9, 30.0),
    }
    orders = [
        make_order(buyer_id, purchase_day, customer_id=buyer_id)
        for buyer_id, (purchase_day, _) in purchases.items()
    ]
    order_items = [
        make_order_item(buyer_id, price=price)
        for buyer_id, (_, price) in purchases.items()
    ]
    assert sorted_rows(
        run(
            buyer_value_scores,
            customers=make_customers("abcde"),
            orders=orders,
            order_items=order_items,
        )
    ) == [
        ("a", 8, 1, 1000, 1, 1, 1),
        ("b", 7, 1, 1000, 2, 1, 1),
        ("c", 7, 1, 1000, 2, 1, 1),
        ("d", 7, 1, 2000, 2, 1, 4),
        ("e", 0, 1, 3000, 5, 1, 5),
    ]


@pytest.mark.parametrize(("count", "median", "p90"), [(10, 5.5, 9), (11, 6.0, 10)])
def test_90th_percentile_uses_nearest_rank_method(run, count, median, p90):
    orders = [
        make_order(f"o{days}", delivered=1 + days, promised=9)
        for days in range(1, count + 1)
    ]
    expected = (date(2023, 1, 1), None, count, median, median, p90, (count - 8) / count)
    assert sorted_rows(run(delivery_performance_by_state, orders=orders)) == [expected]


def test_order_is_overdue_strictly_between_estimated_and_actual_delivery_dates(run):
    orders = [
        make_order("late", 1, 5, promised=2),
        make_order("punctual", 2, 3, promised=3),
        make_order("open", 6, promised=4),
    ]
    backlog_df = run(
        open_order_backlog,
        orders=[*orders, make_order("off", 1, order_status="canceled")],
    )
    assert [row[3:] for row in sorted_rows(backlog_df)] == [
        (1, 0),
        (2, 0),
        (1, 1),
        (1, 1),
        (0, 0),
        (1, 1),
    ]


def test_trailing_7_day_window_excludes_sale_on_eighth_day(run):
    order_items = [make_order_item("a", price=1.0), make_order_item("b", price=20.0)]
    daily_rows = sorted_rows(
        run(
            trailing_category_revenue,
            orders=[make_order("a", 1), make_order("b", 8)],
            order_items=order_items,
        )
    )
    assert [row[2:] for row in daily_rows] == [
        (100, 100, 100),
        *[(0, 100, 100)] * 6,
        (2000, 2000, 2100),
    ]


def test_cohort_retention_counts_distinct_buyers_per_month(run):
    purchases = [("a", 31), ("a", 32), ("a", 33), ("b", 1), ("c", 32)]
    orders = [
        make_order(f"{buyer_id}{purchase_day}", purchase_day, customer_id=buyer_id)
        for buyer_id, purchase_day in purchases
    ]
    january = date(2023, 1, 1)
    february = date(2023, 2, 1)
    expected = [
        (january, 0, 2, 2, 1.0),
        (january, 1, 1, 2, 0.5),
        (february, 0, 1, 1, 1.0),
    ]
    assert (
        sorted_rows(
            run(buyer_cohort_retention, customers=make_customers("abc"), orders=orders)
        )
        == expected
    )


def test_timeline_check_flags_only_strictly_earlier_timestamps(run):
    orders = [
        make_order("same", 2, delivered=2),
        make_order("early", 2, order_approved_at="2023-01-01 23:59:58.5"),
    ]
    assert sorted_rows(run(order_timeline_faults, orders=orders)) == [
        ("early", "approved_before_purchase", 1)
    ]


def test_parent_row_from_any_load_satisfies_foreign_key(run):
    order_items = [
        make_order_item("late"),
        make_order_item("absent", load_no=3),
        make_order_item("absent", load_no=2),
    ]
    parent_rows = {
        "orders": [make_order("late", load_no=9)],
        "products": [{"product_id": "p"}],
    }
    violations_df = run(foreign_key_violations, order_items=order_items, **parent_rows)
    assert sorted_rows(violations_df) == [("order_items.order_id", "absent", 2, 2)]


def test_review_conflict_starts_at_first_load_with_different_order_id(run):
    versions = [
        ("r", "a", 1),
        ("r", "a", 2),
        ("r", "b", 3),
        ("r", "c", 4),
        ("s", "a", 1),
        ("s", None, 2),
    ]
    reviews = [
        dict(zip(("review_id", "order_id", "load_no"), version, strict=True))
        for version in versions
    ]
    assert sorted_rows(run(review_id_conflicts, order_reviews=reviews)) == [
        ("r", 3, "a", 3, True)
    ]
