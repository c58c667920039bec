"""Test that approximate results match the exact results within their documented error bounds."""

from starmill.quality.categories import approx_category_medians
from starmill.reports.buyers import approx_distinct_buyers
from starmill.reports.delivery import PERCENTILES, approx_delivery_quantiles
from tests.support.compare import sorted_rows, run_job_statement


def is_near_quantile(
    estimate: float, values: list[float], quantile: float, error: float
) -> bool:
    min_rank = sum(value < estimate - 1e-6 for value in values)
    max_rank = sum(value <= estimate + 1e-6 for value in values)
    return min_rank <= (quantile + error) * len(values) and max_rank >= (
        quantile - error
    ) * len(values)


def test_category_medians(spark, data_dir):
    estimates = sorted_rows(approx_category_medians(spark, data_dir))
    exact = run_job_statement(
        approx_category_medians, "measure_values_by_category", data_dir
    )
    for (*group_key, count, median), (*expected_key, values) in zip(
        estimates, exact, strict=True
    ):
        assert (group_key, count) == (expected_key, len(values))
        assert (
            is_near_quantile(median, values, 0.5, error=0.01)
            if values
            else median is None
        )


def test_delivery_quantiles(spark, data_dir):
    estimates = sorted_rows(approx_delivery_quantiles(spark, data_dir))
    exact = run_job_statement(
        approx_delivery_quantiles, "step_hours_by_month", data_dir
    )
    for (month, step, count, *quantiles), (*expected_key, hours) in zip(
        estimates, exact, strict=True
    ):
        assert ([month, step], count) == (expected_key, len(hours))
        assert quantiles == sorted(quantiles)
        for estimate, percentile in zip(quantiles, PERCENTILES, strict=True):
            assert is_near_quantile(estimate, hours, percentile / 100, error=0.005)


def test_distinct_buyers(spark, data_dir):
    estimates = sorted_rows(approx_distinct_buyers(spark, data_dir))
    exact = run_job_statement(approx_distinct_buyers, "exact_distinct_buyers", data_dir)
    for (*group_key, estimate), (*expected_key, exact_count) in zip(
        estimates, exact, strict=True
    ):
        assert group_key == expected_key
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)
