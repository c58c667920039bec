"""Test that every job with a reference SQL statement returns exactly the same result as that statement."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from starmill.catalog import JOBS
from starmill.statements import has_statement, build_statement
from tests.support.compare import assert_same_table, run_sql


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the jobs for all selected tests concurrently, since one job leaves most cores idle on data this small."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    runs = [
        (case["name"], request.getfixturevalue(f"{case['data_dir']}_dir"))
        for case in cases
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        run: pool.submit(
            lambda name, data_dir: JOBS[name](spark, data_dir).toArrow(), *run
        )
        for run in runs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if has_statement(job)]
)
def test_job_matches_reference_sql(results, data_dir, name):
    assert_same_table(
        results[name, data_dir].result(), run_sql(build_statement(JOBS[name]), data_dir)
    )
