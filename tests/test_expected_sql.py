"""Test that each job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starsieve.jobs import all_jobs
from starsieve.plans.expected_sql import load_expected_sql
from tests.helpers import assert_matches_sql, get_physical_plan

JOBS = {name: job for name, job in all_jobs().items() if name in load_expected_sql()}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def check(spark, name: str, data_dir: str) -> None:
    result_df = JOBS[name](spark, data_dir)
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        if operator in get_physical_plan(result_df)
    ]
    assert_matches_sql(result_df, data_dir, name)


@pytest.fixture(scope="module", params=["small", "odd", "skewed"])
def checks(spark, request):
    """Check the selected jobs on one dataset concurrently, since a single check leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        job_names = [
            case["name"] for case in selected_cases if case["checks"] == request.param
        ]
        yield {name: pool.submit(check, spark, name, data_dir) for name in job_names}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_expected_sql(checks, name):
    checks[name].result()
