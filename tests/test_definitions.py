"""Test that every job with a SQL definition returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyline.plans.catalog import JOBS
from tallyline.plans.definitions import list_sql_jobs, get_sql_definition
from tests.comparison import assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(request, spark, tables):
    """Yield a comparison future for each selected job. Small jobs mostly wait, so they run concurrently."""

    def compare_with_sql(job: str) -> None:
        assert_matches_sql(JOBS[job](spark, tables), get_sql_definition(job), tables)

    selected_jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {job: pool.submit(compare_with_sql, job) for job in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", list_sql_jobs())
def test_job_matches_sql_definition(comparisons, job):
    comparisons[job].result()
