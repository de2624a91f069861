"""Compare every job expressible in SQL with its reference query on empty, edge-case and sample tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_same_table, run_sql
from tests.sql_cases import EXPECTED_SQL


@pytest.fixture(scope="module", params=["empty_dir", "odd_dir", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, folder, request):
    """Yield a future per selected job. Jobs run concurrently because one job on small tables leaves most cores idle."""

    def run_job(job):
        return job(spark, folder).toArrow()

    tests = (item for item in request.session.items if item.module is request.module)
    selected_jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
    pool = ThreadPoolExecutor(4)
    yield {job: pool.submit(run_job, job) for job in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", EXPECTED_SQL)
def test_result_matches_sql(results, folder, job):
    assert_same_table(results[job].result(), run_sql(folder, EXPECTED_SQL[job]))
