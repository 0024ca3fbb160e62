"""Check that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reelbook.cli import find_jobs
from reelbook.plain_sql import plain_sql, find_sql_files
from tests.comparing import assert_same_table, run_sql

JOBS = {name: job for name, job in find_jobs().items() if name in find_sql_files()}

# Names of the Spark session and data directory fixtures for each scenario.
FIXTURES_BY_SCENARIO = {
    "sample": ("spark", "sample_dir"),
    "awkward": ("strained", "awkward_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module")
def results(request):
    """Run all selected cases concurrently, since one small job leaves most cores idle."""

    def run_case(name, spark, data_dir):
        return JOBS[name](spark, data_dir).toArrow(), run_sql(plain_sql(name), data_dir)

    pool = ThreadPoolExecutor(max_workers=4)
    futures = {}
    for item in request.session.items:
        if item.module is request.module:
            name, scenario = (item.callspec.params[key] for key in ("name", "setting"))
            fixtures = map(request.getfixturevalue, FIXTURES_BY_SCENARIO[scenario])
            futures[name, scenario] = pool.submit(run_case, name, *fixtures)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setting", FIXTURES_BY_SCENARIO)
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(results, name, setting):
    actual, expected = results[name, setting].result()
    assert_same_table(actual, expected)
    assert (expected.num_rows == 0) == (setting == "empty")
