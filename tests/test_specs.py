"""Test that every job with a SQL spec matches its result exactly."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starward.catalog import discover_jobs
from tests.support import assert_matches_spec, has_spec

JOBS = {name: job for name, job in discover_jobs().items() if has_spec(job)}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir):
    """Yield futures for the selected comparisons, run concurrently as each leaves most cores idle."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir}

    def compare(name: str, tables: str) -> None:
        assert_matches_spec(spark.newSession(), JOBS[name], data_dirs[tables])

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_job_matches_sql_spec(comparisons, name, tables):
    comparisons[name, tables].result()
