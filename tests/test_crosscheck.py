"""Verify that every job with a cross-check SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgersieve.crosscheck import load_crosscheck_sql, has_crosscheck
from ledgersieve.jobs import discover_jobs
from tests.support import assert_tables_equal, query_tables, settings

JOBS = {name: job for name, job in discover_jobs().items() if has_crosscheck(name)}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def outcomes(request, spark, large_scale_settings):
    """Run the selected jobs concurrently for speed; return the source and futures by job name."""
    source = request.getfixturevalue(f"{request.param}_source")
    cases = (item for item in request.session.items if "outcomes" in item.fixturenames)
    selected_jobs = dict.fromkeys(case.callspec.params["name"] for case in cases)

    def run_job(name):
        return JOBS[name](spark, source).toArrow()

    overrides = large_scale_settings if request.param == "awkward" else {}
    with settings(spark, overrides), ThreadPoolExecutor(max_workers=4) as pool:
        return source, {name: pool.submit(run_job, name) for name in selected_jobs}


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_crosscheck_sql(outcomes, name):
    source, futures = outcomes
    assert_tables_equal(
        futures[name].result(), query_tables(source, load_crosscheck_sql(name))
    )
