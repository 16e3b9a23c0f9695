"""Tests that compare the built-in jobs with their reference SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from haulhouse import settings
from haulhouse.jobs import find_jobs, has_reference_sql
from tests.builders import overridden
from tests.comparing import assert_matches_sql_definition

JOBS = find_jobs()
JOBS_WITH_SQL_DEFINITION = [name for name in JOBS if has_reference_sql(name)]

# Force large-scale code paths on small data: skewed group splitting, many blocks and shuffle joins.
LARGE_SCALE_CONF = {
    settings.MIN_SKEWED_ROWS: 5,
    settings.TRIPS_PER_BLOCK: 5,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def run_selected_jobs(request, spark, data_dir):
    """Run the jobs whose tests use the requesting fixture concurrently; return futures by job name."""
    tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in tests]

    def run_job(name):
        return JOBS[name](spark, data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


@pytest.fixture(scope="module")
def on_sample_data(request, spark, small_dir):
    return run_selected_jobs(request, spark, small_dir)


@pytest.fixture(scope="module")
def on_messy_data(request, spark, messy_dir):
    with overridden(spark, LARGE_SCALE_CONF):
        return run_selected_jobs(request, spark, messy_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    return run_selected_jobs(request, spark, empty_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_job_matches_reference_sql_on_sample_data(on_sample_data, small_dir, name):
    assert_matches_sql_definition(on_sample_data[name].result(), name, small_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
def test_job_matches_reference_sql_on_messy_skewed_data(on_messy_data, messy_dir, name):
    assert_matches_sql_definition(on_messy_data[name].result(), name, messy_dir)


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_tables(on_empty_tables, empty_dir, name):
    result = on_empty_tables[name].result()
    if has_reference_sql(name):
        assert_matches_sql_definition(result, name, empty_dir)
    else:
        assert result.num_rows == 0


def test_every_job_has_one_line_docstring():
    assert all(len(inspect.getdoc(job).splitlines()) == 1 for job in JOBS.values())
