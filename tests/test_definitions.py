"""Verify that every job with a SQL definition returns exactly the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import cashtally
from cashtally.catalog import discover_jobs
from cashtally.jobs.landing import MissingStatementError
from tests.support.compare import assert_matches_sql_definition
from tests.support.tables import deliver, get_sample_dir

JOBS = discover_jobs()
JOBS_WITH_SQL = sorted(
    {path.stem for path in Path(cashtally.__file__).parent.rglob("*.sql")} & set(JOBS)
)
JOBS_REQUIRING_STATEMENT = {
    "statement_landing",
    "daily_run",
    "daily_run_restart",
    "month_to_date_run",
}


def run_jobs_concurrently(spark, location, job_names):
    """Run jobs in a thread pool, since small jobs mostly wait on Spark's scheduler."""
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(lambda job: job(spark, location).toArrow(), JOBS[name])
            for name in job_names
        }


@pytest.fixture(scope="module")
def on_sample(spark):
    return run_jobs_concurrently(spark, get_sample_dir("sf0.01"), JOBS_WITH_SQL)


@pytest.fixture(scope="module")
def on_messy(strained, messy):
    return run_jobs_concurrently(strained, messy, JOBS_WITH_SQL)


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return deliver(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def on_empty(spark, empty):
    return run_jobs_concurrently(spark, empty, JOBS)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_data(on_sample, name):
    assert_matches_sql_definition(
        on_sample[name].result(), name, get_sample_dir("sf0.01")
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_messy_data_with_skewed_keys(on_messy, messy, name):
    result = on_messy[name].result()
    assert result.num_rows > 0
    assert_matches_sql_definition(result, name, messy)


@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(on_empty, empty, name):
    if name in JOBS_REQUIRING_STATEMENT:
        assert isinstance(on_empty[name].exception(), MissingStatementError)
    elif name in JOBS_WITH_SQL:
        assert_matches_sql_definition(on_empty[name].result(), name, empty)
    else:
        assert on_empty[name].result().num_rows == 0
