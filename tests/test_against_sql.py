"""Verify that every job with a SQL file matches that query's columns, types and rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starloom import catalog
from tests.support import assert_same_rows, run_sql

JOBS = catalog.discover_jobs()
JOBS_WITH_SQL = sorted(set(JOBS) & set(catalog.find_sql_files()))
SURROGATE_KEYS = ("user_sk", "business_sk")
SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def check(spark, name, tables_dir):
    column_names, column_types, expected = run_sql(
        tables_dir, catalog.load_expected_sql(name)
    )
    actual_df = JOBS[name](spark, tables_dir).drop(*SURROGATE_KEYS)
    column_types = [dtype.lower().replace(" ", "") for dtype in column_types]
    assert actual_df.dtypes == [
        (column, SPARK_TYPES.get(dtype, dtype))
        for column, dtype in zip(column_names, column_types)
    ]
    assert_same_rows(actual_df, expected)
    return expected


def check_selected_jobs(spark, request, tables_dir):
    """Check the selected jobs concurrently, since a single small job leaves most cores idle."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, spark, name, tables_dir) for name in job_names}


@pytest.fixture(scope="module")
def sample_checks(spark, request, sample_tables):
    return check_selected_jobs(spark, request, sample_tables)


@pytest.fixture(scope="module")
def empty_checks(spark, request, empty_tables):
    return check_selected_jobs(spark, request, empty_tables)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_sample_tables(sample_checks, name):
    assert sample_checks[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_on_empty_tables(empty_checks, name):
    empty_checks[name].result()
