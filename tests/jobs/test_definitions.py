"""Check that every job with a reference SQL query returns exactly the same rows as that query."""

from __future__ import annotations

import pytest

from tablecast import jobs
from tablecast.sources.schemas import SCHEMAS, InputError
from tablecast.statements import find_sql_files
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows_equal,
    configured,
    run_reference_sql,
    physical_plan,
    run_jobs_concurrently,
    write_inputs,
)

JOBS_WITH_SQL = [name for name in jobs.__all__ if name in find_sql_files()]
JOBS_REQUIRING_ROWS = ["baseline_statistic_search"]


def selected_jobs(request):
    """Return the job names of the selected tests that use the requesting fixture."""
    dependent_tests = [
        test
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    ]
    return [test.callspec.params["name"] for test in dependent_tests]


def compare_jobs_with_sql(spark, input_dir, job_names):
    def check_job(name):
        result_df = getattr(jobs, name)(spark, input_dir)
        for forbidden_operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
            assert forbidden_operator not in physical_plan(result_df)
        assert_rows_equal(result_df, run_reference_sql(name, input_dir))

    return run_jobs_concurrently(check_job, job_names)


@pytest.fixture(scope="module")
def generated(spark, data_dir, request):
    return compare_jobs_with_sql(spark, data_dir, selected_jobs(request))


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir, request):
    with configured(
        spark, {**LARGE_DATA_CONF, "spark.sql.session.timeZone": "Pacific/Auckland"}
    ):
        return compare_jobs_with_sql(spark, awkward_dir, selected_jobs(request))


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory, request):
    input_dir = write_inputs(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(SCHEMAS, ())
    )
    return compare_jobs_with_sql(spark, input_dir, selected_jobs(request))


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_generated_tables(generated, name):
    generated[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_table_plans(awkward, name):
    awkward[name].result()


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_handles_empty_tables(empty, name):
    if name in JOBS_REQUIRING_ROWS:
        assert isinstance(empty[name].exception(), InputError)
    else:
        empty[name].result()
