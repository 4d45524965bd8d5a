"""Tests that every job with a reference SQL query returns the same result as that query."""

from tests.support.compare import assert_same_table, run_job_sql
from tests.support.runs import parametrize_runs
from windtally.catalog import all_jobs
from windtally.sql import list_sql_files


@parametrize_runs(*(name for name in all_jobs() if name in list_sql_files()))
def test_job_matches_reference_sql(run):
    assert run.result.num_rows > 0
    assert_same_table(run.result, run_job_sql(run.job, run.data_dir))
