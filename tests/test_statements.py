"""Tests that each job with a reference SQL statement matches it on sample, dirty and empty tables."""

import pytest

from tests.compare import assert_matches_statement
from tests.hospital import Hospital
from tests.physical_plans import (
    get_physical_plan,
    recording_written_plans,
    find_unscalable_operators,
)
from wardbook.jobs import get_all_jobs, get_sql_statement

JOBS_WITH_SQL = [
    pytest.param(job, id=name)
    for name, job in get_all_jobs().items()
    if get_sql_statement(job)
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return Hospital(spark, tmp_path_factory.mktemp("empty")).data_dir()


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_has_scalable_plan_and_matches_sql_on_sample_data(spark, sample_dir, job):
    with recording_written_plans() as plans:
        result_df = job(spark, sample_dir)
    assert not find_unscalable_operators([*plans, get_physical_plan(result_df)])
    assert assert_matches_statement(result_df, job, sample_dir) > 0


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_sql_on_dirty_data(spark, scrambled_dir, job):
    assert assert_matches_statement(job(spark, scrambled_dir), job, scrambled_dir) > 0


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_sql_on_empty_tables(spark, empty_dir, job):
    assert_matches_statement(job(spark, empty_dir), job, empty_dir)
