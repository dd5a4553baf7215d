"""Tests that each job with a reference SQL query returns exactly the same rows as that query."""

import pytest

from cellgauge.catalog import jobs, get_job_sql
from tests.support.rows import assert_same_rows, run_reference_sql


@pytest.mark.parametrize(
    "job",
    [job for job in jobs().values() if get_job_sql(job)],
    ids=lambda job: job.__name__,
)
def test_job_matches_reference_sql(spark, data_dir, job):
    expected = run_reference_sql(job, data_dir)
    assert expected, "these tables do not exercise the job"
    assert_same_rows(job(spark, data_dir), expected)
