"""Test that every job with a SQL definition returns the same rows as that query."""

import pytest

from cartwright.jobs import discover_jobs
from cartwright.sql_definitions import load_definitions
from tests.support.comparison import assert_same_rows, run_sql

DEFINITIONS = load_definitions()
JOBS = discover_jobs()


@pytest.mark.parametrize("name", DEFINITIONS)
def test_job_matches_sql_definition(spark, data_dir, name):
    assert_same_rows(JOBS[name](spark, data_dir), run_sql(DEFINITIONS[name], data_dir))
