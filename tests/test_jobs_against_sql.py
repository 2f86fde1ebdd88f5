"""Tests that each job with a reference SQL statement returns the same rows and types as the SQL."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from accessmart.jobs import JOBS
from tests.support import assert_matches_sql

SQL_BY_JOB = {
    name: statement
    for name, job in JOBS.items()
    if find_spec(f"{job.__module__}_sql")
    and (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}


@pytest.mark.parametrize("name", SQL_BY_JOB)
def test_job_matches_reference_sql(spark, tables, name):
    assert_matches_sql(JOBS[name](spark, tables), tables, SQL_BY_JOB[name])


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "name",
    [
        "merge_broadband_lines",
        "dedupe_broadband_facts",
        "recover_codes_by_name",
        "market_share_rollup",
        "provider_ownership_groups",
        "stream_delivery_quality",
    ],
)
def test_job_matches_reference_sql_with_broadcast_disabled(spark, odd_tables, name):
    assert_matches_sql(JOBS[name](spark, odd_tables), odd_tables, SQL_BY_JOB[name])
