"""Tests that every job with a reference SQL definition produces the same result as that SQL."""

import pytest

from keelson.definitions import get_reference_sql
from keelson.jobs import JOBS
from tests.support import assert_matches_reference_sql

JOBS_WITH_REFERENCE_SQL = [job for job in JOBS.values() if get_reference_sql(job)]

pytestmark = [
    pytest.mark.concurrent,
    pytest.mark.parametrize("job", JOBS_WITH_REFERENCE_SQL),
]


def test_matches_reference_sql_on_sample_events(spark, job, sample_source):
    assert_matches_reference_sql(job(spark, sample_source), job, sample_source)


def test_matches_reference_sql_on_edge_cases_with_hot_keys(
    strained_spark, job, odd_source
):
    assert_matches_reference_sql(job(strained_spark, odd_source), job, odd_source)


def test_matches_reference_sql_on_empty_tables(spark, job, empty_source):
    assert_matches_reference_sql(job(spark, empty_source), job, empty_source)
