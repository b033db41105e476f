"""Check that the output of every exact job matches its reference SQL query."""

from __future__ import annotations

import pytest

from grainkeeper.jobs import discover_jobs, get_reference_sql
from tests.support import assert_matches_sql, settings

JOBS = discover_jobs()

pytestmark = pytest.mark.parametrize(
    "name", [name for name in JOBS if get_reference_sql(name)]
)


def check(spark, name, folder):
    assert_matches_sql(JOBS[name](spark, str(folder)), get_reference_sql(name), folder)


def test_matches_sql_on_sample_data(spark, sample, name):
    check(spark, name, sample)


def test_matches_sql_on_dirty_data_with_salted_joins(
    spark, untidy, no_broadcasts, name
):
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        check(spark, name, untidy)


def test_matches_sql_on_empty_tables(spark, empty, name):
    check(spark, name, empty)
