"""Test that jobs match their SQL definitions on sample, edge-case and empty tables."""

import pytest

from anaquel.definitions import get_sql_definition
from anaquel.plans.catalogue import JOBS
from tests.support import assert_matches_sql


@pytest.mark.parametrize(
    "name",
    ["rfm_weekly_history", "returns_audit", "sale_price_outliers", "customer_history"],
)
def test_job_matches_sql_definition_when_large_groups_are_split(
    spark, odd_dir, tiny_tasks, name
):
    assert_matches_sql(JOBS[name](spark, odd_dir), get_sql_definition(name), odd_dir)
