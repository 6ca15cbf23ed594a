"""Every query with a DuckDB statement of its result returns exactly those rows."""

from __future__ import annotations

import pytest

from storelens.plans import catalog
from tests.compare import assert_matches_sql

CHECKED = sorted(name for name, q in catalog().items() if q.reference_sql)
ORDERED = {"lander_period_comparison", "weekly_billing_revenue", "weekly_billing_revenue_null_safe"}


@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql_sf001(spark, sf001, name):
    q = catalog()[name]
    assert_matches_sql(q(spark, sf001), sf001, q.reference_sql, ordered=name in ORDERED)


@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql_odd(spark, odd, name):
    q = catalog()[name]
    assert_matches_sql(q(spark, odd), odd, q.reference_sql, ordered=name in ORDERED)
