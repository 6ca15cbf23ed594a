"""Physical plans: no Python in the data path, no products, filters at the scan."""

from __future__ import annotations

import pytest

from storelens.plans import catalog

PLANNED = sorted(n for n in catalog() if n not in {"conversion_propensity_model"})


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANNED)
def test_no_cartesian_products_or_row_python(spark, sf0001, name):
    plan = plan_text(catalog()[name](spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_time_filter_and_columns_reach_the_scan(spark, sf0001):
    df = catalog()["monthly_source_kpis"](spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "LessThan(created_at,2012-11-27T00:00)" in plan
    assert "http_referer" not in plan and "device_type" not in plan


BOUNDED_LOOKUPS = {
    # week-start tables (at most 54 rows), weekday day counts (7), month day counts
    "lander_session_detail",
    "lander_test_periods",
    "weekly_lander_trend",
    "weekly_billing_revenue",
    "weekly_billing_revenue_null_safe",
    "hourly_traffic_profile",
    "monthly_sessions_forecast",
}


def test_only_bounded_lookups_are_broadcast(spark, sf0001):
    """Broadcasts are week or day lookups, or the hot-key list (at most rows / threshold keys)."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for name in PLANNED:
            plan = plan_text(catalog()[name](spark, sf0001))
            for part in plan.split("BroadcastExchange")[1:]:
                head = part.split("BroadcastExchange")[0][:1500]
                assert name in BOUNDED_LOOKUPS or "_salts#" in head, name
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_window_reports_prune_pageviews_with_a_runtime_bloom_filter(spark, sf0001):
    keys = {
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        plan = plan_text(catalog()["window_first_pageview"](spark, sf0001))
        assert "might_contain" in plan
    finally:
        for k in keys:
            spark.conf.unset(k)
