"""The twelve board reports on the hand-built edge-case shop."""

from __future__ import annotations

import datetime as dt

import pytest

from storelens.plans import attribution, billing, funnel, landing, trends
from tests.compare import assert_same_rows, rows_of_spark
from tests.fixture import edge_tables

N = None
D = dt.date


@pytest.fixture(scope="module")
def tables(spark):
    return edge_tables(spark)


CASES = {
    trends.monthly_source_kpis: [
        (6, 2, 1, 1, 50.0, 20.0, 0.6, 50.0),
        (7, 3, 0, N, N, N, N, N),
        (10, 1, 2, 3, 150.0, 50.0, 2 / 3, 75.0),
    ],
    trends.monthly_campaign_trend: [("nonbrand", 6, 2, 1), ("nonbrand", 7, 2, 0), ("brand", 7, 1, 0), ("nonbrand", 10, 1, 2)],
    trends.monthly_campaign_pivot: [(6, 1, 0, 2, 0), (7, 0, 0, 2, 1), (10, 2, 0, 2, 0)],
    trends.monthly_device_pivot: [(6, 1, 1, 0, 1), (7, 1, 1, 0, 0), (10, 0, 2, 0, 2)],
    attribution.monthly_source_mix: [
        (6, 2, 0, 0, 1, 0, 0),
        (7, 4, 0, 0, 0, 0, 0),
        (9, 0, 1, 0, 0, 1, 0),
        (10, 2, 0, 1, 2, 0, 0),
    ],
    trends.monthly_conversion_rate: [(6, 2, 1, 50.0), (7, 4, 0, 0.0), (9, 2, 2, 100.0), (10, 2, 2, 100.0)],
    funnel.funnel_step_counts: [
        ("/home", 1, 2, 0, 0, 0, 0, 0),
        ("/lander-1", 1, 1, 1, 1, 1, 1, 1),
        (N, 0, 0, 0, 0, 0, 0, 0),
    ],
    funnel.funnel_clickthrough: [
        ("/home", 2.0, 0.0, N, N, N, N),
        ("/lander-1", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
        (N, N, N, N, N, N, N),
    ],
    billing.billing_period_comparison: [("before_test", 50.0), ("after_test", 58.0)],
    billing.monthly_billing_sessions: [(6, 1, 0, 1), (7, 0, 0, 0), (9, 2, 1, 3), (10, 0, 2, 2)],
}


@pytest.mark.parametrize("q", list(CASES), ids=lambda q: q.name)
def test_board_report_on_edge_shop(tables, q):
    assert_same_rows(rows_of_spark(q.on(tables)), CASES[q])


def test_lander_periods_sorted_descending(tables):
    got = rows_of_spark(landing.lander_period_comparison.on(tables))
    assert_same_rows(
        got,
        [
            ("during_test", 3, 1, 100 / 3, 50 / 3, 50.0),
            ("before_test", 1, 0, 0.0, N, N),
            ("after_test", 1, 2, 200.0, 150.0, 150.0),
        ],
        ordered=True,
    )


def test_weekly_billing_revenue_keeps_weeks_and_null_totals(tables):
    got = rows_of_spark(billing.weekly_billing_revenue.on(tables))
    assert_same_rows(
        got,
        [
            (25, D(2012, 6, 18), 50.0, N, N),
            (27, D(2012, 7, 1), N, N, N),
            (30, D(2012, 7, 28), N, N, N),
            (31, D(2012, 7, 29), N, N, N),
            (37, D(2012, 9, 10), 40.0, 60.0, 140 / 3),
            (40, D(2012, 10, 1), N, 75.0, N),
        ],
        ordered=True,
    )


def test_null_safe_total_counts_missing_variant_as_zero(tables):
    got = {r[0]: r[4] for r in rows_of_spark(billing.weekly_billing_revenue_null_safe.on(tables))}
    assert got[25] == pytest.approx(50.0)
    assert got[40] == pytest.approx(75.0)
    assert got[27] is None


def test_row_level_tables_keep_fan_out(tables):
    rows = billing.billing_session_detail.on(tables).filter("website_session_id = 8").collect()
    assert len(rows) == 2 and all(r.billing_v1 == 1 and r.billing_v2 is None for r in rows)
    two = trends.source_session_orders.on(tables).filter("website_session_id = 9").collect()
    assert sorted(r.order_id for r in two) == [104, 105]
    none = trends.source_session_orders.on(tables).filter("website_session_id = 1").collect()
    assert len(none) == 1 and none[0].order_id is None


def test_midnight_bounds(tables):
    labels = {r.website_session_id: r.when_created for r in landing.lander_test_periods.on(tables).collect()}
    assert labels[1] == "before_test" and labels[2] == "during_test" and labels[6] == "during_test"
    window = {r.website_session_id for r in funnel.window_first_pageview.on(tables).collect()}
    assert window == {2, 3, 4}
    assert 11 not in {r.website_session_id for r in trends.all_session_orders.on(tables).collect()}


def test_week_numbers_start_on_sunday(spark):
    from pyspark.sql import functions as F

    from storelens.functions import sunday_week

    days = ["2012-01-01", "2012-06-17", "2012-06-18", "2012-07-29", "2012-12-31", "2013-01-01", "2011-01-01"]
    df = spark.createDataFrame([(d,) for d in days], "d string").select(sunday_week(F.to_date("d")).alias("w"), "d")
    got = {r.d: r.w for r in df.collect()}
    want = {d: int(dt.date.fromisoformat(d).strftime("%U")) for d in days}
    assert got == want
