"""Relations that must hold between reports, on generated and on odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from storelens.plans import attribution, billing, funnel, landing, trends
from storelens.sources import WebTables, load


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark):
    import os

    return load(spark, os.path.join(os.environ["TEST_DATA_DIR"], request.param))


def rows(df, key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_campaign_pivot_bounds(tables):
    for r in trends.monthly_campaign_pivot.on(tables).collect():
        assert 0 <= r.nonbrand_orders <= r.nonbrand_sessions and 0 <= r.brand_orders <= r.brand_sessions


def test_devices_add_up_to_nonbrand(tables):
    pivot = rows(trends.monthly_campaign_pivot.on(tables), ["month_nr"])
    for (m,), d in rows(trends.monthly_device_pivot.on(tables), ["month_nr"]).items():
        assert d.mobile_sessions + d.desktop_sessions == pivot[(m,)].nonbrand_sessions
        assert d.mobile_orders + d.desktop_orders == pivot[(m,)].nonbrand_orders


def test_channels_add_up_to_monthly_conversion(tables):
    total = rows(trends.monthly_conversion_rate.on(tables), ["month_nr"])
    mix = {}
    for r in attribution.monthly_channel_mix.on(tables).collect():
        s, o = mix.get(r.month_nr, (0, 0))
        mix[r.month_nr] = (s + r.sessions, o + r.orders)
    assert set(mix) == {k[0] for k in total}
    for m, (s, o) in mix.items():
        assert (s, o) == (total[(m,)].number_of_sessions, total[(m,)].number_of_orders)


def test_calendar_months_agree_before_the_year_turns(tables):
    merged = rows(trends.monthly_conversion_rate.on(tables), ["month_nr"])
    for r in trends.year_month_conversion_rate.on(tables).collect():
        if r.year_month < "2012-11":
            m = merged[(int(r.year_month[5:]),)]
            assert (r.sessions, r.orders) == (m.number_of_sessions, m.number_of_orders)


def test_weekly_lander_sessions_add_up(tables):
    from storelens.functions import sunday_week
    from storelens.operators.sessions import segment

    weekly = landing.weekly_lander_trend.on(tables)
    s = segment(tables.sessions, source="gsearch", campaign="nonbrand", before="2012-11-27")

    per_week = rows(s.groupBy(sunday_week("created_at").alias("w")).count(), ["w"])
    for r in weekly.collect():
        assert r.home_sessions + r.lander_sessions + r.other_sessions == per_week[(r.week_nr,)]["count"]


def test_session_funnel_never_exceeds_sessions(tables):
    for r in funnel.session_funnel_counts.on(tables).collect():
        for c in ("products", "mrfuzzy", "cart", "shipping", "billing", "thank_you"):
            assert 0 <= r[f"{c}_sessions"] <= r.sessions


def test_billing_variants_add_up(tables):
    for r in billing.monthly_billing_sessions.on(tables).collect():
        assert r.number_of_billing1_sessions + r.number_of_billing2_sessions == r.number_of_total_billing_sessions


def test_null_safe_total_is_weighted_mean_where_both_variants_exist(tables):
    from storelens.functions import sunday_week
    from storelens.operators.sessions import segment
    from storelens.plans.base import board_measures
    from storelens.plans.billing import _sums

    s = segment(board_measures(tables), before="2012-11-27")
    counts = rows(s.groupBy(sunday_week("created_at").alias("week_nr")).agg(*_sums()), ["week_nr"])
    for r in billing.weekly_billing_revenue_null_safe.on(tables).collect():
        c = counts[(r.week_nr,)]
        if c.c1 and c.c2 and r.revenue_per_billing1_session is not None and r.revenue_per_billing2_session is not None:
            mean = (r.revenue_per_billing1_session * c.c1 + r.revenue_per_billing2_session * c.c2) / (c.c1 + c.c2)
            assert r.revenue_per_billing_total == pytest.approx(mean)


def test_cumulative_lift_ends_at_test_lift(tables):
    daily = billing.billing_test_daily_cumulative_lift.on(tables).orderBy("date").collect()
    final = billing.billing_variant_lift.on(tables).collect()[0]
    assert daily[-1].billing1_rps == pytest.approx(final.control_rps)
    assert daily[-1].billing2_rps == pytest.approx(final.variant_rps)
    assert daily[-1].lift == pytest.approx(final.lift)
    assert all(a.billing1_views <= b.billing1_views for a, b in zip(daily, daily[1:]))


def test_segment_kpis_add_up_to_table_totals(tables):
    got = trends.segment_kpis_monthly.on(tables).agg(F.sum("sessions"), F.sum("orders")).collect()[0]
    known_orders = tables.orders.join(tables.sessions, "website_session_id", "left_semi").count()
    assert (got[0], got[1]) == (tables.sessions.count(), known_orders)


def messy(tables: WebTables) -> WebTables:
    """The same shop with tags re-typed: upper case and padded with spaces."""
    s = tables.sessions.withColumns(
        {
            "utm_source": F.concat(F.lit("  "), F.upper("utm_source"), F.lit(" ")),
            "utm_campaign": F.concat(F.upper("utm_campaign"), F.lit("  ")),
            "device_type": F.concat(F.lit(" "), F.initcap("device_type")),
        }
    )
    return WebTables(s, tables.pageviews, tables.orders)


@pytest.mark.parametrize(
    "q",
    [
        trends.monthly_campaign_trend,
        trends.segment_kpis_monthly,
        trends.monthly_device_pivot,
        attribution.monthly_source_mix,
        landing.lander_period_comparison,
        funnel.funnel_by_landing_and_device,
    ],
    ids=lambda q: q.name,
)
def test_tag_case_and_spacing_change_nothing(tables, q):
    a = sorted(map(tuple, q.on(tables).collect()), key=repr)
    b = sorted(map(tuple, q.on(messy(tables)).collect()), key=repr)
    assert a == b


def test_referrer_host_case_is_one_host(spark):
    from storelens.functions import referrer_host

    df = spark.createDataFrame(
        [("https://WWW.X.EXAMPLE/path?q=1",), ("http://www.x.example:8080",), ("android-app://www.x.example#f",)], "r string"
    )
    assert {r.h for r in df.select(referrer_host("r").alias("h")).collect()} == {"www.x.example"}
