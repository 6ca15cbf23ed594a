"""The landing-page test: home page against /lander-1 (board question 6).

A session's landing page is the page of its lowest-id pageview. Pageviews are
reduced to one row per session with a map-side-combining aggregate before they
meet the sessions, so a session that holds a large share of all views never
lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import PAGEVIEW_ID, SESSION_ID, flag, month_nr, page, ratio, sunday_week
from storelens.operators.experiments import bootstrap_rate_difference, label_period, two_proportion_test
from storelens.operators.sessions import segment, session_orders, with_landing
from storelens.plans.base import query, session_report
from storelens.plans.params import (
    CUTOFF,
    HOME,
    LANDER,
    LANDER_TEST_END,
    LANDER_TEST_START,
    TEST_CAMPAIGN,
    TEST_SOURCE,
    TESTED_PAGES,
)
from storelens.operators.trends import money_sum
from storelens.sources import WebTables


def lander_population(t: WebTables) -> DataFrame:
    """Gsearch nonbrand sessions before the cutoff: the population of the test."""
    return segment(t.sessions, source=TEST_SOURCE, campaign=TEST_CAMPAIGN, before=CUTOFF)


def landing_flags(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Sessions with their first pageview and 0/1 home and lander flags."""
    s = with_landing(sessions, pageviews)
    return s.withColumns(
        {"home_session": flag(F.col("landing_page") == HOME), "lander_session": flag(F.col("landing_page") == LANDER)}
    )


def week_start_lookup(sessions: DataFrame, name: str = "week_start_date") -> DataFrame:
    """First observed date per Sunday-based week number (years merged).

    At most 54 rows (weeks 0-53), so it may be broadcast to any join.
    """
    return sessions.groupBy(sunday_week("created_at").alias("week_nr")).agg(
        F.min(F.to_date("created_at")).alias(name)
    )


@query
def segment_first_pageview(t: WebTables) -> DataFrame:
    """Lowest pageview id of each gsearch nonbrand session, NULL without pageviews."""
    s = with_landing(lander_population(t), t.pageviews)
    return s.select(SESSION_ID, F.col("first_pageview_id").alias("first_pageview_id_seen"))


@query
def landing_variant_flags(t: WebTables) -> DataFrame:
    """Landing URL of each gsearch nonbrand session, flagged home page or lander."""
    s = landing_flags(lander_population(t), t.pageviews)
    return s.select(
        SESSION_ID,
        F.col("first_pageview_id").alias("first_pageview_id_seen"),
        F.col("first_pageview_url").alias("pageview_url"),
        "home_session",
        "lander_session",
    )


@query
def source_week_starts(t: WebTables) -> DataFrame:
    """First observed date of a gsearch session in each Sunday-based week number."""
    return week_start_lookup(segment(t.sessions, source=TEST_SOURCE, before=CUTOFF))


def _lander_detail(t: WebTables) -> DataFrame:
    weeks = week_start_lookup(segment(t.sessions, source=TEST_SOURCE, before=CUTOFF))
    s = landing_flags(lander_population(t), t.pageviews)
    rows = session_orders(s, t.orders, ["order_id", "price_usd"])
    rows = rows.withColumn("week_nr", sunday_week("created_at")).join(F.broadcast(weeks), "week_nr", "left")
    return rows.withColumns(
        {
            "month_nr": month_nr("created_at"),
            "first_page_seen": F.col("first_pageview_url"),
            "when_created": label_period("created_at", LANDER_TEST_START, LANDER_TEST_END),
        }
    )


LANDER_DETAIL_COLUMNS = (
    "month_nr",
    "week_nr",
    "week_start_date",
    SESSION_ID,
    "created_at",
    "utm_source",
    "utm_campaign",
    "first_page_seen",
    "home_session",
    "lander_session",
    "order_id",
    "price_usd",
)


@query
def lander_session_detail(t: WebTables) -> DataFrame:
    """Working table of the landing-page test: session-order rows with week and landing page."""
    return _lander_detail(t).select(*LANDER_DETAIL_COLUMNS)


@query
def lander_test_periods(t: WebTables) -> DataFrame:
    """The landing-page working table with each row labelled before, during or after the test."""
    cols = list(LANDER_DETAIL_COLUMNS)
    cols.insert(cols.index("created_at") + 1, "when_created")
    return _lander_detail(t).select(*cols)


def _periods(m: DataFrame) -> DataFrame:
    s = segment(m, source=TEST_SOURCE, campaign=TEST_CAMPAIGN, before=CUTOFF)
    return s.groupBy(label_period("created_at", LANDER_TEST_START, LANDER_TEST_END).alias("when_created")).agg(
        F.count(F.lit(1)).alias("sessions_total"),
        F.sum("orders").alias("orders_total"),
        money_sum("revenue").alias("revenue_total"),
    )


@session_report("orders")
def lander_period_comparison(m: DataFrame) -> DataFrame:
    """Gsearch nonbrand conversion and revenue per session before, during and after the test."""
    p = _periods(m)
    return p.select(
        "when_created",
        "sessions_total",
        "orders_total",
        (ratio("orders_total", "sessions_total") * 100).alias("cvr_rate_in_percentage"),
        ratio("revenue_total", "sessions_total").alias("avg_revenue_per_session"),
        "revenue_total",
    ).orderBy(F.desc("when_created"))


@session_report("orders")
def lander_relative_lift(m: DataFrame) -> DataFrame:
    """Relative lift of conversion and revenue per session after the test against before it."""
    p = _periods(m)

    def of(label: str, c: F.Column) -> F.Column:
        return F.max(F.when(F.col("when_created") == label, c))

    cvr = ratio("orders_total", "sessions_total")
    rps = ratio("revenue_total", "sessions_total")
    return p.agg(
        (ratio(of("after_test", cvr), of("before_test", cvr)) - 1).alias("cvr_lift"),
        (ratio(of("after_test", rps), of("before_test", rps)) - 1).alias("revenue_per_session_lift"),
    )


def _test_window_sessions(m: DataFrame) -> DataFrame:
    return segment(m, source=TEST_SOURCE, campaign=TEST_CAMPAIGN, start=LANDER_TEST_START, end=LANDER_TEST_END)


@session_report("orders", "landing")
def lander_incremental_revenue(m: DataFrame) -> DataFrame:
    """Revenue the landing-page test earned: conversion gap x later sessions x order value."""
    s = segment(m, source=TEST_SOURCE, campaign=TEST_CAMPAIGN, before=CUTOFF)
    during = label_period("created_at", LANDER_TEST_START, LANDER_TEST_END) == "during_test"
    since = F.col("created_at") > F.lit(LANDER_TEST_END).cast("timestamp_ntz")
    home = during & (F.col("landing_page") == HOME)
    lander = during & (F.col("landing_page") == LANDER)
    agg = s.agg(
        ratio(F.sum(F.when(home, F.col("orders"))), F.count_if(home)).alias("control_cvr"),
        ratio(F.sum(F.when(lander, F.col("orders"))), F.count_if(lander)).alias("variant_cvr"),
        F.count_if(since).alias("sessions_since"),
        ratio(F.sum(F.when(since, F.col("revenue"))), F.sum(F.when(since, F.col("orders")))).alias("aov"),
    )
    inc = (F.col("variant_cvr") - F.col("control_cvr")) * F.col("sessions_since")
    return agg.select(
        "control_cvr",
        "variant_cvr",
        "sessions_since",
        inc.alias("incremental_orders"),
        (inc * F.col("aov")).alias("incremental_revenue"),
    )


@session_report("orders", "landing")
def lander_test_page_conversion(m: DataFrame) -> DataFrame:
    """Conversion and revenue per session of each landing page during the test."""
    s = _test_window_sessions(m)
    out = s.groupBy("landing_page").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("orders").alias("orders"),
        money_sum("revenue").alias("revenue"),
    )
    return out.select(
        "landing_page",
        "sessions",
        "orders",
        ratio("orders", "sessions").alias("cvr"),
        "revenue",
        ratio("revenue", "sessions").alias("revenue_per_session"),
    )


@session_report("orders", "landing")
def lander_test_significance(m: DataFrame) -> DataFrame:
    """Two-proportion z-test of session conversion, home page against lander, during the test."""
    s = _test_window_sessions(m)
    return two_proportion_test(s, "landing_page", F.col("orders") > 0, HOME, LANDER)


@session_report("orders", "landing")
def bootstrap_lander_lift_interval(m: DataFrame) -> DataFrame:
    """Poisson-bootstrap 95% interval of the lander's conversion gain over the home page.

    Same population as the significance test; units are sessions, the
    outcome is whether a session ordered, and 500 replicates are drawn.
    """
    s = _test_window_sessions(m)
    return bootstrap_rate_difference(s, "landing_page", F.col("orders") > 0, HOME, LANDER)


@session_report("orders", "landing")
def weekly_lander_trend(m: DataFrame) -> DataFrame:
    """Weekly gsearch nonbrand sessions and orders by landing page, home against lander."""
    weeks = week_start_lookup(segment(m, source=TEST_SOURCE, before=CUTOFF))
    s = segment(m, source=TEST_SOURCE, campaign=TEST_CAMPAIGN, before=CUTOFF)
    home = F.col("landing_page") == HOME
    lander = F.col("landing_page") == LANDER
    out = s.groupBy(sunday_week("created_at").alias("week_nr")).agg(
        F.count_if(F.coalesce(home, F.lit(False))).alias("home_sessions"),
        F.count_if(F.coalesce(lander, F.lit(False))).alias("lander_sessions"),
        F.count_if(~F.coalesce(home | lander, F.lit(False))).alias("other_sessions"),
        F.sum(F.when(home, F.col("orders")).otherwise(0)).cast("bigint").alias("home_orders"),
        F.sum(F.when(lander, F.col("orders")).otherwise(0)).cast("bigint").alias("lander_orders"),
    )
    out = out.join(F.broadcast(weeks), "week_nr", "left")
    return out.select(
        "week_nr", "week_start_date", "home_sessions", "lander_sessions", "other_sessions", "home_orders", "lander_orders"
    )


@query
def variant_first_seen(t: WebTables) -> DataFrame:
    """First pageview, time and session of each tested page, to date a page test."""
    views = t.pageviews.withColumn("page", page("pageview_url")).filter(F.col("page").isin(list(TESTED_PAGES)))
    return views.groupBy(F.col("page").alias("pageview_url")).agg(
        F.min(PAGEVIEW_ID).alias("first_pageview_id"),
        F.min_by("created_at", PAGEVIEW_ID).alias("first_seen_at"),
        F.min_by(SESSION_ID, PAGEVIEW_ID).alias(SESSION_ID),
    )



@session_report("landing", "views")
def landing_page_bounce_rates(m: DataFrame) -> DataFrame:
    """Share of sessions per landing page and week that view only one page.

    Sessions without pageviews have no landing page and are left out. Weeks
    are Sunday-based and carry their calendar year, so years never merge.
    """
    s = m.filter(F.col("n_views") > 0)
    out = s.groupBy(
        F.year("created_at").alias("year"), sunday_week("created_at").alias("week_nr"), "landing_page"
    ).agg(F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("n_views") == 1).alias("bounced_sessions"))
    return out.withColumn("bounce_rate", ratio("bounced_sessions", "sessions"))
