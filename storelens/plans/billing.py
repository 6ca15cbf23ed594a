"""The billing-page test: /billing against /billing-2 (board question 8).

The board reports count session x order x billing-view rows. Per session
the aggregated reports keep the order count ``n``, the revenue and the
number of views of each billing page ``e1``, ``e2``; a session then stands
for ``max(n, 1) * max(e1 + e2, 1)`` rows, of which ``max(n, 1) * e1`` carry a
'/billing' view whose price sum is ``e1 * revenue``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import SESSION_ID, marker, month_nr, ratio, sunday_week, ts
from storelens.operators.experiments import two_proportion_test
from storelens.operators.measures import views
from storelens.operators.sessions import attach, page_views, segment, session_orders
from storelens.plans.base import query, session_report
from storelens.plans.landing import week_start_lookup
from storelens.plans.params import (
    BILLING,
    BILLING_2,
    BILLING_LAUNCH,
    BILLING_PAGES,
    BILLING_TEST_END,
    CUTOFF,
    PAST_MONTH_START,
)
from storelens.sources import WebTables


def exposures(t: WebTables, before: str | None = CUTOFF) -> DataFrame:
    """Distinct views of either billing page (view time before ``before``), page normalised."""
    return page_views(t.pageviews, pages=BILLING_PAGES, before=before)


def _sums(prefix: str = "") -> list[F.Column]:
    """Row counts and price sums of the board's session x order x view rows."""
    rows = F.col("order_rows")
    paid = F.col("orders") > 0
    return [
        F.sum(rows * F.col("e1")).cast("bigint").alias(f"{prefix}c1"),
        F.sum(rows * F.col("e2")).cast("bigint").alias(f"{prefix}c2"),
        F.sum(F.when(paid & (F.col("e1") > 0), F.col("revenue") * F.col("e1"))).alias(f"{prefix}s1"),
        F.sum(F.when(paid & (F.col("e2") > 0), F.col("revenue") * F.col("e2"))).alias(f"{prefix}s2"),
    ]


@query
def billing_exposures(t: WebTables) -> DataFrame:
    """Every distinct view of either billing page before the cutoff, by page and session."""
    return exposures(t).select(F.col("page").alias("pageview_url"), SESSION_ID)


@query
def week_starts(t: WebTables) -> DataFrame:
    """First observed session date of each Sunday-based week number, whole table."""
    return week_start_lookup(t.sessions, "first_day_of_week")


@query
def billing_session_detail(t: WebTables) -> DataFrame:
    """Billing-test working table: session x order x billing-view rows with variant markers."""
    s = segment(t.sessions, before=CUTOFF).select(SESSION_ID, "created_at")
    rows = session_orders(s, t.orders, ["order_id", "price_usd"])
    ex = exposures(t).select(SESSION_ID, F.col("page").alias("billing_page_version"))
    rows = attach(rows, ex)
    v = F.col("billing_page_version")
    return rows.select(
        month_nr("created_at").alias("month_nr"),
        sunday_week("created_at").alias("week_nr"),
        "created_at",
        F.when(F.col("created_at") < ts(BILLING_LAUNCH), "before_test").otherwise("after_test").alias("when_billed"),
        SESSION_ID,
        "order_id",
        "price_usd",
        "billing_page_version",
        marker(v == BILLING).alias("billing_v1"),
        marker(v == BILLING_2).alias("billing_v2"),
        F.when(v == BILLING, F.col("price_usd")).alias("billing_1_revenue"),
        F.when(v == BILLING_2, F.col("price_usd")).alias("billing_2_revenue"),
    )


def _weekly(m: DataFrame, null_safe: bool) -> DataFrame:
    s = segment(m, before=CUTOFF)
    w = s.groupBy(sunday_week("created_at").alias("week_nr")).agg(*_sums())
    s1, s2 = F.col("s1"), F.col("s2")
    if null_safe:
        s1, s2 = F.coalesce(s1, F.lit(0)), F.coalesce(s2, F.lit(0))
    w = w.join(F.broadcast(week_start_lookup(m, "first_day_of_week")), "week_nr", "left")
    return w.select(
        "week_nr",
        "first_day_of_week",
        ratio("s1", "c1").alias("revenue_per_billing1_session"),
        ratio("s2", "c2").alias("revenue_per_billing2_session"),
        ratio(s1 + s2, F.col("c1") + F.col("c2")).alias("revenue_per_billing_total"),
    ).orderBy("week_nr")


@session_report("orders", "billing")
def weekly_billing_revenue(m: DataFrame) -> DataFrame:
    """Revenue per billing-page view per variant and for both, per week.

    The total adds the two sums, so it is NULL in a week where either is NULL.
    """
    return _weekly(m, null_safe=False)


@session_report("orders", "billing")
def weekly_billing_revenue_null_safe(m: DataFrame) -> DataFrame:
    """As :func:`weekly_billing_revenue`, with a variant without revenue counted as zero in the total."""
    return _weekly(m, null_safe=True)


@session_report("orders", "billing")
def billing_period_comparison(m: DataFrame) -> DataFrame:
    """All revenue over all billing-page views, before and after the variant launch."""
    s = segment(m, before=CUTOFF)
    label = F.when(F.col("created_at") < ts(BILLING_LAUNCH), "before_test").otherwise("after_test")
    out = s.groupBy(label.alias("when_billed")).agg(
        F.sum(F.col("revenue") * F.greatest(F.col("e"), F.lit(1))).alias("revenue"),
        F.sum(F.col("order_rows") * F.col("e")).alias("views"),
    )
    return out.select("when_billed", ratio("revenue", "views").alias("revenue_per_billing_page_sessions"))


@session_report("orders", "billing")
def monthly_billing_sessions(m: DataFrame) -> DataFrame:
    """Billing-page views per variant and in total per month, counting session-order rows."""
    s = segment(m, before=CUTOFF)
    rows = F.col("order_rows")
    return s.groupBy(month_nr("created_at").alias("month_nr")).agg(
        F.sum(rows * F.col("e1")).cast("bigint").alias("number_of_billing1_sessions"),
        F.sum(rows * F.col("e2")).cast("bigint").alias("number_of_billing2_sessions"),
        F.sum(rows * F.col("e")).cast("bigint").alias("number_of_total_billing_sessions"),
    )


def _in_test() -> F.Column:
    at = F.col("created_at")
    return (at >= ts(BILLING_LAUNCH)) & (at < ts(BILLING_TEST_END))


@session_report("orders", "billing")
def billing_variant_lift(m: DataFrame) -> DataFrame:
    """Revenue per billing-page view of the old and new page during the test, and the gap."""
    s = segment(m, start=BILLING_LAUNCH, end=BILLING_TEST_END, end_inclusive=False)
    out = s.agg(*_sums()).select(ratio("s1", "c1").alias("control_rps"), ratio("s2", "c2").alias("variant_rps"))
    return out.withColumn("lift", F.col("variant_rps") - F.col("control_rps"))


@session_report("orders", "billing")
def billing_monthly_impact(m: DataFrame) -> DataFrame:
    """Per-view lift of the billing test times billing-page views in the past month."""
    s = segment(m, before=CUTOFF)
    in_test = _in_test()
    past = F.col("created_at") >= ts(PAST_MONTH_START)
    test_rows = s.select(
        *(F.when(in_test, F.col(c)).alias(c) for c in ("order_rows", "orders", "revenue", "e1", "e2")),
        F.when(past, F.col("order_rows") * F.col("e")).alias("past_views"),
        F.when(past, F.col("order_rows") * F.col("e2")).alias("past_variant_views"),
    )
    agg = test_rows.agg(
        *_sums(),
        F.coalesce(F.sum("past_views"), F.lit(0)).cast("bigint").alias("billing_sessions"),
        F.coalesce(F.sum("past_variant_views"), F.lit(0)).cast("bigint").alias("variant_sessions"),
    )
    lift = ratio("s2", "c2") - ratio("s1", "c1")
    return agg.select(
        "billing_sessions",
        "variant_sessions",
        (lift * F.col("billing_sessions")).alias("impact_all"),
        (lift * F.col("variant_sessions")).alias("impact_variant_only"),
    )


@session_report("orders", "billing")
def billing_test_daily_cumulative_lift(m: DataFrame) -> DataFrame:
    """Day-by-day cumulative revenue per billing-page view of each variant during the test.

    Sessions reduce to one row per test day before the running sums, so the
    window runs over at most one row per day of the test.
    """
    s = segment(m, start=BILLING_LAUNCH, end=BILLING_TEST_END, end_inclusive=False)
    daily = s.groupBy(F.to_date("created_at").alias("date")).agg(*_sums())
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cum = daily.select("date", *(F.sum(c).over(running).alias(c) for c in ("c1", "c2", "s1", "s2")))
    out = cum.select(
        "date",
        F.col("c1").cast("bigint").alias("billing1_views"),
        F.col("c2").cast("bigint").alias("billing2_views"),
        ratio("s1", "c1").alias("billing1_rps"),
        ratio("s2", "c2").alias("billing2_rps"),
    )
    return out.withColumn("lift", F.col("billing2_rps") - F.col("billing1_rps"))


def _test_sessions(m: DataFrame) -> DataFrame:
    """Sessions of the billing test with their views of each billing page at any time."""
    s = segment(m, start=BILLING_LAUNCH, end=BILLING_TEST_END, end_inclusive=False)
    return s.withColumns({"seen1": views([BILLING]), "seen2": views([BILLING_2])})


@session_report("orders", "seen")
def billing_variant_conversion(m: DataFrame) -> DataFrame:
    """Per billing page during the test: viewing sessions, their orders, conversion and revenue."""
    s = _test_sessions(m)
    per_page = []
    for name, e in ((BILLING, "seen1"), (BILLING_2, "seen2")):
        saw = F.col(e) > 0
        per_page.append(
            F.struct(
                F.lit(name).alias("billing_page"),
                F.count_if(saw).alias("billing_sessions"),
                F.coalesce(F.sum(F.when(saw, F.col("orders"))), F.lit(0)).cast("bigint").alias("orders"),
                F.count_if(saw & (F.col("orders") > 0)).alias("ordering_sessions"),
                F.coalesce(F.sum(F.when(saw, F.col("revenue"))), F.lit(0)).alias("revenue"),
            )
        )
    rows = s.agg(F.array(*per_page).alias("pages")).select(F.explode("pages").alias("p")).select("p.*")
    rows = rows.filter(F.col("billing_sessions") > 0)
    return rows.select(
        "billing_page",
        "billing_sessions",
        "orders",
        "ordering_sessions",
        ratio("ordering_sessions", "billing_sessions").alias("conversion_rate"),
        ratio("revenue", "billing_sessions").alias("revenue_per_billing_session"),
    )


@session_report("orders", "seen")
def billing_test_significance(m: DataFrame) -> DataFrame:
    """Two-proportion z-test of order conversion, old against new billing page only viewers."""
    s = _test_sessions(m)
    one, two = F.col("seen1") > 0, F.col("seen2") > 0
    arm = F.when(one & ~two, BILLING).when(two & ~one, BILLING_2)
    return two_proportion_test(s, arm, F.col("orders") > 0, BILLING, BILLING_2)
