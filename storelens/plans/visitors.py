"""Reports on visitors: what brings them, whether they return, and what they leave behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.functions import SESSION_ID, channel, page, ratio, ts, year_month
from storelens.operators.returning import expected_visits, fit_returning, still_active
from storelens.operators.sessions import When, attach, time_filter
from storelens.operators.trends import MONEY
from storelens.operators.visits import VISITOR, moment, visits, with_later_shares
from storelens.plans.base import query_with
from storelens.plans.params import DEPTH_STEPS
from storelens.runtime import run_dir
from storelens.sources import ITEMS, REFUNDS, VISITORS, WebTables


def _money(c: F.Column) -> F.Column:
    return F.coalesce(c, F.lit(0)).cast(MONEY)


@query_with(VISITORS)
def visitor_revenue_attribution(t: WebTables) -> DataFrame:
    """Order revenue per channel, credited to the first visit, the last one, or evenly to all before the order.

    The visits that led to an order are its own and every earlier one of the same visitor.
    """
    v = visits(t.sessions, t.visitors, t.orders).select(SESSION_ID, "created_at", VISITOR, channel().alias("channel"), "revenue")
    known = v.filter(F.col(VISITOR).isNotNull())
    # All orders of a visitor have the same first visit.
    per_visitor = known.groupBy(VISITOR).agg(F.min(moment("channel")).alias("first"), F.sum("revenue").alias("first_touch"))
    first = per_visitor.select(F.col("first.channel").alias("channel"), "first_touch")
    even = with_later_shares(known, "revenue", "even").select("channel", "even")
    alone = v.select("channel", "revenue", VISITOR, F.col(VISITOR).isNull().alias("alone"))
    own = F.when(F.col("alone"), F.col("revenue"))
    rows = alone.select("channel", F.lit(1).alias("session"), F.col("revenue").alias("last_touch"), own.alias("first_touch"), own.cast("double").alias("even"))
    for credits in (first, even):
        rows = rows.unionByName(credits, allowMissingColumns=True)
    return rows.groupBy("channel").agg(
        F.count("session").alias("sessions"),
        _money(F.sum("first_touch")).alias("first_touch_revenue"),
        _money(F.sum("last_touch")).alias("last_touch_revenue"),
        F.coalesce(F.sum("even"), F.lit(0.0)).alias("linear_revenue"),
    )


@query_with(VISITORS)
def visitor_cohort_retention(t: WebTables) -> DataFrame:
    """Visitors of each month's newcomers who return in later months, with their orders and revenue then."""
    v = visits(t.sessions, t.visitors, t.orders).filter(F.col(VISITOR).isNotNull())
    months = v.groupBy(VISITOR, F.trunc("created_at", "month").alias("month")).agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    # At most one row per visitor and month is left to look back over.
    months = months.withColumn("cohort", F.min("month").over(Window.partitionBy(VISITOR)))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    out = months.groupBy("cohort", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_visitors"), F.sum("orders").alias("orders"), _money(F.sum("revenue")).alias("revenue")
    )
    size = F.first("active_visitors").over(Window.partitionBy("cohort").orderBy("months_since"))
    return out.withColumn("cohort_visitors", size).select(
        year_month("cohort").alias("cohort_month"),
        "months_since",
        "cohort_visitors",
        "active_visitors",
        ratio("active_visitors", "cohort_visitors").alias("retention_rate"),
        "orders",
        "revenue",
    )


@query_with(VISITORS)
def repeat_visitor_conversion(t: WebTables) -> DataFrame:
    """Conversion and revenue per session of first visits, repeat visits and visits of unknown visitors."""
    v = visits(t.sessions, t.visitors, t.orders).withColumn("revenue", F.coalesce("revenue", F.lit(0)))
    totals = [F.count(F.lit(1)).alias("sessions"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue")]
    per_visitor = v.filter(F.col(VISITOR).isNotNull()).groupBy(VISITOR).agg(F.min(moment("orders", "revenue")).alias("first"), *totals)
    kinds = F.explode(
        F.array(
            F.struct(F.lit("first").alias("visit_type"), F.lit(1).cast("bigint").alias("sessions"), F.col("first.orders").alias("orders"), F.col("first.revenue").cast(MONEY).alias("revenue")),
            F.struct(
                F.lit("repeat").alias("visit_type"),
                (F.col("sessions") - 1).alias("sessions"),
                (F.col("orders") - F.col("first.orders")).alias("orders"),
                (F.col("revenue") - F.col("first.revenue")).cast(MONEY).alias("revenue"),
            ),
        )
    )
    known = per_visitor.select(kinds.alias("k")).select("k.*")
    unknown = v.filter(F.col(VISITOR).isNull()).select(F.lit("unknown").alias("visit_type"), F.lit(1).cast("bigint").alias("sessions"), "orders", F.col("revenue").cast(MONEY).alias("revenue"))
    out = known.filter(F.col("sessions") > 0).unionByName(unknown).groupBy("visit_type")
    out = out.agg(*(F.sum(c).alias(c) for c in ("sessions", "orders", "revenue")))
    return out.select(
        "visit_type", "sessions", "orders", ratio("orders", "sessions").alias("conversion_rate"), ratio("revenue", "sessions").alias("revenue_per_session")
    )


CART_STEPS = [(n, pages) for n, pages in DEPTH_STEPS if 4 <= n <= 6]


@query_with(VISITORS)
def abandoned_cart_audience(t: WebTables) -> DataFrame:
    """Visitors who left a filled cart or checkout and have not ordered in or since that visit."""
    step = F.lit(None).cast("int")
    for n, pages in CART_STEPS:
        step = F.when(page("pageview_url").isin(list(pages)), n).otherwise(step)
    carts = t.pageviews.select(SESSION_ID, step.alias("step")).filter("step is not null").groupBy(SESSION_ID).agg(F.max("step").alias("furthest_step"))
    v = visits(t.sessions, t.visitors, t.orders).filter(F.col(VISITOR).isNotNull())
    v = v.select(VISITOR, SESSION_ID, "created_at", "orders").join(carts, SESSION_ID, "left")
    latest = v.groupBy(VISITOR).agg(
        F.max(F.when(F.col("furthest_step").isNotNull(), moment("furthest_step"))).alias("cart"),
        F.max(F.when(F.col("orders") > 0, moment())).alias("ordered"),
    )
    cart = F.struct("cart.created_at", f"cart.{SESSION_ID}")
    left = latest.filter(F.col("cart").isNotNull() & (F.col("ordered").isNull() | (F.col("ordered") < cart))).drop("ordered")
    later = attach(left, v.select(VISITOR, "created_at", SESSION_ID), VISITOR).filter(moment() > cart)
    later = later.groupBy(VISITOR).agg(F.count(F.lit(1)).alias("later_sessions"))
    return left.join(later, VISITOR, "left").select(
        VISITOR,
        f"cart.{SESSION_ID}",
        "cart.created_at",
        "cart.furthest_step",
        F.coalesce("later_sessions", F.lit(0).cast("bigint")).alias("later_sessions"),
    )


def abandoned_cart_audience_table(spark: SparkSession, location: str) -> DataFrame:
    """The abandoned-cart audience of ``location``, written in a fresh shared folder."""
    from storelens.plans.facts import write_report

    return write_report(spark, abandoned_cart_audience, location, f"{run_dir(spark, 'abandoned_cart_audience')}/audience")


#: Days that the visitor forecast looks ahead.
FORECAST_DAYS = 90
#: A visitor's own spending per visit counts as much as the shop's average after so many visits.
PRIOR_VISITS = 20


def visitor_history(t: WebTables, until: When) -> DataFrame:
    """One row per visitor: visits, orders and revenue net of refunds, all before ``until``."""
    paid_back = t.refunds.filter(time_filter(t.refunds, until)).select("refund_id", "order_item_id", "refund_usd").distinct()
    paid_back = paid_back.groupBy("order_item_id").agg(F.sum("refund_usd").alias("refunded")).join(t.items, "order_item_id")
    paid_back = paid_back.groupBy("order_id").agg(F.sum("refunded").alias("refunded"))
    net = F.col("price_usd") - F.coalesce("refunded", F.lit(0))
    orders = t.orders.filter(time_filter(t.orders, until)).join(paid_back, "order_id", "left").withColumn("price_usd", net)
    v = visits(t.sessions.filter(time_filter(t.sessions, until)), t.visitors, orders).filter(F.col(VISITOR).isNotNull())
    days = lambda a, b: (F.unix_seconds(F.to_timestamp(a)) - F.unix_seconds(F.to_timestamp(b))) / 86400
    per_visitor = v.groupBy(VISITOR).agg(
        F.count(F.lit(1)).alias("visits"),
        F.sum("orders").alias("orders"),
        _money(F.sum("revenue")).alias("net_revenue"),
        F.min("created_at").alias("first_visit"),
        F.max("created_at").alias("last_visit"),
    )
    return per_visitor.withColumns(
        {"repeats": F.col("visits") - 1, "recency": days("last_visit", "first_visit"), "age": days(ts(until), "first_visit")}
    )


def forecast_visitor_value(t: WebTables, until: When | None = None, days: int = FORECAST_DAYS) -> DataFrame:
    """What each visitor will spend, net of refunds, in the ``days`` after ``until`` (by default the last visit).

    Visits to come follow from a model of visits and dropout; a visit is worth the shop's
    average, drawn towards what the visitor has spent per visit. Rows without a known
    visitor take no part.
    """
    until = until or t.sessions.agg(F.max("created_at")).first()[0]
    if until is None:
        until = "1970-01-01"
    history = visitor_history(t, until)
    model = fit_returning(history)
    total = history.agg(F.sum("net_revenue"), F.sum("visits")).first()
    average = float(total[0] or 0) / (total[1] or 1)
    worth = (F.col("net_revenue").cast("double") + PRIOR_VISITS * average) / (F.col("visits") + PRIOR_VISITS)
    return history.select(
        VISITOR,
        "visits",
        "orders",
        "net_revenue",
        "last_visit",
        still_active(model).alias("active_probability"),
        expected_visits(model, days).alias("expected_visits"),
        (expected_visits(model, days) * worth).alias("expected_revenue"),
    )


@query_with(VISITORS, ITEMS, REFUNDS)
def visitor_value_forecast(t: WebTables) -> DataFrame:
    """Visits and net revenue to expect of each visitor in the next 90 days, to decide whom to win back."""
    return forecast_visitor_value(t)
