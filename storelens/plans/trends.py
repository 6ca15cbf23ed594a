"""Traffic and conversion trends (board questions 1, 2, 3 and 5, and dashboards).

Aggregated reports reduce orders to one row per session before joining, so a
session-order fan-out is never materialised: counts that the reference takes
over session-order rows are sums of ``order_rows`` (orders, or 1 without one).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import SESSION_ID, flag, month_nr, ratio, tag, year_month
from storelens.operators.sessions import fill_zero, segment, session_orders, with_order_totals
from storelens.operators.trends import MONEY, conversion_by, money_sum, orders_where, rows_where
from storelens.plans.base import query, session_report
from storelens.plans.params import CUTOFF, TEST_CAMPAIGN, TEST_SOURCE
from storelens.sources import WebTables

@session_report("orders")
def monthly_source_kpis(m: DataFrame) -> DataFrame:
    """Monthly gsearch sessions, orders, units, revenue, cost, margin and order value."""
    s = segment(m, source=TEST_SOURCE, before=CUTOFF)
    out = s.groupBy(month_nr("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("number_of_sessions"),
        F.sum("orders").alias("number_of_orders"),
        F.sum("items").cast("bigint").alias("number_of_sold_products"),
        money_sum("revenue").alias("total_revenue"),
        money_sum("cogs").alias("total_cogs"),
    )
    return out.withColumns(
        {
            "avg_margin": ratio(F.col("total_revenue") - F.col("total_cogs"), "total_revenue"),
            "avg_order_value": ratio("total_revenue", "number_of_orders"),
        }
    )


@session_report("orders")
def monthly_campaign_trend(m: DataFrame) -> DataFrame:
    """Distinct gsearch sessions and orders per campaign and month (long form)."""
    s = segment(m, source=TEST_SOURCE, before=CUTOFF)
    return s.groupBy(tag("utm_campaign").alias("utm_campaign"), month_nr("created_at").alias("month")).agg(
        F.count(F.lit(1)).alias("number_of_sessions"), F.sum("orders").alias("number_of_orders")
    )


@session_report("orders")
def monthly_campaign_pivot(m: DataFrame) -> DataFrame:
    """Gsearch brand and nonbrand sessions and orders per month as columns.

    Counts session-order rows, so a session with two orders counts twice.
    """
    s = segment(m, source=TEST_SOURCE, before=CUTOFF)
    camp = tag("utm_campaign")
    return s.groupBy(month_nr("created_at").alias("month_nr")).agg(
        orders_where(camp == "nonbrand").alias("nonbrand_orders"),
        orders_where(camp == "brand").alias("brand_orders"),
        rows_where(camp == "nonbrand").alias("nonbrand_sessions"),
        rows_where(camp == "brand").alias("brand_sessions"),
    )


@session_report("orders")
def monthly_device_pivot(m: DataFrame) -> DataFrame:
    """Gsearch nonbrand sessions and orders per month by device, counting rows."""
    s = segment(m, source=TEST_SOURCE, campaign=TEST_CAMPAIGN, before=CUTOFF)
    dev = tag("device_type")
    return s.groupBy(month_nr("created_at").alias("month_nr")).agg(
        rows_where(dev == "mobile").alias("mobile_sessions"),
        rows_where(dev == "desktop").alias("desktop_sessions"),
        orders_where(dev == "mobile").alias("mobile_orders"),
        orders_where(dev == "desktop").alias("desktop_orders"),
    )


@session_report("orders")
def monthly_conversion_rate(m: DataFrame) -> DataFrame:
    """Orders per 100 sessions per month, all traffic before the cutoff."""
    s = segment(m, before=CUTOFF)
    out = conversion_by(s, month_nr("created_at").alias("month_nr"))
    return out.select(
        "month_nr",
        F.col("sessions").alias("number_of_sessions"),
        F.col("orders").alias("number_of_orders"),
        (ratio("orders", "sessions") * 100).alias("percentage_cvr_rate"),
    )


@query
def year_month_conversion_rate(t: WebTables) -> DataFrame:
    """Conversion per calendar month over the whole table; years never merge."""
    s = with_order_totals(t.sessions, t.orders)
    out = conversion_by(s, year_month("created_at").alias("year_month"))
    return out.select(
        "year_month",
        "sessions",
        "orders",
        "converted_sessions",
        (ratio("orders", "sessions") * 100).alias("percentage_cvr_rate"),
    )


@query
def segment_kpis_monthly(t: WebTables) -> DataFrame:
    """Monthly sessions, orders, revenue and conversion per source, campaign and device."""
    s = with_order_totals(t.sessions, t.orders)
    out = conversion_by(
        s,
        year_month("created_at").alias("year_month"),
        tag("utm_source").alias("utm_source"),
        tag("utm_campaign").alias("utm_campaign"),
        tag("device_type").alias("device_type"),
    )
    return out.select(
        "year_month",
        "utm_source",
        "utm_campaign",
        "device_type",
        "sessions",
        "orders",
        F.coalesce("revenue", F.lit(0).cast(MONEY)).alias("revenue"),
        ratio("orders", "sessions").alias("conversion_rate"),
    )


@query
def daily_traffic_series(t: WebTables) -> DataFrame:
    """Daily sessions, pageviews, orders and revenue: the base dashboard series.

    Sessions and their orders are dated by the session start; pageviews by
    their own time, robot and unknown sessions included.
    """
    s = with_order_totals(t.sessions, t.orders)
    by_session_date = s.groupBy(F.to_date("created_at").alias("date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("orders").alias("orders"),
        money_sum("revenue").alias("revenue"),
    )
    by_view_date = (
        t.pageviews.select("website_pageview_id", F.to_date("created_at").alias("date"))
        .distinct()
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("pageviews"))
    )
    out = by_session_date.join(by_view_date, "date", "full")
    out = fill_zero(out, ["sessions", "pageviews", "orders"])
    return out.select(
        "date", "sessions", "pageviews", "orders", F.coalesce("revenue", F.lit(0).cast(MONEY)).alias("revenue")
    )


@query
def source_session_orders(t: WebTables) -> DataFrame:
    """Gsearch sessions before the cutoff, one row per session and order."""
    rows = session_orders(segment(t.sessions, source=TEST_SOURCE, before=CUTOFF), t.orders)
    return rows.select(
        SESSION_ID,
        "created_at",
        month_nr("created_at").alias("month"),
        "utm_source",
        "order_id",
        "items_purchased",
        "price_usd",
        "cogs_usd",
    )


@query
def campaign_flags(t: WebTables) -> DataFrame:
    """Gsearch session-order rows with 0/1 brand and nonbrand session and order flags."""
    rows = session_orders(segment(t.sessions, source=TEST_SOURCE, before=CUTOFF), t.orders, ["order_id"])
    camp = tag("utm_campaign")
    has_order = F.col("order_id").isNotNull()
    return rows.select(
        SESSION_ID,
        month_nr("created_at").alias("month_nr"),
        "utm_campaign",
        "order_id",
        flag((camp == "nonbrand") & has_order).alias("nonbrand_order"),
        flag((camp == "brand") & has_order).alias("brand_order"),
        flag(camp == "nonbrand").alias("nonbrand_session"),
        flag(camp == "brand").alias("brand_session"),
    )


@query
def device_flags(t: WebTables) -> DataFrame:
    """Gsearch nonbrand session-order rows with 0/1 mobile and desktop flags."""
    s = segment(t.sessions, source=TEST_SOURCE, campaign=TEST_CAMPAIGN, before=CUTOFF)
    rows = session_orders(s, t.orders, ["order_id"])
    dev = tag("device_type")
    has_order = F.col("order_id").isNotNull()
    return rows.select(
        month_nr("created_at").alias("month_nr"),
        SESSION_ID,
        "created_at",
        "utm_source",
        "utm_campaign",
        "device_type",
        "order_id",
        flag(dev == "mobile").alias("mobile_session"),
        flag(dev == "desktop").alias("desktop_session"),
        flag((dev == "mobile") & has_order).alias("mobile_order"),
        flag((dev == "desktop") & has_order).alias("desktop_order"),
    )


@query
def all_session_orders(t: WebTables) -> DataFrame:
    """Every session before the cutoff with its source and order id."""
    rows = session_orders(segment(t.sessions, before=CUTOFF), t.orders, ["order_id"])
    return rows.select(month_nr("created_at").alias("month_nr"), SESSION_ID, "created_at", "utm_source", "order_id")


@query
def campaign_session_orders(t: WebTables) -> DataFrame:
    """The landing-page test population: gsearch nonbrand sessions with order revenue."""
    s = segment(t.sessions, source=TEST_SOURCE, campaign=TEST_CAMPAIGN, before=CUTOFF)
    rows = session_orders(s, t.orders, ["order_id", "price_usd"])
    return rows.select(
        month_nr("created_at").alias("month_nr"),
        SESSION_ID,
        "created_at",
        "utm_source",
        "utm_campaign",
        "order_id",
        "price_usd",
    )


@query
def session_order_fanout(t: WebTables) -> DataFrame:
    """Sessions with two or more orders: the rows that row-counting reports repeat."""
    per_session = t.orders.groupBy(SESSION_ID).agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum("price_usd").alias("revenue"),
        F.min("order_id").alias("first_order_id"),
    )
    multi = per_session.filter(F.col("orders") >= 2)
    return multi.join(t.sessions.select(SESSION_ID, "created_at"), SESSION_ID, "inner").select(
        SESSION_ID, "created_at", "orders", "revenue", "first_order_id"
    )


@query
def approx_monthly_conversion(t: WebTables) -> DataFrame:
    """Monthly distinct sessions and orders by HyperLogLog sketch, and their ratio.

    Each estimate has a relative standard deviation of 1%; the set of months
    is exact. Orders are dated by their session, so they still join to it.
    """
    months = t.sessions.select(SESSION_ID, year_month("created_at").alias("year_month"))
    sessions = months.groupBy("year_month").agg(F.approx_count_distinct(SESSION_ID, 0.01).alias("approx_sessions"))
    orders = (
        t.orders.select(SESSION_ID, "order_id")
        .join(months, SESSION_ID, "inner")
        .groupBy("year_month")
        .agg(F.approx_count_distinct("order_id", 0.01).alias("approx_orders"))
    )
    out = fill_zero(sessions.join(orders, "year_month", "left"), ["approx_orders"])
    return out.withColumn("approx_cvr", ratio("approx_orders", "approx_sessions"))


@query
def approx_order_value_quantiles(t: WebTables) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per month.

    ``percentile_approx`` returns values that occur in the data; with an
    accuracy of 10,000 the rank error is at most 0.01% of the month's orders.
    """
    months = t.sessions.select(SESSION_ID, year_month("created_at").alias("year_month"))
    dated = t.orders.select(SESSION_ID, "price_usd").join(months, SESSION_ID, "inner")
    q = F.percentile_approx("price_usd", [0.5, 0.9, 0.99], 10000)
    out = dated.groupBy("year_month").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return out.select(
        "year_month",
        "orders",
        *(F.col("q")[i].cast("double").alias(name) for i, name in enumerate(["p50", "p90", "p99"])),
    )


@query
def hourly_traffic_profile(t: WebTables) -> DataFrame:
    """Sessions, orders and conversion by weekday (1 = Sunday) and hour of the session start.

    ``sessions_per_day`` divides by the number of dates of that weekday that
    have any session, so a weekday seen more often does not look busier.
    """
    s = with_order_totals(t.sessions, t.orders).withColumn("weekday", F.dayofweek("created_at"))
    days = s.groupBy("weekday").agg(F.countDistinct(F.to_date("created_at")).alias("days"))
    out = s.groupBy("weekday", F.hour("created_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("orders").alias("orders")
    )
    # At most seven weekdays: a lookup of proven size.
    out = out.join(F.broadcast(days), "weekday")
    return out.select(
        "weekday",
        "hour",
        "sessions",
        "orders",
        ratio("orders", "sessions").alias("conversion_rate"),
        ratio("sessions", "days").alias("sessions_per_day"),
    )
