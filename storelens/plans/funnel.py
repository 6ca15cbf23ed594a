"""The conversion funnel of the landing-page test window (board question 7).

The board funnel counts session x order x pageview rows at each step. The
aggregated reports get the same numbers without building those rows: per
session they count distinct views of each step, then weight each session by
its number of order rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from storelens.functions import PAGEVIEW_ID, SESSION_ID, flag, page, ratio, tag, year_month
from storelens.operators.funnels import clickthrough, step_counts
from storelens.operators.measures import views
from storelens.operators.sessions import attach, distinct_pageviews, segment, session_orders, with_landing
from storelens.plans.base import query, session_report
from storelens.plans.params import (
    BILLING_PAGES,
    FUNNEL_END,
    FUNNEL_START,
    FUNNEL_STEPS,
    LANDER_TEST_END,
    LANDER_TEST_START,
    TEST_CAMPAIGN,
    TEST_SOURCE,
)
from storelens.sources import WebTables


def window_sessions(t: WebTables) -> DataFrame:
    """Sessions started in the funnel window, both ends included, any source."""
    return segment(t.sessions, start=FUNNEL_START, end=FUNNEL_END)


@query
def window_first_pageview(t: WebTables) -> DataFrame:
    """Lowest pageview id of every session started in the funnel window."""
    return with_landing(window_sessions(t), t.pageviews).select(SESSION_ID, "first_pageview_id")


@query
def window_landing_page(t: WebTables) -> DataFrame:
    """Landing URL, as stored, of every session started in the funnel window."""
    s = with_landing(window_sessions(t), t.pageviews)
    return s.select(SESSION_ID, "first_pageview_id", F.col("first_pageview_url").alias("pageview_url"))


@query
def funnel_pageview_flags(t: WebTables) -> DataFrame:
    """Funnel working table: session x order x distinct pageview rows, flagged by step."""
    s = with_landing(window_sessions(t), t.pageviews).select(
        SESSION_ID, "created_at", F.col("first_pageview_url").alias("first_page_seen")
    )
    rows = session_orders(s, t.orders, ["order_id"])
    views = distinct_pageviews(t.pageviews.select(PAGEVIEW_ID, SESSION_ID, "pageview_url"))
    rows = attach(rows, views)
    pg = page("pageview_url")
    flags = [flag(pg.isin(list(pages))).alias(f"{name}_view") for name, pages in FUNNEL_STEPS]
    return rows.select(
        SESSION_ID, "first_page_seen", PAGEVIEW_ID, "pageview_url", "created_at", "order_id", *flags
    )


def _step_counts(m: DataFrame) -> DataFrame:
    s = segment(m, start=FUNNEL_START, end=FUNNEL_END)
    s = s.withColumns({f"n_{name}": views(pages) for name, pages in FUNNEL_STEPS})
    return step_counts(s, FUNNEL_STEPS, [F.col("landing_page").alias("first_page_seen")], unit="row")


@session_report("orders", "landing", "views")
def funnel_step_counts(m: DataFrame) -> DataFrame:
    """Pageviews at each of the seven funnel steps per landing page (row counting)."""
    c = _step_counts(m)
    names = {
        "homepage": "total_homepage_views",
        "products": "total_products_pageviews",
        "mrfuzzy": "total_mrfuzzy_pageviews",
        "cart": "total_cart_pageviews",
        "shipping": "total_shipping_pageviews",
        "billing": "total_billing_pageviews",
        "thank_you": "total_thank_you_pageviews",
    }
    return c.select("first_page_seen", *(F.col(f"total_{k}").alias(v) for k, v in names.items()))


@session_report("orders", "landing", "views")
def funnel_clickthrough(m: DataFrame) -> DataFrame:
    """Step-to-step click-through fractions of the funnel per landing page."""
    names = [f"clicked_to_{n}" for n in ("products", "mr_fuzzy", "cart", "shipping", "billing", "finish_order")]
    return clickthrough(_step_counts(m), FUNNEL_STEPS, ["first_page_seen"], names)


SESSION_STEPS = (
    ("products", ("/products",)),
    ("mrfuzzy", ("/the-original-mr-fuzzy",)),
    ("cart", ("/cart",)),
    ("shipping", ("/shipping",)),
    ("billing", BILLING_PAGES),
    ("thank_you", ("/thank-you-for-your-order",)),
)


@session_report("landing", "seen")
def session_funnel_counts(m: DataFrame) -> DataFrame:
    """Distinct sessions reaching each funnel step per landing page, free of fan-out."""
    s = segment(m, start=FUNNEL_START, end=FUNNEL_END)
    s = s.withColumns({f"n_{name}": views(ps) for name, ps in SESSION_STEPS})
    return step_counts(s, SESSION_STEPS, ["landing_page"], unit="session", prefix="", suffix="_sessions", sessions="sessions")


@session_report("orders", "landing", "seen")
def funnel_by_landing_and_device(m: DataFrame) -> DataFrame:
    """Session funnel per landing page and device for gsearch nonbrand test traffic."""
    s = segment(m, source=TEST_SOURCE, campaign=TEST_CAMPAIGN, start=LANDER_TEST_START, end=LANDER_TEST_END)
    s = s.withColumns(
        {"n_products": views(["/products"]), "n_cart": views(["/cart"]), "n_billing": views(BILLING_PAGES)}
    )
    out = s.groupBy("landing_page", tag("device_type").alias("device_type")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("n_products") > 0).alias("products_sessions"),
        F.count_if(F.col("n_cart") > 0).alias("cart_sessions"),
        F.count_if(F.col("n_billing") > 0).alias("billing_sessions"),
        F.count_if(F.col("orders") > 0).alias("ordering_sessions"),
    )
    return out.withColumn("conversion_rate", ratio("ordering_sessions", "sessions"))


@query
def product_page_pathing(t: WebTables) -> DataFrame:
    """Where sessions go after their first /products view, per month of the session start.

    Among a session's distinct pageviews, ordered by pageview id, the page
    right after its first /products view is ``next_page``; ``exited`` marks
    sessions with no later view (``next_page`` is then NULL). ``reached_cart``
    counts sessions that view /cart at any point after that first /products
    view. ``share`` is the part of the month's product-viewing sessions taking
    that path, ``cart_rate`` the part of the path's sessions reaching the cart.

    Both aggregates combine map-side and the pageview join goes through the
    hot-key-salted ``attach``, so a session with a large share of all views
    is spread over many tasks.
    """
    views = distinct_pageviews(t.pageviews.select(PAGEVIEW_ID, SESSION_ID, "pageview_url")).select(
        SESSION_ID, PAGEVIEW_ID, page("pageview_url").alias("page")
    )
    firsts = views.filter(F.col("page") == "/products").groupBy(SESSION_ID).agg(
        F.min(PAGEVIEW_ID).alias("products_pageview_id")
    )
    rows = attach(firsts, views)
    after = F.col(PAGEVIEW_ID) > F.col("products_pageview_id")
    per_session = rows.groupBy(SESSION_ID).agg(
        F.min_by("page", F.when(after, F.col(PAGEVIEW_ID))).alias("next_page"),
        F.count_if(after).alias("later_views"),
        F.count_if(after & (F.col("page") == "/cart")).alias("later_cart_views"),
    )
    months = t.sessions.select(SESSION_ID, year_month("created_at").alias("year_month"))
    paths = per_session.join(months, SESSION_ID, "inner").groupBy(
        "year_month", "next_page", (F.col("later_views") == 0).alias("exited")
    ).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("later_cart_views") > 0).alias("reached_cart"),
    )
    # The window runs over the aggregated paths: a few rows per month and page.
    month_total = F.sum("sessions").over(Window.partitionBy("year_month"))
    return paths.select(
        "year_month",
        "next_page",
        "exited",
        "sessions",
        "reached_cart",
        (F.col("sessions") / month_total).alias("share"),
        ratio("reached_cart", "sessions").alias("cart_rate"),
    )
