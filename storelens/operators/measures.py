"""One row per session with everything the board reports aggregate.

``session_measures`` joins to each session, all by session id and each
unique on it:

* order totals: ``orders``, ``order_rows``, ``items``, ``revenue``, ``cogs``;
* the first pageview: ``first_pageview_id``, ``first_pageview_url``,
  ``landing_page``;
* distinct views per page: ``n_views`` and one ``v_<page>`` column per page
  listed in ``pages``;
* or, as ``seen``, the same page columns with 1 for a page that was viewed at all;
* distinct billing-page views before ``views_before``: ``e1``, ``e2``, ``e``.

Each part is its own map-side-combined aggregate, so a report that reads only
some columns keeps only those joins (Spark drops a left join to a unique
aggregate whose columns are unused). A job that runs many reports can
checkpoint the table once and read it many times.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions import SESSION_ID
from storelens.functions import page as page_of
from storelens.operators.sessions import fill_zero, first_pageviews, order_totals, page_views


def page_column(p: str) -> str:
    """Column name of a page's view count: '/the-original-mr-fuzzy' -> 'v_the_original_mr_fuzzy'."""
    return "v_" + re.sub(r"[^a-z0-9]+", "_", p.lower()).strip("_")


def views(pages: Sequence[str]) -> Column:
    """Distinct views of any of ``pages`` (a sum of per-page counts)."""
    out = F.lit(0).cast("bigint")
    for p in pages:
        out = out + F.col(page_column(p))
    return out


PARTS = ("orders", "landing", "views", "billing")


def session_measures(
    sessions: DataFrame,
    pageviews: DataFrame,
    orders: DataFrame,
    pages: Sequence[str],
    billing_pages: tuple[str, str],
    views_before: str,
    parts: Sequence[str] = PARTS,
) -> DataFrame:
    """Sessions with the measures named in ``parts``.

    ``orders``: order totals and ``order_rows``; ``landing``: first pageview
    and landing page; ``views``: distinct views in all and per page;
    ``seen``: 1 or 0 per page, which repeated deliveries cannot change, so nothing
    is de-duplicated; ``billing``: billing-page views before ``views_before``.
    """
    unknown = set(parts) - {*PARTS, "seen"}
    if unknown:
        raise ValueError(f"unknown measure parts {sorted(unknown)}")
    m = sessions
    zero: list[str] = []
    if "orders" in parts:
        m = m.join(order_totals(orders), SESSION_ID, "left")
        zero.append("orders")
    if "views" in parts or "seen" in parts:
        # With the landing page too, one aggregate over the distinct views
        # gives both, so pageviews are scanned and shuffled once.
        first = (
            [F.min("website_pageview_id").alias("first_pageview_id"),
             F.min_by("pageview_url", "website_pageview_id").alias("first_pageview_url")]
            if "landing" in parts
            else []
        )
        if "views" in parts:
            rows, count, total = page_views(pageviews), F.count_if, [F.count(F.lit(1)).alias("n_views")]
            zero.append("n_views")
        else:
            rows, total = pageviews.withColumn("page", page_of("pageview_url")), []
            count = lambda is_page: F.max(is_page.cast("bigint"))
        per_page = rows.groupBy(SESSION_ID).agg(*first, *total, *(count(F.col("page") == p).alias(page_column(p)) for p in pages))
        m = m.join(per_page, SESSION_ID, "left")
        zero += [page_column(p) for p in pages]
    elif "landing" in parts:
        m = m.join(first_pageviews(pageviews), SESSION_ID, "left")
    if "billing" in parts:
        old, new = billing_pages
        billing = page_views(pageviews, pages=billing_pages, before=views_before).groupBy(SESSION_ID).agg(
            F.count_if(F.col("page") == old).alias("e1"), F.count_if(F.col("page") == new).alias("e2")
        )
        m = m.join(billing, SESSION_ID, "left")
        zero += ["e1", "e2"]
    m = fill_zero(m, zero)
    extra = {}
    if "orders" in parts:
        extra["order_rows"] = F.greatest(F.col("orders"), F.lit(1).cast("bigint"))
    if "landing" in parts:
        extra["landing_page"] = page_of("first_pageview_url")
    if "billing" in parts:
        extra["e"] = F.col("e1") + F.col("e2")
    return m.withColumns(extra) if extra else m
