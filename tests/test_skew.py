"""A hot session (a third of all pageviews and orders) gives the same answers.

The shop is generated for the test: 600 ordinary sessions plus session 1,
which holds a third of all pageviews, some repeated, and a third of all
orders. Adaptive skew handling is made to trigger on this small input, so the
split join path is the one under test.
"""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pytest
from storelens.sources import ORDERS, PAGEVIEWS, SCHEMAS, SESSIONS

PAGES = ["/home", "/lander-1", "/products", "/the-original-mr-fuzzy", "/cart", "/shipping", "/billing",
         "/billing-2", "/thank-you-for-your-order", "/faq", "/Products?src=email", "/cart/"]


@pytest.fixture(scope="module")
def hot_shop(spark, tmp_path_factory):
    rng = random.Random(7)
    loc = str(tmp_path_factory.mktemp("hot"))
    start = dt.datetime(2012, 6, 1)
    sessions, views, orders = [], [], []
    for sid in range(1, 602):
        at = start + dt.timedelta(minutes=137 * sid) if sid > 1 else dt.datetime(2012, 6, 18, 0, 0, 0)
        src = rng.choice(["gsearch", " Gsearch", "bsearch", None])
        camp = rng.choice(["nonbrand", "brand", "NONBRAND ", ""]) if src else None
        sessions.append((sid, at, src, camp, rng.choice(["mobile", "desktop"]), "https://www.gsearch.example" if src else None))
    pv_id = 1
    for sid in range(2, 602):
        for _ in range(rng.randint(0, 4)):
            views.append((pv_id, sessions[sid - 1][1], sid, rng.choice(PAGES)))
            pv_id += 1
    hot = len(views) // 2
    for _ in range(hot):
        views.append((pv_id, dt.datetime(2012, 6, 20, 12, 0, 0), 1, rng.choice(PAGES)))
        pv_id += 1
    views += views[-50:]  # repeated deliveries of hot rows
    oid = 1000
    for sid in range(2, 602, 5):
        orders.append((oid, sessions[sid - 1][1], sid, 1, Decimal("49.99"), Decimal("19.49")))
        oid += 1
    for _ in range(len(orders) // 2):
        orders.append((oid, dt.datetime(2012, 6, 18, 0, 30, 0), 1, 2, Decimal("99.98"), None))
        oid += 1
    for name, rows in ((SESSIONS, sessions), (PAGEVIEWS, views), (ORDERS, orders)):
        spark.createDataFrame(rows, SCHEMAS[name]).repartition(4).write.parquet(f"{loc}/{name}.parquet")
    return loc


SKEW_CONF = {
    "spark.storelens.hotKeyRows": "100",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

NAMES = [
    "funnel_pageview_flags",
    "billing_session_detail",
    "funnel_step_counts",
    "session_funnel_counts",
    "monthly_billing_sessions",
    "weekly_billing_revenue",
    "lander_session_detail",
    "source_session_orders",
    "monthly_campaign_pivot",
    "window_landing_page",
    "product_page_pathing",
]


def test_hot_session_is_spread_over_salted_tasks(spark, hot_shop):
    from pyspark.sql import functions as F

    from storelens.operators.sessions import attach
    from storelens.sources import load

    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    try:
        t = load(spark, hot_shop)
        rows = attach(t.sessions.select("website_session_id"), t.pageviews.select("website_session_id", "website_pageview_id"))
        per_task = rows.filter("website_session_id = 1").groupBy(F.spark_partition_id().alias("p")).count().collect()
        assert len(per_task) > 1
        plain = t.sessions.select("website_session_id").join(
            t.pageviews.select("website_session_id", "website_pageview_id"), "website_session_id", "left"
        )
        assert sorted(map(tuple, rows.collect())) == sorted(map(tuple, plain.collect()))
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
