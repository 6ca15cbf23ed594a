"""A hand-built shop of eleven sessions that exercises the edge cases.

The rows are made up for the tests: exact midnights at the test bounds, a
session with two orders, a session that views the billing page twice, an
untagged visit from a search engine, a direct visit and a session past the
report cutoff.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from storelens.sources import ORDERS, PAGEVIEWS, SCHEMAS, SESSIONS, WebTables

G = "https://gsearch.example"
B = "https://bsearch.example"
FUNNEL = ["/lander-1", "/products", "/the-original-mr-fuzzy", "/cart", "/shipping", "/billing", "/thank-you-for-your-order"]

# (sid, created_at, source, campaign, device, referrer, pages)
SESSION_ROWS = [
    (1, "2012-06-18 23:59:59", "gsearch", "nonbrand", "mobile", G, ["/home"]),
    (2, "2012-06-19 00:00:00", "gsearch", "nonbrand", "desktop", G, FUNNEL),
    (3, "2012-07-01 10:00:00", None, None, "desktop", G, []),
    (4, "2012-07-28 00:00:00", "gsearch", "brand", "desktop", G, ["/home", "/products", "/products"]),
    (5, "2012-07-28 12:00:00", "gsearch", "nonbrand", "mobile", G, ["/lander-1", "/products"]),
    (6, "2012-07-29 00:00:00", "gsearch", "nonbrand", "desktop", G, ["/lander-1"]),
    (7, "2012-09-10 00:00:00", None, None, "mobile", None, ["/home", "/billing-2"]),
    (8, "2012-09-11 09:00:00", "bsearch", "nonbrand", "desktop", B, ["/home", "/billing", "/billing"]),
    (9, "2012-10-01 08:00:00", "gsearch", "nonbrand", "desktop", G, ["/lander-1", "/billing-2"]),
    (10, "2012-10-02 08:00:00", "socialbook", "pilot", "mobile", None, ["/home"]),
    (11, "2012-11-27 00:00:00", "gsearch", "nonbrand", "desktop", G, ["/lander-1", "/billing-2"]),
]

# (order_id, sid, items, price, cost)
ORDER_ROWS = [
    (101, 2, 1, "50.00", "20.00"),
    (102, 7, 1, "60.00", "20.00"),
    (103, 8, 1, "40.00", "10.00"),
    (104, 9, 1, "50.00", "20.00"),
    (105, 9, 2, "100.00", "30.00"),
    (106, 11, 1, "50.00", "20.00"),
]


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def edge_tables(spark: SparkSession) -> WebTables:
    sessions = [(sid, ts(at), src, camp, dev, ref) for sid, at, src, camp, dev, ref, _ in SESSION_ROWS]
    views = [
        (sid * 10 + i + 1, ts(at), sid, url)
        for sid, at, *_, pages in SESSION_ROWS
        for i, url in enumerate(pages)
    ]
    created = {sid: ts(at) for sid, at, *_ in SESSION_ROWS}
    orders = [
        (oid, created[sid], sid, items, Decimal(price), Decimal(cost)) for oid, sid, items, price, cost in ORDER_ROWS
    ]
    return WebTables(
        spark.createDataFrame(sessions, SCHEMAS[SESSIONS]),
        spark.createDataFrame(views, SCHEMAS[PAGEVIEWS]),
        spark.createDataFrame(orders, SCHEMAS[ORDERS]),
    )
