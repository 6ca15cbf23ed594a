"""Words of search texts compared with decoding each referrer in Python. The odd URLs are made up for the test."""

from __future__ import annotations

import datetime as dt
import re
from collections import defaultdict
from decimal import Decimal
from urllib.parse import unquote_to_bytes

import pytest

from storelens.plans.search import search_word_conversion
from storelens.sources import ORDERS, SCHEMAS, SESSIONS, WebTables, load

MADE_UP = [
    "https://g.example/?q=Brown+Bear", "https://g.example/?Q=b%C3%A4r%20b%c3%a4r", "https://g.example/?q=bär", "https://g.example/?a=1&q=bear#q=no",
    "https://g.example/?q=bad%zz", "https://g.example/?q=bad%C3", "https://g.example/?q=bad%", "https://g.example/?q=&q=second", "https://g.example/?q&q=second",
    "https://g.example/?aq=no", "https://g.example/#?q=after", "https://g.example/?x=?q=no", "https://g.example/?q=a%2Bb++c", "https://g.example/?q=%F0%9F%90%BB",
    "https://g.example/?q=%ED%A0%80", "no query", "", None, "https://g.example/?q=" + "long+" * 3000, "https://g.example/?q=line%0Abreak",
]


def words(referrer):
    query = re.match(r"[^?]*\?([^#]*)", referrer or "", re.S)
    named = [p.partition("=") for p in (query[1] if query else "").split("&") if p.partition("=")[0] in ("q", "Q")]
    text = named[0][2].replace("+", " ") if named else ""
    if re.search("%(?![0-9A-Fa-f]{2})", text):
        return set()
    try:
        return set(unquote_to_bytes(text).decode().lower().split(" ")) - {""}
    except UnicodeDecodeError:
        return set()


@pytest.fixture(params=["made up", "odd"])
def tables(request, spark, odd):
    if request.param == "odd":
        return load(spark, odd)
    at = dt.datetime(2012, 5, 1)
    sessions = [(i, at, None, None, "mobile", r) for i, r in enumerate(MADE_UP)]
    orders = [(1, at, 0, 1, Decimal(50), None), (2, at, 0, 1, Decimal(20), None), (3, at, 99, 1, Decimal(20), None)]
    return WebTables(spark.createDataFrame(sessions, SCHEMAS[SESSIONS]), None, spark.createDataFrame(orders, SCHEMAS[ORDERS]))


def test_words_equal_decoding_each_referrer(tables):
    sold = defaultdict(list)
    for o in tables.orders.collect():
        sold[o.website_session_id].append(o.price_usd)
    want = defaultdict(lambda: [0, 0, 0])
    for s in tables.sessions.collect():
        for w in words(s.http_referer):
            row, prices = want[w], sold[s.website_session_id]
            row[0], row[1], row[2] = row[0] + 1, row[1] + len(prices), row[2] + sum(prices)
    got = {r.word: [r.sessions, r.orders, r.revenue] for r in search_word_conversion.on(tables).collect()}
    assert got == dict(want) and len(got) > 5
