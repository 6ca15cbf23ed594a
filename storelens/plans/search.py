"""What people searched for before they came."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions import ratio
from storelens.operators.sessions import with_order_totals
from storelens.operators.trends import MONEY
from storelens.plans.base import query
from storelens.sources import WebTables

#: The query string of a URL: after the first '?', up to a '#'.
QUERY_STRING = r"^[^?]*\?([^#]*)"
#: The value of the first parameter named q, in a query string.
SEARCH_TEXT = r"(?:^|&)[qQ](?:=([^&]*))?(?:&|$)"
BROKEN_ESCAPE = "%(?![0-9A-Fa-f]{2})"


def url_decoded(text: Column) -> Column:
    """Text of a URL parameter; NULL if an escape is broken or the bytes are no UTF-8.

    Spark's ``url_decode`` would put a replacement character for bad bytes.
    """
    pieces = F.regexp_extract_all(F.translate(text, "+", " "), F.lit("(%..|[^%]+)"), F.lit(1))
    in_hex = lambda p: F.when(p.startswith("%"), F.substring(p, 2, 2)).otherwise(F.hex(p))
    decoded = F.unhex(F.array_join(F.transform(pieces, in_hex), "")).cast("string")
    return F.when(~text.rlike(BROKEN_ESCAPE), F.try_validate_utf8(decoded))


@query
def search_word_conversion(t: WebTables) -> DataFrame:
    """Sessions, orders, revenue and conversion per word typed into a search engine."""
    s = with_order_totals(t.sessions, t.orders)
    parameters = F.regexp_extract("http_referer", QUERY_STRING, 1)
    text = url_decoded(F.regexp_extract(parameters, SEARCH_TEXT, 1))
    words = F.array_distinct(F.split(F.lower(text), " "))
    rows = s.select(F.explode(words).alias("word"), "orders", "revenue").filter(F.col("word") != "")
    out = rows.groupBy("word").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("orders").alias("orders"), F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY).alias("revenue")
    )
    return out.withColumn("conversion_rate", ratio("orders", "sessions"))
