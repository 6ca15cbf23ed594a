"""Channel attribution (board question 4 and the corrected channel reports).

The board version credits an untagged visit to the search engine that its
referrer names, so organic search folds into the paid source and direct
traffic drops out; :func:`monthly_channel_mix` is the corrected split into
paid sources, organic and direct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import SESSION_ID, blank_to_null, channel, flag, month_nr, referrer_host, sunday_week
from storelens.operators.attribution import credit, engine_flag, source_flag, untagged
from storelens.operators.sessions import segment, session_orders, with_order_totals
from storelens.operators.trends import weighted_rows
from storelens.plans.base import query, session_report
from storelens.plans.params import CUTOFF
from storelens.sources import WebTables


@query
def untagged_referrer_flags(t: WebTables) -> DataFrame:
    """Untagged sessions before the cutoff, flagged by the engine their referrer names."""
    s = segment(t.sessions, before=CUTOFF).filter(untagged())
    return s.select(
        SESSION_ID,
        "http_referer",
        engine_flag("gsearch").alias("gsearch_session1"),
        engine_flag("bsearch").alias("bsearch_session1"),
    )


def _source_rows(t: WebTables) -> DataFrame:
    rows = session_orders(segment(t.sessions, before=CUTOFF), t.orders, ["order_id"])
    return rows.withColumns(
        {
            "month_nr": month_nr("created_at"),
            "gsearch_session": source_flag("gsearch"),
            "bsearch_session": source_flag("bsearch"),
            "socialbook_session": source_flag("socialbook"),
        }
    )


@query
def tagged_source_flags(t: WebTables) -> DataFrame:
    """Session-order rows before the cutoff with one 0/1 flag per tagged source."""
    return _source_rows(t).select(
        "month_nr",
        SESSION_ID,
        "created_at",
        "utm_source",
        "utm_campaign",
        "device_type",
        "http_referer",
        "order_id",
        "gsearch_session",
        "bsearch_session",
        "socialbook_session",
    )


def _merged(t: WebTables) -> DataFrame:
    return _source_rows(t).withColumns(
        {
            "gsearch_session1": F.when(untagged(), engine_flag("gsearch")),
            "bsearch_session1": F.when(untagged(), engine_flag("bsearch")),
        }
    )


@query
def merged_source_flags(t: WebTables) -> DataFrame:
    """Tag flags beside referrer-engine flags (NULL for tagged sessions)."""
    return _merged(t).select(
        "month_nr",
        SESSION_ID,
        "order_id",
        "utm_source",
        "gsearch_session",
        "bsearch_session",
        "socialbook_session",
        "gsearch_session1",
        "bsearch_session1",
    )


def _attributed(t: WebTables) -> DataFrame:
    zero = F.lit(0)
    return _merged(t).select(
        "month_nr",
        SESSION_ID,
        "order_id",
        (F.coalesce("gsearch_session", zero) + F.coalesce("gsearch_session1", zero)).alias("gsearch_total"),
        (F.coalesce("bsearch_session", zero) + F.coalesce("bsearch_session1", zero)).alias("bsearch_total"),
        F.col("socialbook_session").alias("socialbook_total"),
    )


@query
def attributed_sources(t: WebTables) -> DataFrame:
    """Per session-order row, the source credit from tag and referrer, NULL as 0."""
    return _attributed(t)


@query
def attributed_orders(t: WebTables) -> DataFrame:
    """Source credits with each order credited to its session's source."""
    has_order = F.col("order_id").isNotNull()
    return _attributed(t).withColumns(
        {
            f"{s}_order": flag((F.col(f"{s}_total") == 1) & has_order)
            for s in ("gsearch", "bsearch", "socialbook")
        }
    )


@session_report("orders")
def monthly_source_mix(m: DataFrame) -> DataFrame:
    """Monthly sessions and orders per source, untagged search credited by referrer.

    Counts session-order rows, as the board report does, from one row per
    session weighted by its number of such rows.
    """
    s = segment(m, before=CUTOFF)
    credits = {
        "gsearch": credit("gsearch", True),
        "bsearch": credit("bsearch", True),
        "socialbook": credit("socialbook", False),
    }
    s = s.withColumns({f"{k}_total": v for k, v in credits.items()})
    sessions = [weighted_rows(F.col(f"{k}_total")).alias(f"{k}_sessions") for k in credits]
    orders = [
        F.sum(F.when(F.col(f"{k}_total") == 1, F.col("orders")).otherwise(0)).cast("bigint").alias(f"{k}_orders")
        for k in credits
    ]
    return s.groupBy(month_nr("created_at").alias("month_nr")).agg(*sessions, *orders)


@query
def monthly_channel_mix(t: WebTables) -> DataFrame:
    """Monthly sessions and orders per paid source, organic and direct traffic."""
    s = with_order_totals(segment(t.sessions, before=CUTOFF), t.orders)
    return s.groupBy(month_nr("created_at").alias("month_nr"), channel().alias("channel")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("orders").alias("orders")
    )


@query
def weekly_channel_sessions(t: WebTables) -> DataFrame:
    """Weekly sessions and orders per channel with calendar year, for charts across a year end."""
    s = with_order_totals(t.sessions, t.orders)
    return s.groupBy(
        F.year("created_at").alias("year"), sunday_week("created_at").alias("week_nr"), channel().alias("channel")
    ).agg(F.count(F.lit(1)).alias("sessions"), F.sum("orders").alias("orders"))


@query
def top_referrer_hosts(t: WebTables, top: int = 20) -> DataFrame:
    """The referring hosts that bring the most untagged sessions before the cutoff.

    Hosts are aggregated first; only the aggregated hosts are sorted, with a
    per-partition top-k, and only the kept rows are ranked.
    """
    s = segment(t.sessions, before=CUTOFF).filter(untagged() & blank_to_null("http_referer").isNotNull())
    s = with_order_totals(s, t.orders)
    hosts = s.groupBy(referrer_host("http_referer").alias("referrer_host")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("orders").alias("orders")
    )
    kept = hosts.orderBy(F.desc("sessions"), F.asc_nulls_last("referrer_host")).limit(top)
    rank = F.row_number().over(Window.orderBy(F.desc("sessions"), F.asc_nulls_last("referrer_host")))
    return kept.select(rank.cast("int").alias("rank"), "referrer_host", "sessions", "orders")
