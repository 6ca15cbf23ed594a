"""Column-level building blocks: tags, pages, calendars, ratios and flags."""

from storelens.functions.columns import (
    PAGEVIEW_ID,
    SESSION_ID,
    blank_to_null,
    channel,
    erfc,
    flag,
    marker,
    month_nr,
    page,
    ratio,
    referrer_host,
    referrer_mentions,
    sunday_week,
    tag,
    ts,
    two_sided_p_value,
    year_month,
)

__all__ = [
    "PAGEVIEW_ID",
    "SESSION_ID",
    "blank_to_null",
    "channel",
    "erfc",
    "flag",
    "marker",
    "month_nr",
    "page",
    "ratio",
    "referrer_host",
    "referrer_mentions",
    "sunday_week",
    "tag",
    "ts",
    "two_sided_p_value",
    "year_month",
]
