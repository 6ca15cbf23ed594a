"""Traffic-source flags and credits from link tags and referrers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from storelens.functions import flag, referrer_mentions, tag


def untagged(source: str = "utm_source") -> Column:
    """The session carries no source tag (NULL, empty or blank)."""
    return tag(source).isNull()


def engine_flag(engine: str, referer: str = "http_referer") -> Column:
    """1 if the referrer names ``engine`` (case ignored), else 0, also without a referrer."""
    return flag(referrer_mentions(referer, engine))


def source_flag(source: str, column: str = "utm_source") -> Column:
    """1 if the normalised source tag is ``source``, else 0."""
    return flag(tag(column) == source)


def credit(source: str, by_referrer: bool) -> Column:
    """Tag credit plus, when ``by_referrer``, referrer credit of untagged visits.

    A referrer naming two engines credits both; a visit with neither tag nor
    matching referrer credits none.
    """
    c = source_flag(source)
    if by_referrer:
        c = c + F.when(untagged(), engine_flag(source)).otherwise(0)
    return c
