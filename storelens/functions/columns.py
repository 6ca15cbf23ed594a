"""Column expressions shared by every report.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and never ship rows to Python.
"""

from __future__ import annotations

import math
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SESSION_ID = "website_session_id"
PAGEVIEW_ID = "website_pageview_id"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts(value: str | datetime | date) -> Column:
    """A ``timestamp_ntz`` literal; a bare date means midnight of that day."""
    text = value.isoformat(sep=" ") if isinstance(value, datetime) else str(value)
    return F.lit(text).cast("timestamp_ntz")


def tag(c: Column | str) -> Column:
    """Hand-typed link tag: trimmed, lower-cased, empty string as NULL."""
    return F.nullif(F.lower(F.trim(col(c))), F.lit(""))


def page(c: Column | str) -> Column:
    """Requested path as a page: lower case, query string cut, trailing '/' removed."""
    path = F.substring_index(F.lower(col(c)), "?", 1)
    return F.regexp_replace(path, "/$", "")


def month_nr(c: Column | str) -> Column:
    """Month number 1-12; years merge, as in the board reports."""
    return F.month(col(c))


def year_month(c: Column | str) -> Column:
    """'YYYY-MM' of a timestamp, a grain on which years never merge."""
    return F.date_format(col(c), "yyyy-MM")


def sunday_week(c: Column | str) -> Column:
    """Week number 0-53 with weeks starting on Sunday.

    Days before the year's first Sunday are week 0 (``%U`` in strftime);
    this differs from ISO ``weekofyear``.
    """
    c = col(c)
    return F.floor((F.dayofyear(c) + 7 - F.dayofweek(c)) / 7).cast("int")


def ratio(a: Column | str, b: Column | str) -> Column:
    """a / b as a double; NULL when either side is NULL or b is zero."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double"))


def flag(cond: Column) -> Column:
    """1 where ``cond`` holds, else 0 (NULL counts as false)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def marker(cond: Column) -> Column:
    """1 where ``cond`` holds, else NULL; for counting with ``count``."""
    return F.when(cond, F.lit(1))


def blank_to_null(c: Column | str) -> Column:
    return F.nullif(col(c), F.lit(""))


def channel(source: Column | str = "utm_source", referer: Column | str = "http_referer") -> Column:
    """Paid source by tag, else 'organic' for a referrer only, else 'direct'."""
    return F.coalesce(
        tag(source),
        F.when(blank_to_null(referer).isNotNull(), F.lit("organic")),
        F.lit("direct"),
    )


def referrer_mentions(referer: Column | str, engine: str) -> Column:
    """Whether a referrer names a search engine, case ignored."""
    return F.lower(col(referer)).contains(engine.lower())


def referrer_host(referer: Column | str) -> Column:
    """Host of a referring URL: text after the first '://' up to '/', '?', '#', ':' or the end."""
    r = col(referer)
    after_scheme = F.when(
        r.contains("://"), F.regexp_extract(r, r"^.*?://([^/?#:]*)", 1)
    ).otherwise(F.regexp_extract(r, r"^([^/?#:]*)", 1))
    return F.nullif(F.lower(after_scheme), F.lit(""))


# erfc(x) for x >= 0: below SERIES_LIMIT, 1 - erf(x) from the first
# SERIES_TERMS terms of the Maclaurin series of erf in Horner form; above it,
# the Laplace continued fraction cut at FRACTION_DEPTH. Worst relative error
# is about 1e-13 wherever erfc is a normal double.
SERIES_LIMIT = 2.0
SERIES_TERMS = 40
FRACTION_DEPTH = 60


def _erf_series_coefficients(terms: int = SERIES_TERMS) -> list[float]:
    """c_n of erf(x) = x * sum c_n x^(2n): (-1)^n 2 / (sqrt(pi) n! (2n + 1))."""
    return [(-1) ** n * 2.0 / math.sqrt(math.pi) / math.factorial(n) / (2 * n + 1) for n in range(terms)]


def erfc(x: Column) -> Column:
    """Complementary error function as column arithmetic, for a column ``x``.

    Pass a bare column (not a large expression): it is referenced many times.
    """
    ax = F.abs(x)
    x2 = ax * ax
    coeffs = _erf_series_coefficients()
    poly = F.lit(coeffs[-1])
    for c in reversed(coeffs[:-1]):
        poly = poly * x2 + F.lit(c)
    small = F.lit(1.0) - ax * poly
    frac = ax
    for k in range(FRACTION_DEPTH, 0, -1):
        frac = ax + F.lit(k / 2.0) / frac
    large = F.exp(-x2) / F.lit(math.sqrt(math.pi)) / frac
    value = F.when(ax < SERIES_LIMIT, small).otherwise(large)
    return F.when(x >= 0, value).otherwise(F.lit(2.0) - value)


def two_sided_p_value(df: DataFrame, z: str, out: str = "p_value") -> DataFrame:
    """Add ``out`` = 2 * (1 - Phi(|z|)) = erfc(|z| / sqrt 2) for a standard normal Phi."""
    scaled = f"_{out}_x"
    df = df.withColumn(scaled, F.abs(F.col(z)) / F.lit(math.sqrt(2.0)))
    return df.withColumn(out, F.when(F.col(scaled).isNotNull(), erfc(F.col(scaled)))).drop(scaled)
