"""Session-level building blocks: segments, order totals, landing pages.

Two shapes recur in every report:

* **Row-level** working tables keep the fan-out of the joins (a session with
  two orders gives two rows). They are built with :func:`attach`.
* **Aggregated** reports never materialise that fan-out. They first reduce
  orders and pageviews to one row per session (partial aggregation collapses a
  hot session before any shuffle), join those unique rows, and then weight by
  the number of rows the fan-out would have produced.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions import PAGEVIEW_ID, SESSION_ID, page, tag, ts
from storelens.sources.tables import DAY

When = str | date | datetime


def time_filter(
    df: DataFrame,
    before: When | None = None,
    start: When | None = None,
    end: When | None = None,
    end_inclusive: bool = True,
) -> Column:
    """Condition on ``created_at`` with an exclusive bound ``before``, and bounds ``start`` and ``end``.

    It compares the bare column with typed literals, so that it reaches the Parquet scan.
    Where a table is split by day, it also bounds the day, so that files of other days
    are not read.
    """
    split = DAY in df.columns
    at, day = F.col("created_at"), F.col(DAY)
    cond = F.lit(True)
    if start is not None:
        cond &= at >= ts(start)
        if split:
            cond &= day >= F.to_date(ts(start))
    for bound, inclusive in ((before, False), (end, end_inclusive)):
        if bound is not None:
            cond &= (at <= ts(bound)) if inclusive else (at < ts(bound))
            if split:
                last = ts(bound) if inclusive else ts(bound) - F.expr("INTERVAL '0.000001' SECOND")
                cond &= day <= F.to_date(last)
    return cond


def segment(
    sessions: DataFrame,
    source: str | None = None,
    campaign: str | None = None,
    before: When | None = None,
    start: When | None = None,
    end: When | None = None,
    end_inclusive: bool = True,
) -> DataFrame:
    """Sessions of one tagged segment within a time range.

    ``source`` and ``campaign`` are compared after trimming and lower-casing,
    because tags are typed by hand. ``before`` is an exclusive upper bound,
    ``start`` an inclusive lower bound, and ``end`` an upper bound that is
    inclusive unless ``end_inclusive`` is false (see :func:`time_filter`).
    """
    cond = time_filter(sessions, before, start, end, end_inclusive)
    if source is not None:
        cond &= tag("utm_source") == F.lit(source.lower())
    if campaign is not None:
        cond &= tag("utm_campaign") == F.lit(campaign.lower())
    return sessions.filter(cond)


# Rows of one key that a single task joins. A session's conf may override it.
ROWS_PER_SALT = "spark.storelens.hotKeyRows"
DEFAULT_ROWS_PER_SALT = 1_000_000


def attach(left: DataFrame, right: DataFrame, key: str = SESSION_ID) -> DataFrame:
    """``left`` left-outer-joined to ``right`` on ``key``, safe when one key is hot.

    Rows of ``right`` are counted per key (combined map-side), and a key's rows
    are dealt over one salt for every million of them; its few ``left`` rows are
    copied to each salt. Only keys with several salts are listed for all tasks,
    at most one for every million rows. A copy that meets no row is dropped, as
    such a key always has matches in other salts. The result has the left
    columns, then the right ones, and equals the plain left join row for row.
    """
    share = int(left.sparkSession.conf.get(ROWS_PER_SALT, str(DEFAULT_ROWS_PER_SALT)))
    per_key = right.groupBy(key).agg(F.ceil(F.count(F.lit(1)) / share).alias("_salts"))
    several = F.broadcast(per_key.filter(F.col("_salts") > 1))
    salts = F.coalesce("_salts", F.lit(1).cast("bigint"))

    copies = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_salts") - 1))
    spread_left = left.join(several, key, "left").withColumn("_salts", salts).withColumn("_salt", copies)
    spread_right = right.join(several, key, "left").withColumn("_salt", F.pmod(F.xxhash64(*right.columns), salts))
    spread_right = spread_right.drop("_salts").withColumn("_met", F.lit(True))
    joined = spread_left.join(spread_right, [key, "_salt"], "left")
    joined = joined.filter(F.col("_met").isNotNull() | (F.col("_salts") == 1))
    return joined.select(*left.columns, *(c for c in right.columns if c != key))


ORDER_COLUMNS = ("order_id", "items_purchased", "price_usd", "cogs_usd")


def session_orders(
    sessions: DataFrame, orders: DataFrame, order_columns: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Each session joined to each of its orders; one row with NULLs if none.

    Orders of sessions that are not in ``sessions`` never appear.
    """
    return attach(sessions, orders.select(SESSION_ID, *order_columns))


def order_totals(orders: DataFrame) -> DataFrame:
    """One row per ordering session: order count, units, revenue, cost, first order.

    ``order_id`` is unique, so a row count is the distinct order count.
    Costs that were not booked (NULL) are skipped, as ``sum`` does.
    """
    return orders.groupBy(SESSION_ID).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("items_purchased").alias("items"),
        F.sum("price_usd").alias("revenue"),
        F.sum("cogs_usd").alias("cogs"),
        F.min("order_id").alias("first_order_id"),
    )


def with_order_totals(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions with their order totals; ``orders`` is 0 and sums NULL without orders.

    Both sides are unique on the session id, so the join cannot fan out or skew.
    ``order_rows`` is the number of rows the session would give in a
    session-order join: its order count, or 1 when it has none.
    """
    out = sessions.join(order_totals(orders), SESSION_ID, "left")
    n = F.coalesce(F.col("orders"), F.lit(0).cast("bigint"))
    return out.withColumn("orders", n).withColumn("order_rows", F.greatest(n, F.lit(1).cast("bigint")))


def distinct_pageviews(pageviews: DataFrame) -> DataFrame:
    """Pageviews with repeated deliveries removed.

    Copies of a pageview share its id and every other value, so a distinct
    over the projected columns equals de-duplicating on the id; unlike keeping
    the first row per id it runs as a hash aggregate.
    """
    return pageviews.distinct()


def first_pageviews(pageviews: DataFrame, order_by: str = PAGEVIEW_ID) -> DataFrame:
    """Per session, its first pageview: lowest ``order_by`` (the id by default).

    Copies of a pageview are identical, so no de-duplication is needed. The
    aggregate combines map-side, so a session holding a large share of all
    views shuffles one partial row per task.
    """
    return pageviews.groupBy(SESSION_ID).agg(
        F.min(order_by).alias("first_pageview_id")
        if order_by == PAGEVIEW_ID
        else F.min_by(PAGEVIEW_ID, order_by).alias("first_pageview_id"),
        F.min_by("pageview_url", order_by).alias("first_pageview_url"),
    )


def with_landing(sessions: DataFrame, pageviews: DataFrame) -> DataFrame:
    """Sessions with ``first_pageview_id``, ``first_pageview_url`` and ``landing_page``.

    All three are NULL for a session without pageviews. ``landing_page`` is
    the normalised page of the first view.
    """
    out = sessions.join(first_pageviews(pageviews), SESSION_ID, "left")
    return out.withColumn("landing_page", page("first_pageview_url"))


def page_views(pageviews: DataFrame, pages: Iterable[str] | None = None, before: When | None = None) -> DataFrame:
    """Distinct pageviews with a normalised ``page`` column, optionally filtered.

    Filters run before de-duplication so that only the wanted rows shuffle.
    """
    out = pageviews
    if before is not None:
        out = out.filter(time_filter(out, before))
    if pages is None:
        # Nothing to filter on the page: normalise after de-duplication, so
        # the page string is neither computed map-side nor shuffled.
        return distinct_pageviews(out).withColumn("page", page("pageview_url"))
    out = out.withColumn("page", page("pageview_url")).filter(F.col("page").isin(list(pages)))
    return distinct_pageviews(out)


def fill_zero(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace NULL by 0 in count columns that came from an outer join."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast("bigint")) for c in columns})
