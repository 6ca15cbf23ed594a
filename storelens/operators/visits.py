"""Sessions as visits of a visitor: who came, in which order, and what they bought.

A visitor may be a device that many people use and hold a large share of all
sessions. Everything per visitor is therefore a map-side-combined aggregate, or
runs within the days of a visitor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import SESSION_ID
from storelens.operators.sessions import with_order_totals

VISITOR = "visitor_id"


def visits(sessions: DataFrame, visitors: DataFrame, orders: DataFrame) -> DataFrame:
    """Sessions with ``visitor_id`` (NULL if unknown) and their order totals."""
    return with_order_totals(sessions, orders).join(visitors, SESSION_ID, "left")


def moment(*more: str) -> Column:
    """A visit's place in time: its start, ties by the lower session id; ``more`` columns ride along."""
    return F.struct("created_at", SESSION_ID, *more)


def with_later_shares(known: DataFrame, value: str, name: str) -> DataFrame:
    """Visits of known visitors with ``name``: their even shares of ``value`` of this and later visits.

    The n-th visit's value is split over the visitor's first n visits, so a visit gets the
    sum of value / n over itself and all later ones. Numbers and sums are taken within each
    day of a visitor and then carried over the days, so no visitor's whole history is
    sorted in one task and no pairs of visits are made.
    """
    day = F.to_date("created_at").alias("_day")
    in_day = Window.partitionBy(VISITOR, "_day").orderBy("created_at", SESSION_ID)
    numbered = known.select("*", day).withColumn("_n", F.row_number().over(in_day).cast("long"))

    def carried(rows: DataFrame, total: Column, order: Column) -> DataFrame:
        """Total of the visitor's other days that come first in ``order``."""
        days = rows.groupBy(VISITOR, "_day").agg(total.alias("_total"))
        others = Window.partitionBy(VISITOR).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return days.select(VISITOR, "_day", F.coalesce(F.sum("_total").over(others), F.lit(0)).alias("_carried"))

    before = carried(numbered, F.count(F.lit(1)), F.col("_day").asc())
    share = F.coalesce(F.col(value).cast("double"), F.lit(0.0)) / (F.col("_n") + F.col("_carried"))
    shared = numbered.join(before, [VISITOR, "_day"]).withColumn("_share", share).drop("_carried")
    after = carried(shared, F.sum("_share"), F.col("_day").desc())
    rest = F.sum("_share").over(in_day.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    out = shared.withColumn("_rest", rest).join(after, [VISITOR, "_day"])
    return out.withColumn(name, F.col("_rest") + F.col("_carried")).select(*known.columns, name)
