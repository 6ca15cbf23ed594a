"""Aggregates over sessions that carry their order totals.

Inputs are sessions joined to :func:`storelens.operators.sessions.order_totals`
(one row per session with ``orders``, ``order_rows``, ``revenue``...).
Counts of distinct sessions and orders are plain counts and sums there, and a
count of session-order rows is a sum of ``order_rows``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MONEY = "decimal(22,2)"


def money_sum(c: str | Column) -> Column:
    """Sum of a money column as ``decimal(22,2)``; NULL when every input is NULL."""
    return F.sum(c).cast(MONEY)


def conversion_by(sessions_with_totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Sessions, orders, converting sessions and revenue per group."""
    return sessions_with_totals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("orders").alias("orders"),
        F.count_if(F.col("orders") > 0).alias("converted_sessions"),
        money_sum("revenue").alias("revenue"),
    )


def rows_where(cond: Column) -> Column:
    """Session-order rows of the sessions meeting ``cond`` (a session with n orders is n rows)."""
    return F.sum(F.when(cond, F.col("order_rows")).otherwise(0)).cast("bigint")


def orders_where(cond: Column) -> Column:
    """Session-order rows that carry an order, of the sessions meeting ``cond``."""
    return F.sum(F.when(cond, F.col("orders")).otherwise(0)).cast("bigint")


def weighted_rows(weight: Column) -> Column:
    """Session-order rows weighted per session, e.g. by a 0/1 or 0/1/2 source credit."""
    return F.sum(weight * F.col("order_rows")).cast("bigint")
