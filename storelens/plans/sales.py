"""What was really sold: the tracker against the order system, and revenue after refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import SESSION_ID, page, ratio, tag, year_month
from storelens.operators.trends import MONEY
from storelens.plans.base import query, query_with
from storelens.plans.params import DEPTH_STEPS
from storelens.sources import ITEMS, REFUNDS, WebTables

THANK_YOU = DEPTH_STEPS[-1][1][0]


def _sum(c: F.Column | str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


@query
def order_tracking_reconciliation(t: WebTables) -> DataFrame:
    """Sales per day that the tracker and the order system both know, or only one of them.

    A sale is a session with an order, a view of the thank-you page, or both. Both sides
    are first reduced to one row per session, so repeated views and orders add no sale.
    """
    booked = t.orders.groupBy(SESSION_ID).agg(F.min("created_at").alias("ordered_at"), F.sum("price_usd").alias("revenue"))
    tracked = t.pageviews.filter(page("pageview_url") == THANK_YOU).groupBy(SESSION_ID).agg(F.min("created_at").alias("viewed_at"))
    sales = booked.join(tracked, SESSION_ID, "full")
    ordered, viewed = F.col("ordered_at").isNotNull(), F.col("viewed_at").isNotNull()
    return sales.groupBy(F.to_date(F.coalesce("ordered_at", "viewed_at")).alias("sale_date")).agg(
        F.count_if(ordered & viewed).alias("matched_sales"),
        F.count_if(ordered & ~viewed).alias("booked_only_sales"),
        F.count_if(viewed & ~ordered).alias("tracked_only_sales"),
        _sum("revenue").alias("booked_revenue"),
        _sum(F.when(~viewed, F.col("revenue"))).alias("untracked_revenue"),
    )


@query_with(ITEMS, REFUNDS)
def monthly_product_net_revenue(t: WebTables) -> DataFrame:
    """Units, revenue, refunds and net revenue of every product, by the month of the order.

    Refunds are added up per unit before they meet the units, and units meet one order
    each, so no amount is counted twice.
    """
    refunds = t.refunds.select("refund_id", "order_item_id", "refund_usd").distinct()
    refunds = refunds.groupBy("order_item_id").agg(F.sum("refund_usd").alias("refunded"))
    sold = t.items.join(refunds, "order_item_id", "left").join(t.orders.select("order_id", "created_at"), "order_id")
    out = sold.groupBy(year_month("created_at").alias("year_month"), tag("product_name").alias("product")).agg(
        F.count(F.lit(1)).alias("items_sold"),
        _sum("price_usd").alias("gross_revenue"),
        F.count("refunded").alias("refunded_items"),
        _sum("refunded").alias("refunds"),
    )
    net = (F.col("gross_revenue") - F.col("refunds")).cast(MONEY)
    return out.withColumns({"net_revenue": net, "refund_rate": ratio("refunded_items", "items_sold")})


@query_with(ITEMS, REFUNDS)
def outstanding_refund_estimate(t: WebTables) -> DataFrame:
    """Net revenue per month of sale after the refunds that are still to come.

    A refund's age is the number of months after its sale. The share of revenue refunded at
    an age comes from all months that have reached it, and each month expects the shares of
    the ages that it hasn't reached yet. The month that lies ``a`` months before the latest
    one stands for age ``a`` below, so running sums over one row per month do it all.
    """
    month = lambda c: F.year(c) * 12 + F.month(c) - 1
    sold = t.items.select("order_item_id", "order_id", "price_usd").join(t.orders.select("order_id", month("created_at").alias("month")), "order_id")
    refunds = t.refunds.groupBy("refund_id").agg(F.min(F.struct("order_item_id", "created_at", "refund_usd")).alias("r")).select("r.*")
    refunds = refunds.select("order_item_id", month("created_at").alias("refund_month"), F.col("refund_usd").alias("refunded"))
    refunds = refunds.join(sold.select("order_item_id", "month"), "order_item_id")
    refunds = refunds.groupBy("month", F.greatest(F.col("refund_month") - F.col("month"), F.lit(0)).alias("age")).agg(F.sum("refunded").alias("refunded"))
    gross = sold.groupBy("month").agg(_sum("price_usd").alias("gross_revenue"))
    so_far = refunds.groupBy("month").agg(F.sum("refunded").alias("so_far"))
    by_age = refunds.groupBy("age").agg(F.sum("refunded").alias("at_age"))

    span = gross.select("month").union(refunds.select(F.col("month") + F.col("age"))).agg(F.min("month").alias("first"), F.max("month").alias("latest"))
    months = span.where("first IS NOT NULL").select("latest", F.explode(F.sequence("first", "latest")).alias("month"))
    months = months.withColumn("age", F.col("latest") - F.col("month")).join(gross, "month", "left").join(so_far, "month", "left").join(by_age, "age", "left")
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    rate = F.coalesce(ratio(F.coalesce("at_age", F.lit(0)).cast("double"), F.sum("gross_revenue").over(upto).cast("double")), F.lit(0.0))
    months = months.withColumn("rate", rate).withColumn("to_come", F.coalesce(F.sum("rate").over(before), F.lit(0.0)))
    expected = F.col("gross_revenue").cast("double") * F.col("to_come")
    so_far = F.coalesce("so_far", F.lit(0)).cast(MONEY)
    return months.where("gross_revenue IS NOT NULL").select(
        F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1).alias("year_month"),
        "gross_revenue",
        so_far.alias("refunds_so_far"),
        expected.alias("expected_refunds"),
        ((F.col("gross_revenue") - so_far).cast("double") - expected).alias("expected_net_revenue"),
    )
