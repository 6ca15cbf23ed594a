"""Learned views of the traffic: order propensity and a channel forecast.

Both run as distributed Spark jobs: the propensity model is a Spark ML
logistic regression fitted over all sessions, and the forecast fits a
per-channel linear trend with Spark's regression aggregates.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import SESSION_ID, channel, month_nr, ratio, tag, ts, year_month
from storelens.operators.sessions import with_landing, with_order_totals
from storelens.plans.base import query
from storelens.plans.params import CUTOFF
from storelens.runtime import use_shared_checkpoints
from storelens.sources import WebTables

FEATURES = ("utm_source", "utm_campaign", "device_type", "landing_page", "month")


def propensity_features(t: WebTables) -> DataFrame:
    """One row per session: categorical features, the 0/1 label and a fixed split."""
    s = with_order_totals(with_landing(t.sessions, t.pageviews), t.orders)
    none = F.lit("(none)")
    return s.select(
        SESSION_ID,
        F.coalesce(tag("utm_source"), none).alias("utm_source"),
        F.coalesce(tag("utm_campaign"), none).alias("utm_campaign"),
        F.coalesce(tag("device_type"), none).alias("device_type"),
        F.coalesce("landing_page", none).alias("landing_page"),
        month_nr("created_at").cast("string").alias("month"),
        (F.col("orders") > 0).cast("int").alias("converted"),
        F.when(F.abs(F.xxhash64(SESSION_ID, F.lit(7))) % 10 < 8, "train").otherwise("holdout").alias("split"),
    )


def fit_propensity(features: DataFrame, reg: float = 1e-3):
    """Fit one-hot logistic regression on the training split; returns the fitted pipeline.

    A light L2 penalty keeps categories without any order finite; the
    intercept is not penalised, so mean predicted and observed conversion
    still agree on the training split. All features are categories, so sessions
    that share them are fitted as one row, weighted by their number.
    """
    train = features.filter(F.col("split") == "train").groupBy(*FEATURES, "converted").agg(F.count(F.lit(1)).cast("double").alias("sessions"))
    train = train.checkpoint()
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in FEATURES]
    stages.append(
        OneHotEncoder(
            inputCols=[f"{c}_idx" for c in FEATURES], outputCols=[f"{c}_vec" for c in FEATURES], handleInvalid="keep"
        )
    )
    stages.append(VectorAssembler(inputCols=[f"{c}_vec" for c in FEATURES], outputCol="features"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="converted", weightCol="sessions", regParam=reg, maxIter=100, tol=1e-6))
    return Pipeline(stages=stages).fit(train)


@query
def conversion_propensity_model(t: WebTables) -> DataFrame:
    """Each session's modelled chance of ordering, learned from source, campaign,
    device, landing page and month.

    The model trains on a fixed 80% hash split of sessions and scores every
    session; ``split`` tells which sessions it saw.
    """
    # Fitting reads the features several times (indexing, optimisation,
    # scoring); a reliable checkpoint in the shared folder computes the joins
    # once and cuts the lineage.
    use_shared_checkpoints(t.sessions.sparkSession)
    feats = propensity_features(t).checkpoint()
    model = fit_propensity(feats)
    scored = model.transform(feats)
    return scored.select(
        SESSION_ID,
        *FEATURES,
        "converted",
        vector_to_array("probability")[1].alias("propensity"),
        "split",
    )


def _month_index(c: F.Column) -> F.Column:
    return F.year(c) * 12 + F.month(c) - 1


@query
def monthly_sessions_forecast(t: WebTables, horizon: int = 3) -> DataFrame:
    """Sessions and orders per channel for the months after the cutoff, from the history before it.

    Per channel, daily rates of each month before the cutoff (sessions and
    orders over the days of that month with any traffic) are fitted with a
    least-squares line on the month index; a forecast month gets the line's
    rate times its number of days, never below zero. Actual counts are shown
    where the table has them.
    """
    s = with_order_totals(t.sessions, t.orders).withColumns(
        {"channel": channel(), "m": _month_index(F.col("created_at")), "day": F.to_date("created_at")}
    )
    hist = s.filter(F.col("created_at") < ts(CUTOFF))
    days = hist.groupBy("m").agg(F.countDistinct("day").alias("days"))
    monthly = hist.groupBy("channel", "m").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("orders").alias("orders")
    ).join(F.broadcast(days), "m")
    rates = monthly.withColumns({"sr": ratio("sessions", "days"), "orr": ratio("orders", "days")})
    fit = rates.groupBy("channel").agg(
        F.regr_slope("sr", "m").alias("s_slope"),
        F.regr_intercept("sr", "m").alias("s_icpt"),
        F.regr_slope("orr", "m").alias("o_slope"),
        F.regr_intercept("orr", "m").alias("o_icpt"),
        F.avg("sr").alias("s_mean"),
        F.avg("orr").alias("o_mean"),
    )
    first = _month_index(ts(CUTOFF)) + 1
    ahead = fit.withColumn("m", F.explode(F.sequence(first, first + horizon - 1)))
    month_start = F.make_date((F.col("m") / 12).cast("int"), (F.col("m") % 12 + 1).cast("int"), F.lit(1))
    n_days = F.dayofmonth(F.last_day(month_start))

    def line(slope: str, icpt: str, mean: str) -> F.Column:
        rate = F.coalesce(F.col(icpt) + F.col(slope) * F.col("m"), F.col(mean))
        return F.greatest(rate, F.lit(0.0)) * n_days

    ahead = ahead.select(
        "channel",
        "m",
        year_month(month_start).alias("year_month"),
        line("s_slope", "s_icpt", "s_mean").alias("forecast_sessions"),
        line("o_slope", "o_icpt", "o_mean").alias("forecast_orders"),
    )
    actual = s.groupBy("channel", "m").agg(
        F.count(F.lit(1)).alias("actual_sessions"), F.sum("orders").alias("actual_orders")
    )
    out = ahead.join(actual, ["channel", "m"], "left")
    return out.select(
        "channel", "year_month", "forecast_sessions", "forecast_orders", "actual_sessions", "actual_orders"
    )
