"""The visitor forecast: parameters found again, and later months that it did not see."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from storelens.functions import ts
from storelens.operators.returning import Returning, expected_visits, fit_returning, still_active
from storelens.operators.visits import visits
from storelens.plans.visitors import forecast_visitor_value
from storelens.sources import ITEMS, REFUNDS, VISITORS, load


def simulated(model: Returning, n: int, later: float, seed: int = 4):
    """Made-up visitors that follow the model: (repeats, recency, age, visits in the days after)."""
    rng = np.random.default_rng(seed)
    rows = []
    for age in rng.uniform(1, 300, n):
        rate, lost = rng.gamma(model.shape, 1 / model.scale), rng.beta(model.lost, model.kept)
        at, times = 0.0, [0.0]
        while rng.random() > lost and at < age + later:
            at += rng.exponential(1 / rate)
            times.append(at)
        seen = [t for t in times if t <= age]
        rows.append((len(seen) - 1, float(seen[-1]), float(age), sum(1 for t in times if age < t <= age + later)))
    return rows


def test_forecasts_of_simulated_visitors(spark):
    truth = Returning(3.0, 40.0, 4.0, 2.0)
    df = spark.createDataFrame(simulated(truth, 20_000, 60.0), "repeats long, recency double, age double, later long").cache()
    model = fit_returning(df)
    assert abs(model.lost / (model.lost + model.kept) - 2 / 3) < 0.03
    groups = df.groupBy(F.least("repeats", F.lit(3)), F.col("age") - F.col("recency") < 30).agg(
        F.avg(expected_visits(model, 60.0)).alias("expected"), F.avg("later").alias("later"), F.count("*").alias("n"), F.max(still_active(model)).alias("active")
    )
    for r in groups.collect():
        assert abs(r.expected - r.later) < 0.03 + 4 * (r.later / r.n) ** 0.5 and 0 < r.active < 1


def test_forecast_beats_the_mean_on_later_months(spark, sf001):
    t = load(spark, sf001, VISITORS, ITEMS, REFUNDS)
    cut = "2012-11-01"
    later = visits(t.sessions.filter(F.col("created_at") >= ts(cut)), t.visitors, t.orders)
    later = later.groupBy("visitor_id").agg(F.count("*").alias("later_visits"), F.sum("revenue").cast("double").alias("later_revenue"))
    rows = forecast_visitor_value(t, cut, 90).join(later, "visitor_id", "left").fillna(0, ["later_visits", "later_revenue"])
    got = rows.select("expected_visits", "later_visits", "expected_revenue", "later_revenue").toPandas()
    for expected, seen in (("expected_visits", "later_visits"), ("expected_revenue", "later_revenue")):
        error = ((got[expected] - got[seen]) ** 2).mean()
        assert error < ((got[seen].mean() - got[seen]) ** 2).mean()
        assert 0.5 < got[expected].sum() / got[seen].sum() < 2
    best = got.nlargest(len(got) // 5, "expected_revenue")
    assert best["later_revenue"].sum() > 0.7 * got["later_revenue"].sum()


def test_no_visitors(spark, sf001):
    t = load(spark, sf001, VISITORS, ITEMS, REFUNDS)
    assert forecast_visitor_value(t, "2000-01-01").count() == 0
