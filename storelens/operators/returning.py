"""How likely visitors are to come again: a model of visits and dropout.

After every visit, a visitor is lost with a probability of their own; until then they
come again at a rate of their own. Over all visitors the probabilities follow a beta
distribution and the rates a gamma distribution. Its four parameters are fitted to
counts of visitors, and the forecasts are column arithmetic on one row per visitor with

* ``repeats``: visits after the first,
* ``recency``: days from the first visit to the last,
* ``age``: days from the first visit to the date of the forecast.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Repeats up to this number are told apart in the fit; larger ones count as the nearest power of two.
EXACT_REPEATS = 32
#: Dropout probabilities at which forecasts are evaluated.
NODES = 40


class Returning(NamedTuple):
    """Gamma ``shape`` and ``scale`` (days) of the visit rates; beta parameters ``lost`` and ``kept`` of the dropout."""

    shape: float
    scale: float
    lost: float
    kept: float


def _by_value(f: Callable[[float], float], values: np.ndarray) -> np.ndarray:
    distinct, at = np.unique(values, return_inverse=True)
    return np.array([f(v) for v in distinct])[at]


def log_likelihood(m: Returning, x: np.ndarray, recency: np.ndarray, age: np.ndarray) -> np.ndarray:
    """Log likelihood of visitors with ``x`` repeats."""

    def log_beta(a: float, b: float) -> float:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    visits = _by_value(lambda n: math.lgamma(m.shape + n) - math.lgamma(m.shape) - log_beta(m.lost, m.kept), x) + m.shape * math.log(m.scale)
    still = _by_value(lambda n: log_beta(m.lost, m.kept + n + 1), x) - (m.shape + x) * np.log(m.scale + age)
    gone = _by_value(lambda n: log_beta(m.lost + 1, m.kept + n), x) - (m.shape + x) * np.log(m.scale + recency)
    return visits + np.logaddexp(still, gone)


def fit_returning(visitors: DataFrame) -> Returning:
    """Parameters of greatest likelihood for visitors with ``repeats``, ``recency`` and ``age``.

    Visitors are counted per number of repeats, week of recency and week of age. Only that
    table comes to the driver; its size depends on the length of the history, not on the
    number of visitors.
    """
    level = F.when(F.col("repeats") <= EXACT_REPEATS, F.col("repeats")).otherwise(F.pow(F.lit(2.0), F.round(F.log2("repeats"))))
    cells = visitors.groupBy(level.cast("double").alias("x"), F.floor(F.col("recency") / 7), F.floor(F.col("age") / 7))
    rows = cells.agg(F.avg("recency"), F.avg("age"), F.count(F.lit(1))).collect()
    if not rows:
        return Returning(1.0, 1.0, 1.0, 1.0)
    x, _, _, recency, age, n = np.array([tuple(r) for r in rows], float).T

    def score(p: np.ndarray) -> float:
        return float(n @ log_likelihood(Returning(*np.exp(p)), x, recency, age))

    # Steps along each parameter's logarithm and along the last gain, halved when none helps.
    at, step = np.log([1.0, 10.0, 1.0, 1.0]), 1.0
    best = score(at)
    while step > 0.005:
        before = at
        for move in (*np.eye(4), *-np.eye(4)):
            new = np.clip(at + step * move, -8, 8)
            if (value := score(new)) > best:
                at, best = new, value
        ahead = np.clip(2 * at - before, -8, 8)
        if (at == before).all():
            step /= 2
        elif (value := score(ahead)) > best:
            at, best = ahead, value
    return Returning(*np.exp(at).tolist())


def still_active(m: Returning) -> Column:
    """Chance that a visitor may come again."""
    x, scale = F.col("repeats"), F.lit(m.scale)
    odds = m.lost / (m.kept + x) * F.pow((scale + F.col("age")) / (scale + F.col("recency")), m.shape + x)
    return 1 / (1 + odds)


def expected_visits(m: Returning, days: float) -> Column:
    """Visits to expect in the next ``days``: the mean over the dropout probabilities that fit the visitor."""
    x, seen = F.col("repeats"), F.lit(m.scale) + F.col("age")
    total = weights = F.lit(0.0)
    for p in ((k + 0.5) / NODES for k in range(NODES)):
        weight = p ** (m.lost - 1) * F.pow(F.lit(1 - p), m.kept + x)
        total += weight * (1 - F.pow(seen / (seen + p * days), m.shape + x)) / p
        weights += weight
    return still_active(m) * F.try_divide(total, weights)
