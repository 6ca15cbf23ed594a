"""Page-test analysis: period labels, two-proportion tests and bootstrap intervals.

Every test here reduces its input to a handful of counts with one
aggregation, so the work is a scan plus a partial aggregate per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions import ratio, ts, two_sided_p_value

When = str


def label_period(at: Column | str, start: When, end: When) -> Column:
    """'before_test' before ``start``, 'during_test' from ``start`` to ``end``
    (both included) and 'after_test' after ``end``."""
    c = F.col(at) if isinstance(at, str) else at
    return (
        F.when(c < ts(start), F.lit("before_test"))
        .when(c <= ts(end), F.lit("during_test"))
        .otherwise(F.lit("after_test"))
    )


def two_proportion_test(
    df: DataFrame, arm: Column | str, converted: Column | str, control: str, variant: str
) -> DataFrame:
    """Pooled two-proportion z-test of conversion between two arms, one row.

    ``df`` has one row per unit (session); ``arm`` names its arm and
    ``converted`` says whether it converted. Units in other arms are ignored.
    Rates, z and p are NULL when a divisor is zero.
    """
    a = F.col(arm) if isinstance(arm, str) else arm
    x = F.col(converted) if isinstance(converted, str) else converted
    counts = df.agg(
        F.count_if(a == control).alias("control_sessions"),
        F.count_if((a == control) & x).alias("control_converted"),
        F.count_if(a == variant).alias("variant_sessions"),
        F.count_if((a == variant) & x).alias("variant_converted"),
    )
    n1, x1, n2, x2 = (F.col(c) for c in counts.columns)
    p = ratio(x1 + x2, n1 + n2)
    se = F.sqrt(p * (1 - p) * (ratio(F.lit(1), n1) + ratio(F.lit(1), n2)))
    out = counts.withColumns({"control_rate": ratio(x1, n1), "variant_rate": ratio(x2, n2)})
    out = out.withColumn("z_score", F.try_divide(F.col("variant_rate") - F.col("control_rate"), se))
    return two_sided_p_value(out, "z_score")


def bootstrap_rate_difference(
    df: DataFrame,
    arm: Column | str,
    converted: Column | str,
    control: str,
    variant: str,
    replicates: int = 500,
    confidence: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Poisson-bootstrap interval for variant rate minus control rate, one row.

    Resampling gives each unit a Poisson(1) weight. Units of one arm that all
    converted, or all did not, have a sum of weights that is Poisson distributed
    with their number as its mean, so four counts are enough to draw every replicate.
    The seed fixes the draws: reruns agree.
    """
    a = F.col(arm) if isinstance(arm, str) else arm
    x = F.col(converted) if isinstance(converted, str) else converted
    counts = df.agg(*(F.count_if((a == name) & hit).alias(f"{side}{i}") for side, name in (("c", control), ("v", variant)) for i, hit in enumerate((~x, x))))

    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_numpy():
                # Replicate 0 is the sample itself: the point estimate.
                draws = np.vstack([row, np.random.default_rng(seed).poisson(row, (replicates, 4))])
                yield pd.DataFrame(draws, columns=batch.columns).assign(_b=range(replicates + 1))

    drawn = counts.mapInPandas(resample, "c0 bigint, c1 bigint, v0 bigint, v1 bigint, _b bigint")
    nc, nv = F.col("c0") + F.col("c1"), F.col("v0") + F.col("v1")
    per_rep = drawn.select("_b", nc.alias("nc"), nv.alias("nv"), ratio("c1", nc).alias("c"), ratio("v1", nv).alias("v"))
    alpha = (1.0 - confidence) / 2.0
    point = F.col("_b") == 0
    diff = F.when(~point, F.col("v") - F.col("c"))
    out = per_rep.agg(
        F.coalesce(F.max(F.when(point, F.col("nc"))), F.lit(0)).cast("bigint").alias("control_sessions"),
        F.coalesce(F.max(F.when(point, F.col("nv"))), F.lit(0)).cast("bigint").alias("variant_sessions"),
        F.max(F.when(point, F.col("c"))).alias("control_rate"),
        F.max(F.when(point, F.col("v"))).alias("variant_rate"),
        F.percentile(diff, F.lit(alpha)).alias("ci_low"),
        F.percentile(diff, F.lit(1.0 - alpha)).alias("ci_high"),
        F.count(diff).alias("replicates"),
    )
    return out.select(
        "control_sessions",
        "variant_sessions",
        "control_rate",
        "variant_rate",
        (F.col("variant_rate") - F.col("control_rate")).alias("rate_difference"),
        "ci_low",
        "ci_high",
        F.lit(confidence).alias("confidence"),
        "replicates",
    )
