"""Funnel operators: per-session step views, step counts and click-through.

A funnel is an ordered list of ``(name, pages)`` steps. Views are counted per
session first (distinct pageviews, map-side combined), then summed per group;
``unit`` decides what a count means:

* ``"row"`` counts session x order x pageview rows, as the board funnel does
  (a session with two orders counts its views twice);
* ``"view"`` counts distinct pageviews;
* ``"session"`` counts sessions with at least one view of the step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions import ratio

Steps = Sequence[tuple[str, Sequence[str]]]


def step_counts(
    per_session: DataFrame,
    steps: Steps,
    by: Sequence[Column | str],
    unit: str = "row",
    prefix: str = "total_",
    suffix: str = "",
    sessions: str | None = None,
) -> DataFrame:
    """Counts per step and group from sessions with ``n_<step>`` views per step.

    Step columns are named ``<prefix><step><suffix>``; ``sessions`` names an
    optional leading column with the number of sessions in the group.
    """
    def value(name: str) -> Column:
        n = F.col(f"n_{name}")
        if unit == "row":
            return F.sum(n * F.col("order_rows")).cast("bigint")
        if unit == "view":
            return F.sum(n).cast("bigint")
        if unit == "session":
            return F.count_if(n > 0)
        raise ValueError(f"unit must be row, view or session, not {unit!r}")

    head = [F.count(F.lit(1)).alias(sessions)] if sessions else []
    return per_session.groupBy(*by).agg(*head, *(value(name).alias(f"{prefix}{name}{suffix}") for name, _ in steps))


def clickthrough(
    counts: DataFrame, steps: Steps, keys: Sequence[str], names: Sequence[str] | None = None, prefix: str = "total_"
) -> DataFrame:
    """Each step's count over the previous step's, NULL on a zero divisor.

    ``names`` gives the output column of each transition (defaults to
    ``clicked_to_<step>``).
    """
    order = [name for name, _ in steps]
    names = names or [f"clicked_to_{n}" for n in order[1:]]
    return counts.select(
        *keys,
        *(ratio(f"{prefix}{order[i + 1]}", f"{prefix}{order[i]}").alias(names[i]) for i in range(len(order) - 1)),
    )
