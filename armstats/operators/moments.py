"""Per-arm moments, the shared aggregate behind every test.

``n``, ``mean`` and ``m2`` (sum of squared deviations from the arm mean) come
from one ``groupBy`` whose partial aggregation runs map-side, so a hot arm is
pre-aggregated before the shuffle and never gathered in one task.  ``m2`` is
taken from ``var_pop`` (a stable streaming update), never from sums of
squares, so it does not cancel when values are large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def exact_mean(x: str) -> Column:
    """Mean of ``x``; of equal values it is that value, which a rounded sum might miss."""
    return F.when(constant(x), F.min(x)).otherwise(F.avg(x))


def constant(x: str) -> Column:
    """True if all values of a group are the same finite number."""
    return (F.min(x) == F.max(x)) & (F.abs(F.max(x)) < float("inf"))


def arm_moments(obs: DataFrame, keys: Sequence[str], arm: str = "arm", x: str = "x") -> DataFrame:
    """One row per (keys, arm): n, mean, m2."""
    return obs.groupBy(*keys, arm).agg(
        F.count(x).alias("n"),
        exact_mean(x).alias("mean"),
        F.when(constant(x), 0.0).otherwise(F.var_pop(x) * F.count(x)).alias("m2"),
    )


def arm_kpi(obs: DataFrame, keys: Sequence[str], arm: str = "arm", x: str = "x") -> DataFrame:
    """Mean and sample size per arm; NaN means (from opposite infinities) become null."""
    return obs.groupBy(*keys, arm).agg(
        exact_mean(x).alias("mean"),
        F.count(x).alias("n"),
    ).select(*keys, arm, F.when(~F.isnan("mean"), F.col("mean")).alias("mean"), "n")
