"""Ranking arms by mean and measuring the winner's lift.

All windows here run over per-arm aggregates (one row per arm), never over
observations.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armstats.functions.distributions import nan_to_null


def lift_pct(best: Column, base: Column) -> Column:
    """100 * (best - base) / base; null for a zero or missing base."""
    return nan_to_null(F.try_divide(100.0 * (best - base), base))


def place(keys: Sequence[str], arm: str = "arm", mean: str = "mean") -> Column:
    """1 for the highest mean of its group; equal means rank the smaller arm
    first and a null mean ranks last."""
    return F.row_number().over(Window.partitionBy(*keys).orderBy(F.col(mean).desc_nulls_last(), F.col(arm).asc()))


def leaderboard(kpi: DataFrame, keys: Sequence[str], arm: str = "arm") -> DataFrame:
    """keys, rank, arm, mean, n by :func:`place`."""
    return kpi.select(*keys, place(keys, arm).alias("rank"), arm, "mean", "n")


def top_arms(board: DataFrame, top: int = 5) -> DataFrame:
    return board.filter(F.col("rank") <= top)


def best_two(values: Mapping[str, str]) -> list[Column]:
    """Aggregates over arms with a ``rank``: ``winner`` and ``runner_up`` with each
    suffix of ``values``, from the column that it names."""
    return [F.max(F.when(F.col("rank") == rank, F.col(column))).alias(name + suffix)
            for rank, name in ((1, "winner"), (2, "runner_up")) for suffix, column in values.items()]


def winner_lift(board: DataFrame, keys: Sequence[str], arm: str = "arm") -> DataFrame:
    """keys, winner, winner_mean, runner_up, runner_up_mean, lift_pct."""
    best = board.filter(F.col("rank") <= 2).groupBy(*keys).agg(*best_two({"": arm, "_mean": "mean"}))
    return best.withColumn("lift_pct", lift_pct(F.col("winner_mean"), F.col("runner_up_mean")))


def control_lift(kpi: DataFrame, promotions: DataFrame, keys: Sequence[str] = ("experiment_id",),
                 arm: str = "arm") -> DataFrame:
    """Each non-control arm's lift over its experiment's control arm.

    The control is the smallest promotion flagged ``is_control``; experiments
    without one, or whose control has no observations, give no rows.
    """
    keys = list(keys)
    controls = (
        promotions.filter(F.col("is_control"))
        .groupBy(*keys).agg(F.min("promotion").alias("control_arm"))
    )
    ctrl_kpi = kpi.select(*keys, F.col(arm).alias("control_arm"), F.col("mean").alias("control_mean"))
    base = controls.join(ctrl_kpi, [*keys, "control_arm"])
    return (
        kpi.join(base, keys)
        .filter(F.col(arm) != F.col("control_arm"))
        .select(
            *keys,
            "control_arm",
            arm,
            "control_mean",
            F.col("mean").alias("arm_mean"),
            lift_pct(F.col("mean"), F.col("control_mean")).alias("lift_pct"),
        )
    )
