"""The decision record of an analysis: size, ANOVA, winner, lift, tier, action."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armstats.functions.distributions import nan_to_null
from armstats.operators import decisions
from armstats.operators.anova import anova_from_terms, anova_terms
from armstats.operators.ranking import best_two, lift_pct, place

RESULT_COLUMNS = ["n_rows", "n_arms", "f", "p_value", "winner", "runner_up", "lift_pct", "tier", "action"]


def ranked_moments(moments: DataFrame, keys: Sequence[str], arm: str = "arm") -> DataFrame:
    """``moments`` with ``shown_mean`` (null if undefined) and the arm's ``rank`` by it."""
    shown = moments.withColumn("shown_mean", nan_to_null(F.col("mean")))
    return shown.withColumn("rank", place(keys, arm, "shown_mean"))


def analysis_summary(moments: DataFrame, keys: Sequence[str], arm: str = "arm", *more: Column) -> DataFrame:
    """keys, n_rows, n_arms, f, df1, df2, p_value, winner, winner_mean, runner_up,
    runner_up_mean, lift_pct, tier, action for every key group with rows.

    ``more`` are further aggregates over :func:`ranked_moments`.
    """
    best = best_two({"": arm, "_mean": "shown_mean"})
    terms = anova_terms(ranked_moments(moments, keys, arm), keys, *best, *more)
    return anova_from_terms(terms, keys).drop("ssb", "ssw").withColumnRenamed("k", "n_arms").withColumns({
        "lift_pct": lift_pct(F.col("winner_mean"), F.col("runner_up_mean")),
        "tier": decisions.tier(F.col("p_value")),
        "action": decisions.action(F.col("n_rows"), F.col("n_arms"), F.col("p_value")),
    })


def with_catalog(catalog: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per catalogue row; groups without rows get n_rows = n_arms = 0,
    tier none and action no_data."""
    out = catalog.select(*keys).join(summary, list(keys), "left")
    return (
        out.withColumn("n_rows", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint"))
        .withColumn("n_arms", F.coalesce(F.col("n_arms"), F.lit(0)).cast("bigint"))
        .withColumn("tier", decisions.tier(F.col("p_value")))
        .withColumn("action", decisions.action(F.col("n_rows"), F.col("n_arms"), F.col("p_value")))
    )


def report_column(title, s: DataFrame | None = None):
    """Executive report text over the columns of :func:`analysis_summary`."""
    return decisions.report_text(
        title, F.col("n_rows"), F.col("f"), F.col("p_value"), F.col("winner"), F.col("winner_mean"),
        F.col("runner_up"), F.col("runner_up_mean"), F.col("lift_pct"), F.col("action"),
    )
