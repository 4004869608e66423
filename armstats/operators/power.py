"""How large a lift the current arm sizes can detect.

"Test more" is the verdict whenever the omnibus test does not reject, but it
does not say how much more.  For the two best arms of a group this gives the
smallest difference in means that a two-sided comparison at level ``alpha``
would detect with probability ``power``, using the pooled within-arm variance
(normal approximation), and the factor by which both arms would have to grow
for the observed difference to reach it.  Everything is computed from the
per-arm moments, one row per arm.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armstats.functions.distributions import nan_to_null
from armstats.operators.anova import anova_terms
from armstats.operators.ranking import best_two, lift_pct, place


def power_multiplier(alpha: float = 0.05, power: float = 0.8) -> float:
    """z(1 - alpha/2) + z(power): detectable difference in standard errors."""
    z = NormalDist()
    return z.inv_cdf(1.0 - alpha / 2.0) + z.inv_cdf(power)


def detectable_lift(moments: DataFrame, keys: Sequence[str], alpha: float = 0.05, power: float = 0.8,
                    arm: str = "arm") -> DataFrame:
    """keys, winner, runner_up, n_winner, n_runner_up, observed_diff, observed_lift_pct,
    detectable_diff, detectable_lift_pct, size_factor, powered.

    ``detectable_diff`` is null when the pooled variance is undefined (no
    within-arm degrees of freedom or infinite values); ``size_factor`` is null
    when the observed difference is zero or undefined.
    """
    keys = list(keys)
    shown = moments.withColumn("_shown", nan_to_null(F.col("mean")))
    ranked = shown.withColumn("rank", place(keys, arm, "_shown"))
    top = anova_terms(ranked, keys, *best_two({"": arm, "_n": "n", "_mean": "_shown"})).withColumn(
        "_mse", nan_to_null(F.try_divide(F.col("ssw"), (F.col("n_rows") - F.col("k")).cast("double"))))
    se = F.sqrt(F.col("_mse") * (1.0 / F.col("winner_n") + 1.0 / F.col("runner_up_n")))
    detect = nan_to_null(F.lit(power_multiplier(alpha, power)) * se)
    observed = nan_to_null(F.col("winner_mean") - F.col("runner_up_mean"))
    return (
        top
        .withColumn("observed_diff", observed)
        .withColumn("detectable_diff", F.when(F.col("_mse") < float("inf"), detect))
        .select(
            *keys, "winner", "runner_up",
            F.col("winner_n").cast("bigint").alias("n_winner"),
            F.col("runner_up_n").cast("bigint").alias("n_runner_up"),
            "observed_diff",
            lift_pct(F.col("winner_mean"), F.col("runner_up_mean")).alias("observed_lift_pct"),
            "detectable_diff",
            lift_pct(F.col("runner_up_mean") + F.col("detectable_diff"), F.col("runner_up_mean")).alias("detectable_lift_pct"),
            F.when(F.col("observed_diff") > 0,
                   nan_to_null((F.col("detectable_diff") / F.col("observed_diff")) ** 2)).alias("size_factor"),
            (F.col("observed_diff") >= F.col("detectable_diff")).alias("powered"),
        )
    )
