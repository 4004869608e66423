"""One-factor least squares fit of the metric on the arm (treatment coding).

With a single categorical factor the fit has a closed form in the per-arm
moments: the intercept is the baseline arm's mean and every other coefficient
is a difference of means, so no design matrix is built.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armstats.functions.distributions import nan_to_null
from armstats.operators.anova import anova_terms, arm_list


def ols_one_factor(moments: DataFrame, keys: Sequence[str], arm: str = "arm") -> DataFrame:
    """keys, arm, is_intercept, coef, std_err, r2; the smallest arm is the baseline."""
    df = F.col("n_rows") - F.col("k")
    terms = anova_terms(moments, keys, arm_list(arm).alias("_arms"), F.min(arm).alias("_base"),
                        F.min_by("n", arm).alias("_n0"), F.min_by("mean", arm).alias("_mean0"))
    base = terms.select(
        *keys, "_base", "_n0", "_mean0",
        F.try_divide(F.col("ssw"), df.cast("double")).alias("_mse"),
        df.alias("_df"),
        F.try_divide(F.col("ssb"), F.col("ssb") + F.col("ssw")).alias("_r2"),
        F.explode("_arms").alias("_arm"),
    ).select("*", F.col("_arm.arm").alias(arm), "_arm.n", "_arm.mean")
    is_int = F.col(arm) == F.col("_base")
    mse_ok = (F.col("_df") > 0) & F.col("_mse").isNotNull()
    se = F.when(is_int, F.sqrt(F.col("_mse") / F.col("_n0"))).otherwise(
        F.sqrt(F.col("_mse") * (1.0 / F.col("_n0") + 1.0 / F.col("n")))
    )
    coef = F.when(is_int, F.col("_mean0")).otherwise(F.col("mean") - F.col("_mean0"))
    return base.select(
        *keys,
        arm,
        is_int.alias("is_intercept"),
        nan_to_null(coef).alias("coef"),
        nan_to_null(F.when(mse_ok, se)).alias("std_err"),
        nan_to_null(F.col("_r2")).alias("r2"),
    )
