"""Checks of the ANOVA assumptions: normality per arm and equal variances.

Both need order statistics (ranks for Shapiro-Wilk, medians for Levene), which
come from :mod:`armstats.operators.ranks`, so no arm is gathered in one task.
Callers that need both rank the values of each arm once and pass them as ``ranked``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armstats.functions.distributions import nan_to_null, norm_sf
from armstats.functions.normal import normal_score_run_sums, normal_scores
from armstats.operators.anova import anova_from_moments
from armstats.operators.moments import arm_moments
from armstats.operators.ranks import ranked_quantiles, value_at_rank, value_ranks

# Royston (1992, 1995) polynomial corrections in u = 1/sqrt(n) for the two
# largest Shapiro-Wilk coefficients, lowest power first.
SW_AN_POLY = [0.0, 0.221157, -0.147981, -2.071190, 4.434685, -2.706056]
SW_AN1_POLY = [0.0, 0.042981, -0.293762, -1.752461, 5.682633, -3.582633]
# Normalising transform of W for 4 <= n <= 11 (polynomials in n).
SW_SMALL_GAMMA = [-2.273, 0.459]
SW_SMALL_MU = [0.5440, -0.39978, 0.025054, -0.0006714]
SW_SMALL_LOG_SIGMA = [1.3822, -0.77857, 0.062767, -0.0020322]
# Normalising transform of W for n >= 12 (polynomials in ln n).
SW_LARGE_MU = [-1.5861, -0.31082, -0.083751, 0.0038915]
SW_LARGE_LOG_SIGMA = [-0.4803, -0.082676, 0.0030302]
# Above this size the p-value approximation is not calibrated.
SW_MAX_CALIBRATED_N = 5000
# Longest run of tied ranks whose scores are summed in one piece.
SW_RUN_PIECE = 1 << 16


def _poly(coefs: Sequence[float], x: Column) -> Column:
    out = F.lit(coefs[-1])
    for c in reversed(coefs[:-1]):
        out = out * x + F.lit(c)
    return out


def levene(obs: DataFrame, keys: Sequence[str], arm: str = "arm", x: str = "x",
           ranked: DataFrame | None = None) -> DataFrame:
    """Brown-Forsythe Levene test: ANOVA on |x - median of its arm|.

    keys, k, w, df1, df2, p_value, equal_variance.
    """
    gk = [*keys, arm]
    ranked = value_ranks(obs.select(*gk, x), gk, x) if ranked is None else ranked
    med = ranked_quantiles(ranked, gk, x, {"_med": 0.5}).select(*gk, "_med")
    dev = obs.select(*gk, x).join(med, gk).select(
        *keys, arm, F.abs(F.col(x) - F.col("_med")).alias("_d")
    )
    res = anova_from_moments(arm_moments(dev, keys, arm, "_d"), keys)
    return res.select(
        *keys,
        "k",
        F.col("f").alias("w"),
        "df1",
        "df2",
        "p_value",
        F.when(F.col("p_value").isNotNull(), F.col("p_value") > 0.05).alias("equal_variance"),
    )


def shapiro_wilk(obs: DataFrame, keys: Sequence[str], arm: str = "arm", x: str = "x",
                 ranked: DataFrame | None = None) -> DataFrame:
    """Shapiro-Wilk W and Royston's p-value per (keys, arm).

    keys, arm, n, w, p_value, is_normal, p_reliable.  W, p and the flag are null
    for n < 3, constant arms and arms holding an infinite value.
    """
    gk = [*keys, arm]
    vr = value_ranks(obs.select(*gk, x), gk, x) if ranked is None else ranked
    stats = vr.groupBy(*gk).agg(
        F.max("_n").alias("n"),
        (F.sum(F.col("_cnt") * F.col(x)) / F.max("_n")).alias("mean"),
        value_at_rank(F.lit(1), x).alias("x1"),
        value_at_rank(F.lit(2), x).alias("x2"),
        value_at_rank(F.col("_n") - 1, x).alias("xn1"),
        value_at_rank(F.col("_n"), x).alias("xn"),
    )
    # One row per run of tied ranks; a run longer than SW_RUN_PIECE is cut
    # into pieces that are spread over tasks before their scores are summed.
    runs = vr.select(*gk, x, "_n", "_cnt", (F.col("_below") + 1).alias("_lo"),
                     (F.col("_below") + F.col("_cnt")).alias("_hi"))
    short = runs.filter(F.col("_cnt") <= SW_RUN_PIECE)
    piece = F.explode(F.sequence(F.lit(0).cast("bigint"), F.ceil(F.col("_cnt") / SW_RUN_PIECE).cast("bigint") - 1))
    long_runs = (
        runs.filter(F.col("_cnt") > SW_RUN_PIECE)
        .select(*gk, x, "_n", "_lo", "_hi", piece.alias("_j"))
        .withColumn("_lo", F.col("_lo") + F.col("_j") * SW_RUN_PIECE)
        .withColumn("_hi", F.least(F.col("_hi"), F.col("_lo") + SW_RUN_PIECE - 1))
        .withColumn("_cnt", F.col("_hi") - F.col("_lo") + 1)
        .drop("_j")
        .repartition(int(obs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    )
    scored = short.unionByName(long_runs).withColumn(
        "_s", normal_score_run_sums(F.col("_lo"), F.col("_hi"), F.col("_n").cast("double"))
    )
    # The per-arm numbers are constant within an arm, so they ride along the
    # one join with the runs instead of a second read of the ranked values.
    carried = ["n", "mean", "x1", "x2", "xn1", "xn"]
    per_arm = stats.select(*gk, *[F.col(c).alias(f"_a_{c}") for c in carried])
    sums = scored.join(per_arm, gk).groupBy(*gk).agg(
        *[F.max(f"_a_{c}").alias(c) for c in carried],
        F.sum("_s.s2").alias("s"),
        F.sum(F.col("_s.s1") * F.col(x)).alias("t"),
        F.sum("_s.s1").alias("msum"),
        F.sum(F.col("_cnt") * (F.col(x) - F.col("_a_mean")) ** 2).alias("ss"),
    )
    agg = (
        sums
        .withColumn("_top", normal_scores(F.col("n").cast("double"), F.col("n").cast("double")))
        .withColumn("_next", normal_scores(F.greatest(F.col("n") - 1, F.lit(1)).cast("double"),
                                             F.col("n").cast("double")))
        .withColumn("mn", F.when(F.col("n") >= 1, F.col("_top")))
        .withColumn("mn1", F.when(F.col("n") >= 2, F.col("_next")))
    )
    n = F.col("n").cast("double")
    u = 1.0 / F.sqrt(n)
    mn = F.col("mn")
    mn1 = F.col("mn1")
    s = F.col("s")
    an = mn / F.sqrt(s) + _poly(SW_AN_POLY, u)
    an1 = mn1 / F.sqrt(s) + _poly(SW_AN1_POLY, u)
    tc = F.col("t") - F.col("msum") * F.col("mean")
    d_out = F.col("xn") - F.col("x1")
    d_in = F.col("xn1") - F.col("x2")
    phi_big = (s - 2 * mn * mn - 2 * mn1 * mn1) / (1 - 2 * an * an - 2 * an1 * an1)
    num_big = an * d_out + an1 * d_in + (tc - mn * d_out - mn1 * d_in) / F.sqrt(phi_big)
    phi_small = (s - 2 * mn * mn) / (1 - 2 * an * an)
    num_small = an * d_out + (tc - mn * d_out) / F.sqrt(phi_small)
    num = (
        F.when(F.col("n") == 3, math.sqrt(0.5) * d_out)
        .when(F.col("n") <= 5, num_small)
        .otherwise(num_big)
    )
    valid = (F.col("n") >= 3) & F.col("ss").isNotNull() & ~F.isnan("ss") & (d_out > 0)
    w = F.when(valid, nan_to_null(num * num / F.col("ss")))
    wc = F.least(w, F.lit(1.0))
    # p-value by sample-size branch.
    p3 = F.greatest(F.lit(0.0), (6.0 / math.pi) * (F.asin(F.sqrt(wc)) - math.pi / 3.0))
    gamma = _poly(SW_SMALL_GAMMA, n)
    w1 = F.log(1.0 - wc)
    y_small = -F.log(gamma - w1)
    z_small = (y_small - _poly(SW_SMALL_MU, n)) / F.exp(_poly(SW_SMALL_LOG_SIGMA, n))
    p_small = F.when(w1 >= gamma, F.lit(1e-99)).otherwise(norm_sf(z_small))
    ln_n = F.log(n)
    z_large = (w1 - _poly(SW_LARGE_MU, ln_n)) / F.exp(_poly(SW_LARGE_LOG_SIGMA, ln_n))
    p_large = norm_sf(z_large)
    p = F.when(w.isNull(), F.lit(None).cast("double")).when(F.col("n") == 3, p3).when(
        F.col("n") <= 11, p_small
    ).otherwise(p_large)
    return agg.select(
        *gk,
        F.col("n").cast("bigint").alias("n"),
        w.alias("w"),
        nan_to_null(p).alias("p_value"),
    ).select(
        *gk,
        "n",
        "w",
        "p_value",
        (F.col("p_value") > 0.05).alias("is_normal"),
        (F.col("n") <= SW_MAX_CALIBRATED_N).alias("p_reliable"),
    )
