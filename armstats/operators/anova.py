"""One-way pooled-variance ANOVA computed from per-arm moments.

SSB = sum n_i (mean_i - grand)^2 and SSW = sum m2_i are formed on the small
moments table (one row per arm), so the observation rows are read once, by the
moments aggregate.  The F tail probability is evaluated in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from armstats.functions.distributions import f_upper_tail, nan_to_null
from armstats.operators.moments import arm_moments


def anova_terms(moments: DataFrame, keys: Sequence[str], *more: Column) -> DataFrame:
    """One row per keys: k, n_rows, ssb, ssw from a moments table (n, mean, m2).

    ``more`` are further aggregates over the arms.  What a caller needs beside
    the terms comes with them, so that the observations are read only once.
    """
    w = Window.partitionBy(*keys)
    with_grand = moments.withColumn("_nn", F.sum("n").over(w)).withColumn(
        "_grand", F.when(F.min("mean").over(w) == F.max("mean").over(w), F.col("mean"))  # equal means have no rounding error
        .otherwise(F.sum(F.col("n") * F.col("mean")).over(w) / F.col("_nn"))
    )
    return with_grand.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("k"),
        F.sum("n").alias("n_rows"),
        F.sum(F.col("n") * (F.col("mean") - F.col("_grand")) ** 2).alias("ssb"),
        F.sum("m2").alias("ssw"),
        *more,
    )


def arm_list(arm: str = "arm") -> Column:
    """Aggregate: struct(arm, n, mean) of every arm, as many as the group compares."""
    return F.collect_list(F.struct(F.col(arm).alias("arm"), "n", "mean"))


def f_statistic(k: Column, n: Column, ssb: Column, ssw: Column) -> Column:
    """F with the null and infinity rules: null for k < 2, N = k or no variation;
    +inf when arms differ but are constant inside."""
    df1 = k - 1
    df2 = n - k
    raw = F.try_divide(F.try_divide(ssb, df1.cast("double")), F.try_divide(ssw, df2.cast("double")))
    return nan_to_null(
        F.when((k < 2) | (df2 <= 0), F.lit(None).cast("double"))
        .when((ssb == 0) & (ssw == 0), F.lit(None).cast("double"))
        .when((ssw == 0) & (ssb > 0), F.lit(float("inf")))
        .otherwise(raw)
    )


def anova_from_terms(terms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """keys, n_rows, k, f, df1, df2, p_value (plus ssb and ssw for reuse)."""
    k = F.col("k")
    n = F.col("n_rows")
    f = f_statistic(k, n, F.col("ssb"), F.col("ssw"))
    return (
        terms.withColumn("f", f)
        .withColumn("df1", (k - 1).cast("bigint"))
        .withColumn("df2", (n - k).cast("bigint"))
        .withColumn("p_value", nan_to_null(f_upper_tail(F.col("f"), F.col("df1"), F.col("df2"))))
    )


def anova_from_moments(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    return anova_from_terms(anova_terms(moments, keys), keys)


def anova(obs: DataFrame, keys: Sequence[str], arm: str = "arm", x: str = "x") -> DataFrame:
    """One-way ANOVA of ``x`` across ``arm`` within each group of ``keys``."""
    return anova_from_moments(arm_moments(obs, keys, arm, x), keys)


def welch_anova_from_moments(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Welch's unequal-variance one-way test from a moments table (n, mean, m2).

    Each arm is weighted by n_i / s_i^2, so an arm with a large spread counts
    less.  keys, k, f, df1, df2 (fractional), p_value.  All of f, df2 and p are
    null when there are fewer than two arms or any arm has fewer than two rows
    or no finite positive variance, since its weight is then undefined.
    """
    var = F.try_divide(F.col("m2"), (F.col("n") - 1).cast("double"))
    usable = (F.col("n") >= 2) & var.isNotNull() & ~F.isnan(var) & (var > 0) & (var < float("inf"))
    weighted = moments.select(
        *keys, "n", "mean", F.when(usable, F.col("n") / var).alias("_w"),
    )
    w = Window.partitionBy(*keys)
    with_centre = weighted.withColumn("_sw", F.sum("_w").over(w)).withColumn(
        "_c", F.sum(F.col("_w") * F.col("mean")).over(w) / F.col("_sw")
    )
    terms = with_centre.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("k"),
        F.count("_w").alias("_k_usable"),
        F.sum(F.col("_w") * (F.col("mean") - F.col("_c")) ** 2).alias("_a"),
        F.sum((1 - F.col("_w") / F.col("_sw")) ** 2 / (F.col("n") - 1)).alias("_h"),
    )
    k = F.col("k").cast("double")
    ok = (F.col("k") >= 2) & (F.col("_k_usable") == F.col("k")) & (F.col("_h") > 0)
    between = F.col("_a") / (k - 1)
    correction = 1 + 2 * (k - 2) / (k * k - 1) * F.col("_h")
    f = F.when(ok, nan_to_null(between / correction))
    df2 = F.when(ok, nan_to_null((k * k - 1) / (3 * F.col("_h"))))
    return terms.select(
        *keys,
        F.col("k").cast("bigint").alias("k"),
        f.alias("f"),
        F.when(F.col("k") >= 2, F.col("k") - 1).cast("bigint").alias("df1"),
        df2.alias("df2"),
    ).withColumn("p_value", nan_to_null(f_upper_tail(F.col("f"), F.col("df1"), F.col("df2"))))


def welch_anova(obs: DataFrame, keys: Sequence[str], arm: str = "arm", x: str = "x") -> DataFrame:
    """Welch's one-way test of ``x`` across ``arm`` within each group of ``keys``."""
    return welch_anova_from_moments(arm_moments(obs, keys, arm, x), keys)
