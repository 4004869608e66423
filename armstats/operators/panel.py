"""ANOVA of arms with the level of each block (such as a market) taken out.

The units are fitted by least squares with one level per block, then with block
levels and arm effects that all blocks share.  The counts and means of each arm in
each block are enough for both fits: they give a small system of equations with one
row per arm, whatever the number of blocks and units.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armstats.functions.distributions import f_upper_tail
from armstats.operators.moments import arm_moments

# Residuals below this share of the squares without arm effects are rounding errors.
EXACT_FIT = 1e-12


def _solve(effects: list[dict], shared: list[dict]) -> tuple[float, int]:
    """(squares that arm effects explain, independent effects) of one group."""
    place = {one["arm"]: k for k, one in enumerate(effects)}
    system = np.diag([float(one["n"]) for one in effects])
    group = np.arange(len(effects))  # arms that meet in a block, directly or through others, get the same number
    for pair in shared:
        a, b = place[pair["arm"]], place[pair["other"]]
        system[a, b] -= pair["weight"]
        group[group == group[b]] = group[a]
    free = len(effects) - len(set(group.tolist()))
    right = np.array([one["deviation"] for one in effects], dtype=float)
    if not free or not np.isfinite(right).all():
        return (0.0 if not free else np.nan), free
    values, vectors = np.linalg.eigh(system)
    values, vectors = values[-free:], vectors[:, -free:]
    return float(((vectors.T @ right) ** 2 / values).sum()), free


@F.pandas_udf(T.StructType([T.StructField("explained", T.DoubleType()), T.StructField("free", T.LongType())]))
def _explained(effects: pd.Series, shared: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_solve(*one) for one in zip(effects, shared)], columns=["explained", "free"])


def panel_anova(units: DataFrame, keys: Sequence[str], block: str, arm: str = "arm", x: str = "x") -> DataFrame:
    """keys, n_units, n_blocks, f, df1, df2, p_value.

    df1 counts the independent arm effects: arms that never meet in a block, not
    even through other arms, cannot be compared.  f and p_value are null without
    degrees of freedom, without differences inside blocks, or with infinite units.
    """
    keys = list(keys)
    within = Window.partitionBy(*keys, block)
    mean = F.when(F.min("mean").over(within) == F.max("mean").over(within), F.col("mean")).otherwise(
        F.sum(F.col("n") * F.col("mean")).over(within) / F.sum("n").over(within))
    cells = arm_moments(units, [*keys, block], arm, x).select(
        *keys, F.col(block).alias("_block"), F.col(arm).alias("arm"), "n", "m2", F.sum("n").over(within).alias("_all"),
        (F.col("mean") - mean).alias("_off"), F.collect_list(F.struct(F.col(arm).alias("other"), F.col("n").alias("m"))).over(within).alias("_met"))
    squares = F.sum(F.col("m2") + F.col("n") * F.col("_off") ** 2)
    effects = cells.groupBy(*keys, "arm").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("_off")).alias("deviation"), squares.alias("_squares"),
        F.sum(F.col("n") / F.col("_all")).alias("_blocks"))
    totals = effects.groupBy(*keys).agg(
        F.sum("n").alias("n_units"), F.round(F.sum("_blocks")).cast("long").alias("n_blocks"), F.sum("_squares").alias("_r0"),
        F.collect_list(F.struct("arm", "n", "deviation")).alias("_effects"))
    pairs = cells.select(*keys, "arm", "n", "_all", F.inline("_met")).groupBy(*keys, "arm", "other").agg(
        F.sum(F.col("n") * F.col("m") / F.col("_all")).alias("weight"))
    shared = pairs.groupBy(*keys).agg(F.collect_list(F.struct("arm", "other", "weight")).alias("_shared"))
    fitted = totals.join(shared, keys).withColumn("_fit", _explained(F.col("_effects"), F.col("_shared")))
    df1 = F.col("_fit.free")
    df2 = F.col("n_units") - F.col("n_blocks") - df1
    r0, explained = F.col("_r0"), F.col("_fit.explained")
    r1 = F.when(r0 - explained > EXACT_FIT * r0, r0 - explained).otherwise(0.0)
    usable = (df1 > 0) & (df2 > 0) & (r0 > 0) & (r0 < float("inf")) & explained.isNotNull() & ~F.isnan(explained)
    f = F.when(usable, F.when(r1 == 0, float("inf")).otherwise(F.try_divide(explained / df1, r1 / df2)))
    return fitted.select(*keys, "n_units", "n_blocks", f.alias("f"), df1.alias("df1"), df2.alias("df2")).withColumn(
        "p_value", f_upper_tail(F.col("f"), F.col("df1"), F.col("df2")))
