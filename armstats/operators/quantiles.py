"""Descriptions and box-plot numbers built on exact or sketched quartiles.

Exact quartiles come from skew-safe ranks (:mod:`armstats.operators.ranks`);
sketched ones from ``percentile_approx`` with a rank error of 1/accuracy, whose
mergeable summaries aggregate map-side.  Whiskers and outliers need each row
compared with its group's fences: the per-group fence table is joined back on
the group key, and Spark's adaptive execution broadcasts it when its measured
size is under the broadcast threshold, or splits a hot group's partition
(skew join) when it is not.

Callers that need several of these numbers rank the values once and pass the
:func:`~armstats.operators.ranks.value_ranks` of the same keys as ``ranked``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armstats.functions.distributions import nan_to_null
from armstats.operators.ranks import exact_quantiles, ranked_quantiles, value_ranks

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# Rank error of sketched quantiles is 1/SKETCH_ACCURACY of the group size.
SKETCH_ACCURACY = 1000


def _sketched(value: str) -> Column:
    return F.percentile_approx(value, list(QUARTILES.values()), SKETCH_ACCURACY).alias("_qs")


def _from_sketch() -> list[Column]:
    return [F.col("_qs")[k].alias(name) for k, name in enumerate(QUARTILES)]


def quartiles(df: DataFrame, keys: Sequence[str], value: str, approximate: bool = False) -> DataFrame:
    """keys, n, q1, median, q3."""
    if not approximate:
        return exact_quantiles(df, keys, value, QUARTILES)
    return df.groupBy(*keys).agg(F.count(value).alias("n"), _sketched(value)).select(*keys, "n", *_from_sketch())


def describe(df: DataFrame, keys: Sequence[str], value: str, approximate: bool = False,
             ranked: DataFrame | None = None) -> DataFrame:
    """keys, n, mean, std (n - 1 divisor), min, q1, median, q3, max."""
    numbers = [
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.stddev_samp(value).alias("std"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    ]
    if approximate:
        described = df.groupBy(*keys).agg(*numbers, _sketched(value)).select("*", *_from_sketch())
    else:
        ranked = value_ranks(df.select(*keys, value), keys, value) if ranked is None else ranked
        quarters = ranked_quantiles(ranked, keys, value, QUARTILES).drop("n")
        described = df.groupBy(*keys).agg(*numbers).join(quarters, list(keys))
    return described.select(
        *keys, "n", nan_to_null(F.col("mean")).alias("mean"),
        F.when(F.col("n") > 1, nan_to_null(F.col("std"))).alias("std"),
        "min", nan_to_null(F.col("q1")).alias("q1"), nan_to_null(F.col("median")).alias("median"),
        nan_to_null(F.col("q3")).alias("q3"), "max",
    )


def with_fences(quarters: DataFrame) -> DataFrame:
    """``quarters`` with lo_fence and hi_fence (1.5 IQR beyond the box)."""
    iqr = F.col("q3") - F.col("q1")
    return quarters.withColumn("lo_fence", nan_to_null(F.col("q1") - 1.5 * iqr)).withColumn(
        "hi_fence", nan_to_null(F.col("q3") + 1.5 * iqr)
    )


def box_summary(df: DataFrame, keys: Sequence[str], value: str, approximate: bool = False,
                ranked: DataFrame | None = None) -> DataFrame:
    """keys, n, q1, median, q3, whisker_low, whisker_high, n_outliers.

    The exact numbers all come from the count of rows per distinct value, so the
    rows are read once.  Groups with a null key are left out.
    """
    x = F.col(value)
    if approximate:
        counted = df.select(*keys, value, F.lit(1).alias("_cnt"))
        quarters = quartiles(df, keys, value, approximate=True)
    else:
        counted = value_ranks(df.select(*keys, value), keys, value) if ranked is None else ranked
        quarters = ranked_quantiles(counted, keys, value, QUARTILES)
    carried = ["n", *QUARTILES]
    out = counted.select(*keys, value, "_cnt").join(with_fences(quarters), list(keys)).groupBy(*keys).agg(
        *[F.first(name).alias(name) for name in carried],
        F.min(F.when(x >= F.col("lo_fence"), x)).alias("_wl"),
        F.max(F.when(x <= F.col("hi_fence"), x)).alias("_wh"),
        F.sum(F.when((x < F.col("lo_fence")) | (x > F.col("hi_fence")), F.col("_cnt")).otherwise(0)).alias("n_outliers"),
    )
    return out.select(
        *keys,
        F.col("n").cast("bigint").alias("n"),
        nan_to_null(F.col("q1")).alias("q1"),
        nan_to_null(F.col("median")).alias("median"),
        nan_to_null(F.col("q3")).alias("q3"),
        nan_to_null(F.least(F.col("_wl"), F.col("q1"))).alias("whisker_low"),
        nan_to_null(F.greatest(F.col("_wh"), F.col("q3"))).alias("whisker_high"),
        F.col("n_outliers").cast("bigint").alias("n_outliers"),
    )


def box_outlier_rows(df: DataFrame, keys: Sequence[str], value: str, approximate: bool = False) -> DataFrame:
    """Rows of ``df`` strictly outside their group's fences; repeats stay repeated."""
    fen = with_fences(quartiles(df.select(*keys, value), keys, value, approximate)).select(*keys, "lo_fence", "hi_fence")
    x = F.col(value)
    return df.join(fen, list(keys)).filter((x < F.col("lo_fence")) | (x > F.col("hi_fence"))).drop("lo_fence", "hi_fence")
