"""Bootstrap of whole units (such as stores) from their totals.

A resample draws as many units of a group as it has, with replacement.  Only a
total and a count per unit are needed, so observations are never copied.  A large
group is dealt into blocks of units: for each resample it is first drawn how many
units come from which block, then each block draws its own.  This gives the same
distribution as drawing from the whole group, and no task holds more than a block.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armstats.sources.sinks import fresh_path, write_parquet

BLOCK = 4096  # units of a group drawn together
RUN = 500  # resamples drawn together


def _generator(seed: int) -> np.random.Generator:
    return np.random.default_rng(seed & (2**63 - 1))


@F.pandas_udf(T.ArrayType(T.ArrayType(T.LongType())))
def _shares(sizes: pd.Series, seeds: pd.Series) -> pd.Series:
    """For each block, how many units each resample of a run draws from it."""
    def drawn(size: np.ndarray, seed: int) -> list[np.ndarray]:
        return list(_generator(seed).multinomial(size.sum(), size / size.sum(), size=RUN).T)

    return pd.Series([drawn(np.asarray(size), seed) for size, seed in zip(sizes, seeds)])


@F.pandas_udf(T.StructType([T.StructField("totals", T.ArrayType(T.DoubleType())), T.StructField("counts", T.ArrayType(T.LongType()))]))
def _drawn(totals: pd.Series, counts: pd.Series, shares: pd.Series, seeds: pd.Series) -> pd.DataFrame:
    """Sums of the totals and counts of the units that each resample draws from a block."""
    found = []
    for total, count, share, seed in zip(totals, counts, shares, seeds):
        picked = _generator(seed).integers(0, len(total), share.sum())
        resample = np.repeat(np.arange(RUN), share)
        found.append([np.bincount(resample, values[picked], RUN) for values in (total, count.astype(float))])
    return pd.DataFrame({"totals": [t for t, _ in found], "counts": [n.astype(np.int64) for _, n in found]})


def resample(units: DataFrame, keys: Sequence[str], unit: str, draws: int = 4000, block: int = BLOCK) -> DataFrame:
    """(``keys``, draw, total, n): sums over the units drawn by each of about ``draws`` resamples of each group.

    ``units`` has a row (``keys``, ``unit``, total, n) for each unit.  The same
    units give the same draws.
    """
    keys = list(keys)
    blocks = F.ceil(F.col("_units") / block)
    sizes = units.groupBy(*keys).agg(F.count(F.lit(1)).alias("_units"))
    dealt = units.join(sizes, keys).withColumn("_block", F.pmod(F.xxhash64(unit), blocks))
    stored = F.array_sort(F.collect_list(F.struct(F.col(unit), "total", "n")))
    packed = write_parquet(dealt.groupBy(*keys, "_block").agg(stored.alias("_units")), fresh_path(units.sparkSession, "units"))
    listed = packed.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("_block", F.size("_units").cast("long").alias("n")))).alias("_blocks"))
    runs = listed.withColumn("_run", F.explode(F.sequence(F.lit(0), F.lit(-(-draws // RUN) - 1))))
    shared = runs.withColumn("_shares", _shares(F.col("_blocks.n"), F.xxhash64(*keys, "_run"))).select(
        *keys, "_run", F.explode(F.arrays_zip(F.col("_blocks._block").alias("block"), F.col("_shares").alias("share"))).alias("_one"))
    shared = shared.select(*keys, "_run", F.col("_one.block").alias("_block"), F.col("_one.share").alias("_share"))
    drawn = shared.join(packed, [*keys, "_block"]).select(*keys, "_run", _drawn(
        F.col("_units.total"), F.col("_units.n"), F.col("_share"), F.xxhash64(*keys, "_run", "_block")).alias("_drawn"))
    rows = drawn.select(*keys, "_run", F.posexplode(F.arrays_zip(
        F.col("_drawn.totals").alias("total"), F.col("_drawn.counts").alias("n"))).alias("_place", "_sum"))
    return rows.groupBy(*keys, (F.col("_run") * RUN + F.col("_place")).alias("draw")).agg(
        F.sum("_sum.total").alias("total"), F.sum("_sum.n").alias("n"))
