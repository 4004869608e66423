"""Shards cut from a Hilbert curve through several metadata columns.

Each column is quantised by its quantiles, so every step holds a like share of
the rows.  Rows are sorted by their position on the Hilbert curve through the
grid of steps and cut into runs of equal length.  Neighbours on the curve are
neighbours in every column, so each shard covers a small box of the grid and a
filter on any of the columns skips most files by their minimum and maximum.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from armstats.llm.ordering import in_order


def hilbert_index(axes: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each column of ``axes`` (dimensions x points).

    Coordinates have ``bits`` bits.  The transformation is Skilling's (2004):
    undo the rotations of each level, then read the bits as a Gray code.
    """
    x = axes.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        below = (1 << level) - 1
        for axis in range(len(x)):
            inverted = (x[axis] >> level & 1).astype(bool)
            exchanged = np.where(inverted, 0, (x[0] ^ x[axis]) & below)
            x[0] ^= np.where(inverted, below, exchanged)
            x[axis] ^= exchanged
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    carry = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        carry ^= np.where(x[-1] >> level & 1, (1 << level) - 1, 0)
    x ^= carry
    index = np.zeros_like(carry)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            index = index << 1 | axis >> level & 1
    return index


def _is_text(rows: DataFrame, name: str) -> bool:
    return isinstance(rows.schema[name].dataType, (T.StringType, T.BinaryType))


def _sortable(rows: DataFrame, name: str) -> Column:
    """An order-preserving number, or all bytes of a text; null is lowest."""
    if _is_text(rows, name):
        return F.coalesce(F.concat(F.lit(b"\1"), F.col(name).cast("binary")), F.lit(b""))
    number = F.unix_date(name) if isinstance(rows.schema[name].dataType, T.DateType) else F.col(name)
    return F.coalesce(number.cast("double"), F.lit(float("-inf")))


def _text_bounds(values: DataFrame, steps: int) -> np.ndarray:
    """The texts in column ``value`` that end a step, when every step has a like share of the rows.

    A text that fills several steps is repeated, so that few texts spread over all steps.  Distinct texts are ranked and weighted by their rows, so a frequent one is a single row.
    """
    counts = values.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    ordered, _ = in_order(counts, [F.col("value")], "at")
    ordered = ordered.withColumn("run", F.shiftright("at", 12))
    sizes = ordered.groupBy("run").agg(F.sum("n").alias("size"))
    starts = sizes.select("run", (F.sum("size").over(Window.orderBy("run")) - F.col("size")).alias("start"))
    total = ordered.agg(F.sum("n")).first()[0] or 1
    summed = ordered.join(starts, "run").withColumn(
        "after", F.col("start") + F.sum("n").over(Window.partitionBy("run").orderBy("at")))
    last, before = [F.floor(rank * steps / total) for rank in (F.col("after"), F.col("after") - F.col("n"))]
    ends = summed.select("value", (F.least(last, F.lit(steps - 1)) - before).alias("filled")).filter("filled > 0").collect()
    return np.array(sorted(bytes(row["value"]) for row in ends for _ in range(row["filled"])), dtype=object)


def hilbert_shards(rows: DataFrame, dimensions: Sequence[str], shards: int, tie_break: Sequence[str],
                   bits: int = 8) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0 within the shard).

    Shard sizes differ by one row at most; with fewer rows than shards the last
    ones stay empty.  ``dimensions`` are numeric, date, timestamp, boolean or
    text columns; nulls come first in each.  ``tie_break`` orders rows of the
    same grid cell and should end with a key; fully equal rows take adjoining
    slots.  Columns of ``rows`` named shard or slot are replaced.  ``bits`` times the number of dimensions must not exceed 63.
    """
    if not dimensions or bits * len(dimensions) > 63:
        raise ValueError("between one dimension and 63 bits in all are possible")
    steps = 1 << bits
    values = [_sortable(rows, name) for name in dimensions]
    shares = [k / steps for k in range(1, steps)]
    numbers = [F.percentile_approx(value, F.lit(shares), 20 * steps)
               for name, value in zip(dimensions, values) if not _is_text(rows, name)]
    found = iter(rows.agg(*numbers).first() if numbers else ())
    bounds = [_text_bounds(rows.select(value.alias("value")), steps) if _is_text(rows, name) else np.unique(next(found) or [])
              for name, value in zip(dimensions, values)]  # at most 2**bits - 1 for each dimension

    @F.pandas_udf("long")
    def curve(*columns: pd.Series) -> pd.Series:
        cells = [np.searchsorted(cut, column.to_numpy(), side="left") for cut, column in zip(bounds, columns)]
        return pd.Series(hilbert_index(np.stack(cells), bits))

    keyed = rows.withColumn("_curve", curve(*values))
    placed, n = in_order(keyed, [F.col("_curve"), *map(F.col, tie_break)], "_position")
    size, longer = divmod(n, shards)  # the first ``longer`` shards hold one row more
    position, split = F.col("_position"), longer * (size + 1)
    shard = F.when(position < split, F.floor(position / (size + 1))).otherwise(
        longer + F.floor((position - split) / max(size, 1)))
    start = F.col("shard") * size + F.least(F.col("shard"), F.lit(longer))
    return (
        placed.select(*[F.col(c) for c in rows.columns if c not in ("shard", "slot")], "_position", shard.cast("int").alias("shard"))
        .withColumn("slot", (position - start).cast("long")).drop("_position")
    )


def write_shards(placed: DataFrame, path: str, max_rows_per_file: int = 1_000_000) -> DataFrame:
    """Write the output of :func:`hilbert_shards` as one folder per shard, in slot order.

    ``path`` must be new.  A shard may take several tasks and files, so none has to fit a task.
    """
    (placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.option("maxRecordsPerFile", max_rows_per_file).partitionBy("shard").parquet(path))
    return placed.sparkSession.read.parquet(path)
