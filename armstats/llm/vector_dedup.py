"""Near-duplicate vectors by cosine, in tiles of int8 products.

Unit vectors are rounded to 8-bit integers with one scale each.  The length of
what rounding took away bounds the error of every product, so most pairs are
decided by the small integers; only pairs that the bound leaves open are
computed again in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armstats.llm.components import connected_components
from armstats.llm.tiles import Block, blocks, compare, usable
from armstats.sources.sinks import fresh_path, write_parquet


def quantised(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(int8 values, scale, length of the rounding error) of each unit vector."""
    scale = np.abs(units).max(axis=1) / 127
    small = np.rint(units / scale[:, None]).astype(np.int8)
    return small, scale, np.linalg.norm(units - small * scale[:, None], axis=1)


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Rows of two sets of unit vectors whose cosine is at least ``threshold``."""
    (a, a_scale, a_error), (b, b_scale, b_error) = quantised(left), quantised(right)
    exact = np.float32 if left.shape[1] * 127 ** 2 < 1 << 24 else np.float64  # whole numbers stay whole
    near = (a.astype(exact) @ b.T.astype(exact)) * a_scale[:, None].astype(exact)
    near *= b_scale.astype(exact)
    rounding = 1e-5
    widest = a_error.max() + b_error.max() * (1 + a_error.max()) + rounding
    i, j = np.nonzero(near >= threshold - widest)
    bound = a_error[i] + b_error[j] * (1 + a_error[i]) + rounding
    found = near[i, j]
    linked = found - bound >= threshold
    open_ = np.flatnonzero(~linked & (found + bound >= threshold))
    for at in range(0, len(open_), 1 << 15):
        part = open_[at:at + (1 << 15)]
        linked[part] = np.einsum("ij,ij->i", left[i[part]], right[j[part]]) >= threshold
    return i[linked], j[linked]


def _smallest_reachable(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of n nodes the smallest that links (a, b) lead to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        after = label.copy()
        np.minimum.at(after, a, low)
        np.minimum.at(after, b, low)
        after = after[after]
        if (after == label).all():
            return label
        label = after


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id",
                           vector_col: str = "embedding", block: int = 2048) -> DataFrame:
    """(id, n_links, component_id, kept) for every row of ``vectors``.

    Rows whose cosine is at least ``threshold`` (above 0) are linked.  ``n_links``
    counts the other rows linked directly, ``component_id`` is the smallest id
    reachable and ``kept`` marks the row with that id.  Null and zero vectors,
    those with a null or non-finite component, and rows without an id link with
    nothing.  Equal vectors are compared once, whatever their number.  Only
    vectors of equal length are compared.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    linkable = F.col("id").isNotNull() & usable("vector") & F.exists("vector", lambda x: x != 0)
    classes = write_parquet(
        rows.filter(linkable).groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")),
        fresh_path(vectors.sparkSession, "classes"))
    packed, n = blocks(classes, block)

    def links(left: Block, right: Block, same: bool) -> pa.RecordBatch:
        units = [side[2] / np.abs(side[2]).max(axis=1, keepdims=True) for side in (left, right)]
        units = [side / np.linalg.norm(side, axis=1, keepdims=True) for side in units]
        i, j = linked_pairs(*units, threshold)
        if same:
            i, j = i[i != j], j[i != j]
        ids, at = np.unique(np.concatenate((left[0][i], right[0][j])), return_inverse=True)
        a, b = at[:len(i)], at[len(i):]
        count = np.bincount(a, right[1][j], len(ids))
        if not same:  # a block's own tile has each pair in both orders
            count += np.bincount(b, left[1][i], len(ids))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array(count.astype(np.int64)), pa.array(ids[_smallest_reachable(a, b, len(ids))])],
            ["id", "links", "low"])

    # Around a circle of n blocks, each meets itself and the half that follows it: every pair of blocks once.
    ahead = F.when(F.lit(n % 2 == 0) & (F.col("block") >= n // 2), (n - 1) // 2).otherwise(n // 2)
    partners = F.transform(F.sequence(F.lit(0), ahead), lambda step: (F.col("block") + step) % n)
    found = write_parquet(compare(packed, packed, partners, links, "id long, links long, low long"),
                          fresh_path(vectors.sparkSession, "links"))
    reached = connected_components(found, "id", "low").withColumnRenamed("node", "id")
    summed = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = classes.join(summed, "id", "left").join(reached, "id", "left").select(
        "vector", F.coalesce("component", "id").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    joined = rows.withColumn("key", F.when(linkable, F.col("vector"))).drop("vector").join(
        known.withColumnRenamed("vector", "key"), "key", "left")
    component = F.coalesce("component", "id")
    return joined.select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).alias("n_links"),
                         component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"))
