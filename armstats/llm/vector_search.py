"""Exact search of the nearest vectors by inner product, in tiles.

Queries and shards of candidates meet as blocks.  Each tile is one matrix
product and a partial selection of the best candidates of each query.  The
short lists are merged as a tree: within each task, then across tasks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from armstats.llm.tiles import Block, blocks, compare, usable
from armstats.sources.sinks import fresh_path, write_parquet

EXACT = float(1 << 53)


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of integers, exact whatever their size."""
    bound = max(queries.shape[1], 1) * np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * len(rows)
    if bound < EXACT:
        return (queries @ rows.T).astype(np.int64)
    whole = [np.vectorize(int, otypes=[object])(side) for side in (queries, rows)]
    return whole[0] @ whole[1].T


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5, scale: int = 256, id_col: str = "vec_id",
            vector_col: str = "embedding", block: int = 4096) -> DataFrame:
    """(query_id, rank, ``id_col``, score) of the ``k`` candidates with the highest scores for each query.

    Components are turned into floor(``scale`` * x); the score is the integer
    inner product, ties go to the smaller id.  Every row of ``vectors`` is a
    candidate but those with the query's id.  Rows without an id, or whose
    vector is null or has a null or non-finite component, take no part; rows
    that are equal in id and vector count once.  Only vectors of equal length
    are compared.  Scores beyond 64 bits are reported as the largest or
    smallest long.
    """
    def prepared(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
        rows = rows.filter(F.col("id").isNotNull() & usable("vector")).distinct().withColumn("copies", F.lit(1))
        return write_parquet(rows, fresh_path(vectors.sparkSession, "vectors"))

    asked, _ = blocks(prepared(queries), block // 4)
    shards, n = blocks(prepared(vectors), block)

    def best(left: Block, right: Block, same: bool) -> pa.RecordBatch:
        order = np.argsort(right[0], kind="stable")
        ids = right[0][order]
        scores = _products(np.floor(left[2] * scale), np.floor(right[2][order] * scale))
        width = len(ids)
        keys = scores * width + np.arange(width)[::-1]  # equal scores rank by id
        own = left[0][:, None] == ids
        if scores.dtype == object:
            keys[own] = keys.min() - 1
            top = np.argsort(keys, axis=1)[:, -k:]
        else:
            keys[own] = np.iinfo(np.int64).min
            top = np.argpartition(keys, width - min(k, width), axis=1)[:, -k:]
        row = np.repeat(np.arange(len(left[0])), top.shape[1])
        column = top.ravel()
        kept = ~own[row, column]
        row, column = row[kept], column[kept]
        limits = np.iinfo(np.int64)
        found = np.clip(scores[row, column], limits.min, limits.max).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(left[0][row]), pa.array(ids[column]), pa.array(found)],
                                          ["query_id", "id", "score"])

    every = F.sequence(F.lit(0), F.lit(n - 1))
    found = compare(asked, shards, every, best, "query_id long, id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).filter(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")
