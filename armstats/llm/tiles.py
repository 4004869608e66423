"""Blocks of vectors, so that tasks compare whole blocks by one matrix product."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from armstats.sources.sinks import fresh_path, write_parquet

Block = tuple[np.ndarray, np.ndarray, np.ndarray]  # ids, copies, vectors


def usable(vector: str) -> Column:
    """True for vectors that are not null and hold only finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))),
                      F.lit(False))


def blocks(vectors: DataFrame, size: int) -> tuple[DataFrame, int]:
    """Write (id, copies, vector) rows as blocks of about ``size`` vectors; return them and their number.

    ``vectors`` is read twice, so it should be a written table.  A block has a
    row for each length of vectors in it.
    """
    vectors = vectors.select("id", F.col("copies").cast("long"), F.col("vector").cast("array<double>"))
    count = max(1, -(-vectors.count() // size))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = list(batches)
        if not batches:
            return
        found = pa.Table.from_batches(batches).combine_chunks()
        lengths = found["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False)
        for length in np.unique(lengths):
            part = found.filter(pa.array(lengths == length))
            values = part["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(length)], pa.int32()),
                 *[pa.array([column.tobytes()]) for column in (part["id"].to_numpy(), part["copies"].to_numpy(), values)]],
                ["dimensions", "ids", "copies", "vectors"])

    made = vectors.repartition(count).mapInArrow(packed, "dimensions int, ids binary, copies binary, vectors binary")
    made = made.withColumn("block", F.spark_partition_id())
    return write_parquet(made, fresh_path(vectors.sparkSession, "blocks")), count


def compare(left: DataFrame, right: DataFrame, partner: Column, compute: Callable[[Block, Block, bool], pa.RecordBatch],
            schema: str) -> DataFrame:
    """Apply ``compute(left block, right block, same block)`` to each left block and those that ``partner`` lists for it.

    Blocks are met where they are read.  Nothing is copied for each partner
    beforehand, so neither a shuffle nor a broadcast grows with their number.
    """
    names = ["dimensions", "ids", "copies", "vectors"]
    left = left.select(*[F.col(n).alias(f"left_{n}") for n in names], F.col("block").alias("left_block"), partner.alias("partners"))
    meets = (F.col("left_dimensions") == F.col("dimensions")) & F.array_contains("partners", F.col("block"))
    met = left.hint("shuffle_replicate_nl").join(right, meets).select(
        (F.col("left_block") == F.col("block")).alias("same"), "dimensions", *[f"left_{n}" for n in names[1:]], *names[1:])

    def computed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                same, dimensions, *data = [batch.column(i)[row] for i in range(8)]
                a_ids, a_copies, a, b_ids, b_copies, b = [
                    np.frombuffer(one.as_buffer(), dtype=kind) for one, kind in zip(data, ("<i8", "<i8", "<f8") * 2)]
                width = dimensions.as_py()
                yield compute((a_ids, a_copies, a.reshape(len(a_ids), width)),
                              (b_ids, b_copies, b.reshape(len(b_ids), width)), same.as_py())

    return met.mapInArrow(computed, schema)
