"""Positions and successors of all rows of a table in a sort order, without a global sort in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from armstats.sources.sinks import fresh_path, write_parquet


def in_order(rows: DataFrame, order: Sequence[Column], position: str) -> tuple[DataFrame, int]:
    """(``rows`` with ``position``, 0 for the first in ``order``, and the number of rows).

    Rows are dealt by range, sorted within their partition and written, so that
    every later reader sees the same order, whatever executors are lost.  Rows
    that are equal in ``order`` share a partition: end it with a key.
    """
    place = F.monotonically_increasing_id()  # partition number * 2**33 + row number in the partition
    sliced = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(position, place)
    written = write_parquet(sliced, fresh_path(rows.sparkSession, "ordered"))
    part, within = F.shiftright(position, 33), F.col(position).bitwiseAND((1 << 33) - 1)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = written.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select("_part", "_size", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start")).collect()
    if not starts:
        return written, 0
    # One entry per shuffle partition, not per row.
    table = rows.sparkSession.createDataFrame([(r["_part"], r["_start"]) for r in starts], "_part long, _start long")
    numbered = written.withColumn("_part", part).join(F.broadcast(table), "_part")
    return (
        numbered.select(*[F.col(c) for c in rows.columns], (F.col("_start") + within).alias(position)),
        sum(r["_size"] for r in starts),
    )


def overlapping_slices(rows: DataFrame, key: str, ties: Sequence[Column] = ()) -> tuple[DataFrame, WindowSpec, Column]:
    """(rows, order, own): the rows of a table by descending ``key``, in slices that know what comes next.

    Each slice ends with copies of the row that the next slice starts with; after
    the last row comes the first one.  ``F.lead(...).over(order)`` thus gives every
    row its successor in the whole table.  The condition ``own`` then drops the
    copies.  Rows are shuffled once, whatever is looked up.

    ``ties`` orders rows of equal key, which share a slice.  Null keys come last.
    The columns ``_place``, ``_slice`` and ``_copied`` of ``rows`` are replaced.
    The slices start at keys drawn from the table, a few for every shuffle
    partition, so they hold about as many rows each.
    """
    spark, rows = rows.sparkSession, rows.drop("_place", "_slice", "_copied")
    wanted, per_slice = 4 * int(spark.conf.get("spark.sql.shuffle.partitions")), 8
    draw = F.xxhash64(F.lit("slice"), key)
    drawn = rows.filter(F.col(key).isNotNull()).groupBy(F.pmod(draw, F.lit(wanted * per_slice)).alias("_draw")).agg(
        F.min_by(key, draw).alias("key"), F.max(key).alias("greatest")).collect()
    greatest = max((row["greatest"] for row in drawn), default=None)
    found = sorted({row["key"] for row in drawn} - {greatest}, reverse=True)
    starts = [greatest, *found[per_slice - 1::per_slice]]
    kind = rows.schema[key].dataType.simpleString()

    def constant(keys: Sequence[object]) -> Column:  # one short expression, whatever the number of keys
        return F.split(F.lit(",".join(map(str, keys))), ",").cast(f"array<{kind}>")

    # Two looks at about the square root of the number of starts, instead of one at all of them.
    group = max(1, round(len(starts) ** 0.5))
    if greatest is None:
        place, first = F.lit(0), F.lit(True)
    else:
        above = F.size(F.filter(constant(starts[::group]), lambda start: start >= F.col(key))) - 1
        near = F.slice(constant(starts), above * group + 1, F.lit(group))
        place = F.when(F.col(key).isNull(), len(starts) - 1).otherwise(
            above * group + F.size(F.filter(near, lambda start: start >= F.col(key))) - 1)
        first = F.coalesce(F.get(constant(starts), F.col("_place")) == F.col(key), F.lit(False))
    def entry(place: Column, copied: bool) -> Column:
        return F.struct(place.alias("_slice"), F.lit(copied).alias("_copied"))

    own, before = entry(F.col("_place"), False), entry(F.pmod(F.col("_place") - 1, F.lit(len(starts))), True)
    dealt = rows.withColumn("_place", place).select(
        *map(F.col, rows.columns), F.inline(F.when(first, F.array(own, before)).otherwise(F.array(own))))
    order = Window.partitionBy("_slice").orderBy("_copied", F.col(key).desc_nulls_last(), *ties)
    return dealt, order, ~F.col("_copied")
