"""The weeks of a store are held in one row, whatever their numbers."""

from pyspark.sql import functions as F

from armstats.operators.week_sets import week_bits, week_block


def test_weeks_become_one_row_for_each_block(spark):
    weeks = [*range(1, 13), 3, 63, 64, 200, 0, -1, -64, -65, None, None]
    table = spark.createDataFrame([(w,) for w in weeks], "week long")
    found = table.groupBy(week_block(F.col("week")).alias("block")).agg(F.bit_count(week_bits(F.col("week"))).alias("n"))
    assert {row.block: row.n for row in found.collect()} == {0: 14, 1: 1, 3: 1, -1: 2, -2: 1, None: 1}
