"""Sets of week numbers as bits, so that the weeks of a store take one row and not one row each.

A set is cut into blocks of 64 consecutive numbers.  Each block is a long with a
bit for every number, so any week number fits, also a negative one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK = 64


def week_block(week: Column) -> Column:
    """The block that holds the number ``week``; null for null."""
    return F.shiftright(week.cast("bigint"), 6)


def week_bits(week: Column) -> Column:
    """Aggregate: the set of all numbers ``week`` of one block.  A null counts as one number of its own block, null."""
    place = F.coalesce(F.pmod(week.cast("bigint"), F.lit(BLOCK)), F.lit(0)).cast("int")
    return F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), place))
