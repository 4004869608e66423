"""Connected components of a table of links, without gathering a component."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from armstats.sources.sinks import fresh_path, write_parquet


def _towards_smallest(links: DataFrame) -> DataFrame:
    """One round of star contraction over links (node, to) with node > to.

    First every node's larger neighbours are linked to its smallest neighbour,
    then its smaller ones are.  Both steps keep the components as they are.
    """
    both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    smallest = both.groupBy("node").agg(F.least(F.col("node"), F.min("to")).alias("low"))
    large = (
        both.filter("to > node").join(smallest, "node")
        .select(F.col("to").alias("node"), F.col("low").alias("to")).distinct()
    )
    lowest = large.groupBy("node").agg(F.min("to").alias("low"))
    small = large.join(lowest, "node").select(F.col("to").alias("node"), F.col("low").alias("to"))
    return small.unionByName(lowest.select("node", F.col("low").alias("to"))).filter("node > to").distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component): the smallest node reachable, for every node but that smallest one.

    ``links`` may repeat pairs, in either direction, and hold self-links or
    nulls, which say nothing.  Nodes absent from the result are the smallest of
    their component.  Each round is written to the shared folder, so a lost
    executor costs one round at most; the number of rounds grows with the
    logarithm of the longest chain of links.
    """
    spark = links.sparkSession
    found = links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("to"))
    found = found.filter(F.col(left).isNotNull() & F.col(right).isNotNull()).filter("node > to").distinct()
    before = None
    while True:
        seen = Observation()
        signature = [F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node", "to")).alias("x")]
        found = write_parquet(found.observe(seen, *signature), fresh_path(spark, "links"))
        after = seen.get
        if after == before or not after["n"]:
            return found.select("node", F.col("to").alias("component"))
        before = after
        found = _towards_smallest(found)
