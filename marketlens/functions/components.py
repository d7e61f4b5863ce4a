"""Connected components of a graph held as a table of links, without any node's neighbours in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.durable import cut


def _hooked(links: DataFrame, smaller: bool) -> DataFrame:
    """Each node hands its least neighbour (or itself) to its smaller, or to its larger, neighbours.

    Links are (a, b) with a > b; the result is again, without doubles.
    """
    both = links if smaller else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
    least = least.select("node", F.least("node", "m").alias("m"))
    joined = both.join(least, F.col("a") == F.col("node"))
    moved = (joined if smaller else joined.where("b > a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    if smaller:
        moved = moved.unionByName(least.select(F.col("node").alias("a"), F.col("m").alias("b")))
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b) that is not the least of its component.

    Two steps alternate until nothing changes, which takes about as many
    rounds as the logarithm of the longest chain: every node points its larger
    neighbours, then its smaller ones, to the least node it knows. Each round
    is stored, so that a lost executor costs one round at most.
    """
    now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    state = None
    while True:
        now = cut(_hooked(_hooked(now, smaller=False), smaller=True))
        found = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if found == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = found
