"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.storage import stored


def _contract(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link every neighbour of a node to the node's smallest neighbour instead.

    ``both_ways`` looks at all neighbours and moves the larger ones; otherwise only smaller neighbours are looked at
    and moved. A node's minimum is combined before the shuffle, and the join may split a node with many links.
    """
    seen = links.union(links.select("b", "a")) if both_ways else links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    least = seen.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = seen.where("b > a") if both_ways else seen
    met = moved.join(least, "a").select(F.col("least").alias("a"), "b")
    if not both_ways:
        met = met.union(least.select(F.col("least").alias("a"), F.col("a").alias("b")))
    return met.where("a < b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns node and component.

    ``links`` has the columns a and b; direction, repeats and links to oneself do not matter, rows with nulls are left
    out. Every round is written to shared storage, so that a lost executor costs one round at most. The number of
    rounds grows with the logarithm of the longest path.
    """
    a, b = links.columns[:2]
    now = links.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).where("a < b").distinct()
    before = None
    while True:
        now = stored(now, "links")
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        now = _contract(_contract(now, True), False)
    roots = now.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return now.select(F.col("b").alias("node"), F.col("a").alias("component")).union(roots)
