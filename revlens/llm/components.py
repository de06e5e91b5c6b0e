"""Connected components of a graph given as links, without collecting links or groups anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.session import checkpoint_root


def _stars(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the smaller) neighbours of every node, and the node, to the smallest of them all."""
    there = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    least = there.groupBy("a").agg(F.min("b").alias("_least")).withColumn("_least", F.least("a", "_least"))
    joined = there.join(least, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("_least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("_least").alias("b")).unionByName(
            least.select("a", F.col("_least").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` (the smallest node reachable) for the nodes of ``links`` (``a``, ``b``, bigint).

    Alternating star contraction: every step keeps the components and pulls
    their nodes towards the smallest, until each component is one star. The
    number of steps grows with the logarithm of the component size. Each step is
    checkpointed, so a lost executor repeats one step only. Links from a node to
    itself and nulls are ignored.
    """
    checkpoint_root(links.sparkSession)
    stars = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    mark = None
    while True:
        stars = _stars(_stars(stars, True), False).checkpoint()
        found = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.col("b").cast("decimal(38,0)"))).first()
        if found == mark:
            break
        mark = found
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
