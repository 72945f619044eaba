"""Connected components of a graph whose links never leave the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.store import stored


def _with_least(links: DataFrame) -> DataFrame:
    """Each (u, v) with the least of u and all of u's partners."""
    least = links.groupBy("u").agg(F.min("v").alias("least"))
    return links.join(least, "u").withColumn("least", F.least("u", "least"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b: long), named by its least node.

    Alternates two steps that hang nodes below smaller ones: first a node's larger
    partners move to its least partner, then its smaller ones do. Rounds grow with the
    logarithm of the longest path. Null ends are ignored; no links give no rows.
    """
    links = links.select(F.col("a").alias("u"), F.col("b").alias("v")).where("u != v").distinct()
    links = stored(links, "links")
    before = None
    while True:
        both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        down = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        # every link now points from a node to a smaller one
        near = _with_least(down)
        moved = near.select(F.col("v").alias("u"), F.col("least").alias("v"))
        kept = near.select("u", F.col("least").alias("v"))
        links = stored(moved.union(kept).where("u != v").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = state
