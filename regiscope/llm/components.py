"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscope.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (its first two columns); NULL ends are ignored.

    A component is named by its smallest node.  Each step first ties all larger neighbours of a
    node to its smallest neighbour, then does the same for the smaller ones, until every node hangs
    directly on the smallest node of its component.  The steps grow with the logarithm of the
    longest path, and every one is written to the shared folder.  A node with very many links is a
    hot join key, which adaptive execution splits.
    """
    a, b = links.columns[:2]
    edges = links.select(F.greatest(a, b).alias("x"), F.least(a, b).alias("y")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull()
    )
    loops = edges.where("x = y").select(F.col("x").alias("node"), F.col("x").alias("component"))
    edges = staged(edges.where("x != y").distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("x", "y").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = edges.unionByName(edges.select(F.col("y").alias("x"), F.col("x").alias("y")))
        nearest = both.groupBy("x").agg(F.min("y").alias("m")).select("x", F.least("x", "m").alias("m"))
        larger = (
            both.where("y > x").join(nearest, "x").select(F.col("y").alias("x"), F.col("m").alias("y")).distinct()
        )
        lowest = larger.groupBy("x").agg(F.min("y").alias("m"))
        smaller = larger.join(lowest, "x").where("y != m").select(F.col("y").alias("x"), F.col("m").alias("y"))
        edges = staged(smaller.union(lowest.select("x", F.col("m").alias("y"))).distinct(), "links")
    tied = edges.select(F.col("x").alias("node"), F.col("y").alias("component"))
    centres = edges.select(F.col("y").alias("node"), F.col("y").alias("component"))
    return tied.union(centres).union(loops).groupBy("node").agg(F.min("component").alias("component"))
