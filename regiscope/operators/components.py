"""Groups of rows that are linked directly or through other rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regiscope.session import shared_dir


def linked_groups(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """(node, component) for every row of ``nodes``: the smallest node that its links lead to.

    ``nodes`` has the column node, without repeats; ``links`` has a and b, in both directions.  Nodes
    can be of any type that sorts, structs included.  In each step a node takes the smallest name
    around it, hands it on to the node it was named after, and then takes over that node's name.  So
    names travel further with every step, and a chain needs far fewer steps than it has links.  Every
    step is checkpointed.
    """
    shared_dir(nodes.sparkSession)
    named = nodes.select("node", F.col("node").alias("component"))
    links = links.checkpoint()
    seen = None
    while True:
        around = (
            links.join(named, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("lowest"))
        )
        heard = named.join(around, F.col("node") == F.col("a"))
        lower = (
            named.union(heard.select("node", "lowest"))
            .union(heard.select("component", "lowest"))
            .groupBy("node")
            .agg(F.min("component").alias("component"))
        )
        of_name = lower.select(F.col("node").alias("name"), F.col("component").alias("next"))
        named = lower.join(of_name, F.col("component") == F.col("name")).select("node", F.col("next").alias("component"))
        named = named.checkpoint()
        state = named.agg(F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()[0]
        if state == seen:
            return named
        seen = state
