"""Connected components of a graph that is far larger than one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.session import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b: bigint) with the smallest node of its component.

    Returns (node, component).  Edges have no direction; loops and repeats do no harm; a
    null end is ignored.  Each round links every node to the smallest node around it,
    first for larger neighbours, then for smaller ones (large-star and small-star), until
    each component is one star.  The number of rounds grows with the logarithm of the
    longest chain.  Smallest neighbours are found by partial aggregation, so a node with
    very many edges is no burden on one task.
    """
    pairs = edges.where("a is not null and b is not null")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    links = checkpointed(
        pairs.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
    before = None
    while True:
        both = links.select("high", "low").union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        # Every larger neighbour of a node is linked to the smallest node around that node.
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), F.col("least").alias("low"))
        large = checkpointed(large.distinct())
        # Then every smaller neighbour, and the node itself, to the smallest one.
        lowest = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(lowest, "high").where("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = checkpointed(small.union(lowest.select("high", F.col("least").alias("low"))).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    return nodes.join(links.toDF("node", "component"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
