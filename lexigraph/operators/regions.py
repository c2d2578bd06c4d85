"""The shape of a link graph: strongly connected components and the regions around the largest one.

Two nodes share a component if each can be reached from the other.  Components are found
for the whole graph at once.  Every node learns the least label that reaches it and the
least label it reaches.  Where both are the same, the node is in the component of that
label.  All nodes of one component learn the same two labels, so the rest of the graph
falls apart into groups of equal labels, and only links within a group are followed next.
Each turn orders the labels differently, so few turns are needed.

Labels move one link a round, and only nodes whose labels changed send them on.  The
number of rounds follows the longest of the shortest paths.  Each round is a saved
table, so a lost executor repeats one round at most, and Spark can split the links of a
node that very many others link to.
"""

from __future__ import annotations

import random
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.session import materialize



def arcs(links: DataFrame) -> DataFrame:
    """(id, other, forward): each link (src, dst) as seen from either end; ``forward`` at its source."""
    ahead = links.select(F.col("src").alias("id"), F.col("dst").alias("other"), F.lit(True).alias("forward"))
    return ahead.union(links.select("dst", "src", F.lit(False)))


def least_labels(start: DataFrame, ways: DataFrame, carried: dict[str, Column], path: str) -> DataFrame:
    """``start`` (id, labels) with each label lowered to the least one that reaches its node.

    ``carried`` says for each label column which of the :func:`arcs` ``ways`` carry it.
    Both ends of every arc need a row in ``start``.
    """
    state = materialize(start.select("id", *carried, F.lit(True).alias("changed")), f"{path}/round=0")
    turn = 0
    while not state.where("changed").isEmpty():
        turn += 1
        sent = state.where("changed").join(ways, "id")
        sent = sent.select(F.col("other").alias("id"), *[F.when(way, F.col(c)).alias(c) for c, way in carried.items()])
        both = sent.withColumn("own", F.lit(False)).union(state.select("id", *carried, F.lit(True)))
        changed = [F.min(c) < F.min(F.when(F.col("own"), F.col(c))) for c in carried]
        lowered = both.groupBy("id").agg(*[F.min(c).alias(c) for c in carried], reduce(or_, changed).alias("changed"))
        state = materialize(lowered, f"{path}/round={turn}")
    return state.drop("changed")


def strong_components(verts: DataFrame, links: DataFrame, path: str) -> DataFrame:
    """(id, component): the smallest id of each node's strongly connected component.

    ``links`` (src, dst) holds each link between two different nodes of ``verts`` once.
    Tables of the run are saved under ``path``.
    """
    nodes, settled, turn = verts.select("id"), [], 0
    while turn == 0 or not nodes.isEmpty():
        turn += 1
        # Flipping the same bits of every id gives the ids another order and keeps them different.
        flipped = F.lit(random.Random(turn).getrandbits(63))
        label = F.col("id").bitwiseXOR(flipped)
        ways = materialize(arcs(links), f"{path}/turn={turn}/arcs")
        start = nodes.select("id", label.alias("above"), label.alias("below"))
        carried = {"above": F.col("forward"), "below": ~F.col("forward")}
        state = least_labels(start, ways, carried, f"{path}/turn={turn}/labels")
        settled.append(state.where("above = below").select("id", F.col("above").bitwiseXOR(flipped).alias("pivot")))
        nodes = state.where("above <> below")
        ends = [nodes.select(F.col("id").alias(end), "above", "below") for end in ("src", "dst")]
        within = links.join(ends[0], "src").join(ends[1], ["dst", "above", "below"])
        links = materialize(within.select("src", "dst"), f"{path}/turn={turn}/links")
    pivots = materialize(reduce(DataFrame.union, settled), f"{path}/pivots")
    # Saved before its join, so that Spark can split the rows of a component that holds most nodes.
    names = materialize(pivots.groupBy("pivot").agg(F.min("id").alias("component")), f"{path}/names")
    return materialize(pivots.join(names, "pivot").select("id", "component"), f"{path}/components")


def graph_regions(verts: DataFrame, links: DataFrame, path: str) -> DataFrame:
    """(id, component, region) for every node of ``verts`` (id, ...).

    The core is the component with the most nodes, of equals the one with the smallest id.
    Other nodes lead into it (``in``), are led to from it (``out``), are joined to it only
    if directions are ignored (``tendril``), or not at all (``apart``).  Repeated links,
    loops and links to ids without a row in ``verts`` don't count.  Tables of the run are
    saved under ``path``.
    """
    ids = verts.select("id")
    known = links.where("src <> dst").select("src", "dst").distinct().join(ids.toDF("dst"), "dst", "left_semi")
    known = materialize(known.select("src", "dst"), f"{path}/links")
    parts = strong_components(ids, known, path)
    core = parts.groupBy("component").count().orderBy(F.desc("count"), "component").first()
    # Label 0 starts in the core, label 1 everywhere else.
    far = (F.col("component") != F.lit(core["component"] if core else None)).cast("int")
    carried = {"from_core": F.col("forward"), "to_core": ~F.col("forward"), "near": F.lit(True)}
    reached = least_labels(parts.select("id", *[far.alias(c) for c in carried]), arcs(known), carried, f"{path}/reached")
    region = (
        F.when((F.col("from_core") == 0) & (F.col("to_core") == 0), "core")
        .when(F.col("to_core") == 0, "in")
        .when(F.col("from_core") == 0, "out")
        .when(F.col("near") == 0, "tendril")
        .otherwise("apart")
    )
    return parts.join(reached, "id").select("id", "component", region.alias("region"))
