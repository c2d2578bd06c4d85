"""Links to suggest: where two random steps from a node are most likely to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.session import materialize


SUGGESTED_LINKS = 10


def link_suggestions(recs: DataFrame, path: str, count: int = SUGGESTED_LINKS) -> DataFrame:
    """(id, position, suggested, score): the ``count`` best new link targets of each node.

    ``recs`` is (id, links), one row per node.  The score of a target is the chance that two
    random steps end there.  Nodes without a record, the node itself and nodes it links to
    already are not suggested.  Scores are compared to 12 decimals, equal ones by id, the
    largest first.

    Repeated links are summed before the steps are joined, so each pair of different links
    is one row.  Both sides of that join are read from the table saved at ``path``, so Spark
    splits nodes with very many links.  Existing links ride in the same sum as the scores,
    which saves a join to leave them out.
    """
    links = recs.select(F.col("id").alias("src"), F.size("links").alias("out"), F.explode("links").alias("dst"))
    steps = links.groupBy("src", "dst").agg((F.count(F.lit(1)) / F.first("out")).alias("chance"))
    steps = materialize(steps, path)
    second = steps.join(recs.select(F.col("id").alias("dst")), "dst", "left_semi")
    second = second.select(F.col("src").alias("via"), F.col("dst").alias("suggested"), F.col("chance").alias("onward"))
    ends = steps.join(second, F.col("dst") == F.col("via")).where("src <> suggested")
    ends = ends.select(F.col("src").alias("id"), "suggested", (F.col("chance") * F.col("onward")).alias("score"), F.lit(False).alias("linked"))
    scored = ends.union(steps.select("src", "dst", F.lit(0.0), F.lit(True))).groupBy("id", "suggested")
    scored = scored.agg(F.sum("score").alias("score"), F.max("linked").alias("linked")).where("not linked")
    best = Window.partitionBy("id").orderBy(F.round("score", 12).desc(), F.desc("suggested"))
    ranked = scored.select("id", F.row_number().over(best).alias("position"), "suggested", "score")
    return ranked.where(F.col("position") <= count)
