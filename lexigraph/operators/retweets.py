"""Who retweets whom, and the influence that PageRank gives to each user.

A retweet starts with ``RT @name:`` and links its author to that name.  Links between the
same two users are merged into one with a weight, so a busy author costs as many rows as
there are users they retweet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.session import checkpointed

RETWEET = r"\ART @([A-Za-z0-9_]+):"
ITERATIONS = 10
DAMPING = 0.85


def retweet_links(tweets: DataFrame) -> DataFrame:
    """(user, named, n): how often each user retweets another; names compare exactly."""
    links = tweets.select(F.col("name").alias("user"), F.regexp_extract("text", RETWEET, 1).alias("named"))
    return links.where("named <> ''").groupBy("user", "named").agg(F.count(F.lit(1)).alias("n"))


def influence(links: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """(user, retweeted, rank) for every user in a link; the ranks sum to 1.

    ``retweeted`` counts the links to a user.  What users without links of their own hold
    is shared evenly by all.
    """
    links = checkpointed(links)
    ends = F.inline(F.array(F.struct(F.col("user"), F.lit(0).cast("bigint").alias("n")), F.struct(F.col("named").alias("user"), F.col("n"))))
    users = checkpointed(links.select(ends).groupBy("user").agg(F.sum("n").alias("retweeted")))
    size = users.count()
    out = links.groupBy("user").agg(F.sum("n").alias("out"))
    shares = checkpointed(links.join(out, "user").select("user", "named", (F.col("n") / F.col("out")).alias("share")))
    ranks = users.select("user", F.lit(1.0 / max(size, 1)).alias("rank"))
    for _ in range(iterations):
        gained = shares.join(ranks, "user").select(F.col("named").alias("user"), (F.col("rank") * F.col("share")).alias("mass"))
        mass = checkpointed(
            users.select("user", F.lit(0.0).alias("mass")).unionByName(gained).groupBy("user").agg(F.sum("mass").alias("mass"))
        )
        missing = 1.0 - (mass.agg(F.sum("mass")).first()[0] or 0.0)
        ranks = mass.select("user", ((1 - DAMPING) / max(size, 1) + DAMPING * (F.col("mass") + missing / max(size, 1))).alias("rank"))
    return users.join(ranks, "user").select("user", "retweeted", "rank")
