"""Next-word model: how likely each token is to follow another, from bigram counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.session import checkpointed

#: What every seen bigram gives up for the unseen ones.
DISCOUNT = 0.75


def next_word_model(bigrams: DataFrame, discount: float = DISCOUNT) -> DataFrame:
    """(x, y, n, p): the interpolated Kneser-Ney probability that y follows x, per seen bigram.

    ``bigrams`` has term (two tokens with a space between) and n.  What is taken off the
    counts of x goes to all tokens by the number of different tokens that they follow.
    """
    words = F.split("term", " ")
    # Counts and both totals are saved, so that Spark can split joins on very frequent words.
    pairs = checkpointed(bigrams.select(words[0].alias("x"), words[1].alias("y"), "n"))
    first = checkpointed(pairs.groupBy("x").agg(F.sum("n").alias("c"), F.count("*").alias("f")))
    second = checkpointed(pairs.groupBy("y").agg(F.count("*").alias("b")))
    n_pairs = F.lit(float(pairs.count()))
    p = (F.col("n") - discount) / F.col("c") + discount * F.col("f") / F.col("c") * F.col("b") / n_pairs
    return pairs.join(first, "x").join(second, "y").select("x", "y", "n", p.alias("p"))
