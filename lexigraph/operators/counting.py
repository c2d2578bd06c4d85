"""Word and bigram counting, their summaries and key-ordered reports.

Counting is a tokenise-explode-group: the explode and partial aggregation run in
the scan's stage, so each task shuffles at most one partial count per distinct key
it saw.  A hot key (one word holding a third of all tokens) costs one row per map
task in the shuffle, never a third of the data in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.functions.tokens import alphabetic, bigrams, tokens


def token_rows(corpus: DataFrame) -> DataFrame:
    """One row per token occurrence: (term)."""
    return corpus.select(F.explode(tokens("text")).alias("term"))


def word_count(corpus: DataFrame, alphabetic_only: bool = False) -> DataFrame:
    """(term, n): occurrences of every token; with ``alphabetic_only`` ASCII-letter tokens only."""
    t = tokens("text")
    if alphabetic_only:
        t = alphabetic(t)
    return corpus.select(F.explode(t).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def bigram_count(corpus: DataFrame) -> DataFrame:
    """(term, n): occurrences of every adjacent token pair ``"w1 w2"``; pairs never cross lines."""
    return (
        corpus.select(F.explode(bigrams(tokens("text"))).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def count_summary(counts: DataFrame) -> DataFrame:
    """One row: unique_terms, total and singletons (keys with n = 1); zeros when empty."""
    return counts.agg(
        F.count(F.lit(1)).alias("unique_terms"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total"),
        F.count_if(F.col("n") == 1).alias("singletons"),
    )


def top_counts(counts: DataFrame, k: int = 10) -> DataFrame:
    """(rank, term, n): the k most frequent keys, count descending then key ascending."""
    w = Window.orderBy(F.desc("n"), F.asc("term"))
    top = counts.orderBy(F.desc("n"), F.asc("term")).limit(k)
    return top.select(F.row_number().over(w).alias("rank"), "term", "n")


def vocabulary_ends(counts: DataFrame, k: int = 3) -> DataFrame:
    """(end, position, term, n): the k smallest ('first') and k largest ('last') terms.

    Terms compare by code point (binary order).  Each end is a bounded top-k, so no
    full sort of the vocabulary is needed.
    """
    first = counts.orderBy(F.asc("term")).limit(k)
    last = counts.orderBy(F.desc("term")).limit(k)
    wf = Window.orderBy(F.asc("term"))
    wl = Window.orderBy(F.desc("term"))
    return first.select(F.lit("first").alias("end"), F.row_number().over(wf).alias("position"), "term", "n").unionByName(
        last.select(F.lit("last").alias("end"), F.row_number().over(wl).alias("position"), "term", "n")
    )
