"""Closest terms of the collection for query terms that no line holds.

Two terms are compared only if they share a piece.  Each term of the collection is cut into
three pieces.  Two edits leave at least one of them whole, moved by at most two places, so
looking up the parts of the asked term near those places finds every term within two edits.
The asked terms are few and are broadcast if their size allows; the vocabulary is read once
and not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.operators.search import bounded_broadcast, query_terms, valid_queries

MAX_EDITS = 2
SUGGESTED_TERMS = 3


def _piece_start(piece: Column, length: Column) -> Column:
    """Characters before a piece (from 0) of a term cut into MAX_EDITS + 1 pieces of like length."""
    return F.floor(piece * length / (MAX_EDITS + 1)).cast("int")


def _with_pieces(terms: DataFrame) -> DataFrame:
    """``terms`` (length, ...) once per piece, with its number, start and width."""
    pieces = terms.withColumn("piece", F.explode(F.sequence(F.lit(0), F.lit(MAX_EDITS))))
    start, end = (_piece_start(F.col("piece") + i, F.col("length")) for i in (0, 1))
    return pieces.withColumns({"start": start, "width": end - start})


def unknown_terms(vocabulary: DataFrame, queries: DataFrame) -> DataFrame:
    """(term): the different terms of valid queries that ``vocabulary`` (term, ...) doesn't hold."""
    asked = query_terms(valid_queries(queries)).select("term").distinct()
    known = vocabulary.join(bounded_broadcast(asked), "term", "left_semi").select("term")
    return asked.join(known, "term", "left_anti")


def closest_terms(vocabulary: DataFrame, unknown: DataFrame, count: int = SUGGESTED_TERMS) -> DataFrame:
    """(term, position, suggestion, distance, df): the ``count`` closest terms within two edits.

    ``vocabulary`` is (term, df) and ``unknown`` is (term), each term once.  An edit inserts,
    deletes or replaces one code point.  Of equally close terms the one in more lines comes
    first, then the smaller one.  A term with nothing close has no row.
    """
    size = F.char_length("term")
    near = F.sequence(F.greatest(size - MAX_EDITS, F.lit(1)), size + MAX_EDITS)
    asked = _with_pieces(unknown.select("term", size.alias("size"), F.explode(near).alias("length")))
    asked = asked.withColumn("at", F.explode(F.sequence(F.col("start") - MAX_EDITS, F.col("start") + MAX_EDITS)))
    asked = asked.where("at >= 0 and at + width <= size")
    asked = asked.select("term", "length", "piece", F.substr("term", F.col("at") + 1, F.col("width")).alias("text")).distinct()
    held = _with_pieces(vocabulary.select(F.col("term").alias("suggestion"), "df", F.char_length("term").alias("length")))
    held = held.withColumn("text", F.substr("suggestion", F.col("start") + 1, F.col("width")))
    pairs = held.join(bounded_broadcast(asked), ["length", "piece", "text"])
    distance = F.levenshtein("term", "suggestion", MAX_EDITS)
    close = pairs.select("term", "suggestion", distance.alias("distance"), "df").where("distance >= 0").distinct()
    best = Window.partitionBy("term").orderBy("distance", F.desc("df"), "suggestion")
    ranked = close.select("term", F.row_number().over(best).alias("position"), "suggestion", "distance", "df")
    return ranked.where(F.col("position") <= count)
