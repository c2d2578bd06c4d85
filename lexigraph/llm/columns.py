"""Text columns shared by the operators that run on Spark's built-in functions alone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Runs of ASCII characters that are neither digits nor lower-case letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and everything else as it is; null becomes empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER)


def word_line(text: Column) -> Column:
    """The words of a text in lower case, with one space before, between and after them."""
    return F.concat(F.lit(" "), F.btrim(F.regexp_replace(ascii_lower(text), SEPARATORS, " "), F.lit(" ")), F.lit(" "))


def spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def word_count(line: Column) -> Column:
    """Number of words in a ``word_line``."""
    return F.when(F.length(line) > 2, spaces(line) - 1).otherwise(0).cast("bigint")


def match_spans(text: Column, pattern: Column) -> Column:
    """Leftmost non-overlapping matches: array of (start, end, found), in code points, end exclusive."""
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    # What lies between the matches gives their places.
    steps = F.zip_with(F.split(text, pattern, -1), found, lambda gap, m: F.struct(gap.alias("gap"), m.alias("m")))
    start = F.struct(F.lit(0).alias("at"), F.expr("array()").cast("array<struct<start:int,end:int,found:string>>").alias("spans"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + F.length(x["gap"])
        end = begin + F.length(x["m"])
        span = F.struct(begin.alias("start"), end.alias("end"), x["m"].alias("found"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    matched = F.filter(steps, lambda x: x["m"].isNotNull())
    return F.aggregate(matched, start, step, lambda state: state["spans"])
