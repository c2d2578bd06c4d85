"""Counting jobs over ``text_lines``: words, alphabetic words, bigrams and their reports.

Each job reads the collection from a data folder, saves what the job is meant to
leave behind (``term TAB n`` part files, sorted by term) in a fresh folder of its
run, and returns the result read back from that output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.operators import counting, next_word
from lexigraph.plans.common import output_parts
from lexigraph.session import new_run_dir
from lexigraph.sources import named_tables, offsets, text_files
from lexigraph.sources.tables import spread, text_lines

# DuckDB tokens of a line: maximal runs of non-separators (NULL text is empty).
TOKENS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^ \t\n\x0B\f\r]+')"

WORD_COUNT_SQL = rf"""
SELECT term, count(*)::BIGINT AS n
FROM (SELECT unnest({TOKENS_SQL}) AS term FROM text_lines)
GROUP BY term
"""

WORD_COUNT_ALPHA_SQL = rf"""
SELECT term, count(*)::BIGINT AS n
FROM (SELECT unnest({TOKENS_SQL}) AS term FROM text_lines)
WHERE regexp_full_match(term, '[A-Za-z]+')
GROUP BY term
"""

BIGRAM_COUNT_SQL = rf"""
WITH t AS (SELECT {TOKENS_SQL} AS tk FROM text_lines)
SELECT term, count(*)::BIGINT AS n
FROM (SELECT unnest(list_transform(range(1, len(tk)), lambda i: tk[i] || ' ' || tk[i + 1])) AS term FROM t)
GROUP BY term
"""

BIGRAM_SUMMARY_SQL = rf"""
WITH c AS ({BIGRAM_COUNT_SQL})
SELECT count(*)::BIGINT AS unique_terms, coalesce(sum(n), 0)::BIGINT AS total,
       count(*) FILTER (WHERE n = 1)::BIGINT AS singletons
FROM c
"""

BIGRAM_TOP_SQL = rf"""
WITH c AS ({BIGRAM_COUNT_SQL})
SELECT (row_number() OVER (ORDER BY n DESC, term))::INT AS rank, term, n
FROM c ORDER BY n DESC, term LIMIT 10
"""

BIGRAM_MODEL_SQL = rf"""
WITH g AS (SELECT split_part(term, ' ', 1) AS x, split_part(term, ' ', 2) AS y, n FROM ({BIGRAM_COUNT_SQL})),
c AS (SELECT x, sum(n)::DOUBLE AS c, count(*)::DOUBLE AS f FROM g GROUP BY x),
b AS (SELECT y, count(*)::DOUBLE AS b FROM g GROUP BY y)
SELECT g.x, g.y, n, (n - 0.75::DOUBLE) / c + 0.75::DOUBLE * f / c * b / (SELECT count(*) FROM g) AS p
FROM g JOIN c ON c.x = g.x JOIN b ON b.y = g.y
"""

VOCABULARY_SUMMARY_SQL = rf"""
WITH a AS ({WORD_COUNT_SQL}), b AS ({WORD_COUNT_ALPHA_SQL})
SELECT 'all' AS variant, count(*)::BIGINT AS unique_terms, coalesce(sum(n), 0)::BIGINT AS total,
       count(*) FILTER (WHERE n = 1)::BIGINT AS singletons FROM a
UNION ALL
SELECT 'alpha', count(*)::BIGINT, coalesce(sum(n), 0)::BIGINT, count(*) FILTER (WHERE n = 1)::BIGINT FROM b
"""

VOCABULARY_ENDS_SQL = rf"""
WITH c AS ({WORD_COUNT_SQL})
SELECT * FROM (
  SELECT 'first' AS "end", (row_number() OVER (ORDER BY term))::INT AS position, term, n FROM c
) WHERE position <= 3
UNION ALL
SELECT * FROM (
  SELECT 'last' AS "end", (row_number() OVER (ORDER BY term DESC))::INT AS position, term, n FROM c
) WHERE position <= 3
"""

COUNTS_ROUNDTRIP_SQL = WORD_COUNT_SQL

LINES_WITH_OFFSETS_SQL = r"""
SELECT doc_id,
       coalesce(sum(strlen(coalesce(text, '')) + 1) OVER (ORDER BY doc_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT AS "offset",
       coalesce(text, '') AS text
FROM text_lines
"""


def _save_and_reload(spark: SparkSession, counts: DataFrame, label: str) -> DataFrame:
    """Save counts in a new output folder of this run and read every part back.

    Each run gets its own folder, and the table ``label`` then leads to it, so the output
    replaces an earlier one without anything being written over or deleted.
    """
    out = new_run_dir(spark, label) + "/counts"
    text_files.write_key_values(counts, out, "term", "n", parts=output_parts(spark))
    named_tables.point_name(spark, label, out, "text", "value STRING")
    return text_files.read_key_values(spark, out)


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every token; save ``term TAB n`` term-sorted parts; return the saved table."""
    corpus = spread(text_lines(spark, data_dir))
    return _save_and_reload(spark, counting.word_count(corpus), "word_count")


def word_count_alpha_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens made only of ASCII letters; save and return like :func:`word_count_job`."""
    corpus = spread(text_lines(spark, data_dir))
    return _save_and_reload(spark, counting.word_count(corpus, alphabetic_only=True), "word_count_alpha")


def bigram_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count adjacent token pairs; save ``w1 w2 TAB n`` term-sorted parts; return them."""
    corpus = spread(text_lines(spark, data_dir))
    return _save_and_reload(spark, counting.bigram_count(corpus), "bigram_count")


def bigram_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bigrams, their total and how many occur once."""
    return counting.count_summary(counting.bigram_count(spread(text_lines(spark, data_dir))))


def bigram_top_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent bigrams, with rank."""
    return counting.top_counts(counting.bigram_count(spread(text_lines(spark, data_dir))), 10)


def bigram_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each token is to follow another, smoothed for pairs that no line holds."""
    return next_word.next_word_model(counting.bigram_count(spread(text_lines(spark, data_dir))))


def vocabulary_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary size, token total and once-seen terms, for all and for alphabetic tokens."""
    corpus = spread(text_lines(spark, data_dir))
    everything = counting.count_summary(counting.word_count(corpus)).select(F.lit("all").alias("variant"), "*")
    alpha = counting.count_summary(counting.word_count(corpus, alphabetic_only=True)).select(
        F.lit("alpha").alias("variant"), "*"
    )
    return everything.unionByName(alpha)


def vocabulary_ends_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last three terms of the word counts in code-point order."""
    return counting.vocabulary_ends(counting.word_count(spread(text_lines(spark, data_dir))), 3)


def counts_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save word counts as several ``term TAB n`` parts and read every part back."""
    corpus = spread(text_lines(spark, data_dir))
    out = new_run_dir(spark, "counts_roundtrip") + "/counts"
    text_files.write_key_values(counting.word_count(corpus), out, "term", "n", parts=max(output_parts(spark), 2))
    return text_files.read_key_values(spark, out)


def lines_with_offsets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the collection as one text file in doc_id order and read it back by byte offset."""
    out = new_run_dir(spark, "lines_with_offsets") + "/collection"
    return offsets.lines_with_offsets(text_lines(spark, data_dir), out)
