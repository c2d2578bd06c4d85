"""Retrieval jobs: the batch of postfix Boolean queries against the stored indexes.

The flat postings are built once and stored by term bucket; every search reads the
buckets of its terms.  ``search_packed`` reads the packed index and
``search_wide_rows`` the bucketed term table instead; all three give the same hits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.operators import association, index, passages, phrase_search, search, spelling
from lexigraph.plans.common import numbered, output_parts
from lexigraph.plans.index_jobs import POSTINGS_SQL, saved_packed_index, term_table_name
from lexigraph.plans.text_jobs import TOKENS_SQL
from lexigraph.plans.timeline_jobs import TWEETS_FROM_TSV_SQL
from lexigraph.session import materialize, new_run_dir
from lexigraph.sources import index_store, text_files
from lexigraph.sources.tables import bool_queries, spread, text_lines

# DuckDB tokens of a query.
QUERY_TOKENS_SQL = r"regexp_extract_all(query, '[^ \t\n\x0B\f\r]+')"

QUERY_VALIDATION_SQL = rf"""
WITH q AS (SELECT query_id, {QUERY_TOKENS_SQL} AS tk FROM bool_queries),
u AS (SELECT query_id, unnest(tk) AS tok, unnest(range(1, len(tk) + 1)) AS pos FROM q),
s AS (SELECT query_id, pos, tok IN ('AND', 'OR') AS op,
             sum(CASE WHEN tok IN ('AND', 'OR') THEN -1 ELSE 1 END)
               OVER (PARTITION BY query_id ORDER BY pos) AS depth_after
      FROM u),
a AS (SELECT query_id, bool_and(NOT op OR depth_after + 1 >= 2) AS ok, arg_max(depth_after, pos) AS final
      FROM s GROUP BY query_id)
SELECT q.query_id, len(q.tk)::INT AS tokens,
       coalesce(len(q.tk) > 0 AND a.ok AND a.final = 1, false) AS valid
FROM q LEFT JOIN a USING (query_id)
"""

TERM_LOOKUP_SQL = rf"""
WITH t AS (SELECT DISTINCT unnest({QUERY_TOKENS_SQL}) AS term FROM bool_queries)
SELECT p.term, p.doc_id, p.tf FROM ({POSTINGS_SQL}) p
WHERE p.term IN (SELECT term FROM t WHERE term NOT IN ('AND', 'OR'))
"""

_QUERY_TERMS_SQL = rf"""
SELECT DISTINCT query_id, term FROM (SELECT query_id, unnest({QUERY_TOKENS_SQL}) AS term FROM bool_queries)
WHERE term NOT IN ('AND', 'OR')
"""

SEARCH_AND_SQL = rf"""
WITH qt AS ({_QUERY_TERMS_SQL}),
k AS (SELECT query_id, count(*) AS k FROM qt GROUP BY query_id),
m AS (SELECT qt.query_id, p.doc_id, count(*) AS m FROM qt JOIN ({POSTINGS_SQL}) p USING (term)
      GROUP BY qt.query_id, p.doc_id)
SELECT m.query_id, m.doc_id FROM m JOIN k USING (query_id) WHERE m.m = k.k
"""

SEARCH_OR_SQL = rf"""
WITH qt AS ({_QUERY_TERMS_SQL})
SELECT DISTINCT qt.query_id, p.doc_id FROM qt JOIN ({POSTINGS_SQL}) p USING (term)
"""

SEARCH_BATCH_SQL = rf"""
WITH RECURSIVE
vq AS (SELECT b.query_id, {QUERY_TOKENS_SQL} AS tk FROM bool_queries b
       JOIN ({QUERY_VALIDATION_SQL}) v ON v.query_id = b.query_id WHERE v.valid),
qt AS (SELECT DISTINCT query_id, unnest(tk) AS term FROM vq),
cand AS (SELECT qt.query_id, p.doc_id, list(DISTINCT p.term) AS matched
         FROM qt JOIN ({POSTINGS_SQL}) p ON p.term = qt.term
         WHERE qt.term NOT IN ('AND', 'OR') GROUP BY qt.query_id, p.doc_id),
ev(query_id, doc_id, matched, i, st) AS (
  SELECT query_id, doc_id, matched, 1, []::BOOLEAN[] FROM cand
  UNION ALL
  SELECT ev.query_id, ev.doc_id, ev.matched, ev.i + 1,
         CASE WHEN vq.tk[ev.i] = 'AND'
                THEN list_concat(ev.st[1:len(ev.st) - 2], [ev.st[len(ev.st) - 1] AND ev.st[len(ev.st)]])
              WHEN vq.tk[ev.i] = 'OR'
                THEN list_concat(ev.st[1:len(ev.st) - 2], [ev.st[len(ev.st) - 1] OR ev.st[len(ev.st)]])
              ELSE list_concat(ev.st, [list_contains(ev.matched, vq.tk[ev.i])]) END
  FROM ev JOIN vq ON vq.query_id = ev.query_id
  WHERE ev.i <= len(vq.tk)
)
SELECT ev.query_id, ev.doc_id FROM ev JOIN vq ON vq.query_id = ev.query_id
WHERE ev.i = len(vq.tk) + 1 AND ev.st[1]
"""

PHRASE_SEARCH_SQL = rf"""
WITH t AS MATERIALIZED (SELECT doc_id, {TOKENS_SQL} AS tk FROM text_lines),
p AS (SELECT DISTINCT tk FROM t WHERE len(tk) BETWEEN 2 AND 4),
o AS (SELECT doc_id, i, tk[i:i + k - 1] AS w
      FROM (SELECT doc_id, tk, unnest(range(1, len(tk))) AS i FROM t), (SELECT unnest([2, 3, 4]) AS k)
      WHERE i + k - 1 <= len(tk))
SELECT array_to_string(p.tk, ' ') AS phrase, o.doc_id, count(*) AS n, min(o.i)::INT AS first
FROM o JOIN p ON o.w = p.tk GROUP BY p.tk, o.doc_id
"""

# Tweets as the lines to search, each seq once.
TWEET_ALERTS_SQL = rf"""
WITH text_lines AS MATERIALIZED (SELECT DISTINCT seq AS doc_id, text FROM ({TWEETS_FROM_TSV_SQL}))
SELECT query_id, doc_id AS seq FROM ({SEARCH_BATCH_SQL})
"""

SEARCH_PACKED_SQL = SEARCH_BATCH_SQL
SEARCH_WIDE_ROWS_SQL = SEARCH_BATCH_SQL

SEARCH_DOCUMENTS_SQL = rf"""
SELECT h.query_id, h.doc_id, t.text FROM ({SEARCH_BATCH_SQL}) h JOIN text_lines t ON t.doc_id = h.doc_id
"""

SEARCH_REPORT_SQL = rf"""
SELECT row_number() OVER (ORDER BY query_id NULLS FIRST, kind, doc_id, line)::BIGINT AS line_no, line FROM (
  SELECT query_id, 0 AS kind, NULL::BIGINT AS doc_id, 'Query: ' || coalesce(query, '') AS line FROM bool_queries
  UNION ALL SELECT query_id, 1, doc_id, doc_id || chr(9) || coalesce(text, '') FROM ({SEARCH_DOCUMENTS_SQL})
  UNION ALL SELECT query_id, 2, NULL, '' FROM bool_queries)
"""

SEARCH_RANKED_SQL = rf"""
WITH p AS MATERIALIZED ({POSTINGS_SQL}),
d AS (SELECT term, count(*) AS df FROM p GROUP BY term),
l AS (SELECT doc_id, coalesce(len({TOKENS_SQL}), 0) AS size FROM text_lines),
t AS (SELECT count(*) AS lines, avg(size) AS average FROM l),
b AS (SELECT doc_id, sum(size) AS size FROM l GROUP BY doc_id),
s AS (SELECT h.query_id, h.doc_id,
             sum(ln(1 + (lines - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * size / average))) AS score
      FROM ({SEARCH_BATCH_SQL}) h JOIN ({_QUERY_TERMS_SQL}) q ON q.query_id = h.query_id
      JOIN p ON p.term = q.term AND p.doc_id = h.doc_id JOIN d ON d.term = q.term
      JOIN b ON b.doc_id = h.doc_id CROSS JOIN t GROUP BY h.query_id, h.doc_id)
SELECT query_id, position, doc_id, score FROM (
  SELECT *, (row_number() OVER (PARTITION BY query_id ORDER BY round(score, 12) DESC, doc_id))::INT AS position FROM s
) WHERE position <= 10
"""

SEARCH_SNIPPETS_SQL = rf"""
SELECT h.query_id, h.doc_id,
       CASE WHEN length(t.text) > 80 THEN substring(t.text, 1, 80) || '...' ELSE t.text END AS snippet
FROM ({SEARCH_BATCH_SQL}) h JOIN text_lines t ON t.doc_id = h.doc_id
"""

SEARCH_HIT_COUNTS_SQL = rf"""
WITH h AS (SELECT query_id, count(DISTINCT doc_id) AS n FROM ({SEARCH_BATCH_SQL}) GROUP BY query_id)
SELECT v.query_id, v.valid, CASE WHEN v.valid THEN coalesce(h.n, 0) END::BIGINT AS hits
FROM ({QUERY_VALIDATION_SQL}) v LEFT JOIN h ON h.query_id = v.query_id
"""


def stored_postings(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    """Build the flat postings, store them by term bucket under ``run_dir``, and open the store."""
    out = f"{run_dir}/postings"
    index_store.write_bucketed_postings(index.postings(spread(text_lines(spark, data_dir))), out)
    return index_store.read_index(spark, out)


def _hits(spark: SparkSession, data_dir: str, run_dir: str) -> DataFrame:
    """(block, query_id, doc_id): hits of the batch, in the blocks of their lines."""
    post = stored_postings(spark, data_dir, run_dir)
    return search.block_hits(post, bool_queries(spark, data_dir), search.block_count(text_lines(spark, data_dir)))


def query_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and well-formedness of every postfix query."""
    return search.validate_queries(bool_queries(spark, data_dir))


def term_lookup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings of every distinct term named anywhere in the batch."""
    post = stored_postings(spark, data_dir, new_run_dir(spark, "term_lookup"))
    return search.lookup(post, bool_queries(spark, data_dir))


def search_and_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines holding all terms of each query."""
    post = stored_postings(spark, data_dir, new_run_dir(spark, "search_and"))
    return search.match_all(post, bool_queries(spark, data_dir))


def search_or_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines holding any term of each query."""
    post = stored_postings(spark, data_dir, new_run_dir(spark, "search_or"))
    return search.match_any(post, bool_queries(spark, data_dir))


def search_batch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits of every valid query, listed by query and ascending doc_id."""
    post = stored_postings(spark, data_dir, new_run_dir(spark, "search_batch"))
    return search.sorted_hits(post, bool_queries(spark, data_dir), search.block_count(text_lines(spark, data_dir)))


def phrase_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines holding each phrase that makes up a whole short line, from a stored positional index."""
    out = new_run_dir(spark, "phrase_search") + "/positions"
    corpus = spread(text_lines(spark, data_dir))
    index_store.write_bucketed_postings(phrase_search.positions(corpus), out)
    phrases = materialize(phrase_search.line_phrases(corpus), new_run_dir(spark, "phrase_search") + "/phrases")
    return phrase_search.phrase_hits(index_store.read_index(spark, out), phrases)


def search_packed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits computed from the stored packed index."""
    path = saved_packed_index(spark, data_dir, new_run_dir(spark, "search_packed"))
    queries = bool_queries(spark, data_dir)
    terms = search.bounded_broadcast(search.query_terms(queries).select("term").distinct())
    wanted = index_store.read_index(spark, path).join(terms, "term", "left_semi")
    blocks = search.block_count(text_lines(spark, data_dir))
    return search.block_hits(index.unpack_index(wanted), queries, blocks).drop("block")


def search_wide_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits computed from the bucketed term table of doc->tf maps."""
    name = term_table_name()
    path = new_run_dir(spark, "search_wide_rows") + f"/{name}"
    rows = index.term_rows(index.postings(spread(text_lines(spark, data_dir))))
    index_store.load_term_table(rows, name, path, output_parts(spark))
    queries = bool_queries(spark, data_dir)
    terms = search.bounded_broadcast(search.query_terms(queries).select("term").distinct())
    wanted = index_store.read_term_table(spark, name).join(terms, "term", "left_semi")
    post = wanted.select("term", F.explode("p").alias("doc_id", "tf"))
    return search.block_hits(post, queries, search.block_count(text_lines(spark, data_dir))).drop("block")


def search_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits with their full line text; also prints ``Query:`` blocks of ``doc_id TAB text``."""
    run = new_run_dir(spark, "search_documents")
    hits = _hits(spark, data_dir, run)
    docs = materialize(search.fetch_documents(hits, text_lines(spark, data_dir)), f"{run}/documents")
    report = search.hits_report(bool_queries(spark, data_dir), docs)
    text_files.write_report(report, f"{run}/report", search.REPORT_ORDER)
    return docs


def search_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The printed transcript of the batch, one numbered row per line; also saved as text."""
    run = new_run_dir(spark, "search_report")
    hits = _hits(spark, data_dir, run)
    documents = search.fetch_documents(hits, text_lines(spark, data_dir))
    report = search.hits_report(bool_queries(spark, data_dir), documents)
    lines = numbered(report, search.REPORT_ORDER, f"{run}/lines")
    text_files.write_report(lines, f"{run}/report", ["line_no"])
    return lines.select("line_no", F.col("value").alias("line"))


def search_ranked_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best lines of each query by BM25."""
    post = stored_postings(spark, data_dir, new_run_dir(spark, "search_ranked"))
    return search.ranked_hits(post, bool_queries(spark, data_dir), text_lines(spark, data_dir))


def search_snippets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits with their text cut to 80 characters plus ``...``."""
    hits = _hits(spark, data_dir, new_run_dir(spark, "search_snippets"))
    return search.snippets(hits, text_lines(spark, data_dir))


def search_passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits with the shortest passage that answers the query by itself."""
    hits = _hits(spark, data_dir, new_run_dir(spark, "search_passages"))
    return passages.hit_passages(hits, text_lines(spark, data_dir), bool_queries(spark, data_dir))


def query_repairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three closest terms of the collection for each query term that no line holds."""
    vocabulary = association.doc_freq(spread(text_lines(spark, data_dir)))
    vocabulary = materialize(vocabulary, new_run_dir(spark, "query_repairs") + "/vocabulary")
    return spelling.closest_terms(vocabulary, spelling.unknown_terms(vocabulary, bool_queries(spark, data_dir)))


def search_hit_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct hits per query: 0 when a valid query matches nothing, NULL when invalid."""
    post = stored_postings(spark, data_dir, new_run_dir(spark, "search_hit_counts"))
    return search.count_hits(post, bool_queries(spark, data_dir), search.block_count(text_lines(spark, data_dir)))
