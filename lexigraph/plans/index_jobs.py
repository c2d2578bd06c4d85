"""Index-building jobs over ``text_lines``: postings, posting lists, packed and wide layouts.

The builders save what a retrieval job reads later: the posting lists and the
packed index as term-sorted Parquet (a term is found from file and row-group
statistics, without a full scan), and the wide rows as a catalog table bucketed
by term.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lexigraph.operators import index
from lexigraph.plans.common import output_parts
from lexigraph.plans.text_jobs import TOKENS_SQL
from lexigraph.session import materialize, new_run_dir
from lexigraph.sources import index_store
from lexigraph.sources.tables import spread, text_lines

POSTINGS_SQL = rf"""
SELECT term, doc_id, count(*)::BIGINT AS tf
FROM (SELECT doc_id, unnest({TOKENS_SQL}) AS term FROM text_lines)
GROUP BY term, doc_id
"""

INVERTED_INDEX_SQL = rf"""
SELECT term, count(*)::BIGINT AS df,
       list(struct_pack(doc_id := doc_id, tf := tf) ORDER BY doc_id) AS postings
FROM ({POSTINGS_SQL}) GROUP BY term
"""

INDEX_BLOCKS_SQL = rf"""
SELECT term, (doc_id >> {index.INDEX_BLOCK_BITS})::BIGINT AS block, count(*)::BIGINT AS df,
       list(struct_pack(doc_id := doc_id, tf := tf) ORDER BY doc_id) AS postings
FROM ({POSTINGS_SQL}) GROUP BY term, block
"""

INDEX_WIDE_ROWS_SQL = rf"""
SELECT term, map_from_entries(list(struct_pack(k := doc_id, v := tf) ORDER BY doc_id)) AS p
FROM ({POSTINGS_SQL}) GROUP BY term
"""

INDEX_GAPS_SQL = rf"""
SELECT term, doc_id,
       doc_id - coalesce(lag(doc_id) OVER (PARTITION BY term ORDER BY doc_id), 0) AS gap, tf
FROM ({POSTINGS_SQL})
"""

INDEX_PACKED_SQL = rf"""
SELECT term, list_concat([count(*)::BIGINT], flatten(list([gap, tf] ORDER BY doc_id))) AS packed
FROM ({INDEX_GAPS_SQL}) GROUP BY term
"""

INDEX_UNPACKED_SQL = POSTINGS_SQL

INDEX_STATS_SQL = rf"""
WITH p AS ({INDEX_PACKED_SQL}),
     v AS (SELECT unnest(packed) AS v FROM p)
SELECT (SELECT count(*) FROM p)::BIGINT AS terms,
       (SELECT coalesce(sum(packed[1]), 0) FROM p)::BIGINT AS postings,
       (SELECT count(*) FROM v)::BIGINT AS ints,
       (SELECT 8 * count(*) FROM v)::BIGINT AS fixed_bytes,
       (SELECT coalesce(sum(CASE WHEN v <= 127 THEN 1
                                 WHEN v < 256 THEN 2 WHEN v < 65536 THEN 3 WHEN v < 16777216 THEN 4
                                 WHEN v < 4294967296 THEN 5 WHEN v < 1099511627776 THEN 6
                                 WHEN v < 281474976710656 THEN 7 WHEN v < 72057594037927936 THEN 8
                                 ELSE 9 END), 0) FROM v)::BIGINT AS vint_bytes
"""

INDEX_ROUNDTRIP_SQL = INDEX_PACKED_SQL
TERM_TABLE_ROUNDTRIP_SQL = INDEX_WIDE_ROWS_SQL


def flat_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return index.postings(spread(text_lines(spark, data_dir)))


def postings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term frequency of each term in each line."""
    return flat_postings(spark, data_dir)


def inverted_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting lists with df; saved partitioned and sorted by term, returned from the save."""
    out = new_run_dir(spark, "inverted_index") + "/index"
    index_store.write_sorted_index(index.inverted_index(flat_postings(spark, data_dir)), out, output_parts(spark))
    return index_store.read_index(spark, out)


def index_blocks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting lists cut into doc-id blocks; saved sorted by term and block, returned from the save."""
    out = new_run_dir(spark, "index_blocks") + "/index"
    blocks = index.blocked_index(flat_postings(spark, data_dir))
    blocks.repartitionByRange(output_parts(spark), "term", "block").sortWithinPartitions("term", "block").write.parquet(out)
    return index_store.read_index(spark, out)


def term_table_name() -> str:
    """A table name unique to one load, so concurrent runs never replace each other's table."""
    return f"term_rows_{uuid.uuid4().hex[:12]}"


def index_wide_rows_job(spark: SparkSession, data_dir: str, table: str = "term_rows") -> DataFrame:
    """Load one doc->tf map per term into the bucketed ``table``, replacing it, and read it back."""
    path = new_run_dir(spark, "index_wide_rows") + f"/{table}"
    index_store.load_term_table(index.term_rows(flat_postings(spark, data_dir)), table, path, output_parts(spark))
    return index_store.read_term_table(spark, table)


def saved_packed_index(spark: SparkSession, data_dir: str, run_dir: str) -> str:
    """Build the packed index and store it sorted by term under ``run_dir``; return its path."""
    out = f"{run_dir}/packed"
    index_store.write_sorted_index(index.packed_index(flat_postings(spark, data_dir)), out, output_parts(spark))
    return out


def index_packed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """[df, gap, tf, ...] per term, stored sorted by term for lookup."""
    path = saved_packed_index(spark, data_dir, new_run_dir(spark, "index_packed"))
    return index_store.read_index(spark, path)


def index_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each posting with its doc-id gap from the term's previous posting."""
    return index.gap_encode(flat_postings(spark, data_dir))


def index_unpacked_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat postings restored from the stored packed index."""
    path = saved_packed_index(spark, data_dir, new_run_dir(spark, "index_unpacked"))
    return index.unpack_index(index_store.read_index(spark, path))


def index_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms, postings and payload sizes of the packed index."""
    post = materialize(flat_postings(spark, data_dir), new_run_dir(spark, "index_stats") + "/postings")
    return index.index_stats(post)


def index_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the packed index by term in several parts and read every part back."""
    path = saved_packed_index(spark, data_dir, new_run_dir(spark, "index_roundtrip"))
    return index_store.read_index(spark, path)


def term_table_roundtrip_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the term table twice (drop and recreate) and read it back."""
    name = term_table_name()
    path = new_run_dir(spark, "term_table_roundtrip") + f"/{name}"
    rows = index.term_rows(flat_postings(spark, data_dir))
    index_store.load_term_table(rows, name, path, output_parts(spark))
    index_store.load_term_table(rows, name, path, output_parts(spark))
    return index_store.read_term_table(spark, name)
