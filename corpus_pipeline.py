"""From raw documents to packed training sequences.

Each stage gets the documents that the stage before it kept, in the columns of the table
``documents``, and the folder of the other tables.  Only the last stage returns something
else: the pieces of the documents with their places in the training sequences.

Documents are told apart by all their columns, so different texts under one id, or without
an id, are judged each.  Rows that are equal in every column are copies of one document.
An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm import contamination, packing, quality, secret_scan, simhash
from lexigraph.llm.jobs import tokenizer_file
from lexigraph.llm.saving import saved
from lexigraph.sources.tables import read_table


def _with_row_key(docs: DataFrame) -> DataFrame:
    """``docs`` with a column _row that tells rows with different contents apart."""
    # Nulls leave the hash as it is, so their places are hashed too.
    return docs.withColumn("_row", F.xxhash64(*docs.columns, *(F.col(c).isNull() for c in docs.columns)))


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fail the quality rules or stand out from their language and source."""
    rows = _with_row_key(docs)
    verdicts = quality.quality_verdicts(rows.withColumn("doc_id", F.col("_row")))
    good = verdicts.where("kept").select(F.col("doc_id").alias("_row"))
    return rows.join(good, "_row", "left_semi").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near-duplicates, keep the document with the smallest id; null ids come last."""
    rows = _with_row_key(docs)
    groups = simhash.near_duplicates(rows.withColumn("doc_id", F.col("_row")))
    members = groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")
    chosen = saved(members.groupBy("component_id").agg(first).select("first._row"), "group-firsts")
    return rows.join(chosen, "_row", "left_semi").dropDuplicates(["_row", "doc_id"]).select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    hits = contamination.benchmark_hits(docs, read_table(spark, sf_dir, "benchmark", "item_id", "text"))
    return hits.where("n_hit = 0").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret by a mark; n_chars follows the new text."""
    found = secret_scan.secret_spans(docs)
    masked = found.withColumn("text", secret_scan.redacted(F.col("text"), F.col("spans")))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), plain_controls=True)


STAGES = [
    ("quality rules", keep_good_texts),
    ("simhash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_texts),
    ("secret scans", mask_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is saved before the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
