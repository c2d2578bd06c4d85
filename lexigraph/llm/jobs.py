"""Corpus jobs: each applies one operator to its whole table and returns a digest of the result.

Tokenizer files are looked up in the folder that the environment variable TOKENIZER_DIR
names, unless a path is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm import chat, contamination, jaccard, licenses, main_text, packing, phrases, quality, repeats, secret_scan, simhash, token_files
from lexigraph.session import new_run_dir
from lexigraph.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, one row per piece."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back and check-sum every document's ids."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(docs, tokenizer_file("word_bpe_49k.json"), path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def chat_examples_job(conversations: DataFrame) -> DataFrame:
    """Format conversations as training examples and summarise what the examples hold."""
    return chat.chat_digests(chat.chat_examples(conversations))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents", "doc_id", "text"))


def similar_groups_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return jaccard.similar_groups(read_table(spark, data_dir, "documents", "doc_id", "text"))


def top_phrases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    return phrases.top_phrases(read_table(spark, data_dir, "documents", "lang", "text"))


def license_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels and phrase places of every document."""
    return licenses.license_labels(read_table(spark, data_dir, "documents", "doc_id", "text"))


def secret_spans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind and the place of each."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    return secret_scan.span_digest(secret_scan.secret_spans(docs))


def benchmark_hits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    hits = contamination.benchmark_hits(docs, read_table(spark, data_dir, "benchmark", "item_id", "text"))
    return hits.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "n_near",
    )


def quality_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether it is kept."""
    return quality.quality_verdicts(read_table(spark, data_dir, "documents", "doc_id", "text", "lang", "source"))


def main_texts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.main_texts(read_table(spark, data_dir, "pages", "page_id", "url", "html"))


def repeated_bytes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without byte strings that occur more than once."""
    cut = repeats.without_repeats(read_table(spark, data_dir, "documents", "doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
