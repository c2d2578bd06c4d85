"""Readers for the five raw inputs, each a Parquet table in a data folder.

Each reader selects only the columns its jobs use so that the Parquet scan prunes
the rest.  Inputs that land in fewer partitions than the cluster has cores are
spread with a round-robin repartition; large inputs are left as the scan splits
them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexigraph.session import target_partitions


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin repartition only when the scan gives fewer partitions than cores."""
    want = target_partitions(df.sparkSession)
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text collection: (doc_id BIGINT, text STRING), one line per row."""
    return read_table(spark, data_dir, "text_lines", "doc_id", "text")


def bool_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postfix Boolean queries: (query_id BIGINT, query STRING)."""
    return read_table(spark, data_dir, "bool_queries", "query_id", "query")


def adjacency_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Graph records ``node nbr nbr ...``: (line_id BIGINT, line STRING)."""
    return read_table(spark, data_dir, "adjacency_lines", "line_id", "line")


def ppr_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank requests: (run_id, sources, iterations, top_k)."""
    return read_table(spark, data_dir, "ppr_runs", "run_id", "sources", "iterations", "top_k")


def tweet_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered tweet log: (seq BIGINT, received_at TIMESTAMP, raw STRING)."""
    return read_table(spark, data_dir, "tweet_log", "seq", "received_at", "raw")
