"""Stores for indexes: a term-sorted Parquet index and a bucketed term table.

* The sorted index is range-partitioned on ``term`` and sorted within each file, so
  every file and row group covers a narrow term range; Parquet min/max statistics
  then let an equality or IN filter on ``term`` skip everything else.
* Bucketed postings are partitioned into folders by a hash of the term.  A join with
  query terms on (bucket, term) lets Spark skip the folders of all other terms.
* The term table is a catalog table bucketed and sorted by ``term``; a lookup by
  term reads only the matching bucket.  Loading drops and recreates the table
  over a new folder, so no load deletes files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.sources.named_tables import release_name


#: Folders of a bucketed index.  A lookup of few terms reads about as many of them.
TERM_BUCKETS = 32


def term_bucket(term: Column) -> Column:
    return F.pmod(F.hash(term), F.lit(TERM_BUCKETS)).cast("int")


def write_bucketed_postings(post: DataFrame, path: str) -> None:
    """Write postings in one folder per term bucket, each file sorted by term and doc_id.

    Postings of a frequent term spread over many files of their bucket.
    """
    keyed = post.withColumn("bucket", term_bucket(F.col("term")))
    order = ["bucket", "term", "doc_id"]
    keyed.repartitionByRange(*order).sortWithinPartitions(*order).write.partitionBy("bucket").parquet(path)


def write_sorted_index(df: DataFrame, path: str, parts: int = 8, keys: tuple[str, ...] = ("term",), mode: str = "errorifexists") -> None:
    """Write ``df`` to ``path`` in ``parts`` Parquet files, ordered and partitioned by ``keys``.

    With more keys than the term, the postings of a frequent term spread over many files.
    """
    df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys).write.mode(mode).parquet(path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read every part of a stored index."""
    return spark.read.parquet(path)


def load_term_table(df: DataFrame, name: str, path: str, buckets: int = 8) -> str:
    """Drop the table ``name`` if it exists, then recreate it from ``df`` under ``path``.

    The table is bucketed and sorted by ``term`` so that reading one term touches a
    single bucket.  Every load writes a new folder below ``path`` and points the
    table at it, so a load never deletes files; returns that folder.
    """
    spark = df.sparkSession
    location = f"{path.rstrip('/')}/load-{uuid.uuid4().hex}"
    release_name(spark, name)
    # Hash-partitioning on the bucket key first gives one file per bucket, not one per
    # bucket and task.
    (
        df.repartition(buckets, "term")
        .write.mode("errorifexists")
        .bucketBy(buckets, "term")
        .sortBy("term")
        .option("path", location)
        .saveAsTable(name)
    )
    return location


def read_term_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)
