"""The inverted index kept up to date while lines arrive.

Every delivery becomes one segment with the postings of its new lines, laid out by term
bucket, and with their document frequencies.  Earlier lines are never read again: a line
is recognised by its doc_id, and of the stored ids only those in the range of the delivery
are looked at.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexigraph.operators import index
from lexigraph.sources.index_store import write_bucketed_postings
from lexigraph.streaming.segments import read_segments, run_once, segment_writer

LINE_SCHEMA = "doc_id bigint, text string"
POSTING_SCHEMA = "term string, doc_id bigint, tf bigint, bucket int"
FREQUENCY_SCHEMA = "term string, df bigint"


def new_lines(lines: DataFrame, stored_ids: DataFrame) -> DataFrame:
    """The lines whose doc_id is not stored yet, each id once."""
    low, high = lines.agg(F.min("doc_id"), F.max("doc_id")).first()
    near = stored_ids.where(F.col("doc_id").between(low, high))
    return lines.dropDuplicates(["doc_id"]).join(near, "doc_id", "left_anti")


def run_index_stream(
    spark: SparkSession, source: str, checkpoint: str, store: str, files_per_trigger: int | None = None
) -> StreamingQuery:
    """Index every line (doc_id, text) now under ``source`` and stop.

    Calling it again with the same ``checkpoint`` and ``store`` adds what has arrived
    since.  A line delivered again under its doc_id changes nothing; null text is empty.
    """

    def write(batch: DataFrame, folder: Callable[[str], str]) -> None:
        lines = new_lines(batch, read_segments(spark, store, "lines", "doc_id bigint"))
        write_bucketed_postings(index.postings(lines), folder("postings"))
        stored = spark.read.schema(POSTING_SCHEMA).parquet(folder("postings"))
        stored.groupBy("term").agg(F.count("*").alias("df")).write.parquet(folder("frequencies"))
        # Ids in order, so that a range of them is found by file statistics.
        lines.select("doc_id").repartitionByRange("doc_id").sortWithinPartitions("doc_id").write.parquet(folder("lines"))

    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return run_once(reader.parquet(source), checkpoint, segment_writer(store, write))


def read_growing_index(spark: SparkSession, store: str) -> DataFrame:
    """(term, doc_id, tf, bucket): the postings of every line indexed so far."""
    return read_segments(spark, store, "postings", POSTING_SCHEMA)


def current_frequencies(spark: SparkSession, store: str) -> DataFrame:
    """(term, df): the number of lines indexed so far that hold each term."""
    return read_segments(spark, store, "frequencies", FREQUENCY_SCHEMA).groupBy("term").agg(F.sum("df").alias("df"))
