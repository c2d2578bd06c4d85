"""Hourly tweet counts kept up to date while the log is read as a stream.

The stream is a folder of Parquet files with the tweet-log schema, read in
arrival order.  Records are parsed as in the batch job (four fields, a valid time,
23 January to 8 February), then:

* event time is the tweet's own hour (month, day and hour of its time field; the
  year field is ignored, so a fixed reference year orders the hours);
* the watermark trails the largest event hour seen by ``LATENESS``: a record up
  to that far behind still counts, and state older than that is dropped;
* a seq delivered again is dropped by streaming de-duplication on (seq, hour).  The seqs
  of a large backlog are kept by RocksDB on disk, so no task holds its share of them in memory;
* counts are kept per hour in the state store.  In append mode an hour is emitted
  once, when the watermark passes it and no record can join it any more: every
  micro-batch hands the hours it closed to ``foreachBatch``, which writes them
  under ``store/batch_id=N``.  A replayed batch id that is already stored is
  skipped, so a restart from the checkpoint loses and double-counts nothing, and
  nothing stored is ever rewritten.

The current series is the closed hours of the store together with the hours still
open, whose running counts are read from the query's state with Spark's state
store data source.  An hour is in exactly one of the two.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from lexigraph.functions.tweet_time import day_number, hour_label, hour_number, month_number, time_ok
from lexigraph.operators.timeline import in_range, mentions

# Records count up to 48 hours late.  The watermark runs on whole hours, and rows at the
# watermark are dropped, so it stays one hour further back.
LATENESS = "49 hours"
_STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKS_DB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Year used to place month/day/hour on a time line; the time field's year is ignored.
REFERENCE_YEAR = 2000

TWEET_LOG_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("raw", T.StringType()),
    ]
)


# Rows the stream writes to its store: one per closed hour, tagged with the batch.
STORE_SCHEMA = "hour_label string, month int, day int, hour int, n bigint, batch_id bigint"


def tweet_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the tweet-log files under ``path`` (a folder or glob), oldest first.

    ``files_per_trigger`` caps the files of one micro-batch; without it a trigger takes
    the whole backlog, so the order of files written together does not matter.
    """
    reader = spark.readStream.schema(TWEET_LOG_SCHEMA)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def hourly_stream_counts(log: DataFrame, keywords: list[str] | None = None) -> DataFrame:
    """Streaming (hour_label, month, day, hour, n) for the stream ``log``."""
    fields = F.split(F.rtrim("raw", F.lit("\t")), "\t", -1)
    rec = log.select("seq", fields.alias("f")).where(F.size("f") == 4)
    rec = rec.select("seq", F.get(F.col("f"), 2).alias("time"), F.get(F.col("f"), 3).alias("text")).where(
        time_ok(F.col("time"))
    )
    ev = rec.select(
        "seq",
        "text",
        month_number(F.col("time")).alias("month"),
        day_number(F.col("time")).alias("day"),
        hour_number(F.col("time")).alias("hour"),
    ).where(in_range(F.col("month"), F.col("day")))
    if keywords:
        ev = ev.where(mentions(F.col("text"), keywords))
    ev = ev.withColumn(
        "event_hour",
        F.try_make_timestamp(
            F.lit(REFERENCE_YEAR), F.col("month"), F.col("day"), F.col("hour"), F.lit(0), F.lit(0), F.lit("UTC")
        ),
    ).where(F.col("event_hour").isNotNull())
    once = ev.withWatermark("event_hour", LATENESS).dropDuplicates(["seq", "event_hour"])
    return once.groupBy("event_hour", "month", "day", "hour").agg(F.count(F.lit(1)).alias("n")).select(
        hour_label(F.col("month"), F.col("day"), F.col("hour")).alias("hour_label"), "month", "day", "hour", "n"
    )


def _store_writer(store: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        try:
            done = spark.read.schema(STORE_SCHEMA).parquet(f"{store}/batch_id={batch_id}").inputFiles()
        except AnalysisException:
            done = []
        if done:
            # A replayed batch whose rows an earlier attempt already committed.
            return
        (
            # The few hours that a batch closes go to one file, which is there whole or not at all.
            batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .coalesce(1)
            .write.mode("append")
            .partitionBy("batch_id")
            .parquet(store)
        )

    return write


def run_hourly_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    store: str,
    keywords: list[str] | None = None,
    files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Process every file now under ``source`` and stop; progress is kept in ``checkpoint``.

    Calling it again with the same ``checkpoint`` and ``store`` resumes where the last
    run stopped.
    """
    counts = hourly_stream_counts(tweet_stream(spark, source, files_per_trigger), keywords)
    writer = counts.writeStream.outputMode("append").foreachBatch(_store_writer(store))
    before = spark.conf.get(_STATE_PROVIDER)
    # A query takes this setting over when it starts; a resumed one keeps that of its checkpoint.
    spark.conf.set(_STATE_PROVIDER, _ROCKS_DB)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(_STATE_PROVIDER, before)
    query.awaitTermination()
    return query


def _open_hours(spark: SparkSession, checkpoint: str) -> DataFrame:
    """(hour_label, n, month, day, hour) held in the aggregation state of the last batch."""
    meta = spark.read.format("state-metadata").load(checkpoint)
    ops = [r["operatorId"] for r in meta.where(F.col("operatorName") == "stateStoreSave").select("operatorId").collect()]
    if not ops:
        return spark.createDataFrame([], "hour_label string, n bigint, month int, day int, hour int")
    state = spark.read.format("statestore").option("operatorId", ops[0]).load(checkpoint)
    # The aggregation keeps one buffer field, the running count.
    count_field = state.schema["value"].dataType.fields[0].name
    return state.select(
        hour_label(F.col("key.month"), F.col("key.day"), F.col("key.hour")).alias("hour_label"),
        F.col("value").getField(count_field).cast("bigint").alias("n"),
        F.col("key.month").alias("month"),
        F.col("key.day").alias("day"),
        F.col("key.hour").alias("hour"),
    )


def read_hourly_store(spark: SparkSession, store: str, checkpoint: str) -> DataFrame:
    """(hour_label, n, month, day, hour): closed hours from the store, open ones from the state."""
    closed = spark.read.schema(STORE_SCHEMA).parquet(store).select("hour_label", F.col("n").cast("bigint").alias("n"), "month", "day", "hour")
    return closed.unionByName(_open_hours(spark, checkpoint))
