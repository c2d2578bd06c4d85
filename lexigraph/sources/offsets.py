"""Text collections read back keyed by 64-bit byte offset, from one file or from many parts.

A large collection is written as sorted parts, in parallel.  Its offsets are those of the
parts joined end to end, summed up from the lengths of the lines when they are read.

The one-file form is an export for tools that ask for a single file, which one task has to
write.  It is read with Hadoop's ``TextInputFormat``, whose record key is the byte offset of
each line in its file; that file is still split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexigraph.session import checkpointed, target_partitions

_TEXT_INPUT = "org.apache.hadoop.mapreduce.lib.input.TextInputFormat"
_LONG = "org.apache.hadoop.io.LongWritable"
_TEXT = "org.apache.hadoop.io.Text"

OFFSET_SCHEMA = T.StructType(
    [T.StructField("offset", T.LongType(), False), T.StructField("text", T.StringType(), True)]
)


def write_single_text(corpus: DataFrame, path: str, order: str = "doc_id", mode: str = "errorifexists") -> None:
    """Write every line's text (NULL as empty) followed by a newline, in ``order``, as one file.

    One file can only be written by one task, and that task sorts the lines itself, so
    their order doesn't depend on how shuffled blocks arrive.
    """
    (
        corpus.select(order, F.coalesce(F.col("text"), F.lit("")).alias("value"))
        .repartition(1)
        .sortWithinPartitions(order)
        .select("value")
        .write.mode(mode)
        .text(path)
    )


def read_lines_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read text lines keyed by the 0-based byte offset of their first byte: (offset, text)."""
    rdd = spark.sparkContext.newAPIHadoopFile(path, _TEXT_INPUT, _LONG, _TEXT)
    return spark.createDataFrame(rdd, OFFSET_SCHEMA)


def write_text_parts(corpus: DataFrame, path: str, parts: int, order: str = "doc_id") -> None:
    """Write every line's text (NULL as empty) followed by a newline into ``parts`` sorted parts.

    Each part holds the next range of ``order``, in a folder ``part=N`` below ``path``.  Texts
    must not contain newlines.
    """
    lines = corpus.select(order, F.coalesce("text", F.lit("")).alias("value"))
    ranged = lines.repartitionByRange(parts, order).withColumn("part", F.spark_partition_id())
    ranged = ranged.sortWithinPartitions("part", order).select("value", "part")
    ranged.write.partitionBy("part").option("lineSep", "\n").text(path)


def read_text_parts(spark: SparkSession, path: str) -> DataFrame:
    """(offset, text) of :func:`write_text_parts` output, as if its parts were one file.

    The lines of a file block are summed in one task, and blocks have a fixed size.  Only the
    lengths of whole blocks, one row each, are summed over the collection.
    """
    block = ["part", "file", "start"]
    lines = spark.read.schema("value string, part int").option("lineSep", "\n").text(path).select(
        "part",
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("text"),
        (F.octet_length("value") + 1).cast("bigint").alias("bytes"),
    )
    earlier = Window.orderBy(*block).rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy(*block).agg(F.sum("bytes").alias("total"))
    blocks = blocks.select(*block, F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    above = Window.partitionBy(*block).orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    within = lines.withColumn("within", F.coalesce(F.sum("bytes").over(above), F.lit(0)))
    return within.join(blocks, block).select((F.col("before") + F.col("within")).alias("offset"), "text")


def expected_offsets(corpus: DataFrame, order: str = "doc_id") -> DataFrame:
    """Byte offset each line will have in a one-file write ordered by ``order``.

    offset = sum over earlier lines of (UTF-8 byte length + 1).  A distributed prefix
    sum: range-partition on the order key, total each partition, turn the (one row per
    partition) totals into starting offsets, then run the sum inside each partition.
    """
    spark = corpus.sparkSession
    sized = corpus.select(
        F.col(order).alias("_key"),
        (F.octet_length(F.coalesce(F.col("text"), F.lit(""))) + 1).cast("bigint").alias("_bytes"),
    )
    ranged = checkpointed(
        sized.repartitionByRange(target_partitions(spark), "_key").withColumn("_part", F.spark_partition_id())
    )
    totals = ranged.groupBy("_part").agg(F.sum("_bytes").alias("_total"))
    starts = totals.select(
        "_part",
        F.coalesce(
            F.sum("_total").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_start"),
    )
    within = Window.partitionBy("_part").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    return ranged.join(F.broadcast(starts), "_part").select(
        F.col("_key").alias(order),
        (F.col("_start") + F.coalesce(F.sum("_bytes").over(within), F.lit(0))).alias("offset"),
    )


def lines_with_offsets(corpus: DataFrame, path: str) -> DataFrame:
    """Write ``corpus`` as one text file at ``path`` and read it back keyed by offset.

    Returns (doc_id, offset, text): each input line's id, the byte position of its
    first byte in the new file, and the text as read (empty for NULL).
    """
    spark = corpus.sparkSession
    write_single_text(corpus, path)
    read = read_lines_with_offsets(spark, path)
    return expected_offsets(corpus).join(read, "offset").select("doc_id", "offset", "text")
