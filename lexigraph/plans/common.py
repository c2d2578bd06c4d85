"""Helpers shared by the end-to-end jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexigraph.session import materialize


def output_parts(spark: SparkSession) -> int:
    """Number of part files for a saved output: the session's shuffle parallelism."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "8"))


def numbered(df: DataFrame, order: list[str], path: str) -> DataFrame:
    """``df`` with a column line_no, from 1 without gaps in the order of the columns ``order``.

    The rows are sorted into parts saved at ``path`` and numbered within each; only the
    sizes of the parts are summed in one task.
    """
    # The lower 33 bits of this id count the rows of a partition.
    at = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    sorted_parts = df.repartitionByRange(output_parts(df.sparkSession), *order).sortWithinPartitions(*order)
    parts = materialize(sorted_parts.select("*", F.spark_partition_id().alias("_part"), at.alias("_at")), path)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy("_part").count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    line_no = (F.col("_start") + F.col("_at") + 1).alias("line_no")
    return parts.join(F.broadcast(starts), "_part").select(line_no, *df.columns)
