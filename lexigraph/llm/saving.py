"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lexigraph.session import new_run_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a new folder and read back.

    Lost executors cost nothing that is saved, and Spark knows the exact size of what it
    reads, so it broadcasts the table in a join only if it is small.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
