"""Catalog names that always lead to the newest output of a job.

Every run writes a new folder.  The name is an external table, so pointing it at another
folder deletes no files.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def release_name(spark: SparkSession, name: str) -> None:
    """Take ``name`` off the folder it leads to; a table that owns its files is an error."""
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} is not an external table; dropping it would delete its data")
        spark.sql(f"DROP TABLE {name}")


def point_name(spark: SparkSession, name: str, path: str, source: str, schema: str) -> None:
    """Make ``name`` lead to the files at ``path``, in place of any earlier folder."""
    release_name(spark, name)
    spark.sql(f"CREATE TABLE {name} ({schema}) USING {source} LOCATION '{path}'")
