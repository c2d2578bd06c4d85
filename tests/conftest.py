"""Shared fixtures: one local Spark session and the folder of the test tables."""

from __future__ import annotations

import os
import sys

import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("lexigraph-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(scratch / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(scratch / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder that holds sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture
def corpus(spark):
    """The five-line collection of the worked examples, ids being byte offsets."""
    lines = ["the white rose", "a red rose and a white rose", "", " pluck the red rose", "o'er 2 roses"]
    rows, offset = [], 0
    for text in lines:
        rows.append((offset, text))
        offset += len(text.encode("utf-8")) + 1
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def as_dict(df, key: str, value: str) -> dict:
    return {r[key]: r[value] for r in df.collect()}
