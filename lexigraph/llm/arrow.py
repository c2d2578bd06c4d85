"""Arrow helpers: run library functions on executors and build their record batches."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<bigint>": pa.list_(pa.int64()),
    "array<int>": pa.list_(pa.int32()),
    "array<string>": pa.list_(pa.string()),
}

_shipped: set[str] = set()


def ship_package(df: DataFrame) -> None:
    """Send this package to the executors, once per application, so none needs it installed."""
    sc = df.sparkSession.sparkContext
    if sc.applicationId not in _shipped:
        package = Path(__file__).resolve().parent.parent
        archive = shutil.make_archive(f"{tempfile.mkdtemp()}/{package.name}", "zip", package.parent, package.name)
        sc.addPyFile(archive)
        _shipped.add(sc.applicationId)


def map_arrow(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` with a function of this package."""
    ship_package(df)
    return df.mapInArrow(function, schema)


def rows_to_batch(rows: Iterable[tuple], schema: str) -> pa.RecordBatch:
    """One record batch of the rows, which may be none, for a schema such as ``id bigint, text string``."""
    names, kinds = zip(*(field.split(" ") for field in schema.split(", ")))
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, ARROW_TYPES[k]) for c, k in zip(columns, kinds)], names)
