"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in sorted(os.listdir(data_dir)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{data_dir}/{name}')")
    con.execute("SET TimeZone = 'UTC'")
    return con


def _norm(v, sql: bool = False):
    """A comparable, hashable form: floats to 9 decimals, structs as tuples, maps as sorted pairs."""
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 9)
    if isinstance(v, dict):
        if sql and all(isinstance(k, str) for k in v):
            # DuckDB returns a struct as a dict in field order.
            return tuple(_norm(x, sql) for x in v.values())
        return tuple(sorted((_norm(k, sql), _norm(x, sql)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, sql) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, sql) for x in v)
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(con, sql: str) -> tuple[list[str], list]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(_norm(x, sql=True) for x in r) for r in cur.fetchall()), key=repr)
