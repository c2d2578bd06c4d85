"""The hourly stream: closed hours are emitted once, open ones read from state, restarts lose nothing."""

from __future__ import annotations

import datetime as dt
from lexigraph.streaming import hourly

T = "\t"


def records(start_seq, hours):
    # Made-up tweet records: one per (day, hour) pair, all in January 2011.
    at = dt.datetime(2011, 2, 1)
    out = []
    for i, (day, hour, text) in enumerate(hours):
        seq = start_seq + i
        out.append((seq, at, f"{seq}{T}u{T}Mon Jan {day:02d} {hour:02d}:10:00 +0000 2011{T}{text}"))
    return out


def test_records_up_to_48_hours_late_count(spark, tmp_path):
    # Made-up records: after 27 January 10:30, one is 47 h 40 min late and one exactly 48 h.
    at, schema = dt.datetime(2011, 2, 1), "seq bigint, received_at timestamp, raw string"
    times = ["27 10:30", "25 10:50", "25 10:30"]
    landing, checkpoint, store = tmp_path / "in", str(tmp_path / "ck"), str(tmp_path / "store")
    for seq, time in enumerate(times):
        row = (seq, at, f"{seq}{T}u{T}Mon Jan {time}:00 +0000 2011{T}x")
        spark.createDataFrame([row], schema).write.parquet(str(landing / f"c{seq}"))
        hourly.run_hourly_stream(spark, f"{landing}/*", checkpoint, store)
    got = {r.hour_label: r.n for r in hourly.read_hourly_store(spark, store, checkpoint).collect()}
    assert got == {"1/27 10": 1, "1/25 10": 2}


def test_seqs_of_a_backlog_are_kept_on_disk(spark, tmp_path):
    landing, checkpoint, store = tmp_path / "in", str(tmp_path / "ck"), str(tmp_path / "store")
    rows = records(0, [(27, 1, "x"), (27, 2, "y")])
    spark.createDataFrame(rows, "seq bigint, received_at timestamp, raw string").write.parquet(str(landing / "c0"))
    before = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    query = hourly.run_hourly_stream(spark, f"{landing}/*", checkpoint, store)
    metrics = [op.customMetrics for op in query.lastProgress.stateOperators]
    assert metrics and all(any(name.startswith("rocksdb") for name in m) for m in metrics)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass") == before
