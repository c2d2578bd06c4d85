"""The growing index and the standing queries: every delivery counts once, restarts included."""

from __future__ import annotations

import datetime as dt

import pytest

from lexigraph.operators import index
from lexigraph.streaming import growing_index

# Made-up lines; ids 40 and 50 have the same text.
LINES = [(0, "a b a"), (10, None), (20, ""), (30, "b  c"), (40, "a"), (50, "a"), (60, "c\tb a")]


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("cuts", [[7], [1, 3, 4], [2, 2, 7]])
def test_growing_index_equals_postings_however_lines_are_cut(spark, tmp_path, cuts):
    landing, checkpoint, store = tmp_path / "in", str(tmp_path / "ck"), str(tmp_path / "store")
    begin = 0
    for number, end in enumerate([*cuts, 7]):
        # Each delivery repeats the line before it.
        part = LINES[max(begin - 1, 0) : end] or LINES[:1]
        spark.createDataFrame(part + part[:1], growing_index.LINE_SCHEMA).write.parquet(str(landing / f"d{number}"))
        growing_index.run_index_stream(spark, f"{landing}/*", checkpoint, store)
        so_far = index.postings(spark.createDataFrame(LINES[: max(end, 1)], growing_index.LINE_SCHEMA))
        assert rows(growing_index.read_growing_index(spark, store).select("term", "doc_id", "tf")) == rows(so_far)
        assert rows(growing_index.current_frequencies(spark, store)) == rows(so_far.groupBy("term").count())
        begin = end
