"""Saved layouts read back: graph parts by id range, stripes scores as text, and named outputs."""

from __future__ import annotations

import pytest

from lexigraph.plans import graph_jobs
from lexigraph.sources import named_tables


def test_range_parts_hold_consecutive_ids(spark, small_dir):
    rows = sorted(graph_jobs.graph_partition_range_job(spark, small_dir).collect(), key=lambda r: r.id)
    parts = [r.part for r in rows]
    assert parts == sorted(parts) and set(parts) == set(range(graph_jobs.GRAPH_PARTS))
    assert len({r.id for r in rows}) == len(rows)
    links = graph_jobs.graph_from_adjacency_job(spark, small_dir).count()
    assert sum(len(r.neighbours) for r in rows) == links


def test_a_name_leads_to_the_newest_output_only(spark, tmp_path):
    for run, value in enumerate(("old", "new")):
        spark.createDataFrame([(value,)], "value string").write.text(str(tmp_path / str(run)))
        named_tables.point_name(spark, "newest_output", str(tmp_path / str(run)), "text", "value STRING")
    assert [r.value for r in spark.table("newest_output").collect()] == ["new"]
    assert spark.read.text(str(tmp_path / "0")).count() == 1


def test_a_table_that_owns_its_files_is_never_dropped(spark):
    spark.range(3).write.saveAsTable("owned_numbers")
    with pytest.raises(ValueError):
        named_tables.release_name(spark, "owned_numbers")
    assert spark.table("owned_numbers").count() == 3
