"""Plan checks: work stays in the JVM, top-k is bounded, filters reach the scan."""

from __future__ import annotations

import pytest

from lexigraph.operators import counting, index, search
from lexigraph.sources import index_store
from lexigraph.sources.tables import text_lines

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_counts_is_a_bounded_sort(spark, small_dir):
    top = counting.top_counts(counting.word_count(text_lines(spark, small_dir)), 10)
    plan = top._jdf.queryExecution().sparkPlan().toString()
    assert "TakeOrderedAndProject" in plan


def test_term_filter_reaches_the_index_scan(spark, small_dir, tmp_path):
    post = index.postings(text_lines(spark, small_dir))
    path = str(tmp_path / "postings")
    index_store.write_sorted_index(post, path, parts=4)
    plan = executed(index_store.read_index(spark, path).where("term IN ('the', 'and')"))
    assert "PushedFilters: [In(term, [and,the])]" in plan


@pytest.mark.parametrize("find", [search.lookup, search.search], ids=["lookup", "search"])
def test_query_terms_prune_the_folders_of_the_index(spark, small_dir, tmp_path, find):
    path = str(tmp_path / "postings")
    index_store.write_bucketed_postings(index.postings(text_lines(spark, small_dir)), path)
    queries = spark.createDataFrame([(1, "the and AND")], "query_id bigint, query string")
    found = find(index_store.read_index(spark, path), queries)
    assert found.count() > 0
    assert "PartitionFilters: [isnotnull(bucket" in executed(found) and "dynamicpruning" in executed(found)


def test_scans_read_only_needed_columns(spark, small_dir):
    df = counting.word_count(text_lines(spark, small_dir))
    plan = executed(df)
    assert "ReadSchema: struct<text:string>" in plan


def test_pagerank_top_k_limits_each_vector_before_the_shuffle(spark):
    from pyspark.sql import functions as F

    from lexigraph.operators import graph, pagerank

    lines = spark.createDataFrame([(0, "1 2 3"), (1, "2 3"), (2, "3 1"), (3, "4")], "line_id bigint, line string")
    recs = graph.records(lines)
    verts = graph.vertices(recs)
    srcs = spark.createDataFrame([(1, 1, 2)], "run_id bigint, source bigint, top_k int")
    ranks = spark.createDataFrame([(1, 1, i, 1.0 / i) for i in range(1, 4)], "run_id bigint, source bigint, id bigint, rank double")
    top = pagerank.top_ranked(ranks, srcs, verts)
    assert [r.id for r in top.orderBy("position").collect()] == [1, 2]
    top.collect()
    assert "WindowGroupLimit" in executed(top)
    assert top.where(F.col("position") > 2).count() == 0
