"""Adjacency parsing, graph reports and multi-source personalized PageRank."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexigraph.operators import graph, pagerank

LINES = ["1 2 3", "2 3 9", "3 1 4 4", "4"]


def adjacency(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string")


def sources(spark, rows):
    return spark.createDataFrame(rows, "run_id bigint, source bigint")


def prepared(spark, lines=LINES):
    recs = graph.records(adjacency(spark, lines))
    verts = graph.vertices(recs)
    return recs, verts, pagerank.prepare_graph(recs, verts)


def ranks_of(state, run_id, source):
    return {r.id: r.rank for r in state.where((F.col("run_id") == run_id) & (F.col("source") == source)).collect()}


def test_parse_and_stats(spark):
    recs = graph.records(adjacency(spark, LINES))
    stats = graph.graph_stats(graph.vertices(recs)).collect()[0]
    assert (stats.nodes, stats.edges, stats.nodes_with_out_edges) == (4, 7, 3)
    missing = {r.id: r.links for r in graph.missing_nodes(graph.edges(recs), graph.vertices(recs)).collect()}
    assert missing == {9: 1}


def test_rejects_junk_and_skips_blank_lines(spark):
    # Made-up dirty records: tabs, a trailing comma, a word, a blank line, an id above 2^63.
    lines = ["1\t2  3 ", "5 n/a", "6 7,", "", "   ", "8 99999999999999999999", " 9 "]
    df = adjacency(spark, lines)
    assert sorted(r.line for r in graph.rejects(df).collect()) == sorted(["5 n/a", "6 7,", "8 99999999999999999999"])
    verts = {r.id: r.out_degree for r in graph.vertices(graph.records(df)).collect()}
    assert verts == {1: 2, 9: 0}


def test_duplicate_records_fail(spark):
    recs = graph.records(adjacency(spark, ["1 2", "1 3", "2"]))
    with pytest.raises(graph.DuplicateNodeError):
        graph.assert_unique_nodes(graph.vertices(recs))


def test_two_steps_worked_example(spark):
    _, _, g = prepared(spark)
    src = sources(spark, [(1, 1), (1, 4)])
    one = pagerank.step(pagerank.initial_ranks(src), src, g)
    r1 = ranks_of(one, 1, 1)
    assert r1 == pytest.approx({1: 0.15, 2: 0.425, 3: 0.425})
    two = pagerank.step(one, src, g)
    r2 = ranks_of(two, 1, 1)
    assert r2 == pytest.approx({1: 0.451042, 2: 0.06375, 3: 0.244375, 4: 0.240833}, abs=1e-6)
    assert sum(r2.values()) == pytest.approx(1.0, abs=1e-12)
    missing = {r.source: r.missing for r in two.where("missing IS NOT NULL").collect()}
    assert missing == pytest.approx({1: 0.2125, 4: 1.0})
    assert ranks_of(two, 1, 4) == {4: 1.0}


def test_batch_equals_separate_runs_and_resume_equals_straight(spark, tmp_path):
    lines = [f"{i} {(i * 3) % 20 + 1} {(i * 7) % 20 + 1} {(i + 1) % 20 + 1}" for i in range(1, 19)] + ["19", "20 1 1 25"]
    recs, verts, g = prepared(spark, lines)
    batch = spark.createDataFrame([(1, 1, 6), (1, 5, 6), (2, 19, 4), (3, 5, 6)], "run_id bigint, source bigint, last int")
    base = str(tmp_path / "straight")
    pagerank.personalized_pagerank(batch, g, base)
    straight = pagerank.final_ranks(spark, base, [(1, 6), (2, 4), (3, 6)])
    # Source 5 alone (run 3) equals source 5 inside the two-source run 1.
    assert ranks_of(straight, 3, 5) == pytest.approx(ranks_of(straight, 1, 5), abs=1e-15)
    for run, src in [(1, 1), (1, 5), (2, 19)]:
        assert sum(ranks_of(straight, run, src).values()) == pytest.approx(1.0, abs=1e-12)
    assert ranks_of(straight, 2, 19) == {19: 1.0}
    resumed = str(tmp_path / "resumed")
    half = batch.withColumn("last", (F.col("last") / 2).cast("int"))
    pagerank.personalized_pagerank(half, g, resumed)
    start = half.select("run_id", F.col("last").alias("first")).distinct()
    pagerank.personalized_pagerank(batch, pagerank.prepare_graph(recs, verts), resumed, start=start)
    again = pagerank.final_ranks(spark, resumed, [(1, 6), (2, 4), (3, 6)])
    for run, src in [(1, 1), (1, 5), (2, 19), (3, 5)]:
        assert ranks_of(again, run, src) == pytest.approx(ranks_of(straight, run, src), abs=1e-15)


def test_run_check_and_top_ranked_padding(spark):
    recs, verts, g = prepared(spark)
    runs = spark.createDataFrame(
        [(1, "1", 2, 10), (2, " 4 , 4", 1, 2), (3, "999", 1, 3), (4, "", 1, 3), (5, "1,x", 1, 3)],
        "run_id bigint, sources string, iterations int, top_k int",
    )
    verdict = {r.run_id: (r.n_sources, r.accepted) for r in pagerank.check_runs(runs, verts).collect()}
    assert verdict == {1: (1, True), 2: (1, True), 3: (1, False), 4: (0, False), 5: (1, False)}
    acc = pagerank.accepted_sources(runs, verts)
    assert sorted((r.run_id, r.source) for r in acc.collect()) == [(1, 1), (2, 4)]
    state = pagerank.initial_ranks(acc)
    state = pagerank.step(pagerank.step(state, acc, g), acc, g)
    top = pagerank.top_ranked(state.select("run_id", "source", "id", "rank"), acc, verts).collect()
    run1 = [(r.position, r.id, r.rank) for r in sorted(top, key=lambda r: r.position) if r.run_id == 1]
    assert [(p, i) for p, i, _ in run1] == [(1, 1), (2, 3), (3, 4), (4, 2)]
    assert [r for _, _, r in run1] == pytest.approx([0.45104, 0.24438, 0.24083, 0.06375], abs=1.01e-5)
    assert all(round(r, 5) == r for _, _, r in run1)
    run2 = [(r.position, r.id, r.rank) for r in sorted(top, key=lambda r: r.position) if r.run_id == 2]
    # Zero-rank nodes fill the list, ties going to the larger id.
    assert run2 == [(1, 4, 1.0), (2, 3, 0.0)]


def test_log_mass_matches_direct_sum(spark):
    _, _, g = prepared(spark)
    src = sources(spark, [(1, 1)])
    one = pagerank.step(pagerank.initial_ranks(src), src, g)
    logs = {r.id: r.log_mass for r in pagerank.log_mass(one, g).collect()}
    direct = {r.id: r.m for r in pagerank.gathered_mass(one, g).collect()}
    import math

    assert logs.keys() == direct.keys()
    for k, v in direct.items():
        assert logs[k] == pytest.approx(math.log(v), abs=1e-12)


def test_split_hot_nodes_give_the_same_ranks(spark, monkeypatch):
    # Node 1 links to 40 nodes; with chunks of 7 links its links are spread over 6 salts.
    lines = ["1 " + " ".join(str(i) for i in range(2, 42)) + " 99"] + [f"{i} 1 {i + 1}" for i in range(2, 42)]
    src = sources(spark, [(1, 1), (1, 5)])
    recs, verts, plain = prepared(spark, lines)
    monkeypatch.setattr(pagerank, "MIN_CHUNK_LINKS", 7)
    split = pagerank.prepare_graph(recs, verts)
    assert split.split.count() == 1
    assert split.links.select("salt").distinct().count() == 6
    a = pagerank.initial_ranks(src)
    b = pagerank.initial_ranks(src)
    for _ in range(3):
        a = pagerank.step(a, src, plain)
        b = pagerank.step(b, src, split)
    for s in (1, 5):
        assert ranks_of(b, 1, s) == pytest.approx(ranks_of(a, 1, s), abs=1e-15)
        assert sum(ranks_of(b, 1, s).values()) == pytest.approx(1.0, abs=1e-12)


def test_a_saved_iteration_is_never_replaced(spark, tmp_path):
    _, _, g = prepared(spark)
    batch = spark.createDataFrame([(1, 1, 2)], "run_id bigint, source bigint, last int")
    base = str(tmp_path / "ranks")
    pagerank.personalized_pagerank(batch, g, base)
    start = spark.createDataFrame([(1, 1)], "run_id bigint, first int")
    with pytest.raises(pagerank.SnapshotExistsError):
        pagerank.personalized_pagerank(batch, g, base, start=start)
    assert pagerank.saved_runs(spark, base, 2) == {1}
    assert sum(ranks_of(pagerank.final_ranks(spark, base, [(1, 2)]), 1, 1).values()) == pytest.approx(1.0)


def test_a_half_written_snapshot_is_not_resumed_from(spark, tmp_path, monkeypatch):
    _, _, g = prepared(spark)
    batch = spark.createDataFrame([(1, 1, 3), (2, 5, 3)], "run_id bigint, source bigint, last int")
    base, whole = str(tmp_path / "ranks"), str(tmp_path / "whole")
    pagerank.personalized_pagerank(batch.withColumn("last", F.lit(1)), g, base)
    # A made-up failure: half of the files of iteration 2 are there, the marker is not.
    half = pagerank.load_ranks(spark, base, 1).where("run_id = 1").withColumn("iteration", F.lit(2))
    half.write.partitionBy("iteration", "run_id").parquet(f"{base}/ranks/attempt=stopped")
    assert pagerank.saved_runs(spark, base, 2) == set()
    start = spark.createDataFrame([(1, 1), (2, 1)], "run_id bigint, first int")
    pagerank.personalized_pagerank(batch, g, base, start=start)
    pagerank.personalized_pagerank(batch, g, whole)
    for run, source in ((1, 1), (2, 5)):
        resumed, straight = (ranks_of(pagerank.final_ranks(spark, b, [(run, 3)]), run, source) for b in (base, whole))
        assert resumed == pytest.approx(straight)
    assert pagerank.load_history(spark, base).where("iteration = 2").count() == pagerank.load_history(spark, whole).where("iteration = 2").count()


def test_dump_shows_ranks_by_run_and_source_and_all_neighbours(spark):
    recs = graph.records(adjacency(spark, ["1 2 2 9", "2"]))
    ranks = spark.createDataFrame([(2, 1, 1, 0.25), (1, 2, 1, 0.5), (1, 2, 2, 1.0)], "run_id bigint, source bigint, id bigint, rank double")
    vectors = pagerank.rank_vectors(ranks, graph.vertices(recs), sources(spark, [(2, 1), (1, 2), (1, 1)]))
    lines = {r.id: r.line for r in graph.dump_lines(recs, vectors).collect()}
    assert lines == {1: "{1 [0.00000, 0.50000, 0.25000] [2, 2, 9]}", 2: "{2 [0.00000, 1.00000, 0.00000] []}"}
