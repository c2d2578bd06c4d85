"""Postings, posting lists, the packed and wide layouts, gaps and their stores."""

from __future__ import annotations

from lexigraph.operators import index
from lexigraph.sources import index_store


def flat(df):
    return sorted((r.term, r.doc_id, r.tf) for r in df.collect())


def test_posting_list_worked_example(corpus):
    lists = {r.term: r for r in index.inverted_index(index.postings(corpus)).collect()}
    rose = lists["rose"]
    assert rose.df == 3
    assert [(p.doc_id, p.tf) for p in rose.postings] == [(0, 1), (15, 2), (44, 1)]
    assert "" not in lists


def test_packed_worked_example_and_round_trip(corpus):
    post = index.postings(corpus)
    packed = {r.term: r.packed for r in index.packed_index(post).collect()}
    assert packed["rose"] == [3, 0, 1, 15, 2, 29, 1]
    for p in packed.values():
        assert len(p) == 1 + 2 * p[0]
    assert flat(index.unpack_index(index.packed_index(post))) == flat(post)


def test_gaps_are_true_gaps(spark):
    post = spark.createDataFrame([("t", 10, 1), ("t", 25, 1), ("t", 40, 2), ("u", 7, 1)], "term string, doc_id bigint, tf bigint")
    gaps = {(r.term, r.doc_id): r.gap for r in index.gap_encode(post).collect()}
    assert gaps == {("t", 10): 10, ("t", 25): 15, ("t", 40): 15, ("u", 7): 7}
    packed = {r.term: r.packed for r in index.packed_index(post).collect()}
    assert packed["t"] == [3, 10, 1, 15, 1, 15, 2]


def test_gaps_across_blocks(spark):
    # Ids on both sides of a gap block boundary, and far apart.
    ids = [5, (1 << 24) - 1, 1 << 24, (1 << 24) + 3, 1 << 40]
    post = spark.createDataFrame([("t", i, 1) for i in ids], "term string, doc_id bigint, tf bigint")
    got = [r.gap for r in index.gap_encode(post).orderBy("doc_id").collect()]
    assert got == [ids[0]] + [b - a for a, b in zip(ids, ids[1:])]


def test_wide_rows_explode_to_postings(corpus):
    post = index.postings(corpus)
    exploded = index.term_rows(post).selectExpr("term", "explode(p) as (doc_id, tf)")
    assert flat(exploded) == flat(post)


def test_index_stats_counts_variable_length_bytes(spark):
    post = spark.createDataFrame([("t", 100, 1), ("t", 300, 1), ("u", 70000, 2)], "term string, doc_id bigint, tf bigint")
    row = index.index_stats(post).collect()[0]
    # packed t = [2, 100, 1, 200, 1] -> 1+1+1+2+1 bytes; u = [1, 70000, 2] -> 1+4+1 bytes
    assert (row.terms, row.postings, row.ints, row.fixed_bytes, row.vint_bytes) == (2, 3, 8, 64, 12)


def test_sorted_store_round_trip_and_pruned_lookup(spark, corpus, tmp_path):
    post = index.postings(corpus)
    path = str(tmp_path / "postings")
    index_store.write_sorted_index(post, path, parts=3)
    back = index_store.read_index(spark, path)
    assert flat(back) == flat(post)
    plan = back.where("term = 'rose'")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(term), EqualTo(term,rose)]" in plan


def test_term_table_reload_replaces_rows(spark, corpus, tmp_path):
    post = index.postings(corpus)
    rows = index.term_rows(post)
    index_store.load_term_table(rows.where("term = 'rose'"), "term_rows_test", str(tmp_path / "t"), 4)
    index_store.load_term_table(rows, "term_rows_test", str(tmp_path / "t"), 4)
    back = index_store.read_term_table(spark, "term_rows_test")
    assert back.count() == rows.count()
    spark.sql("DROP TABLE term_rows_test")


def test_blocked_index_concatenates_to_the_posting_lists(spark):
    # Ids on both sides of block boundaries, with small blocks of 16 ids.
    rows = [("t", i, 1 + i % 3) for i in [1, 15, 16, 17, 40, 1000]] + [("u", 3, 1)]
    post = spark.createDataFrame(rows, "term string, doc_id bigint, tf bigint")
    blocks = index.blocked_index(post, block_bits=4).collect()
    by_term = {}
    for r in sorted(blocks, key=lambda r: (r.term, r.block)):
        assert r.df == len(r.postings) and r.block == r.postings[0].doc_id >> 4
        by_term.setdefault(r.term, []).extend((p.doc_id, p.tf) for p in r.postings)
    whole = {r.term: [(p.doc_id, p.tf) for p in r.postings] for r in index.inverted_index(post).collect()}
    assert by_term == whole
    assert len([r for r in blocks if r.term == "t"]) == 4


def test_unpacking_in_blocks_restores_every_posting(spark):
    post = spark.createDataFrame([(t, d * 3 + len(t), d % 5 + 1) for t in ("a", "bb") for d in range(23)] + [("c", 0, 1)], "term string, doc_id bigint, tf bigint")
    packed = index.packed_index(post)
    for block in (1, 4, 23, 100):
        got = index.unpack_index(packed, block)
        assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in post.collect())
