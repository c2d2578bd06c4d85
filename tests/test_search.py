"""Boolean postfix retrieval: validation, AND/OR, batch search over every layout."""

from __future__ import annotations

from lexigraph.operators import index, search


def queries(spark, items):
    return spark.createDataFrame(list(enumerate(items)), "query_id bigint, query string")


def hits(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.query_id, []).append(r.doc_id)
    return {k: sorted(v) for k, v in out.items()}


def test_worked_examples(spark, corpus):
    qs = queries(spark, ["white rose AND", "white red OR rose AND pluck AND", "absent rose AND", "rose AND", "red rose"])
    got = hits(search.search(index.postings(corpus), qs))
    assert got == {0: [0, 15], 1: [44]}


def test_validation_flags_malformed(spark):
    qs = queries(spark, ["a b AND", "AND a b", "a b", "a", "", "a b and", "a\tb  OR", "a b c AND OR"])
    valid = {r.query_id: r.valid for r in search.validate_queries(qs).collect()}
    assert valid == {0: True, 1: False, 2: False, 3: True, 4: False, 5: False, 6: True, 7: True}


def test_lower_case_operators_are_terms(spark):
    corpus = spark.createDataFrame([(1, "cats and dogs"), (2, "cats or dogs"), (3, "cats")], "doc_id bigint, text string")
    qs = queries(spark, ["cats and AND", "or", "Cats"])
    got = hits(search.search(index.postings(corpus), qs))
    assert got == {0: [1], 1: [2]}


def brute_force(lines, query):
    stack = []
    for t in query.split():
        if t in ("AND", "OR"):
            b, a = stack.pop(), stack.pop()
            stack.append(a & b if t == "AND" else a | b)
        else:
            stack.append({d for d, text in lines if t in (text or "").split()})
    return sorted(stack[0])


def test_batch_matches_brute_force_and_all_layouts_agree(spark):
    lines = [(i * 10, " ".join(f"w{(i * k) % 11}" for k in range(1, 6))) for i in range(60)]
    corpus = spark.createDataFrame(lines, "doc_id bigint, text string")
    items = ["w1 w2 AND", "w3 w4 OR w5 AND", "w0 w7 OR w9 OR", "w1 w2 w3 AND OR", "w6 w6 AND", "zz w1 OR"]
    qs = queries(spark, items)
    post = index.postings(corpus)
    direct = hits(search.search(post, qs))
    want = {i: brute_force(lines, q) for i, q in enumerate(items)}
    assert direct == {k: v for k, v in want.items() if v}
    packed = hits(search.search(index.unpack_index(index.packed_index(post)), qs))
    wide = hits(search.search(index.term_rows(post).selectExpr("term", "explode(p) as (doc_id, tf)"), qs))
    assert packed == direct and wide == direct


def test_and_or_helpers_and_counts(spark, corpus):
    qs = queries(spark, ["white rose AND", "pluck absent OR", "AND"])
    post = index.postings(corpus)
    assert hits(search.match_all(post, qs)) == {0: [0, 15]}
    assert hits(search.match_any(post, qs))[1] == [44]
    counts = {r.query_id: (r.valid, r.hits) for r in search.hit_counts(qs, search.search(post, qs)).collect()}
    assert counts == {0: (True, 2), 1: (True, 1), 2: (False, None)}


def test_no_row_per_query_and_term_is_shuffled(spark):
    lines = [(i, f"a b{i % 3} c{i % 5}") for i in range(5000)]
    corpus = spark.createDataFrame(lines, "doc_id bigint, text string")
    items = ["a b1 AND", "b0 c2 OR a AND", "c1 c2 AND"]
    found = search.search(index.postings(corpus), queries(spark, items))
    assert hits(found) == {i: want for i, q in enumerate(items) if (want := brute_force(lines, q))}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(block" in plan
    assert "Exchange hashpartitioning(query_id" not in plan


def test_hits_are_counted_without_a_row_for_each(spark):
    lines = [(i, f"a b{i % 3} c{i % 5}") for i in range(5000)]
    post = index.postings(spark.createDataFrame(lines, "doc_id bigint, text string"))
    # The id 1 comes twice, with hits in common.
    asked = [(0, "a b1 AND"), (1, "b0 c2 OR"), (1, "c2"), (2, "none"), (3, "a AND"), (4, "a b1 AND")]
    asked = spark.createDataFrame(asked, "query_id bigint, query string")
    counted = search.count_hits(post, asked, 3)
    want = search.hit_counts(asked, search.search(post, asked))
    assert sorted(map(tuple, counted.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert (0, True, 1667) in map(tuple, want.collect())
    assert "explode(docs" not in counted._jdf.queryExecution().executedPlan().toString()


def test_snippets(spark):
    corpus = spark.createDataFrame([(1, "x" * 80 + " tail"), (2, "short x")], "doc_id bigint, text string")
    got = {r.doc_id: r.snippet for r in search.snippets(spark.createDataFrame([(0, 1), (0, 2)], "query_id bigint, doc_id bigint"), corpus).collect()}
    assert got == {1: "x" * 80 + "...", 2: "short x"}


def test_lookup_reads_only_named_terms(spark, corpus):
    qs = queries(spark, ["rose red OR"])
    got = {(r.term, r.doc_id) for r in search.lookup(index.postings(corpus), qs).collect()}
    assert got == {("rose", 0), ("rose", 15), ("rose", 44), ("red", 15), ("red", 44)}


def test_query_side_is_broadcast_only_within_its_bound(spark):
    terms = spark.createDataFrame([("a",), ("b",)], "term string")

    def hinted(df):
        return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()

    assert hinted(search.bounded_broadcast(terms, max_rows=2))
    assert not hinted(search.bounded_broadcast(terms, max_rows=1))


def test_hits_are_put_in_order_as_lists(spark):
    lines = spark.createDataFrame([(i, f"red w{i % 3}") for i in range(30)], "doc_id bigint, text string")
    queries = spark.createDataFrame([(2, "w1 w2 OR"), (1, "red"), (3, "AND")], "query_id bigint, query string")
    hits = search.sorted_hits(index.postings(lines).localCheckpoint(), queries, 4)
    want = [(1, i) for i in range(30)] + [(2, i) for i in range(30) if i % 3]
    assert [tuple(r) for r in hits.collect()] == want
    assert "Exchange rangepartitioning(query_id" in (plan := hits._jdf.queryExecution().executedPlan().toString())
    assert plan.index("Generate explode(docs") < plan.index("Exchange rangepartitioning(query_id")
