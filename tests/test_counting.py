"""Word, alphabetic-word and bigram counts, their summaries and reports."""

from __future__ import annotations

from conftest import as_dict
from lexigraph.operators import counting


def test_word_count_worked_example(corpus):
    counts = as_dict(counting.word_count(corpus), "term", "n")
    assert len(counts) == 10
    assert sum(counts.values()) == 17
    assert counts["rose"] == 4
    assert "" not in counts


def test_alphabetic_only_drops_tokens_unchanged(corpus):
    counts = as_dict(counting.word_count(corpus, alphabetic_only=True), "term", "n")
    assert len(counts) == 8
    assert sum(counts.values()) == 15
    assert "o'er" not in counts and "2" not in counts and "o" not in counts


def test_bigram_counts_and_summary(corpus):
    bigrams = counting.bigram_count(corpus)
    summary = counting.count_summary(bigrams).collect()[0]
    assert (summary.unique_terms, summary.total, summary.singletons) == (11, 13, 9)
    top = counting.top_counts(bigrams, 2).collect()
    assert [(r.rank, r.term, r.n) for r in top] == [(1, "red rose", 2), (2, "white rose", 2)]


def test_odd_lines(spark):
    # Made-up lines covering NULL text, tabs, a vertical tab, a no-break space and
    # leading or trailing white space.
    rows = [(1, None), (2, "a\tb  c"), (3, "x\x0by"), (4, "no break"), (5, "  pad  "), (6, "")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    counts = as_dict(counting.word_count(df), "term", "n")
    assert counts == {"a": 1, "b": 1, "c": 1, "x": 1, "y": 1, "no break": 1, "pad": 1}
    assert as_dict(counting.bigram_count(df), "term", "n") == {"a b": 1, "b c": 1, "x y": 1}


def test_empty_collection_summary(spark):
    df = spark.createDataFrame([], "doc_id bigint, text string")
    row = counting.count_summary(counting.word_count(df)).collect()[0]
    assert (row.unique_terms, row.total, row.singletons) == (0, 0, 0)


def test_vocabulary_ends_code_point_order(spark):
    rows = [(1, "b a B Zeta é")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    ends = counting.vocabulary_ends(counting.word_count(df), 2).collect()
    first = [r.term for r in ends if r.end == "first"]
    last = [r.term for r in ends if r.end == "last"]
    assert first == ["B", "Zeta"]
    assert last == ["é", "b"]
