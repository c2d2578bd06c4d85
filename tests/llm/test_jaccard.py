"""Similar documents against a comparison of all pairs."""

from __future__ import annotations

import random

import numpy as np

from lexigraph.llm import jaccard
from lexigraph.llm.jobs import similar_groups_job

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def compared(docs):
    """Sizes and components from the shingles themselves, every pair compared."""
    sets = []
    for _, text in docs:
        words = [w for w in (text or "").translate(LOWER).replace("\t", " ").replace("\n", " ").split(" ") if w]
        sets.append({tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))})
    label = [d for d, _ in docs]
    changed = True
    links = [(i, j) for i in range(len(docs)) for j in range(i) if sets[i] and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in links:
            low = min(label[i], label[j])
            changed |= label[i] != label[j]
            label[i] = label[j] = low
    return sorted((d, len(s), c) for (d, _), s, c in zip(docs, sets, label))


def grouped(spark, docs):
    df = spark.createDataFrame([(d, t, "x", 7) for d, t in docs], "doc_id bigint, text string, key string, size int")
    return sorted(tuple(r) for r in jaccard.similar_groups(df).collect())


def made_up_documents(seed):
    """Made-up word salad: bases, copies with more and more changes, and a passage that many share."""
    rng = random.Random(seed)
    def word():
        return "".join(rng.choice("abcdé") for _ in range(3))

    passage = [word() for _ in range(30)]
    docs = []
    for _ in range(12):
        base = [word() for _ in range(rng.choice([3, 5, 6, 40, 120]))]
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, len(base) // 25 + 1)):
                copy[rng.randrange(len(copy))] = word()
            docs.append(" ".join(copy + (passage if rng.random() < 0.3 else [])))
    docs += [None, "", " \n ", "one", "ONE", "one two", "a b c d e f " * 50, "a b c d e f\t" * 40, docs[0], docs[0]]
    rng.shuffle(docs)
    return list(enumerate(docs))


def test_groups_equal_those_of_all_pairs(spark):
    docs = made_up_documents(2)
    want = compared(docs)
    assert len({c for *_, c in want}) < len(want) - 20
    assert grouped(spark, docs) == want


def test_no_link_is_lost_where_lists_are_cut_into_blocks():
    # A chain: each set is similar to the next one only.
    chain = [np.arange(10 * i, 10 * i + 100) for i in range(30)]
    order = random.Random(4).sample(range(30), 30)
    pairs = jaccard.joining_pairs(list(range(30)), [chain[i] for i in order])
    assert len(pairs) == 29
    assert all(abs(order[i] - order[j]) == 1 for i, j in pairs)


def test_prefixes_of_similar_sets_meet_in_any_order():
    rng = np.random.default_rng(1)
    for _ in range(300):
        n = int(rng.integers(1, 60))
        a = np.unique(rng.integers(0, 200, n))
        b = np.unique(np.r_[rng.choice(a, max(1, int(len(a) * 0.9)), replace=False), rng.integers(0, 200, 2)])
        shared = len(np.intersect1d(a, b))
        assert jaccard.similar(a, b) == (100 * shared >= 80 * (len(a) + len(b) - shared))


def test_no_documents_and_missing_ids(spark):
    assert grouped(spark, []) == []
    df = spark.createDataFrame([(None, "a b c d e f"), (None, None), (3, "a b c d e f"), (3, "x y")], "doc_id bigint, text string")
    got = sorted((tuple(r) for r in jaccard.similar_groups(df).collect()), key=str)
    assert got == [(3, 1, 3), (3, 2, 3), (None, 0, None), (None, 2, 3)]


def test_every_stored_document_is_grouped(spark, small_dir):
    stored = [(r.doc_id, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()]
    assert sorted(tuple(r) for r in similar_groups_job(spark, small_dir).collect()) == compared(stored)
