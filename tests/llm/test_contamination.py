"""Benchmark passages against a comparison of every window with every place."""

from __future__ import annotations

import random
import re

from lexigraph.llm import contamination


def words_of(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


def compared(docs, items, window):
    out = []
    for doc_id, text in docs:
        words, hit, ids = words_of(text), set(), set()
        for item_id, item in items:
            item_words = words_of(item)
            width = min(window, len(item_words))
            for k in range(len(item_words) - width + 1 if width else 0):
                for at in range(len(words) - width + 1):
                    if words[at : at + width] == item_words[k : k + width]:
                        hit.update(range(at, at + width))
                        ids.add(item_id)
        out.append((doc_id, len(words), len(hit), sorted(i for i in ids if i is not None)))
    return sorted(out, key=str)


def test_hits_equal_those_of_all_windows(spark):
    rng = random.Random(8)

    # Made-up texts over few words, so that windows return by chance, with repeats and null ids.
    def text(longest):
        return rng.choice(["", " "]) + "".join(rng.choice("aB1éc") + rng.choice([" ", ", ", "\n"]) for _ in range(rng.randint(0, longest)))

    items = [(f"i{k % 50}", text(9)) for k in range(60)] + [(None, "a b c a"), ("i0", None), ("i1", "é")]
    docs = [(k if k % 17 else None, text(40)) for k in range(120)] + [(5, None), (5, "a a a a a a"), (6, text(400)), (7, items[3][1])]
    docs += docs[:5]
    df = spark.createDataFrame([(d, t, -1) for d, t in docs], "doc_id bigint, text string, n_hit int")
    got = contamination.benchmark_hits(df, spark.createDataFrame(items, "item_id string, text string"), window=5)
    found = [(r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got.collect()]
    assert sorted(found, key=str) == compared(docs, items, 5)
    assert any(ids for *_, ids in found)


def test_no_documents_and_no_items(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([("x", "a b")], "item_id string, text string")
    assert contamination.benchmark_hits(docs.limit(0), items).collect() == []
    assert [tuple(r)[2:] for r in contamination.benchmark_hits(docs, items.limit(0)).collect()] == [(2, 0, [], 0)]
