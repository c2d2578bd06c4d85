"""Mined phrases against counts of every word sequence."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from lexigraph.llm import phrases
from lexigraph.llm.jobs import top_phrases_job

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted(docs, least=10, first=2000):
    """Phrases of (lang, text) rows by counting all runs of one to three words."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for k in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = []
        longer = [(p, n) for p, n in f.items() if len(p) == 3 and n >= least]
        covered = {p[i : i + 2] for p, n in longer for i in (0, 1) if 2 * n >= f[p[i : i + 2]]}
        for p, a in f.items():
            if len(p) > 1 and a >= least and p not in covered:
                score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, totals[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:first], 1)]
    return sorted(out)


def made_up_texts(seed):
    """Made-up texts over few words, with a long passage that returns whole and a word that repeats."""
    rng = random.Random(seed)
    words = ["A", "b", "C", "ß", "日本", "e\x1cf", "g\x00", "h", " ", "the"] + [f"w{i}" for i in range(40)]
    passage = " ".join(f"p{i}" for i in range(30))
    docs = []
    for _ in range(150):
        text = "".join(rng.choices(words, range(1, len(words) + 1))[0] + rng.choice([" ", " ", "  ", "\t", ". ", "\n", "; "]) for _ in range(rng.randint(0, 150)))
        docs.append((rng.choice(["en", "en", "en", "de", None, "zh Hant", ""]), text + (passage if rng.random() < 0.3 else "")))
    return docs + [("en", None), ("en", ""), ("en", "go " * 300), ("en", "a;b"), *docs[:30]]


def mined(spark, docs, **limits):
    df = spark.createDataFrame([(lang, text, 1, "x") for lang, text in docs], "lang string, text string, a int, name string")
    return sorted((tuple(r) for r in phrases.top_phrases(df, **limits).collect()))


def test_phrases_equal_those_of_all_counts(spark):
    docs = made_up_texts(1)
    got = mined(spark, docs)
    assert [r[:-1] for r in got] == counted(docs)
    lengths = {r[2]: r[-1] for r in got if r[0] == "en"}
    assert lengths["p3 p4 p5"] == 30
    assert lengths["go go go"] == 3


def test_only_the_first_phrases_of_each_language(spark):
    docs = made_up_texts(2)
    assert [r[:-1] for r in mined(spark, docs, least=3, phrases=25)] == counted(docs, 3, 25)


def test_no_texts(spark):
    assert mined(spark, []) == []


def test_scores_beyond_64_bits(spark):
    from pyspark.sql import functions as F

    n = 3_000_000_019
    row = spark.range(1).select(phrases._score(F.lit(n), F.lit(n + 7), F.lit(n + 1)).alias("s")).first()
    assert row.s == 10**6 * n * n // ((n + 7) * (n + 1))


def test_phrases_of_the_stored_documents(spark, small_dir):
    stored = [(r.lang, r.text) for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("lang", "text").collect()]
    assert sorted(tuple(r)[:-1] for r in top_phrases_job(spark, small_dir).collect()) == counted(stored)
