"""Bursts of terms against every possible choice of bursts."""

from __future__ import annotations

import math
import random
from itertools import product

from lexigraph.operators.bursts import term_bursts


def tweets(spark, hours):
    """One tweet per text of each hour; all of them made up for the test."""
    rows = [
        (i * 1000 + j, text, f"Sun Jan {23 + i // 24} {i % 24:02d}:00:00 +0000 2011", True)
        for i, texts in hours.items()
        for j, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "seq bigint, text string, time string, time_ok boolean")


def best_by_trying(hours, term):
    """Label each hour as outside, starting or continuing a burst, and keep the best labelling."""
    d = [len(texts) for texts in hours.values()]
    r = [sum(term in text.split() for text in texts) for texts in hours.values()]
    p = sum(r) / sum(d)
    if p >= 0.5:
        return []
    gains = [b * math.log(2) + (a - b) * math.log((1 - 2 * p) / (1 - p)) for a, b in zip(d, r)]
    best = (0.0, 0, [])
    for labels in product("-sc", repeat=len(d)):
        if any(b == "c" and a == "-" for a, b in zip("-" + "".join(labels), labels)):
            continue
        runs = []
        for i, label in enumerate(labels):
            if label == "s":
                runs.append([i])
            elif label == "c":
                runs[-1].append(i)
        total = sum(gains[i] for run in runs for i in run) - len(runs) * math.log(len(d))
        if total > best[0] + 1e-9:
            best = (total, 0, runs)
    at = list(hours)
    label = lambda i: f"1/{23 + at[i] // 24} {at[i] % 24:02d}"
    return [(label(x[0]), label(x[-1]), sum(r[i] for i in x), round(sum(gains[i] for i in x), 6)) for x in best[2]]


def test_bursts_equal_the_best_choice(spark):
    rng = random.Random(5)
    some = 0
    for _ in range(4):
        # Hours 3 and 20 have no tweets; terms burst in random hours and repeat within tweets.
        hours = {i: [] for i in (0, 1, 2, 4, 5, 21, 22, 25)}
        terms = [f"t{i}" for i in range(12)]
        hot = {t: {i: rng.choice([0.02, 0.02, 0.1, 0.6]) for i in hours} for t in terms}
        for i in hours:
            for _ in range(rng.randint(5, 40)):
                hours[i].append(" ".join(t for t in terms for _ in range(rng.randint(1, 2)) if rng.random() < hot[t][i]))
        found = {}
        for row in term_bursts(tweets(spark, hours)).orderBy("term", "tweets").collect():
            found.setdefault(row.term, []).append((row.first_hour, row.last_hour, row.tweets, round(row.weight, 6)))
        want = {t: sorted(best_by_trying(hours, t)) for t in terms}
        assert {t: sorted(x) for t, x in found.items()} == {t: x for t, x in want.items() if x}
        some += len(found)
    assert some > 5


def test_steady_terms_have_no_burst(spark):
    hours = {i: ["steady a", "b", "c", "d"] * 10 for i in range(30)}
    assert term_bursts(tweets(spark, hours)).count() == 0
    assert term_bursts(tweets(spark, {0: ["x"]}).where("false")).count() == 0
