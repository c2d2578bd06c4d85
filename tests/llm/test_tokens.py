"""Token encoding, packing and token files against the tokenizer's own ids."""

from __future__ import annotations

import os
import random
import zlib
from array import array
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from lexigraph.llm import encoding, packing, token_files
from lexigraph.session import new_run_dir

FILES = [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)]
# Made up for the test: words, white space and control strings in odd orders.
PARTS = ["a", "Be", " ", " ", "\n", "'s", "É", ".", ",", "1", "\t", "Σ", "\x1d", "\xa0", "日", "<|endoftext|>", "the"]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name,keeps_space", FILES)
def test_encoding_equals_the_tokenizer(name, keeps_space):
    rng = random.Random(1)
    texts = ["".join(rng.choices(PARTS, k=rng.randrange(14))) for _ in range(5000)]
    untouched = Tokenizer.from_file(tokenizer(name))
    want = [array("I", untouched.encode(text, add_special_tokens=False).ids).tobytes() for text in texts]
    assert list(encoding.TextEncoder(tokenizer(name), keeps_space).encode([*texts, None])) == [*want, b""]
    plain = encoding.TextEncoder(tokenizer(name), keeps_space, plain_controls=True)
    got = list(plain.encode(texts))
    assert got == [*map(plain.whole, texts)]
    assert all((a == b) == ("<|endoftext|>" not in text) for a, b, text in zip(got, want, texts))


def test_the_linear_program_covers_every_length():
    lengths = np.clip(np.random.default_rng(1).lognormal(5.5, 1, 20_000).astype(int), 1, packing.CAPACITY)
    histogram = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
    covered = defaultdict(float)
    for config, times in packing.fractional_cover(histogram, {x: float(x) for x in histogram}, packing.CAPACITY):
        assert sum(x * n for x, n in config.items()) <= packing.CAPACITY
        for x, n in config.items():
            covered[x] += times * n
    assert covered == pytest.approx(histogram)


@pytest.mark.parametrize("lengths", [[], [5], [2048, 2048], [3] * 10, [700] * 1000 + [650] * 1000 + [690] * 999])
def test_plan_covers_the_histogram(lengths):
    histogram = {x: lengths.count(x) for x in set(lengths)}
    plan = packing.plan_sequences(histogram)
    used = defaultdict(int)
    for config, times in plan:
        assert sum(x * n for x, n in config.items()) <= packing.CAPACITY
        for x, n in config.items():
            used[x] += n * times
    assert used == histogram
    assert sum(times for _, times in plan) <= 1.01 * sum(lengths) / packing.CAPACITY + 1


def test_pack_documents(spark):
    texts = ["one two", None, "", "word " * 5000, "same", "same"]
    docs = spark.createDataFrame([(min(i, 4), t, "x") for i, t in enumerate(texts)], "doc_id int, text string, length string")
    rows = packing.pack_documents(docs, tokenizer("byte_bpe_50k.json")).collect()
    encoder = encoding.TextEncoder(tokenizer("byte_bpe_50k.json"), True)
    want = sorted((min(i, 4), len(encoder.whole(t or "")) // 4 + 1) for i, t in enumerate(texts))
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.doc_id] += r.length
    assert sum(n for _, n in want) == sum(sizes.values())
    assert {r.length for r in rows if r.piece > 0} == {2048}
    places = defaultdict(list)
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for sequence in places.values():
        end = 0
        for offset, length in sorted(sequence):
            assert offset == end
            end += length
        assert end <= 2048
    empty = packing.pack_documents(docs.limit(0), tokenizer("byte_bpe_50k.json"))
    assert empty.count() == 0


def test_token_files_round_trip(spark):
    texts = {3: "Some words, and more.", 1: None, 2: "", 7: "long text " * 30_000, 5: "x"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(docs, tokenizer("word_bpe_49k.json"), path)
    rows = sorted(token_files.read_token_files(spark, path).collect())
    encoder = encoding.TextEncoder(tokenizer("word_bpe_49k.json"), False)
    start, want = 0, []
    for doc_id in sorted(texts):
        ids = encoder.whole(texts[doc_id] or "") + array("I", [1]).tobytes()
        want.append((doc_id, start, len(ids) // 4, zlib.crc32(ids)))
        start += len(ids) // 4
    assert [(r.doc_id, r.start, r.n_tokens, zlib.crc32(r.ids)) for r in rows] == want
