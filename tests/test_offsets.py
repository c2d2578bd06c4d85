"""Byte offsets of a collection in many parts against those of the same collection in one file."""

from __future__ import annotations

import random

import pytest

from lexigraph.sources import offsets


@pytest.fixture
def small_blocks(spark):
    """File blocks so small that each part is read by several tasks."""
    sizes = {"spark.sql.files.maxPartitionBytes": "700b", "spark.sql.files.openCostInBytes": "1b"}
    before = {key: spark.conf.get(key) for key in sizes}
    for key, value in sizes.items():
        spark.conf.set(key, value)
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def test_parts_have_the_offsets_of_one_file(spark, tmp_path, small_blocks):
    rng = random.Random(3)
    texts = ["".join(rng.choices("ab é𝒳\t", k=rng.randint(0, 60))) for _ in range(400)] + [None, "", "x" * 3000, "", "last"]
    corpus = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    offsets.write_text_parts(corpus, str(tmp_path / "parts"), 6)
    offsets.write_single_text(corpus, str(tmp_path / "one"))
    want, at = [], 0
    for text in texts:
        want.append((at, text or ""))
        at += len((text or "").encode()) + 1
    assert len(list((tmp_path / "parts").glob("part=*/*.txt"))) == 6
    parts = offsets.read_text_parts(spark, str(tmp_path / "parts"))
    assert sorted(map(tuple, parts.collect())) == want
    assert sorted(map(tuple, offsets.read_lines_with_offsets(spark, str(tmp_path / "one")).collect())) == want
