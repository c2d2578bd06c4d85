"""The corpus pipeline: stages keep the right rows, whatever their ids."""

from __future__ import annotations

import random

import corpus_pipeline

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def prose(rng):
    """Made-up prose that passes the quality rules."""
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(60)) + "."


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], SCHEMA)


def kept(df):
    assert df.columns == COLUMNS
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_quality_judges_each_text_under_a_shared_or_missing_id(spark):
    rng = random.Random(1)
    good = [(i % 4 if i % 3 else None, prose(rng)) for i in range(24)]
    junk = [(0, "too short"), (None, None), (None, "a b c d e " * 30), (99, "")]
    got = corpus_pipeline.keep_good_texts(spark, table(spark, good + junk + good[:2]), "")
    assert kept(got) == sorted(good + good[:2], key=str)


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(2)
    texts = [prose(rng) for _ in range(5)]
    rows = [(7, texts[0]), (7, texts[1]), (None, texts[2]), (None, texts[3]), (3, texts[0]), (None, texts[0]), (9, texts[4]), (9, texts[4])]
    got = corpus_pipeline.keep_one_of_each_group(spark, table(spark, rows), "")
    assert kept(got) == sorted([(3, texts[0]), (7, texts[1]), (None, texts[2]), (None, texts[3]), (9, texts[4])], key=str)


def test_the_whole_pipeline_on_an_empty_table_and_on_mixed_ids(spark, tmp_path):
    rng = random.Random(3)
    item = prose(rng)
    spark.createDataFrame([("i1", item)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    good = [(5, prose(rng)), (5, prose(rng)), (None, prose(rng)), *((i, prose(rng)) for i in range(10, 20))]
    # A leaked benchmark item, a copy and junk go; a made-up secret is masked.
    rows = [*good, (6, f"{prose(rng)} {item}"), (30, good[0][1]), (31, "short"), (32, prose(rng) + " password = made-up-Secret99 " + prose(rng))]
    for name, docs, want in (("none", [], []), ("some", rows, [5, 5, None, *range(10, 20), 32])):
        folder = tmp_path / name
        table(spark, docs).write.parquet(str(folder / "documents.parquet"))
        spark.read.parquet(str(tmp_path / "benchmark.parquet")).write.parquet(str(folder / "benchmark.parquet"))
        pieces = corpus_pipeline.run(spark, str(folder)).collect()
        assert sorted((p.doc_id for p in pieces if p.piece == 0), key=str) == sorted(want, key=str)
