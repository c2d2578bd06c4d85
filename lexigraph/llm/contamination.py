"""Benchmark passages in training documents, found through a positional inverted index.

Every run of ``window`` consecutive words of a benchmark item counts, and so does a
shorter item as a whole.  The index stores where the benchmark's telling words stand in
the corpus: for each run its two rarest words, by their counts over all documents.
Shifted by the word's place in the item, postings of one passage agree on where the item
would begin.  Documents in which two postings agree are compared word by word; only their
texts are shuffled.  Postings that nearly agree are reported as proximity matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.columns import word_count, word_line
from lexigraph.llm.saving import saved

WINDOW = 10
#: Words that may be missing or added between two telling words of a proximity match.
SLACK = 5
#: Bytes of words up to which a table of benchmark words is sent to every executor.
BROADCAST_BYTES = 16 << 20


def _words(text: Column) -> Column:
    """Words of a text as an array; empty for a text without words."""
    return F.filter(F.split(word_line(text), " "), lambda w: w != "")


def _bounded(terms: DataFrame) -> DataFrame:
    """A saved table with a column term, marked for broadcast if it is known to be small."""
    size = terms.agg(F.sum(F.octet_length("term") + 64)).first()[0] or 0
    return F.broadcast(terms) if size <= BROADCAST_BYTES else terms


def benchmark_phrases(items: DataFrame) -> DataFrame:
    """(phrase, words, item_ids): distinct item texts with the ids that have them, as strings."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"), _words(F.col("text")).alias("words"))
    grouped = words.where(F.size("words") > 0).groupBy("words").agg(F.collect_set("item_id").alias("item_ids"))
    return grouped.select(F.xxhash64("words").alias("phrase"), "words", "item_ids")


def telling_words(docs: DataFrame, phrases: DataFrame, window: int = WINDOW) -> DataFrame:
    """(phrase, place, term): the two rarest words of every run of ``window`` words."""
    placed = phrases.select("phrase", F.posexplode("words").alias("place", "term"))
    terms = _bounded(saved(placed.select("term").distinct(), "benchmark-terms"))
    corpus = docs.select(F.explode(F.split(word_line(F.col("text")), " ")).alias("term"))
    counts = corpus.join(terms, "term").groupBy("term").agg(F.count("*").alias("n"))
    counted = placed.join(counts, "term", "left").groupBy("phrase").agg(
        F.array_sort(F.collect_list(F.struct("place", F.coalesce("n", F.lit(0)).alias("n"), "term"))).alias("all")
    )
    width = F.least(F.lit(window), F.size("all"))
    rarest = F.transform(
        F.sequence(F.lit(1), F.size("all") - width + 1),
        lambda first: F.slice(
            F.array_sort(F.transform(F.slice("all", first, width), lambda w: F.struct(w["n"], w["place"], w["term"]))), 1, 2
        ),
    )
    told = counted.select("phrase", F.explode(F.array_distinct(F.flatten(rarest))).alias("w"))
    return told.select("phrase", "w.place", "w.term")


def positional_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (term, doc_id, at) of the given terms: every place where one stands, from word 0."""
    # The word line starts with a space, so the first part of the split is empty.
    words = docs.select("doc_id", F.posexplode(F.split(word_line(F.col("text")), " ")).alias("at", "term"))
    return words.join(_bounded(terms), "term").select("term", "doc_id", (F.col("at") - 1).alias("at"))


def phrase_candidates(postings: DataFrame, telling: DataFrame, phrases: DataFrame, slack: int = SLACK) -> DataFrame:
    """(doc_id, phrase, begins, near): where a phrase may begin in a document, and whether it nearly occurs."""
    begins = postings.join(telling, "term").groupBy("doc_id", "phrase").agg(
        F.array_sort(F.collect_set(F.struct((F.col("at") - F.col("place")).alias("begin"), "place"))).alias("met")
    )
    joined = begins.join(phrases.select("phrase", F.size("words").alias("n_words")), "phrase")

    def agree(x: Column, i: Column) -> Column:
        return (F.col("n_words") == 1) | ((i > 0) & (F.get("met", i - 1)["begin"] == x["begin"]))

    near = F.exists(
        F.zip_with("met", F.slice("met", 2, F.greatest(F.size("met") - 1, F.lit(0))), lambda a, b: F.struct(a.alias("a"), b.alias("b"))),
        lambda p: F.coalesce((p["b"]["begin"] - p["a"]["begin"] <= slack) & (p["a"]["place"] != p["b"]["place"]), F.lit(False)),
    )
    starts = F.array_distinct(F.transform(F.filter("met", agree), lambda x: x["begin"]))
    found = joined.select("doc_id", "phrase", starts.alias("begins"), near.cast("int").alias("near"))
    return found.where("size(begins) > 0 or near = 1")


def _runs(words: Column, phrase: Column, begins: Column, window: int) -> Column:
    """First and last word of every run of the phrase that the document holds at a candidate start."""
    width = F.least(F.lit(window), F.size(phrase))

    def at(begin: Column) -> Column:
        offsets = F.filter(
            F.sequence(F.lit(0), F.size(phrase) - width),
            lambda k: (begin + k >= 0) & (F.slice(words, F.greatest(begin + k, F.lit(0)) + 1, width) == F.slice(phrase, k + 1, width)),
        )
        return F.transform(offsets, lambda k: F.struct((begin + k).alias("first"), (begin + k + width - 1).alias("last")))

    return F.flatten(F.transform(begins, at))


def checked_texts(docs: DataFrame, found: DataFrame, phrases: DataFrame, window: int = WINDOW) -> DataFrame:
    """(_id, _text, n_hit, item_ids) of every candidate text that holds a run; ``_text`` is its hash."""
    exact = found.where("size(begins) > 0").select(F.col("doc_id").alias("_id"), "phrase", "begins")
    ids = saved(exact.select("_id").distinct(), "candidate-ids")
    texts = docs.select("doc_id", "text").join(ids, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    texts = texts.select("doc_id", F.xxhash64("text").alias("_text"), _words(F.col("text")).alias("_words"))
    met = texts.join(exact, F.col("doc_id").eqNullSafe(F.col("_id"))).join(phrases, "phrase")
    runs = met.select("_id", "_text", "item_ids", _runs(F.col("_words"), F.col("words"), F.col("begins"), window).alias("runs"))
    covered = F.flatten(F.transform(F.flatten(F.collect_list("runs")), lambda r: F.sequence(r["first"], r["last"])))
    return runs.where("size(runs) > 0").groupBy("_id", "_text").agg(
        F.size(F.array_distinct(covered)).cast("bigint").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"),
    )


def benchmark_hits(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with n_words, n_hit, item_ids and n_near for every row.

    n_hit counts the words of a document inside any run of ``window`` consecutive item
    words, or inside a whole item with fewer words.  item_ids are the distinct ids, as
    sorted strings, of items with such a run; a null id has no string and is left out.
    n_near counts item texts with a proximity match, exact ones included.  Null and empty
    texts have no words.  Repeated rows come back repeated; different texts under one id
    are checked each, and only their proximity matches are counted together.  Columns of
    ``docs`` with the names of new ones are replaced.
    """
    phrases = saved(benchmark_phrases(items), "benchmark-phrases")
    telling = saved(telling_words(docs, phrases, window), "telling-words")
    terms = saved(telling.select("term").distinct(), "index-terms")
    postings = saved(positional_index(docs, terms), "positional-index")
    found = saved(phrase_candidates(postings, telling, phrases), "phrase-candidates")
    hits = saved(checked_texts(docs, found, phrases, window), "benchmark-texts")
    near = saved(found.groupBy(F.col("doc_id").alias("_near_id")).agg(F.sum("near").cast("bigint").alias("n_near")), "near-phrases")
    added = ["n_words", "n_hit", "item_ids", "n_near"]
    kept = [c for c in docs.columns if c not in added]
    rows = docs.select(*kept, word_count(word_line(F.col("text"))).alias("n_words"), F.xxhash64("text").alias("_hash"))
    return (
        rows.join(hits, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_text")), "left")
        .join(near, F.col("doc_id").eqNullSafe(F.col("_near_id")), "left")
        .select(
            *kept,
            "n_words",
            F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
            F.coalesce("item_ids", F.expr("array()").cast("array<string>")).alias("item_ids"),
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
        )
    )
