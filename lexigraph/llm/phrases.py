"""Phrases whose words belong together, mined from a weighted de Bruijn graph.

Only the longest word sequences are counted: three words are an edge from the node of the
first two words to the node of the last two.  Where a piece of text ends, shorter edges
keep its last words.  Everything else follows from the graph.  A word pair occurs as often
as its node is left, ends included, and a word as often as all nodes that begin with it.

Nodes that are always followed by one and the same node, which nothing else leads to, form
unary paths.  They are compacted into one fixed expression each: word pairs inside need no
check of their own, because they never occur outside the expression.

Words are compared by 64-bit hashes of their text, different ones in each language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexigraph.llm.arrow import map_arrow
from lexigraph.llm.components import connected_components
from lexigraph.llm.saving import saved
from lexigraph.llm.word_codes import ODD, TABLE_LIMIT, WordCodes, mixed

#: Occurrences from which a phrase counts, and phrases reported per language.
LEAST_COUNT, PHRASES = 10, 2000
#: A phrase is dropped if a longer one covers this share of its occurrences, in per cent.
COVERED = 50
UNKNOWN_LANGUAGE = "und"
#: Words that are counted together before they go to Spark.
BLOCK_WORDS = 2_000_000
#: Independent rankings per language before the last one.
RANKINGS = 64

END = b";"
#: Marks that end a piece become one mark, tabs become spaces, A-Z become a-z.
_MARKS = bytes.maketrans(b".,:!?\n\v\f\r\tABCDEFGHIJKLMNOPQRSTUVWXYZ", b";;;;;;;;; abcdefghijklmnopqrstuvwxyz")
EDGE_SCHEMA = "a bigint, b bigint, c bigint, n bigint, name string"


class NamedCodes(WordCodes):
    """Word codes of one language; remembers which words are new.  The end of a piece has code 0."""

    def __init__(self, lang: str):
        super().__init__(xxhash.xxh32_intdigest(lang.encode("utf-8", "surrogatepass")))
        self.lang, self.fresh = lang, []

    def __missing__(self, word: bytes) -> int:
        if word == END:
            self[word] = 0
            return 0
        code = super().__missing__(word)
        self.fresh.append((code, f"{self.lang} {word.decode('utf-8', 'surrogatepass')}"))
        return code


def _edge_batches(a: np.ndarray, b: np.ndarray, c: np.ndarray, n: np.ndarray, names: list[str | None]) -> Iterator[pa.RecordBatch]:
    columns = [pa.array(x.view(np.int64)) for x in (a, b, c)] + [pa.array(n), pa.array(names, pa.string())]
    whole = pa.RecordBatch.from_arrays(columns, ["a", "b", "c", "n", "name"])
    for start in range(0, len(n), 100_000):
        yield whole.slice(start, 100_000)


def _counted(codes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One edge per word: the word and up to two words after it in the same piece, 0 for none."""
    padded = np.r_[codes, np.zeros(2, np.uint64)]
    a, b, c = padded[:-2], padded[1:-1], np.where(padded[1:-1] == 0, np.uint64(0), padded[2:])
    word = a != 0
    a, b, c = a[word], b[word], c[word]
    _, first, n = np.unique(mixed((a * ODD + b) * ODD + c), return_index=True, return_counts=True)
    # Edges of one word side by side take much less room in the shuffle.
    order = np.argsort(a[first], kind="stable")
    first = first[order]
    yield from _edge_batches(a[first], b[first], c[first], n[order].astype(np.int64), [None] * len(n))


def phrase_edges(docs: DataFrame) -> DataFrame:
    """Edges (a, b, c, n) of all texts, in parts, with named rows for words and languages.

    A row with a name has no edge: it names the word ``a`` as language, space, word; or,
    with ``a`` 0, it gives the number of words ``n`` of a language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[str, NamedCodes] = {}
        block, held, totals = [], 0, {}

        def flush() -> Iterator[pa.RecordBatch]:
            yield from _counted(np.concatenate(block) if block else np.zeros(0, np.uint64))
            rows = [row for table in tables.values() for row in table.fresh]
            codes = np.array([code for code, _ in rows] + [0] * len(totals), np.uint64)
            n = np.array([0] * len(rows) + list(totals.values()), np.int64)
            none = np.zeros(len(n), np.uint64)
            yield from _edge_batches(codes, none, none, n, [name for _, name in rows] + list(totals))

        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                table = tables.get(lang)
                if table is None:
                    table = tables[lang] = NamedCodes(lang)
                data = (text.as_py() or "").encode("utf-8", "surrogatepass").translate(_MARKS)
                codes = table.of(data.replace(END, b" ; ").split() + [END])
                block.append(codes)
                held += len(codes)
                totals[lang] = totals.get(lang, 0) + int(np.count_nonzero(codes))
                if held >= BLOCK_WORDS:
                    yield from flush()
                    block, held, totals = [], 0, {}
                    if sum(map(len, tables.values())) > TABLE_LIMIT:
                        tables = {}
                    for table in tables.values():
                        table.fresh = []
        yield from flush()

    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    return map_arrow(docs.select(lang.alias("lang"), F.col("text").cast("string")), count, EDGE_SCHEMA)


def _sums(columns: list[np.ndarray], n: np.ndarray) -> list[np.ndarray]:
    """Distinct rows of sorted columns, with the sum of ``n`` of each as last column."""
    if not len(n):
        return [*columns, n]
    changes = np.zeros(len(n) - 1, bool)
    for column in columns:
        changes |= column[1:] != column[:-1]
    starts = np.r_[0, np.flatnonzero(changes) + 1]
    return [*(column[starts] for column in columns), np.add.reduceat(n, starts)]


def _cut(table: list[np.ndarray], at: int) -> tuple[list[np.ndarray], list[np.ndarray]]:
    return [c[:at] for c in table], [c[at:] for c in table]


def _appended(first: list[np.ndarray], second: list[np.ndarray]) -> list[np.ndarray]:
    return [np.concatenate(pair) for pair in zip(first, second)]


def phrase_graph(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """(a, b, c, n, name): frequent edges (c set), frequent nodes (b set) and words of the graph, and names.

    Edges are shuffled once, by their first node.  Each task reads them in order, so it
    holds one edge and one node that may still grow, however many edges a node has.
    Only word counts and names come in parts from many tasks; they are added up last.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64)
        edges, nodes = [none] * 4, [none] * 3

        def results(ended: list[np.ndarray], left: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            frequent = (ended[3] >= least) & (ended[2] != 0)
            yield from _edge_batches(*(c[frequent] for c in ended), [None] * int(frequent.sum()))
            a, b, n = left
            frequent = (n >= least) & (b != 0)
            zeros = np.zeros(len(n), np.int64)
            yield from _edge_batches(a[frequent], b[frequent], zeros[frequent], n[frequent], [None] * int(frequent.sum()))
            a, n = _sums([a], n)
            yield from _edge_batches(a, zeros[: len(a)], zeros[: len(a)], n, [None] * len(a))

        for batch in batches:
            named = batch.filter(batch.column("name").is_valid())
            if named.num_rows:
                yield named
            plain = batch.filter(batch.column("name").is_null())
            edges = _appended(edges, [plain.column(c).to_numpy() for c in "abcn"])
            ended, edges = _cut(_sums(edges[:3], edges[3]), -1)
            nodes = _appended(nodes, [ended[0], ended[1], ended[3]])
            left, nodes = _cut(_sums(nodes[:2], nodes[2]), -1)
            yield from results(ended, left)
        nodes = _appended(nodes, [edges[0], edges[1], edges[3]])
        yield from results(edges, _sums(nodes[:2], nodes[2]))

    ordered = phrase_edges(docs).repartition("a", "b").sortWithinPartitions("a", "b", "c")
    whole = map_arrow(ordered, add_up, EDGE_SCHEMA).groupBy("a", "b", "c", "name").agg(F.sum("n").alias("n"))
    return saved(whole.where(F.col("name").isNotNull() | (F.col("n") >= least)), "phrase-graph")


def unary_paths(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(a, b, path_words): nodes on unary paths of two nodes or more, with the words of the path."""
    after = nodes.toDF("b", "c", "n_after")
    fixed = edges.join(nodes.withColumnRenamed("n", "n_before"), ["a", "b"]).join(after, ["b", "c"]).where("n = n_before and n = n_after")
    fixed = saved(fixed.select("a", "b", "c"), "unary-edges")
    links = fixed.select(F.xxhash64("a", "b").alias("a"), F.xxhash64("b", "c").alias("b"))
    paths = saved(connected_components(links), "paths")
    lengths = saved(paths.groupBy("component").agg((F.count("*") + 1).alias("path_words")), "path-lengths")
    known = paths.join(lengths, "component").select("node", "path_words")
    ends = fixed.select("a", "b").union(fixed.select("b", "c")).distinct()
    return ends.join(known, F.xxhash64("a", "b") == F.col("node")).select("a", "b", "path_words")


def _score(both: Column, left: Column, right: Column) -> Column:
    """floor(1,000,000 * both^2 / (left * right)), exact beyond 64 bits."""
    n, x, y = (v.cast("decimal(18,0)") for v in (both, left, right))
    million = F.lit(1_000_000).cast("decimal(7,0)")
    return F.call_function("div", (n * n).cast("decimal(31,0)") * million, x * y)


def scored_phrases(graph: DataFrame, covered: int = COVERED) -> DataFrame:
    """(a, b, c, f, l, r, score, path_words) of every phrase of two or three words that stands for itself.

    ``f`` counts the phrase, ``l`` and ``r`` its two parts at the cut with the lowest
    score, the earlier one if both cuts score the same.
    """
    edges = graph.where("c != 0").select("a", "b", "c", "n")
    nodes = graph.where("b != 0 and c = 0").select("a", "b", "n")
    words = graph.where("b = 0 and name is null").select("a", "n")
    paths = saved(unary_paths(nodes, edges), "unary-paths")

    def count_of(*names: str, as_: str) -> DataFrame:
        return (words if len(names) == 1 else nodes).toDF(*names, as_)

    around = edges.select("a", "b", "n").union(edges.select("b", "c", "n")).groupBy("a", "b").agg(F.max("n").alias("longer"))
    free = nodes.join(paths, ["a", "b"], "left_anti").join(around, ["a", "b"], "left")
    free = free.where(f"longer is null or 100 * longer < {covered} * n")
    pairs = free.join(count_of("a", as_="l"), "a").join(count_of("b", as_="r"), "b")
    pairs = pairs.select(
        "a", "b", F.lit(0).cast("bigint").alias("c"), F.col("n").alias("f"), "l", "r", F.lit(2).cast("bigint").alias("path_words")
    )
    cuts = (
        edges.join(count_of("a", as_="l1"), "a")
        .join(count_of("b", "c", as_="r1"), ["b", "c"])
        .join(count_of("a", "b", as_="l2"), ["a", "b"])
        .join(count_of("c", as_="r2"), "c")
        .join(paths, ["a", "b"], "left")
    )
    earlier = _score(F.col("n"), F.col("l1"), F.col("r1")) <= _score(F.col("n"), F.col("l2"), F.col("r2"))
    # Only an edge that carries all of both its nodes lies on a path.
    on_path = F.when((F.col("n") == F.col("l2")) & (F.col("n") == F.col("r1")), F.col("path_words")).otherwise(3)
    triples = cuts.select(
        "a", "b", "c", F.col("n").alias("f"), F.when(earlier, F.col("l1")).otherwise(F.col("l2")).alias("l"),
        F.when(earlier, F.col("r1")).otherwise(F.col("r2")).alias("r"), on_path.cast("bigint").alias("path_words"),
    )
    return pairs.unionByName(triples).withColumn("score", _score(F.col("f"), F.col("l"), F.col("r")))


def top_phrases(docs: DataFrame, least: int = LEAST_COUNT, covered: int = COVERED, phrases: int = PHRASES) -> DataFrame:
    """The best phrases of every language: lang, rank, phrase, a, l, r, n, score, path_words.

    A phrase has two or three words and at least ``least`` occurrences (``a``); ``l`` and
    ``r`` count its two parts, ``n`` all words of the language.  Phrases never reach across
    ``.,;:!?`` or a line end.  A-Z count as a-z.  Ties go to the more frequent phrase, then
    to the one that sorts first.  ``path_words`` is the length of the fixed expression
    that the phrase is always part of, or its own.  A null lang is ``und``; null and empty texts
    have no words; repeated rows count again.  Other columns are ignored.
    """
    graph = phrase_graph(docs, least)
    names = graph.where("name is not null and a != 0").select(
        F.col("a").alias("code"),
        F.substring_index("name", " ", -1).alias("word"),
        F.expr("left(name, length(name) - length(substring_index(name, ' ', -1)) - 1)").alias("lang"),
    )
    totals = graph.where("name is not null and a = 0").select(F.col("name").alias("lang"), "n")
    scored = saved(scored_phrases(graph, covered), "scored-phrases")
    found = scored.join(names, scored["a"] == names["code"]).select(*scored.columns, "lang", F.col("word").alias("first"))
    # All phrases that can be among the first ones, before ties are told apart by their words.
    best = [F.desc("score"), F.desc("f")]
    salt = F.pmod(F.xxhash64("a", "b", "c"), F.lit(RANKINGS))
    found = found.withColumn("_place", F.rank().over(Window.partitionBy("lang", salt).orderBy(*best))).where(F.col("_place") <= phrases)
    found = saved(found.drop("_place"), "best-phrases")
    found = found.withColumn("_place", F.rank().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("_place") <= phrases)
    second, third = names.select(F.col("code").alias("b"), F.col("word").alias("second")), names.select(F.col("code").alias("c"), F.col("word").alias("third"))
    named = found.join(second, "b").join(third, "c", "left").withColumn("phrase", F.concat_ws(" ", "first", "second", "third"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best, "phrase"))
    return (
        named.withColumn("rank", rank.cast("bigint"))
        .where(F.col("rank") <= phrases)
        .join(totals, "lang")
        .select("lang", "rank", "phrase", F.col("f").alias("a"), "l", "r", "n", "score", "path_words")
    )
