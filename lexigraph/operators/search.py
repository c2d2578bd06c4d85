"""Boolean retrieval over postings: validation, lookup, AND/OR and postfix batch search.

Queries are postfix token lists.  Only exactly ``AND`` and ``OR`` are operators (both
binary); every other token, ``and`` and ``or`` included, is an exact, case-sensitive
term.  There is no NOT, so every hit holds at least one query term.

Postings of the batch's terms are dealt out by line into blocks of a few thousand lines.
Within a block each term has one list of lines, and a fold over a query's tokens intersects
and unites whole lists.  A frequent term that many queries name is so shuffled once, and not
once per query and line.  Rows keep the column ``block`` as long as they stay where they
are, so that Spark can sum up there without a shuffle.

The query side of every join is the batch, not the collection.  It is broadcast
when its size is within ``BROADCAST_ROWS`` and ``BROADCAST_BYTES``; beyond that Spark
shuffles both sides and adaptive execution splits skewed (very frequent) terms.

Postings with a column ``bucket`` are stored in one folder per term bucket.  Terms are then
joined by bucket too, so that Spark reads only the folders of the batch's terms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.functions.tokens import is_operator, tokens
from lexigraph.sources.index_store import term_bucket

BROADCAST_ROWS, BROADCAST_BYTES = 1_000_000, 64 << 20
# Lines that are searched together.  Their lists for all terms of a batch fit into a task's memory.
BLOCK_LINES = 2048
SNIPPET_WIDTH = 80
RANKED_HITS = 10
BM25_K1, BM25_B = 1.2, 0.75


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROWS, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Broadcast ``df`` if its rows and their text are few enough, else leave the join to the planner."""
    text = F.concat_ws(" ", *[F.col(c).cast("string") for c in df.columns])
    rows, size = df.agg(F.count(F.lit(1)), F.sum(F.octet_length(text))).first()
    return F.broadcast(df) if rows <= max_rows and (size or 0) <= max_bytes else df


def with_terms(post: DataFrame, terms: DataFrame, how: str = "inner") -> DataFrame:
    """``post`` joined to the query side ``terms`` on the term, and on its bucket if there is one."""
    if "bucket" not in post.columns:
        return post.join(bounded_broadcast(terms), "term", how)
    keyed = terms.withColumn("bucket", term_bucket(F.col("term")))
    return post.join(bounded_broadcast(keyed), ["bucket", "term"], how).drop("bucket")


def query_tokens(queries: DataFrame) -> DataFrame:
    """(query_id, query, tokens ARRAY<STRING>): white-space tokens of each query."""
    return queries.select("query_id", "query", tokens("query").alias("tokens"))


def _depth_check(toks: Column) -> Column:
    """True when the postfix list is well formed: operators find depth >= 2, end depth is 1."""
    init = F.struct(F.lit(0).alias("depth"), F.lit(True).alias("ok"))

    def step(acc: Column, t: Column) -> Column:
        op = is_operator(t)
        return F.struct(
            F.when(op, acc["depth"] - 1).otherwise(acc["depth"] + 1).alias("depth"),
            (acc["ok"] & ~(op & (acc["depth"] < 2))).alias("ok"),
        )

    state = F.aggregate(toks, init, step)
    return (F.size(toks) > 0) & state["ok"] & (state["depth"] == 1)


def validate_queries(queries: DataFrame) -> DataFrame:
    """(query_id, tokens INT, valid BOOLEAN) for every query."""
    return query_tokens(queries).select(
        "query_id", F.size("tokens").cast("int").alias("tokens"), _depth_check(F.col("tokens")).alias("valid")
    )


def query_terms(queries: DataFrame) -> DataFrame:
    """(query_id, term): the distinct non-operator tokens of each query."""
    return (
        query_tokens(queries)
        .select("query_id", F.explode(F.array_distinct("tokens")).alias("term"))
        .where(~is_operator(F.col("term")))
    )


def lookup(post: DataFrame, queries: DataFrame) -> DataFrame:
    """(term, doc_id, tf): the postings of every distinct term named in the batch."""
    terms = query_terms(queries).select("term").distinct()
    return with_terms(post, terms, "left_semi").select("term", "doc_id", "tf")


def block_count(lines: DataFrame) -> int:
    """Blocks for the lines named in ``doc_id``, about ``BLOCK_LINES`` to each."""
    return (lines.agg(F.approx_count_distinct("doc_id")).first()[0] or 0) // BLOCK_LINES + 1


def in_blocks(lines: DataFrame, blocks: int, key: str = "doc_id") -> DataFrame:
    """``lines`` with a column ``block``, each block being one partition."""
    keyed = lines.withColumn("block", F.pmod(F.hash(key), F.lit(blocks)))
    return keyed.repartition(blocks, "block")


def evaluate_postfix(toks: Column, lists: Column, doc_type: str = "bigint") -> Column:
    """Fold a well-formed postfix list over a stack of line lists.

    A term pushes its list in the map ``lists``, an empty one if it has none; ``AND`` / ``OR``
    replace the top two lists by their intersection / union.  The result is the single list left.
    """
    nothing = F.array().cast(f"array<{doc_type}>")

    def step(st: Column, t: Column) -> Column:
        n = F.size(st)
        below = F.try_element_at(st, F.greatest(n - 1, F.lit(1)))
        top = F.try_element_at(st, F.greatest(n, F.lit(1)))
        rest = F.slice(st, 1, F.greatest(n - 2, F.lit(0)))
        return (
            F.when(t == "AND", F.concat(rest, F.array(F.array_intersect(below, top))))
            .when(t == "OR", F.concat(rest, F.array(F.array_union(below, top))))
            .otherwise(F.concat(st, F.array(F.coalesce(F.try_element_at(lists, t), nothing))))
        )

    return F.element_at(F.aggregate(toks, F.array().cast(f"array<array<{doc_type}>>"), step), 1)


def _true_lists(post: DataFrame, asked: DataFrame, blocks: int) -> DataFrame:
    """(block, query_id, docs): the distinct lines of a block for which the postfix list ``tokens`` of a query is true."""
    # Queries with the same tokens are evaluated once.
    terms = asked.select("tokens").distinct().select("tokens", F.explode(F.array_distinct("tokens")).alias("term"))
    terms = terms.where(~is_operator(F.col("term")))
    found = with_terms(post, terms.select("term").distinct(), "left_semi").select("term", "doc_id")
    lists = in_blocks(found, blocks).groupBy("block", "term").agg(F.collect_set("doc_id").alias("docs"))
    per_query = lists.join(bounded_broadcast(terms), "term").groupBy("block", "tokens").agg(
        F.map_from_entries(F.collect_list(F.struct("term", "docs"))).alias("lists")
    )
    doc_type = post.schema["doc_id"].dataType.simpleString()
    true = per_query.select("block", "tokens", evaluate_postfix(F.col("tokens"), F.col("lists"), doc_type).alias("docs"))
    return true.join(bounded_broadcast(asked), "tokens").select("block", "query_id", "docs")


def _evaluated(post: DataFrame, asked: DataFrame, blocks: int) -> DataFrame:
    """(block, query_id, doc_id): the lines of :func:`_true_lists`, one row each."""
    return _true_lists(post, asked, blocks).select("block", "query_id", F.explode("docs").alias("doc_id"))


def _joined_terms(queries: DataFrame, operator: str) -> DataFrame:
    """(query_id, tokens): the terms of each query, all joined by ``operator``."""
    terms = query_terms(queries).groupBy("query_id").agg(F.sort_array(F.collect_set("term")).alias("t"))
    return terms.select("query_id", F.concat("t", F.array_repeat(F.lit(operator), F.size("t") - 1)).alias("tokens"))


def match_all(post: DataFrame, queries: DataFrame) -> DataFrame:
    """(query_id, doc_id): lines holding every term of the query (terms as a set)."""
    return _evaluated(post, _joined_terms(queries, "AND"), block_count(post)).drop("block")


def match_any(post: DataFrame, queries: DataFrame) -> DataFrame:
    """(query_id, doc_id): distinct lines holding at least one term of the query."""
    return _evaluated(post, _joined_terms(queries, "OR"), block_count(post)).drop("block")


def valid_queries(queries: DataFrame) -> DataFrame:
    """The queries that are well formed."""
    return queries.where(_depth_check(tokens("query")))


def _asked(queries: DataFrame) -> DataFrame:
    """(query_id, tokens) of the valid queries."""
    return query_tokens(valid_queries(queries)).select("query_id", "tokens")


def block_hits(post: DataFrame, queries: DataFrame, blocks: int) -> DataFrame:
    """(block, query_id, doc_id): hits of every valid query of the batch, left in the blocks of their lines."""
    return _evaluated(post, _asked(queries), blocks)


def sorted_hits(post: DataFrame, queries: DataFrame, blocks: int) -> DataFrame:
    """(query_id, doc_id): hits of every valid query of the batch, by query and ascending doc_id.

    They are sent to their place in the order as lists, and are rows only there.
    """
    lists = _true_lists(post, _asked(queries), blocks).select("query_id", "docs").repartitionByRange("query_id")
    return lists.select("query_id", F.explode("docs").alias("doc_id")).sortWithinPartitions("query_id", "doc_id")


def search(post: DataFrame, queries: DataFrame) -> DataFrame:
    """(query_id, doc_id): hits of every valid query of the batch; invalid queries give none."""
    return block_hits(post, queries, block_count(post)).drop("block")


def ranked_hits(post: DataFrame, queries: DataFrame, corpus: DataFrame, k: int = RANKED_HITS) -> DataFrame:
    """(query_id, position, doc_id, score): the ``k`` best hits of each valid query by BM25.

    Scores are compared after rounding to 12 decimals; equal ones are ordered by doc_id.
    What a line gains per term is summed up in the line's block, and only the best hits of
    each block leave it.
    """
    lengths = corpus.select("doc_id", F.coalesce(F.size(tokens("text")), F.lit(0)).alias("size"))
    total = lengths.agg(F.count(F.lit(1)).alias("lines"), F.avg("size").alias("average")).first()
    valid = valid_queries(queries)
    terms = query_terms(valid)
    found = with_terms(post, terms.select("term").distinct(), "left_semi").select("term", "doc_id", "tf")
    df = found.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    rarity = F.log(1 + (total["lines"] - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weighed = bounded_broadcast(terms.join(df, "term").select("query_id", "term", rarity.alias("rarity")))
    # Postings of lines with one doc_id are merged, so their lengths are too.
    sized = found.join(lengths.groupBy("doc_id").agg(F.sum("size").alias("size")), "doc_id")
    damping = BM25_K1 * (1 - BM25_B + BM25_B * F.col("size") / F.lit(total["average"]))
    part = F.col("tf") * (BM25_K1 + 1) / (F.col("tf") + damping)
    blocks = total["lines"] // BLOCK_LINES + 1
    parts = in_blocks(sized.select("doc_id", "term", part.alias("part")), blocks).join(weighed, "term")
    row = ["block", "query_id", "doc_id"]
    gains = parts.select(*row, (F.col("rarity") * F.col("part")).alias("gain"), F.lit(0).alias("hit"))
    hits = block_hits(post, valid, blocks).select(*row, F.lit(0.0).alias("gain"), F.lit(1).alias("hit"))
    # Both sides lie in the same blocks, so they are summed up without a shuffle.
    sums = gains.union(hits).groupBy(*row).agg(F.sum("gain").alias("score"), F.sum("hit").cast("int").alias("hits"))
    scored = sums.where("hits > 0").select("query_id", "doc_id", "score", F.explode(F.array_repeat(F.lit(1), F.col("hits"))).alias("hit"))
    best = Window.partitionBy("query_id").orderBy(F.round("score", 12).desc(), "doc_id")
    return (
        scored.withColumn("position", F.row_number().over(best))
        .where(F.col("position") <= k)
        .select("query_id", "position", "doc_id", "score")
    )


def _with_counts(queries: DataFrame, counts: DataFrame) -> DataFrame:
    """(query_id, valid, hits) for every query, from the counts ``_h`` of those with hits."""
    return (
        validate_queries(queries)
        .join(counts, "query_id", "left")
        .select(
            "query_id",
            "valid",
            F.when(F.col("valid"), F.coalesce("_h", F.lit(0))).cast("bigint").alias("hits"),
        )
    )


def hit_counts(queries: DataFrame, hits: DataFrame) -> DataFrame:
    """(query_id, valid, hits): distinct hits per query, 0 if none, NULL when invalid.

    Hits that are still in blocks are counted there.
    """
    return _with_counts(queries, hits.distinct().groupBy("query_id").agg(F.count("doc_id").alias("_h")))


def count_hits(post: DataFrame, queries: DataFrame, blocks: int) -> DataFrame:
    """The :func:`hit_counts` of a search, from the lengths of its lists, without a row per hit."""
    lists = _true_lists(post, _asked(queries), blocks).groupBy("block", "query_id").agg(F.collect_list("docs").alias("l"))
    # Only a query_id that comes more than once has several lists in a block.
    size = F.when(F.size("l") == 1, F.size(F.get("l", 0))).otherwise(F.size(F.array_distinct(F.flatten("l"))))
    return _with_counts(queries, lists.groupBy("query_id").agg(F.sum(size).alias("_h")))


def fetch_documents(hits: DataFrame, corpus: DataFrame) -> DataFrame:
    """(query_id, doc_id, text): each hit with its line's text exactly as stored.

    The queries of a line travel as one list, and its text is repeated only in the result.
    """
    line = [c for c in hits.columns if c != "query_id"]
    asked = hits.groupBy(*line).agg(F.collect_list("query_id").alias("asked"))
    lines = asked.join(corpus.select("doc_id", "text"), "doc_id")
    return lines.select(F.explode("asked").alias("query_id"), "doc_id", "text")


def snippet(text: Column, width: int = SNIPPET_WIDTH) -> Column:
    """``text`` cut to ``width`` code points plus ``...`` when longer; otherwise unchanged."""
    return F.when(F.length(text) > width, F.concat(F.substring(text, 1, width), F.lit("..."))).otherwise(text)


def snippets(hits: DataFrame, corpus: DataFrame, width: int = SNIPPET_WIDTH) -> DataFrame:
    """(query_id, doc_id, snippet) for each hit."""
    cut = corpus.select("doc_id", snippet(F.col("text"), width).alias("text"))
    return fetch_documents(hits, cut).withColumnRenamed("text", "snippet")


REPORT_ORDER = ["query_id", "kind", "doc_id", "value"]


def hits_report(queries: DataFrame, documents: DataFrame) -> DataFrame:
    """Printed hits: ``Query: q``, ``doc_id TAB text`` lines in ascending doc_id, an empty line.

    Every query is printed, malformed ones and those without a hit too.  Returns
    (value, query_id, kind, doc_id); sort on ``REPORT_ORDER`` to print.
    """

    def around(value: Column, kind: int) -> DataFrame:
        return queries.select(
            value.alias("value"), "query_id", F.lit(kind).alias("kind"), F.lit(None).cast("bigint").alias("doc_id")
        )

    lines = documents.select(
        F.concat_ws("\t", F.col("doc_id").cast("string"), F.coalesce("text", F.lit(""))).alias("value"),
        "query_id",
        F.lit(1).alias("kind"),
        "doc_id",
    )
    heads = around(F.concat(F.lit("Query: "), F.coalesce("query", F.lit(""))), 0)
    return heads.unionByName(lines).unionByName(around(F.lit(""), 2))
