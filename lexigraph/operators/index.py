"""Inverted indexes: flat postings, posting lists, packed gap lists and wide term rows.

``postings(term, doc_id, tf)`` is the canonical, flat form: it partitions by any key
and has no per-term row size limit.  The list-shaped layouts (posting lists, packed
arrays, doc->tf maps) put a whole term in one row, as their formats require; the
row for a term is bounded by its document frequency.

Gaps are computed two ways:

* ``packed_index`` builds each term's sorted list once and takes gaps inside the
  array, with no extra shuffle.
* ``gap_encode`` keeps one row per posting.  It splits each term's postings into
  doc-id blocks, takes gaps within a block with a window, and gets the previous
  block's last id from a small per-block table, so a term found in a third of all
  lines is spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.functions.tokens import tokens

# Doc-id block width for gap encoding: 2^24 ids (16 MiB of text when ids are offsets).
GAP_BLOCK_BITS = 24


def postings(corpus: DataFrame) -> DataFrame:
    """(term, doc_id, tf): occurrences of each term in each line; NULL text gives nothing."""
    return (
        corpus.select("doc_id", F.explode(tokens("text")).alias("term"))
        .groupBy("term", "doc_id")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def inverted_index(post: DataFrame) -> DataFrame:
    """(term, df, postings ARRAY<STRUCT<doc_id, tf>>) in ascending doc_id."""
    return post.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"),
        F.sort_array(F.collect_list(F.struct("doc_id", "tf"))).alias("postings"),
    )


# Doc-id block width of blocked posting lists: 2^20 ids (1 MiB of text when ids are
# byte offsets), so one block row holds at most about half a million postings.
INDEX_BLOCK_BITS = 20


def blocked_index(post: DataFrame, block_bits: int = INDEX_BLOCK_BITS) -> DataFrame:
    """(term, block, df, postings): posting lists cut into doc-id blocks.

    ``block`` is ``doc_id >> block_bits``; ``df`` counts the term's lines in the block
    and ``postings`` lists them in ascending doc_id.  A term found in most lines of a
    huge collection becomes many bounded rows instead of one unbounded one, and
    concatenating a term's blocks in block order gives its whole posting list.
    """
    keyed = post.withColumn("block", F.shiftright("doc_id", block_bits))
    return keyed.groupBy("term", "block").agg(
        F.count(F.lit(1)).alias("df"),
        F.sort_array(F.collect_list(F.struct("doc_id", "tf"))).alias("postings"),
    )


def term_rows(post: DataFrame) -> DataFrame:
    """(term, p MAP<doc_id, tf>): one doc->tf map per term, the wide-row layout."""
    return post.groupBy("term").agg(
        F.map_from_entries(F.sort_array(F.collect_list(F.struct("doc_id", "tf")))).alias("p")
    )


def packed_index(post: DataFrame) -> DataFrame:
    """(term, packed ARRAY<BIGINT>) = [df, g1, tf1, g2, tf2, ...] over ascending doc ids.

    g1 is the first doc id and every later gap is the distance from the previous id.
    """
    lists = post.groupBy("term").agg(F.sort_array(F.collect_list(F.struct("doc_id", "tf"))).alias("l"))
    gaps = F.transform(
        "l",
        lambda s, i: F.array(
            s["doc_id"]
            - F.when(i == 0, F.lit(0)).otherwise(F.try_element_at(F.col("l"), F.greatest(i, F.lit(1)))["doc_id"]),
            s["tf"],
        ),
    )
    return lists.select(
        "term",
        F.concat(F.array(F.size("l").cast("bigint")), F.flatten(gaps)).alias("packed"),
    )


def gap_encode(post: DataFrame, block_bits: int = GAP_BLOCK_BITS) -> DataFrame:
    """(term, doc_id, gap, tf): doc_id minus the term's previous doc_id (itself for the first)."""
    blocked = post.withColumn("_blk", F.shiftright("doc_id", block_bits))
    inner = Window.partitionBy("term", "_blk").orderBy("doc_id")
    local = blocked.withColumn("_prev", F.lag("doc_id").over(inner))
    ends = blocked.groupBy("term", "_blk").agg(F.max("doc_id").alias("_last"))
    before = ends.select(
        "term",
        "_blk",
        F.lag("_last").over(Window.partitionBy("term").orderBy("_blk")).alias("_prev_blk"),
    )
    return local.join(before, ["term", "_blk"]).select(
        "term",
        "doc_id",
        (F.col("doc_id") - F.coalesce("_prev", "_prev_blk", F.lit(0))).alias("gap"),
        "tf",
    )


# Postings of one packed list that are summed up together when it is unpacked.
UNPACK_BLOCK = 4096


def unpack_index(packed: DataFrame, block: int = UNPACK_BLOCK) -> DataFrame:
    """(term, doc_id, tf) restored from packed arrays by a running sum of the gaps.

    Each list is cut into blocks of postings that know the doc_id before them, so the
    running sums of a very frequent term are spread over many tasks.
    """
    empty = F.array().cast("array<struct<before:bigint,cells:array<bigint>>>")

    def cut(state: F.Column, first: F.Column) -> F.Column:
        cells = F.slice("packed", first * 2 + 2, 2 * block)
        gaps = F.filter(cells, lambda _, i: i % 2 == 0)
        last = F.aggregate(gaps, state["last"], lambda total, gap: total + gap)
        here = F.struct(state["last"].alias("before"), cells.alias("cells"))
        return F.struct(last.alias("last"), F.concat(state["blocks"], F.array(here)).alias("blocks"))

    listed = packed.where(F.element_at("packed", 1) > 0)
    firsts = F.sequence(F.lit(0), F.element_at("packed", 1).cast("int") - 1, F.lit(block))
    start = F.struct(F.lit(0).cast("bigint").alias("last"), empty.alias("blocks"))
    blocks = listed.select("term", F.posexplode(F.aggregate(firsts, start, cut, lambda state: state["blocks"])).alias("_block", "b"))
    pairs = F.transform(
        F.sequence(F.lit(1), F.size("b.cells"), F.lit(2)),
        lambda k: F.struct(F.element_at("b.cells", k).alias("gap"), F.element_at("b.cells", k + 1).alias("tf")),
    )
    cells = blocks.select("term", "_block", "b.before", F.posexplode(pairs).alias("k", "c"))
    running = Window.partitionBy("term", "_block").orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return cells.select("term", (F.col("before") + F.sum("c.gap").over(running)).alias("doc_id"), F.col("c.tf").alias("tf"))


def _vint_bytes(v: F.Column) -> F.Column:
    """Payload bytes of a variable-length integer: 1 up to 127, else 1 + significant bytes."""
    expr = F.lit(9)
    for nbytes in range(7, 0, -1):
        expr = F.when(v < F.lit(1 << (8 * nbytes)), F.lit(1 + nbytes)).otherwise(expr)
    return F.when(v <= 127, F.lit(1)).otherwise(expr)


def index_stats(post: DataFrame) -> DataFrame:
    """One row: terms, postings, ints, fixed_bytes (8 per int) and vint_bytes of the packed index.

    Computed from flat postings: each posting stores a gap and a tf, and each term its df.
    """
    per_term = gap_encode(post).groupBy("term").agg(
        F.count(F.lit(1)).alias("df"),
        F.sum(_vint_bytes(F.col("gap")) + _vint_bytes(F.col("tf"))).alias("vint"),
    )
    sized = per_term.select("df", (F.col("vint") + _vint_bytes(F.col("df"))).alias("vint"))
    total = sized.agg(
        F.count(F.lit(1)).alias("terms"),
        F.coalesce(F.sum("df"), F.lit(0)).cast("bigint").alias("postings"),
        F.coalesce(F.sum("vint"), F.lit(0)).cast("bigint").alias("vint_bytes"),
    )
    ints = F.col("terms") + 2 * F.col("postings")
    return total.select("terms", "postings", ints.alias("ints"), (8 * ints).alias("fixed_bytes"), "vint_bytes")
