"""Groups of documents that share most of their word shingles, found exactly.

If two sets are similar, they share a token among the first few of each, whatever order
all tokens are put in.  How many are needed (the prefix) follows from the similarity and
the size of the set.  Several orders are used, and a pair must pass the filter of each:

1. Tokens by their hash, with a longer prefix of which similar sets share many tokens.
   A document without that many tokens that others have too has no partner, and only its
   prefix was ever shuffled.
2. Tokens by their number of documents, the rarest first, over the documents that are
   left.  Frequent passages come last here, so lists of documents by prefix token stay
   short.  They give the candidates.
3. Tokens by their hash, from both ends.  Both prefixes of a candidate pair must meet
   before its sets are compared.

Equal sets are one entry from the start.  In each list all members are first compared with
one of them, which joins dense groups at the cost of their size.  Only lists that
still hold several groups are then compared member by member, in blocks of bounded size.
Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexigraph.llm.arrow import map_arrow, rows_to_batch, ship_package
from lexigraph.llm.components import connected_components
from lexigraph.llm.saving import saved
from lexigraph.llm.word_codes import WordCodes, shingle_set

SHINGLE_WORDS = 5
#: Least similarity of a link, in per cent.
SIMILARITY = 80
#: Members of a list that one task compares with as many others at most.
BLOCK = 1000

DIGEST_SCHEMA = "doc_id bigint, n_shingles bigint, key bigint, wanted bigint, prefix array<bigint>"
SET_SCHEMA = "key bigint, size bigint, tokens array<bigint>"


def prefix_length(size: int, similarity: int = SIMILARITY) -> int:
    """Tokens of a set of which at least one is shared with any similar set, in any order."""
    return size - (similarity * size + 99) // 100 + 1


def _prefix_length(size: Column, similarity: int) -> Column:
    return size - F.ceil(size * similarity / F.lit(100)) + 1


def shared_in_long_prefix(size: int, similarity: int = SIMILARITY) -> tuple[int, int]:
    """A longer prefix, and how many of its tokens a set has in common with any similar set.

    A set may miss the partner in as many tokens as its short prefix has, less one.  The
    long prefix has about twice as many, so about half of them are shared.  A partner may
    be smaller, and then less is certain.
    """
    short = prefix_length(size, similarity)
    return 2 * short - 1, prefix_length((similarity * size + 99) // 100, similarity)


def _set_key(tokens: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh64_intdigest(tokens.tobytes())).astype(np.int64))


def shingle_digests(docs: DataFrame, width: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """(doc_id, n_shingles, key, wanted, prefix) of every document; equal sets have equal keys.

    ``wanted`` is the number of tokens in ``prefix`` that a document with a partner shares.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = shingle_set(text.as_py(), codes, width)
                length, wanted = shared_in_long_prefix(len(tokens), similarity)
                prefix = tokens[: length if len(tokens) else 0]
                rows.append((doc_id, len(tokens), _set_key(tokens), wanted, prefix.view(np.int64)))
            yield rows_to_batch(rows, DIGEST_SCHEMA)

    return map_arrow(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), digest, DIGEST_SCHEMA)


def shingle_sets(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """(key, size, tokens): the whole sorted shingle set of every document."""

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = WordCodes()
        for batch in batches:
            sets = (shingle_set(text.as_py(), codes, width) for text in batch.column(0))
            yield rows_to_batch(((_set_key(s), len(s), s.view(np.int64)) for s in sets), SET_SCHEMA)

    return map_arrow(docs.select(F.col("text").cast("string")), whole, SET_SCHEMA)


def shared_tokens(postings: DataFrame) -> DataFrame:
    """Postings (token, key, ...) of tokens that more than one key has, with their number ``df``."""
    return postings.withColumn("df", F.count("*").over(Window.partitionBy("token"))).where("df > 1")


def candidate_lists(sets: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """(token, key, size): the sets that have a token among their rarest ones.

    Tokens of one set alone come first in its order, so they use up its prefix without
    being stored.  Of lists with the same members one is kept.
    """
    shared = shared_tokens(sets.select("key", "size", F.explode("tokens").alias("token")))
    own = Window.partitionBy("key")
    ranked = shared.withColumn("place", F.row_number().over(own.orderBy("df", "token"))).withColumn("n_shared", F.count("*").over(own))
    early = ranked.where(F.col("size") - F.col("n_shared") + F.col("place") <= _prefix_length(F.col("size"), similarity))
    lists = saved(early.select("token", "key", "size"), "prefix-lists")
    members = [F.bit_xor(F.xxhash64("key")), F.bit_xor(F.xxhash64("key", F.lit(1))), F.count("*")]
    signed = lists.groupBy("token").agg(*[m.alias(name) for m, name in zip(members, ("_a", "_b", "_n"))])
    first = saved(signed.where("_n > 1").groupBy("_a", "_b", "_n").agg(F.min("token").alias("token")).select("token", "_n"), "different-lists")
    return lists.join(first, "token").withColumnRenamed("_n", "members")


def similar(a: np.ndarray, b: np.ndarray, similarity: int = SIMILARITY) -> bool:
    """Whether two sorted sets are similar; most pairs fail at their prefixes."""
    p, q = prefix_length(len(a), similarity), prefix_length(len(b), similarity)
    for one, other in ((a[:p], b[:q]), (a[-p:], b[-q:])):
        if not np.isin(one, other, kind="sort").any():
            return False
    shared = len(a) + len(b) - len(np.union1d(a, b))
    return 100 * shared >= similarity * (len(a) + len(b) - shared)


def star_links(lists: DataFrame, sets: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Links (a, b) between one member of each list and its others."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b, left, right = (batch.column(c) for c in ("a", "b", "left", "right"))
            found = [
                (a[i].as_py(), b[i].as_py())
                for i in range(batch.num_rows)
                if similar(left[i].values.to_numpy(), right[i].values.to_numpy(), similarity)
            ]
            yield rows_to_batch(found, "a bigint, b bigint")

    # The largest set is least likely to be a cut-down copy of the others.
    centre = saved(lists.groupBy("token").agg(F.max(F.struct("size", "key")).alias("c")).select("token", "c.*").toDF("token", "most", "a"), "list-centres")
    pairs = lists.join(centre, "token").where(F.col("key") != F.col("a")).where(F.col("size") * 100 >= F.col("most") * similarity)
    pairs = saved(pairs.select("a", F.col("key").alias("b")).distinct(), "star-pairs")
    left = sets.select(F.col("key").alias("a"), F.col("tokens").alias("left"))
    right = sets.select(F.col("key").alias("b"), F.col("tokens").alias("right"))
    return saved(map_arrow(pairs.join(right, "b").join(left, "a"), verify, "a bigint, b bigint"), "star-links")


def joining_pairs(groups: list[int], sets: list[np.ndarray], similarity: int = SIMILARITY) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all groups which such pairs connect."""
    root = np.unique(groups, return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    tokens = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.r_[0, np.cumsum(sizes)]
    pairs = []
    for i in range(len(sets)):
        if (root == root[0]).all():
            break
        marked = np.zeros(len(tokens), np.int64)
        marked[tokens[starts[i] : starts[i + 1]]] = 1
        shared = np.add.reduceat(marked[tokens], starts[:-1])
        near = 100 * shared >= similarity * (sizes + sizes[i] - shared)
        for j in np.flatnonzero(near & (root != root[i])):
            if root[j] != root[i]:
                pairs.append((i, int(j)))
                root[root == root[j]] = root[i]
    return pairs


def remaining_links(lists: DataFrame, sets: DataFrame, links: DataFrame, similarity: int = SIMILARITY) -> DataFrame:
    """Links (a, b) between groups that still share a list after ``links`` are known."""
    known = saved(connected_components(links), "first-groups")
    # A list of two has been compared already.
    grouped = lists.where("members > 2").join(known, lists["key"] == known["node"], "left").select(
        "token", "key", "members", F.coalesce("component", "key").alias("component")
    )
    grouped = saved(grouped, "grouped-lists")
    mixed = saved(grouped.groupBy("token").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x <> y").select("token"), "mixed-lists")
    # A long list is cut into blocks; every pair of its blocks meets in one task.
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("key"), F.col("n_blocks")).cast("int")
    met = grouped.join(mixed, "token").withColumn("n_blocks", blocks).withColumn("own", own)
    dealt = met.select("token", "key", "component", "own", F.explode(F.expr("sequence(0, n_blocks - 1)")).alias("other")).select(
        "token", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "key", "component"
    )
    group = ["token", "low", "high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows arrive sorted by group; each group is compared when the next one begins."""
        current, members = None, []

        def links_of_group() -> list[tuple[int, int]]:
            if len(members) < 2:
                return []
            keys, components, tokens = zip(*members)
            return [(keys[i], keys[j]) for i, j in joining_pairs(list(components), list(tokens), similarity)]

        for batch in batches:
            found = []
            for *place, key, component, tokens in batch.itertuples(index=False):
                if place != current:
                    found += links_of_group()
                    current, members = place, []
                members.append((key, component, tokens))
            yield pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)
        yield pd.DataFrame(links_of_group(), columns=["a", "b"], dtype=np.int64)

    with_sets = saved(dealt, "list-blocks").join(sets.select("key", "tokens"), "key").select(*group, "key", "component", "tokens")
    ship_package(with_sets)
    return with_sets.repartition(*group).sortWithinPartitions(*group).mapInPandas(compare, "a bigint, b bigint")


def similar_groups(docs: DataFrame, width: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Documents are linked if the number of shingles they share is at least ``similarity``
    per cent of the number that either has; component_id is the smallest doc_id that
    links lead to, the document's own included.  Words stand between ASCII white space,
    A-Z count as a-z.  A text with fewer than ``width`` words is one shingle.  Null and
    blank texts have no shingles and no links.  Repeated rows come back repeated; a
    component without any doc_id has a null one.  Other columns are ignored.
    """
    digests = saved(shingle_digests(docs, width, similarity), "shingle-digests")
    some = digests.where("n_shingles > 0")
    classes = saved(some.groupBy("key").agg(F.min("doc_id").alias("first")), "shingle-classes")
    # One document of each set stands for it; its text gives the whole set.
    firsts = some.join(classes.select("key", F.col("first").alias("doc_id")), ["key", "doc_id"])
    shared = shared_tokens(firsts.select("doc_id", "key", "wanted", F.explode("prefix").alias("token")))
    partnered = saved(
        shared.groupBy("key", "doc_id").agg(F.count("*").alias("n"), F.first("wanted").alias("wanted")).where("n >= wanted").select("doc_id").distinct(),
        "partnered",
    )
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(partnered, "doc_id", "left_semi")
    sets = saved(shingle_sets(texts, width).where("size > 0").dropDuplicates(["key"]), "shingle-sets")
    lists = saved(candidate_lists(sets, similarity), "candidate-lists")
    stars = star_links(lists, sets, similarity)
    links = stars.union(remaining_links(lists, sets, stars, similarity))
    groups = saved(connected_components(saved(links, "similar-links")), "similar-groups")
    labelled = saved(
        classes.join(groups, classes["key"] == groups["node"], "left").select("key", "first", F.coalesce("component", "key").alias("component")),
        "labelled-classes",
    )
    least = saved(labelled.groupBy("component").agg(F.min("first").alias("component_id")), "component-ids")
    labels = saved(labelled.join(least, "component").select("key", "component_id"), "class-labels")
    return (
        digests.select("doc_id", "n_shingles", "key")
        .join(labels, "key", "left")
        .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
    )
