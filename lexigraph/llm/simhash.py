"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints of eight bytes that differ in at most four bits agree in at least four
byte positions.  The index therefore keeps posting lists by byte positions and values.
Lists of single bytes would hold a large share of a big corpus, so lists are kept for
the intersections of three positions; twenty such triples are enough for every choice
of four positions to contain one of them.  Within a list the shared positional bytes of
each pair are counted, pairs with fewer than the guaranteed minimum are dropped, and the
rest are verified bit by bit.

Equal fingerprints are one entry of the index, and a list passes on only links that
join groups, never all pairs of a group.  Lists that are longer than a block are spread over
one task per pair of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.arrow import map_arrow, rows_to_batch, ship_package
from lexigraph.llm.components import connected_components
from lexigraph.session import checkpointed

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
BYTES = 8
#: Fingerprints of one posting list that are compared in one task at most, twice over.
BLOCK = 20_000

_UPPER, _LOWER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"
_LOWERED = bytes.maketrans(_UPPER, _LOWER)
FINGERPRINT_SCHEMA = "doc_id bigint, fingerprint bigint"


def position_triples() -> list[tuple[int, int, int]]:
    """Twenty triples of byte positions; any four of the eight positions contain one.

    The positions are dealt to three groups.  A triple is taken if it lies within one
    group, or has two positions in a group and one in the next.
    """
    group = [p % 3 for p in range(BYTES)]
    wanted = []
    for triple in combinations(range(BYTES), 3):
        counts = [sum(group[p] == g for p in triple) for g in range(3)]
        if 3 in counts or any(counts[g] == 2 and counts[(g + 1) % 3] == 1 for g in range(3)):
            wanted.append(triple)
    return wanted


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set if over half of the shingle hashes have it; 0 without words."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWERED).split()
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return digest(joined, SEED)
    stops = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(stops[:-shingle_words] + 1).tolist()]
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, stops[shingle_words - 1 :].tolist())]
    total = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 14):
        block = np.array(hashes[at : at + (1 << 14)], ">u8").view(np.uint8).reshape(-1, BYTES)
        total += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * total > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit number) for every row of ``docs``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], np.uint64)
            yield rows_to_batch(zip(batch.column(0).to_pylist(), marks.view(np.int64).tolist()), FINGERPRINT_SCHEMA)

    return map_arrow(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), hashed, FINGERPRINT_SCHEMA)


def _near(one: np.ndarray, many: np.ndarray, max_distance: int) -> np.ndarray:
    """Which of ``many`` share enough positional bytes with ``one`` and are within the distance."""
    differing = many ^ one
    shared = (differing.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
    near = shared >= BYTES - max_distance
    near[near] = np.bitwise_count(differing[near]) <= max_distance
    return near


def linking_pairs(marks: np.ndarray, max_distance: int = MAX_DISTANCE) -> list[tuple[int, int]]:
    """Pairs within the distance that connect all that such pairs connect, without cycles.

    Each fingerprint that is reached is compared only with those not yet reached, so a
    dense group costs little more than its size.
    """
    open_, pairs = np.ones(len(marks), bool), []
    for seed in range(len(marks)):
        if not open_[seed]:
            continue
        open_[seed] = False
        reached = [seed]
        while reached:
            one = reached.pop()
            rest = np.flatnonzero(open_)
            if not len(rest):
                return pairs
            found = rest[_near(marks[one], marks[rest], max_distance)]
            open_[found] = False
            reached += found.tolist()
            pairs += [(one, int(x)) for x in found]
    return pairs


def fingerprint_links(marks: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect all pairs within the distance.

    ``marks`` has distinct values in its column fingerprint.
    """
    byte = [F.shiftrightunsigned("fingerprint", 8 * p).bitwiseAND(255) for p in range(BYTES)]
    keys = [
        F.lit(i << 24) + F.shiftleft(byte[a], 16) + F.shiftleft(byte[b], 8) + byte[c]
        for i, (a, b, c) in enumerate(position_triples())
    ]
    postings = checkpointed(marks.select("fingerprint", F.explode(F.array(*keys)).alias("list")))
    sizes = postings.groupBy("list").count().where("count > 1")
    # A long list is cut into blocks; every pair of its blocks meets in one task.
    blocks = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("n_blocks")).cast("int")
    met = postings.join(sizes.withColumn("n_blocks", blocks), "list").withColumn("own", own)
    others = F.explode(F.expr("sequence(0, n_blocks - 1)"))
    dealt = met.select("list", "fingerprint", "own", others.alias("other")).select(
        "list", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), "fingerprint"
    )

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows arrive sorted by group; the last group of a batch waits for the next batch."""
        waiting = pd.DataFrame()
        for last, batch in _with_last(batches):
            batch = pd.concat([waiting, batch], ignore_index=True)
            group = batch[["list", "left", "right"]].to_numpy()
            edges = np.flatnonzero((group[1:] != group[:-1]).any(axis=1)) + 1
            bounds = [0, *edges.tolist(), *([len(batch)] if last else [])]
            marks = batch["fingerprint"].to_numpy().view(np.uint64)
            found = [
                (a + x, a + y)
                for a, b in zip(bounds, bounds[1:])
                if b - a > 1
                for x, y in linking_pairs(marks[a:b], max_distance)
            ]
            pairs = batch["fingerprint"].to_numpy()[np.array(found, np.int64).reshape(-1, 2)]
            yield pd.DataFrame({"a": pairs[:, 0], "b": pairs[:, 1]})
            waiting = batch.iloc[bounds[-1] :]

    ship_package(dealt)
    order = ["list", "left", "right"]
    return dealt.repartition(*order).sortWithinPartitions(*order).mapInPandas(links, "a bigint, b bigint").distinct()


def _with_last(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[bool, pd.DataFrame]]:
    """Each batch with whether it is the last one."""
    current = next(batches, None)
    while current is not None:
        following = next(batches, None)
        yield following is None, current
        current = following


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked;
    component_id is the smallest doc_id that links lead to, the document's own included.
    Shingles run over words between ASCII white space, with A-Z in lower case.  A text of
    at most ``shingle_words`` words is one shingle; null and blank texts have fingerprint 0
    and are linked like others.  Columns besides doc_id and text are ignored; repeated
    rows come back repeated.
    """
    hashed = checkpointed(fingerprints(docs, shingle_words))
    marks = checkpointed(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    groups = connected_components(checkpointed(fingerprint_links(marks, max_distance)))
    joined = marks.join(groups, marks["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    # Saved, so that Spark can split the other side of the join where one component has most fingerprints.
    least = checkpointed(joined.groupBy("component").agg(F.min("first").alias("component_id")))
    labels = joined.join(least, "component").select("fingerprint", "component_id")
    return hashed.join(labels, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
