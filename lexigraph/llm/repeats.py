"""Exact removal of long byte strings that occur more than once in a corpus.

Every byte covered by a string of LENGTH bytes that also starts anywhere else goes.  Suffix
arrays find such strings, but a suffix array of the whole corpus fits nowhere, so it is
built in shards that equal strings are sure to share.  Each string of LENGTH bytes is
filed under its anchor: the short string inside it with the smallest hash.  Neighbouring
strings mostly have the same anchor and travel together as one segment.

Segments whose anchor occurs once in the corpus hold no repeats and are dropped, which is
most of them.  Equal segments are repeats as a whole, and one of them stands for all.
The rest go to shards by anchor, where induced sorting and common prefixes show which of
their strings repeat.  Anchors with very many different segments, such as those at the
edge of a passage that a large part of all documents quote, are settled by hashing each
string instead, so no task ever holds a whole group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.arrow import map_arrow, rows_to_batch, ship_package
from lexigraph.llm.saving import saved
from lexigraph.llm.suffixes import repeated_windows

LENGTH = 200
ANCHOR = 40
#: Strings of a text that are anchored at once; longer texts are taken in parts.
PART = 1 << 19
#: Different segments of an anchor beyond which its strings are hashed one by one.
HOT_SEGMENTS = 10_000
#: Bytes after which a suffix array is built for the anchors read so far.
SHARD_BYTES = 2_000_000
#: A byte that UTF-8 never uses; it keeps segments apart.
SEPARATOR = b"\xff"

SEGMENT_SCHEMA = "anchor bigint, segment bigint, doc bigint, start bigint, size bigint"
RANGE_SCHEMA = "doc bigint, start bigint, stop bigint"
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the rolling hash's base, and of its inverse, modulo 2^64."""
    size = PART + LENGTH + 1
    return tuple(
        np.cumprod(np.append(np.uint64(1), np.full(size, np.uint64(x)))) for x in (_BASE, pow(_BASE, -1, 1 << 64))
    )


def anchored_segments(text: bytes) -> Iterator[tuple[int, int, int, int]]:
    """(anchor, segment hash, start, size) of the runs of strings that share an anchor.

    Together the segments hold every string of LENGTH bytes of the text exactly once.
    """
    power, inverse = _powers()
    for at in range(0, len(text) - LENGTH + 1, PART):
        part = text[at : at + PART + LENGTH - 1]
        data = np.frombuffer(part, np.uint8).astype(np.uint64) + np.uint64(1)
        sums = np.append(np.uint64(0), np.cumsum(data * power[: len(data)]))
        hashes = (sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[: len(sums) - ANCHOR]
        hashes ^= hashes >> np.uint64(32)
        hashes *= np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(32)
        # The place in the low bits makes the leftmost of equal hashes the smallest.
        low = np.uint64((1 << 20) - 1)
        least = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
        span, reach = LENGTH - ANCHOR + 1, 1
        while 2 * reach <= span:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if span > reach:
            least = np.minimum(least[: reach - span], least[span - reach :])
        place = (least & low).astype(np.int64)
        starts = np.flatnonzero(np.append(True, np.diff(place) != 0))
        stops = np.append(starts[1:], len(place)) + LENGTH - 1
        for anchor, a, b in zip(hashes[place[starts]].view(np.int64).tolist(), starts.tolist(), stops.tolist()):
            yield anchor, xxhash.xxh3_64_intdigest(part[a:b]) - (1 << 63), at + a, b - a


def segment_table(texts: DataFrame) -> DataFrame:
    """Segments of all texts; ``texts`` has doc and data (binary)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, data in zip(batch.column(0).to_pylist(), batch.column(1)):
                rows += [(a, s, doc, start, size) for a, s, start, size in anchored_segments(data.as_py())]
                if len(rows) > 200_000:
                    yield rows_to_batch(rows, SEGMENT_SCHEMA)
                    rows = []
            yield rows_to_batch(rows, SEGMENT_SCHEMA)

    return map_arrow(texts.select("doc", "data"), cut, SEGMENT_SCHEMA)


def _true_runs(marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last positions of the runs of true values."""
    edges = np.diff(np.concatenate([[0], marks.astype(np.int8), [0]]))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1) - 1


def _shard_ranges(shard: pd.DataFrame) -> pd.DataFrame:
    """Ranges covered by repeats in the single segments of a shard."""
    data = shard["data"].tolist()
    text = np.frombuffer(SEPARATOR.join([*data, b""]), np.uint8)
    sizes = np.array([len(d) for d in data])
    begins = np.cumsum(sizes + 1) - sizes - 1
    valid = np.zeros(len(text) + 1, np.int8)
    np.add.at(valid, begins, 1)
    np.add.at(valid, begins + sizes - LENGTH + 1, -1)
    first, last = _true_runs(repeated_windows(text, np.cumsum(valid[:-1]) > 0, LENGTH))
    owner = np.searchsorted(begins, first, side="right") - 1
    found = pd.DataFrame(
        {
            "doc": shard["doc"].to_numpy()[owner],
            "start": shard["start"].to_numpy()[owner] + first - begins[owner],
            "stop": shard["start"].to_numpy()[owner] + last - begins[owner] + LENGTH,
        }
    )
    return found[(shard["copies"].to_numpy() == 1)[owner]]


def sorted_repeats(segments: DataFrame) -> DataFrame:
    """Repeats among different segments of the same anchors, by suffix arrays of shards."""

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows come sorted by anchor; a shard ends where an anchor does."""
        held: list[pd.DataFrame] = []
        size = 0
        for frame in frames:
            held.append(frame)
            size += int(frame["size"].sum())
            if size >= SHARD_BYTES:
                shard = pd.concat(held, ignore_index=True)
                anchors = shard["anchor"].to_numpy()
                whole = int(np.searchsorted(anchors, anchors[-1]))
                if whole:
                    # Large batches are cut further, again where an anchor ends.
                    cuts = np.searchsorted(np.cumsum(shard["size"].to_numpy()[:whole]), np.arange(SHARD_BYTES, size, SHARD_BYTES))
                    cuts = np.unique(np.searchsorted(anchors, anchors[np.minimum(cuts, whole - 1)]))
                    for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), whole]):
                        if b > a:
                            yield _shard_ranges(shard.iloc[a:b])
                held = [shard.iloc[whole:]]
                size = int(held[0]["size"].sum())
        if size:
            yield _shard_ranges(pd.concat(held, ignore_index=True))

    ship_package(segments)
    return segments.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(search, RANGE_SCHEMA)


def hashed_repeats(segments: DataFrame) -> DataFrame:
    """The same repeats found by a hash of every string, for anchors with very many segments."""
    schema = "string bigint, doc bigint, start bigint, copies bigint"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, start, copies, data in zip(*(c.to_pylist() for c in batch.columns)):
                hashes = [xxhash.xxh3_64_intdigest(data[i : i + LENGTH]) - (1 << 63) for i in range(len(data) - LENGTH + 1)]
                yield rows_to_batch([(h, doc, start + i, copies) for i, h in enumerate(hashes)], schema)

    strings = map_arrow(segments.select("doc", "start", "copies", "data"), digest, schema)
    repeated = strings.groupBy("string").count().where("count > 1")
    found = strings.where("copies = 1").join(repeated, "string")
    return found.select("doc", "start", (F.col("start") + LENGTH).alias("stop"))


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """(doc, start, stop): byte ranges that repeated strings cover; they may overlap."""
    everything = saved(segment_table(texts), "segments")
    # Saved, so that Spark can split the other side of the join where one anchor has most segments.
    anchors = saved(everything.groupBy("anchor").count().where("count > 1").select("anchor"), "repeated-anchors")
    segments = saved(everything.join(anchors, "anchor"), "shared-anchors")
    one = F.min(F.struct("doc", "start", "size")).alias("one")
    distinct = saved(segments.groupBy("anchor", "segment").agg(F.count("*").alias("copies"), one), "distinct-segments")
    copies = distinct.where("copies > 1").select("anchor", "segment")
    copied = segments.join(copies, ["anchor", "segment"]).select("doc", "start", (F.col("start") + F.col("size")).alias("stop"))
    kinds = distinct.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("copies").alias("least"))
    mixed = saved(kinds.where("kinds > 1 and least = 1"), "mixed-anchors")
    wanted = distinct.join(mixed, "anchor").select("anchor", "kinds", "copies", "one.*")
    per_doc = saved(
        wanted.groupBy("doc").agg(F.collect_list(F.struct("anchor", "kinds", "copies", "start", "size")).alias("parts")), "wanted-segments"
    )
    cut = per_doc.join(texts.select("doc", "data"), "doc").select("doc", "data", F.explode("parts").alias("p"))
    data = F.substring("data", (F.col("p.start") + 1).cast("int"), F.col("p.size").cast("int"))
    fetched = saved(cut.select("doc", "p.*", data.alias("data")), "segment-texts")
    hot = F.col("kinds") > HOT_SEGMENTS
    return copied.union(sorted_repeats(fetched.where(~hot))).union(hashed_repeats(fetched.where(hot)))


def without_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and kept (the remaining bytes) of every document.

    A byte is removed if any string of LENGTH bytes over it also starts elsewhere, in the
    same document or another; strings never cross documents, and are judged on the texts
    as given.  n_spans counts the maximal removed runs.  ``kept`` is binary, because a cut
    may split a character.  Null and empty texts have no bytes.  Repeated rows are copies
    of each other, so both lose what they share.  Columns besides doc_id and text are
    ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("doc_id", text).alias("doc"), text.cast("binary").alias("data"))
    ranges = repeated_ranges(texts).groupBy("doc").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    found = saved(ranges.select("doc", F.col("ranges.start").alias("starts"), F.col("ranges.stop").alias("stops")), "repeats")
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                doc_id, data, starts, stops = (c[i].as_py() for c in batch.columns)
                marks = np.zeros(len(data) + 1, np.int64)
                np.add.at(marks, np.array(starts or [], np.int64), 1)
                np.add.at(marks, np.array(stops or [], np.int64), -1)
                removed = np.cumsum(marks)[:-1] > 0
                kept = np.frombuffer(data, np.uint8)[~removed].tobytes() if starts else data
                rows.append((doc_id, len(data), int(removed.sum()), len(_true_runs(removed)[0]), kept))
            yield rows_to_batch(rows, schema)

    joined = texts.join(found, "doc", "left").select("doc_id", "data", "starts", "stops")
    return map_arrow(joined, cut, schema)
