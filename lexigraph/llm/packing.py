"""Packing of token pieces into fixed-length training sequences with little padding.

The pieces are summarised by a histogram of their lengths, at most one entry per
possible length, whatever the corpus holds.  A configuration is a multiset of
lengths that fits into one sequence.  The linear program that covers the histogram
with as few configurations as possible is solved by multiplicative weights: lengths
that are still poorly covered gain weight, and an unbounded-knapsack dynamic program
prices the best configuration for the current weights.  The fractional solution is
rounded down; what is left over is placed best-fit into the gaps and new sequences.

The histogram and the resulting plan are small and of bounded size, so they are made
on the Spark driver.  Spark does everything that grows with the corpus: tokenizing,
counting, numbering the pieces of each length and giving each piece its place.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexigraph.llm.arrow import map_arrow, rows_to_batch, ship_package
from lexigraph.llm.encoding import text_encoder
from lexigraph.session import checkpointed

CAPACITY = 2048
#: Weight that a length loses, as an exponent, when all its pieces are covered.
LEARNING_RATE = 0.3
#: Independent number ranges per length, so that no task numbers all pieces of one length.
RANK_BUCKETS = 64

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int = 0, capacity: int = CAPACITY, plain_controls: bool = False
) -> DataFrame:
    """Token pieces of every document: its ids, then ``end_id``, cut only beyond ``capacity``.

    A document of more than ``capacity`` tokens is cut so that every piece but the
    first is full.  A null or empty text gives one piece that holds just ``end_id``.
    Repeated rows give repeated pieces.  Columns besides doc_id and text are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path, True, plain_controls)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1).to_pylist())):
                ids += end
                size = len(ids) // 4
                start, stop, piece = 0, (size - 1) % capacity + 1, 0
                while start < size:
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start, stop, piece = stop, stop + capacity, piece + 1
            yield rows_to_batch(rows, PIECE_SCHEMA)

    return map_arrow(docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")), cut, PIECE_SCHEMA)


def knapsack_table(weights: np.ndarray, lengths: np.ndarray, capacity: int) -> np.ndarray:
    """For every room, which length to take first for the greatest total weight; -1 for none."""
    value = np.zeros(capacity + 1)
    pick = np.full(capacity + 1, -1)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(1, capacity + 1):
        k = fitting[room]
        if k:
            gains = value[room - lengths[:k]] + weights[:k]
            best = int(gains.argmax())
            value[room], pick[room] = gains[best], best
    return pick


def configuration_with(first: int, pick: np.ndarray, lengths: np.ndarray) -> dict[int, int]:
    """The best configuration that holds the length number ``first``, as counts by length number."""
    config: dict[int, int] = defaultdict(int)
    config[first] = 1
    room = len(pick) - 1 - int(lengths[first])
    while room and pick[room] >= 0:
        best = int(pick[room])
        config[best] += 1
        room -= int(lengths[best])
    return config


def fractional_cover(histogram: dict[int, int], prices: dict[int, float], capacity: int) -> list[tuple[dict[int, int], float]]:
    """Configurations and how often to use each, so that they cover the histogram exactly.

    Multiplicative weights start from the given prices.  One knapsack table gives the best
    configuration around every length that is still open.  Each is used until one of its
    lengths is covered, so every table covers at least one length and most cover many.
    """
    lengths = np.array(sorted(histogram))
    demand = np.array([histogram[x] for x in lengths], float)
    left, weights = demand.copy(), np.array([prices[x] for x in lengths])
    found = []
    while (open_ := np.flatnonzero(left)).size:
        pick = knapsack_table(weights[open_], lengths[open_], capacity)
        before = left[open_]
        now = before.copy()
        for number in range(len(open_) - 1, -1, -1):
            if not now[number]:
                continue
            config = configuration_with(number, pick, lengths[open_])
            times, scarce = min((now[i] / n, i) for i, n in config.items())
            if times:
                for i, n in config.items():
                    now[i] = max(now[i] - times * n, 0.0)
                now[scarce] = 0.0
                found.append(({int(lengths[open_[i]]): n for i, n in config.items()}, float(times)))
        left[open_] = now
        weights[open_] *= np.exp(-LEARNING_RATE * (before - now) / demand[open_])
    return found


class _Sequences:
    """Equal sequences made together: their pieces, the room left and how many there are."""

    def __init__(self, runs: tuple[tuple[int, int], ...], room: int, times: int):
        self.runs, self.room, self.times = runs, room, times


def _whole_plan(
    histogram: dict[int, int], fractional: list[tuple[dict[int, int], float]], capacity: int
) -> list[tuple[dict[int, int], int]]:
    """Round the fractional solution down and place what is left best-fit, longest first."""
    left = dict(histogram)
    by_room: dict[int, list[_Sequences]] = defaultdict(list)
    for config, times in fractional:
        whole = min([int(times + 1e-9), *(left[x] // n for x, n in config.items())])
        if whole:
            room = capacity - sum(x * n for x, n in config.items())
            by_room[room].append(_Sequences(tuple(config.items()), room, whole))
            for x, n in config.items():
                left[x] -= whole * n
    for length in sorted(left, reverse=True):
        room, n = length, left[length]
        while n:
            while room <= capacity and not by_room.get(room):
                room += 1
            if room > capacity:
                by_room[capacity].append(_Sequences((), capacity, -(-n // (capacity // length))))
                room = capacity
            group = by_room[room].pop()
            fit = room // length
            full = min(n // fit, group.times)
            partly = int(full < group.times and n - full * fit > 0)
            for each, times in ((fit, full), (n - full * fit, partly)):
                if times:
                    rest = room - each * length
                    by_room[rest].append(_Sequences((*group.runs, (length, each)), rest, times))
                    group.times -= times
                    n -= each * times
            if group.times:
                by_room[room].append(group)
            room = length
    plans: dict[tuple, int] = defaultdict(int)
    for groups in by_room.values():
        for g in groups:
            counts: dict[int, int] = defaultdict(int)
            for length, each in g.runs:
                counts[length] += each
            if counts:
                plans[tuple(sorted(counts.items(), reverse=True))] += g.times
    return [(dict(config), times) for config, times in plans.items()]


def plan_sequences(histogram: dict[int, int], capacity: int = CAPACITY) -> list[tuple[dict[int, int], int]]:
    """Whole configurations that cover the histogram exactly, each with its multiplicity.

    The solver starts from the room that each length takes up in a first whole plan,
    its share of the padding included.  Of the two whole plans the shorter one is kept.
    """
    first = _whole_plan(histogram, [], capacity)
    used: dict[int, float] = defaultdict(float)
    for config, times in first:
        fill = sum(x * n for x, n in config.items())
        for x, n in config.items():
            used[x] += times * n * x / fill
    prices = {x: used[x] / n for x, n in histogram.items()}
    rounded = _whole_plan(histogram, fractional_cover(histogram, prices, capacity), capacity)
    return min(rounded, first, key=lambda plan: sum(times for _, times in plan))


def _places(plan: list[tuple[dict[int, int], int]]) -> dict[int, np.ndarray]:
    """For each length, runs of piece numbers: first number, per sequence, first sequence, offset."""
    runs: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
    used: dict[int, int] = defaultdict(int)
    sequence = 0
    for config, times in plan:
        offset = 0
        for length, each in config.items():
            runs[length].append((used[length], each, sequence, offset))
            used[length] += each * times
            offset += each * length
        sequence += times
    return {length: np.array(r, np.int64) for length, r in runs.items()}


def pack(pieces: DataFrame, keys: list[str], capacity: int = CAPACITY) -> DataFrame:
    """Give every piece a sequence and a gapless offset in it.

    ``pieces`` has a ``length`` from 1 to ``capacity`` and ``keys`` that put pieces in a
    fixed order.  The columns sequence_id and offset are added.  Rows that are equal in
    all keys are separate pieces and may take each other's place.  No rows give no rows.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = checkpointed(pieces.select(*columns).withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(RANK_BUCKETS))))
    counts = pieces.groupBy("length", "_bucket").count()
    # At most capacity x RANK_BUCKETS rows, whatever the corpus holds.
    sizes = sorted((r["length"], r["_bucket"], r["count"]) for r in counts.collect())
    histogram: dict[int, int] = defaultdict(int)
    first: dict[tuple[int, int], int] = {}
    for length, bucket, n in sizes:
        first[length, bucket] = histogram[length]
        histogram[length] += n
    places = _places(plan_sequences(dict(histogram), capacity))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sequence, offset = np.zeros(len(frame), np.int64), np.zeros(len(frame), np.int64)
            for length, at in frame.groupby("length").indices.items():
                part = frame.iloc[at]
                number = part["_rank"].to_numpy() + np.array([first[length, b] for b in part["_bucket"]], np.int64)
                run = places[length][np.searchsorted(places[length][:, 0], number, side="right") - 1]
                index = number - run[:, 0]
                sequence[at] = run[:, 2] + index // run[:, 1]
                offset[at] = run[:, 3] + index % run[:, 1] * length
            yield frame[columns].assign(sequence_id=sequence, offset=offset)

    order = Window.partitionBy("length", "_bucket").orderBy(*keys)
    ranked = pieces.withColumn("_rank", F.row_number().over(order) - 1)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema if f.name in columns)
    ship_package(ranked)
    return ranked.mapInPandas(place, f"{schema}, sequence_id bigint, offset bigint")


def pack_documents(docs: DataFrame, tokenizer_path: str, plain_controls: bool = False) -> DataFrame:
    """Tokenize all documents and pack them: one row per piece with its sequence and offset.

    With ``plain_controls``, control strings of the tokenizer are ordinary text in documents.
    """
    return pack(token_pieces(docs, tokenizer_path, plain_controls=plain_controls), ["doc_id", "piece", "ids_crc32"])
