"""Cheapest repair of conversations with missing, empty, repeated or misattributed turns.

A repaired conversation may begin with a system turn and then alternates between user and
assistant, ending with an assistant.  Four edits lead there: keep a turn (free), give it
another role, delete it, or insert an empty one.

Every turn is one of nine symbols: its role and its fault decide what each edit does.
Frequent pairs of symbols are replaced by rules (Re-Pair), over all conversations of a
block at once.  Each rule gets one min-plus matrix: for every state before and after it,
the least cost and the edits that reach it, kept as a rope.  Matrices are made bottom-up,
each from its rule's two halves, so conversations share all work on common stretches.

Turns are range-partitioned in conversation order and cut into segments of bounded size.
Matrices of neighbouring segments combine like those of rules, so a conversation of any
length is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.arrow import map_arrow, rows_to_batch
from lexigraph.llm.saving import saved

RELABEL, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
#: Turns and characters that one segment of a conversation holds at most.
SEGMENT_TURNS, SEGMENT_CHARS = 4096, 4_000_000
#: Turns and characters after which the segments of a block get their grammar.
BLOCK_TURNS, BLOCK_CHARS = 1 << 14, 8_000_000
#: A pair of symbols must occur this often to save more work than its rule costs.
LEAST_USES = 8
#: Edits up to this number are stored as plain text in a rope.
LEAF = 256

BLANKS = " \t\n\v\f\r"
CLEAN, BLANK, DUPLICATE, CUT = range(4)
#: States: nothing yet, after a system turn, after a user turn, after an assistant turn.
STATES = range(4)
#: State that a turn of each role leads to, by the state before it.
MOVES = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
#: The role that is due in each state, and the state after it.
DUE = {0: ("user", 2), 1: ("user", 2), 2: ("assistant", 3), 3: ("user", 2)}
LEGAL = {"su", "ua", "au"}

Rope = str | tuple
Matrix = list[dict[int, tuple[int, Rope]]]

SEGMENT_SCHEMA = (
    "conv_id bigint, part int, segment int, roles array<string>, texts array<string>, blank bigint, duplicate bigint, "
    "truncated bigint, illegal bigint, turns array<bigint>, initials string, costs array<bigint>, audits array<string>"
)
REPAIR_SCHEMA = (
    "conv_id bigint, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, "
    "audit string, parts array<int>, segments array<int>, states array<int>, edits array<string>"
)


def _joined(a: Rope, b: Rope) -> Rope:
    return a + b if isinstance(a, str) and isinstance(b, str) and len(a) + len(b) <= LEAF else (a, b)


def rope_text(rope: Rope) -> str:
    leaves, stack = [], [rope]
    while stack:
        top = stack.pop()
        if isinstance(top, str):
            leaves.append(top)
        else:
            stack += (top[1], top[0])
    return "".join(leaves)


def _better(new: tuple[int, Rope], old: tuple[int, Rope] | None) -> bool:
    """Lower cost wins, then the edits that come first in ASCII order."""
    if old is None or new[0] != old[0]:
        return old is None or new[0] < old[0]
    return rope_text(new[1]) < rope_text(old[1])


def product(a: Matrix, b: Matrix) -> Matrix:
    """Min-plus product: the best way through ``a`` and then ``b`` between any two states."""
    out: Matrix = []
    for row in a:
        best: dict[int, tuple[int, Rope]] = {}
        for middle, (cost, edits) in row.items():
            for end, (more, rest) in b[middle].items():
                old = best.get(end)
                if old is None or cost + more <= old[0]:
                    new = (cost + more, _joined(edits, rest))
                    if _better(new, old):
                        best[end] = new
        out.append(best)
    return out


def insertions() -> Matrix:
    """The cheapest insertions between any two states, none included."""
    out: Matrix = []
    for state in STATES:
        row: dict[int, tuple[int, Rope]] = {state: (0, "")}
        at, edits = state, ""
        while (at := DUE[at][1]) not in row:
            edits += "I"
            row[at] = (INSERT * len(edits), edits)
        out.append(row)
    return out


def turn_symbol(initial: str, fault: int) -> int:
    """0 for turns that must go; else the role (system, user, assistant, other) and whether it is cut off."""
    role = "sua".find(initial) if initial in ("s", "u", "a") else 3
    return 0 if fault in (BLANK, DUPLICATE) else 1 + 2 * role + (fault == CUT)


def turn_matrix(symbol: int) -> Matrix:
    """Edits of one turn, after any insertions before it."""
    edits: Matrix = [{state: (DELETE, "D")} for state in STATES]
    if symbol:
        role, cut = divmod(symbol - 1, 2)
        for state in STATES:
            edits[state][DUE[state][1]] = (RELABEL + TRUNCATED * cut, "R")
            kept = MOVES["sua"[role]].get(state) if role < 3 else None
            if kept is not None:
                edits[state][kept] = (TRUNCATED * cut, "K")
    return product(insertions(), edits)


def pair_grammar(sequences: list[bytes], first_rule: int) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Re-Pair: rules for frequent pairs, the most frequent first, and the sequences written with them.

    Rule k stands for the symbol ``first_rule + k``.  Pairs never reach across sequences.
    """
    line = np.frombuffer(b"\xff".join(sequences), np.uint8).astype(np.int64)
    line[line == 0xFF] = -1
    rules: list[tuple[int, int]] = []
    while len(line) > 1:
        width = first_rule + len(rules)
        places = np.flatnonzero((line[:-1] >= 0) & (line[1:] >= 0))
        keys = line[places] * width + line[places + 1]
        values, counts = np.unique(keys, return_counts=True)
        if not len(counts) or counts.max() < LEAST_USES:
            break
        best = values[counts.argmax()]
        places = places[keys == best]
        left, right = divmod(int(best), width)
        if left == right:
            # Of overlapping places, take every other one of a run.
            starts = np.r_[True, np.diff(places) > 1]
            run = np.maximum.accumulate(np.where(starts, np.arange(len(places)), 0))
            places = places[(np.arange(len(places)) - run) % 2 == 0]
        line[places] = width
        line = np.delete(line, places + 1)
        rules.append((left, right))
    ends = np.flatnonzero(line < 0)
    return rules, [part[part >= 0].tolist() for part in np.split(line, ends)]


def sequence_matrices(sequences: list[bytes]) -> dict[bytes, Matrix]:
    """The matrix of every different sequence of turn symbols, edits as text; none may be empty."""
    distinct = sorted(set(sequences))
    matrices = [turn_matrix(symbol) for symbol in range(9)]
    rules, written = pair_grammar(distinct, len(matrices))
    for left, right in rules:
        matrices.append(product(matrices[left], matrices[right]))
    out = {}
    for sequence, symbols in zip(distinct, written):
        matrix = matrices[symbols[0]]
        for symbol in symbols[1:]:
            matrix = product(matrix, matrices[symbol])
        out[sequence] = [{end: (cost, rope_text(edits)) for end, (cost, edits) in row.items()} for row in matrix]
    return out


def _illegal(initials: str) -> int:
    return sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))


def marked_turns(conversations: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, fault): every turn with its first fault.

    Copies of a turn with the same number are still unmarked; they stand side by side in
    conversation order and are told apart there.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    rows = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.col("turn").cast("bigint").alias("turn"),
        role.alias("role"),
        text.alias("text"),
        F.sha2(F.concat_ws("\x00", role, text), 256).alias("_key"),
    )
    # Null turns come first, so they are the earliest.
    earliest = F.min(F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")).alias("_first")
    repeated = rows.groupBy("conv_id", "_key").agg(F.count("*").alias("_n"), earliest).where("_n > 1")
    found = rows.join(saved(repeated, "repeated-turns"), ["conv_id", "_key"], "left")
    end = F.rtrim(F.col("text"), F.lit(BLANKS))
    later = F.col("_n").isNotNull() & ~F.col("turn").eqNullSafe(F.col("_first.turn"))
    fault = (
        F.when(end == "", BLANK).when(later, DUPLICATE).when(~F.substring(end, -1, 1).isin(".", "!", "?"), CUT).otherwise(CLEAN)
    )
    return found.select("conv_id", "turn", "role", "text", fault.alias("fault"))


def conversation_segments(conversations: DataFrame) -> DataFrame:
    """Segments of conversations with their turns, faults and min-plus matrix, in a saved table."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        block: list[tuple[int, int, list[tuple]]] = []
        rows: list[tuple] = []
        conv_id = last = None
        number = turns = chars = held = 0
        for batch in batches:
            for conv, turn, role, text, fault in zip(*(c.to_pylist() for c in batch.columns)):
                if rows and (conv != conv_id or len(rows) >= SEGMENT_TURNS or held >= SEGMENT_CHARS):
                    block.append((conv_id, number, rows))
                    turns, chars, rows, held, number = turns + len(rows), chars + held, [], 0, number + 1
                    if turns >= BLOCK_TURNS or chars >= BLOCK_CHARS:
                        yield _segment_batch(block, part)
                        block, turns, chars = [], 0, 0
                copy = last == (conv, turn, role, text)
                rows.append((turn, role, text, DUPLICATE if copy and fault != BLANK else fault))
                conv_id, last, held = conv, (conv, turn, role, text), held + len(text)
        if rows:
            block.append((conv_id, number, rows))
        yield _segment_batch(block, part)

    order = ["conv_id", "turn", "role", "text"]
    ordered = marked_turns(conversations).repartitionByRange(*order).sortWithinPartitions(*order)
    return saved(map_arrow(ordered, cut, SEGMENT_SCHEMA), "conversation-segments")


def _segment_batch(block: list[tuple[int, int, list[tuple]]], part: int) -> pa.RecordBatch:
    symbols = [bytes(turn_symbol(role[:1], fault) for _, role, _, fault in rows) for _, _, rows in block]
    matrices = sequence_matrices(symbols) if block else {}
    out = []
    for (conv_id, number, rows), sequence in zip(block, symbols):
        faults = [fault for *_, fault in rows]
        numbered = [turn for turn, *_ in rows if turn is not None]
        spread = [numbered[0], numbered[-1], len(set(numbered))] if numbered else []
        initials = "".join((role[:1] or " ") for _, role, *_ in rows)
        cells = [matrices[sequence][a].get(b) for a in STATES for b in STATES]
        out.append(
            (
                conv_id, part, number, [r for _, r, *_ in rows], [t for _, _, t, _ in rows],
                faults.count(BLANK), faults.count(DUPLICATE), faults.count(CUT), _illegal(initials), spread, initials[0] + initials[-1],
                [c and c[0] for c in cells], [c and c[1] for c in cells],
            )
        )
    return rows_to_batch(out, SEGMENT_SCHEMA)


def _cheapest_path(matrices: Iterable[Matrix]) -> tuple[int, list[int], list[str]]:
    """Least cost over consecutive segments, the state before each and the edits of each."""
    best: dict[int, tuple[int, str, list[int], list[str]]] = {0: (0, "", [], [])}
    for matrix in [*matrices, insertions()]:
        reached: dict[int, tuple[int, str, list[int], list[str]]] = {}
        for state, (cost, audit, states, edits) in best.items():
            for end, (more, rest) in matrix[state].items():
                new = (cost + more, audit + rest)
                if end not in reached or new < reached[end][:2]:
                    reached[end] = (*new, [*states, state], [*edits, rest])
        best = reached
    cost, _, states, edits = min((best[state] for state in (0, 3) if state in best), key=lambda b: b[:2])
    # Insertions after the last turn belong to the last segment.
    return cost, states[:-1], [*edits[:-2], "".join(edits[-2:])]


def cheapest_repairs(segments: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost, the edits as text and their share in each segment.

    Of a segment only its matrix takes part, never its texts.
    """

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv_id, parts in zip(*(c.to_pylist() for c in batch.columns)):
                matrices = [
                    [{b: (p["costs"][4 * a + b], p["audits"][4 * a + b]) for b in STATES if p["costs"][4 * a + b] is not None} for a in STATES]
                    for p in parts
                ]
                cost, states, edits = _cheapest_path(matrices)
                spreads = [p["turns"] for p in parts if p["turns"]]
                distinct = sum(s[2] for s in spreads) - sum(a[1] == b[0] for a, b in zip(spreads, spreads[1:]))
                gaps = spreads[-1][1] - spreads[0][0] + 1 - distinct if spreads else 0
                seams = sum(a["initials"][1] + b["initials"][0] not in LEGAL for a, b in zip(parts, parts[1:]))
                faults = [sum(p[name] for p in parts) for name in ("blank", "duplicate", "truncated", "illegal")]
                out.append(
                    (conv_id, gaps, *faults[:3], faults[3] + seams, cost, "".join(edits),
                     [p["part"] for p in parts], [p["segment"] for p in parts], states, edits)
                )
            yield rows_to_batch(out, REPAIR_SCHEMA)

    small = F.struct(*[c for c in segments.columns if c not in ("conv_id", "roles", "texts")])
    grouped = segments.groupBy("conv_id").agg(F.sort_array(F.collect_list(small)).alias("parts"))
    return saved(map_arrow(grouped, combine, REPAIR_SCHEMA), "conversation-repairs")


def apply_edits(state: int, edits: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The (role, text) turns that the edits make, beginning in ``state``."""
    turns = iter(turns)
    for edit in edits:
        role, text = next(turns) if edit != "I" else ("", "")
        if edit == "D":
            continue
        if edit == "K":
            state = MOVES[role[0]][state]
        else:
            role, state = DUE[state]
        yield role, text


def repaired_turns(segments: DataFrame, repairs: DataFrame) -> DataFrame:
    """(conv_id, part, segment, roles, texts): the repaired turns, by segment in conversation order."""

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv_id, part, segment, roles, texts, state, edits in zip(*(c.to_pylist() for c in batch.columns)):
                turns = list(apply_edits(state, edits, zip(roles, texts)))
                out.append((conv_id, part, segment, [r for r, _ in turns], [t for _, t in turns]))
            yield rows_to_batch(out, schema)

    schema = "conv_id bigint, part int, segment int, roles array<string>, texts array<string>"
    planned = repairs.select("conv_id", F.explode(F.arrays_zip("parts", "segments", "states", "edits")).alias("e")).select(
        "conv_id", F.col("e.parts").alias("part"), F.col("e.segments").alias("segment"), "e.states", "e.edits"
    )
    stored = segments.select("conv_id", "part", "segment", "roles", "texts")
    return map_arrow(stored.join(planned, ["conv_id", "part", "segment"]), edit, schema)


def turn_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of the ``role:text`` lines of each conversation, read in order without holding them."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = sha = None
        joint = b""
        for batch in batches:
            done = []
            for conv_id, roles, texts in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "roles", "texts"))):
                if conv_id != current:
                    if sha:
                        done.append((current, sha.hexdigest()))
                    current, sha, joint = conv_id, hashlib.sha256(), b""
                for role, text in zip(roles, texts):
                    sha.update(joint + f"{role}:{text}".encode("utf-8", "surrogatepass"))
                    joint = b"\n"
            yield rows_to_batch(done, schema)
        yield rows_to_batch([(current, sha.hexdigest())] if sha else [], schema)

    schema = "conv_id bigint, repaired_sha256 string"
    order = ["conv_id", "part", "segment"]
    return map_arrow(turns.repartition("conv_id").sortWithinPartitions(*order), digest, schema)


def repair_report(conversations: DataFrame, conv_ids: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text for every id in ``conv_ids``.

    Turns stand in the order of their numbers, nulls first, equal numbers by role and
    text.  A turn's first fault counts: blank, duplicate (role and text seen earlier),
    truncated (no ``.``, ``!`` or ``?`` at its end).  Blank and duplicate turns are always
    deleted.  ``gaps`` counts missing turn numbers and ``illegal`` the neighbours whose
    roles can't follow each other.  A null role or text is one space; turns without a
    conv_id are left out.  An id without turns, or one that is repeated in ``conv_ids``,
    gets one row with zeros and an empty repair, or one row.  Other columns are ignored.
    """
    segments = conversation_segments(conversations)
    repairs = cheapest_repairs(segments)
    digests = turn_digests(repaired_turns(segments, repairs))
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    ids = conv_ids.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
    return (
        ids.join(repairs.select("conv_id", *counts, "audit"), "conv_id", "left")
        .join(digests, "conv_id", "left")
        .select(
            "conv_id",
            *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts],
            F.coalesce("audit", F.lit("")).alias("audit"),
            F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
        )
    )
