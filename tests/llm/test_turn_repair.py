"""Repaired conversations against a plain search over all edits."""

from __future__ import annotations

import hashlib
import random
import re
from functools import cache

from lexigraph.llm import turn_repair

SCHEMA = "conv_id bigint, turn int, role string, text string, extra int"


def searched(rows):
    """Report of one conversation's (turn, role, text) rows: every edit is tried at every place."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows), key=lambda r: (r[0] is not None, r))
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\v\f\r")
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end[-1] in ".!?" else "truncated")
        seen.add((role, text))

    @cache
    def best(i, made):
        """(cost, edits, turns) from row i on, after roles with the initials ``made`` (the last two at most)."""
        options = [(0, "", ())] if i == len(rows) and made[-1:] in ("", "a") else []
        due = "assistant" if made[-1:] == "u" else "user"

        def add(edit, cost, nxt, after, turn=None):
            found = best(nxt, after)
            if found:
                options.append((cost + found[0], edit + found[1], ((turn,) if turn else ()) + found[2]))

        if i == len(rows):
            if made[-1:] not in ("", "a"):
                add("I", 2, i, (made + due[0])[-2:], (due, ""))
            return min(options)
        _, role, text = rows[i]
        add("D", 3, i + 1, made)
        if faults[i] not in ("blank", "duplicate"):
            more = faults[i] == "truncated"
            if role[:1] == due[0] or (role[:1] == "s" and not made):
                add("K", more, i + 1, (made + role[0])[-2:], (role, text))
            add("R", 2 + more, i + 1, (made + due[0])[-2:], (due, text))
        # Up to two inserted turns, then an edit of the row.
        for n in (1, 2):
            turns, state = (), made
            for _ in range(n):
                role_due = "assistant" if state[-1:] == "u" else "user"
                turns, state = (*turns, (role_due, "")), (state + role_due[0])[-2:]
            next_due = "assistant" if state[-1:] == "u" else "user"
            tries = [("D", 3, state, ())]
            if faults[i] not in ("blank", "duplicate"):
                if role[:1] == next_due[0]:
                    tries.append(("K", more, (state + role[0])[-2:], ((role, text),)))
                tries.append(("R", 2 + more, (state + next_due[0])[-2:], ((next_due, text),)))
            for edit, cost, after, turn in tries:
                found = best(i + 1, after)
                options.append((2 * n + cost + found[0], "I" * n + edit + found[1], turns + turn + found[2]))
        return min(options)

    cost, audit, turns = best(0, "")
    assert re.fullmatch("(s?(ua)+)?", "".join(r[0] for r, _ in turns))
    numbers = [t for t, *_ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    initials = [r[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    digest = hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest()
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)


def made_up_conversations(n, longest, seed):
    """Made-up damaged conversations: random roles, some null, over a few short texts."""
    rng = random.Random(seed)
    texts = ["Hi.", "Hi", "Yes!", " \n", "", None, "Oh? ", "no end", "Done.", "A.", "B.", "C.", "é!"]
    roles = ["user", "assistant"] * 6 + ["system", None, "tool", ""]
    out = {}
    for conv in range(n):
        turns = sorted(rng.choice([None, *range(9)] if rng.random() < 0.2 else range(20)) or 0 for _ in range(rng.randint(1, longest)))
        rows = [(t if rng.random() > 0.05 else None, rng.choice(roles), rng.choice(texts)) for t in turns]
        out[conv] = rows + rows[:1] * rng.randint(0, 2)
    return out


def reported(spark, conversations, ids):
    rows = [(c, *row, 1) for c, turns in conversations.items() for row in turns]
    report = turn_repair.repair_report(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame([(i,) for i in ids], "conv_id bigint"))
    return {r.conv_id: tuple(r)[1:] for r in report.collect()}


def test_repairs_are_the_cheapest_and_first_of_all(spark):
    conversations = made_up_conversations(300, 9, 1)
    got = reported(spark, conversations, conversations)
    for conv, rows in conversations.items():
        assert got[conv] == searched(rows), rows


def test_segments_combine_to_the_repair_of_the_whole():
    rng = random.Random(5)
    symbols = bytes(rng.choice([0, 1, 3, 3, 4, 5, 5, 6, 7]) for _ in range(600))
    parts = [symbols[i : i + 37] for i in range(0, 600, 37)]
    matrices = turn_repair.sequence_matrices([symbols, *parts])
    whole = turn_repair._cheapest_path([matrices[symbols]])
    cut = turn_repair._cheapest_path([matrices[p] for p in parts])
    assert (cut[0], "".join(cut[2])) == (whole[0], "".join(whole[2]))


def test_one_conversation_over_many_partitions(spark):
    # A made-up conversation with most of all rows, and repeats of texts far apart.
    rows = [(i, ("user", "assistant")[i % 2], f"Line {i % 700}.") for i in range(2000)]
    got = reported(spark, {1: rows, 2: [(0, "user", "Hi."), (1, "assistant", "Ho.")]}, [1, 2, 3])
    kept = "\n".join(f"{r}:{t}" for _, r, t in rows[:700])
    assert got[1] == (0, 0, 1300, 0, 0, 3900, "K" * 700 + "D" * 1300, hashlib.sha256(kept.encode()).hexdigest())
    assert got[2][5:7] == (0, "KK")
    assert got[3] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())


def test_no_conversations(spark):
    assert reported(spark, {}, []) == {}


def test_every_symbol_of_a_grammar_expands_to_its_sequence():
    rng = random.Random(3)
    sequences = [bytes(rng.choice([1, 1, 3, 5]) for _ in range(rng.randint(1, 60))) for _ in range(200)] + [bytes([3] * 99)]
    rules, written = turn_repair.pair_grammar(sequences, 9)

    def expand(symbol):
        return bytes([symbol]) if symbol < 9 else expand(rules[symbol - 9][0]) + expand(rules[symbol - 9][1])

    assert rules
    assert [b"".join(map(expand, w)) for w in written] == sequences
