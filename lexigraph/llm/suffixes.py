"""Suffix arrays of byte strings by induced sorting, and the common prefixes of neighbours.

Suffixes are classed by whether they are smaller or larger than the one after them.  Only
the leftmost smaller ones are sorted as such; all others follow from them in two linear
sweeps.  A sweep handles each bucket of equal first bytes in a few vector operations.

Orders are exact for as many leading bytes as are asked for, which is all that finding
repeats of a fixed length needs.
"""

from __future__ import annotations

import numpy as np

BYTES = 256


def _place(order: np.ndarray, front: np.ndarray, first: np.ndarray, found: np.ndarray, step: int) -> None:
    """Append ``found`` to the buckets of their first bytes, forwards or backwards, in order."""
    sort = np.argsort(first, kind="stable")
    first = first[sort]
    counts = np.bincount(first, minlength=BYTES)
    rank = np.arange(len(first)) - (np.cumsum(counts) - counts)[first]
    order[front[first] + step * rank] = found[sort]
    front += step * counts


def _sweep(text: np.ndarray, wanted: np.ndarray, order: np.ndarray, front: np.ndarray, buckets: list, step: int) -> None:
    """Induce the suffixes in ``wanted`` from the sorted ones after them."""
    for byte in range(BYTES)[::step]:
        own, seeds = buckets[byte]
        done = int(own)
        # Suffixes that land in the bucket being read are read as well.
        while done != front[byte]:
            stop = int(front[byte])
            part = order[done:stop] if step > 0 else order[stop + 1 : done + 1][::-1]
            done = stop
            before = part[part > 0] - 1
            before = before[wanted[before]]
            _place(order, front, text[before], before, step)
        before = seeds()
        before = before[before > 0] - 1
        before = before[wanted[before]]
        _place(order, front, text[before], before, step)


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the leftmost smaller ones in order."""
    ends = np.cumsum(np.bincount(text, minlength=BYTES))
    starts = ends - np.bincount(text, minlength=BYTES)
    order = np.full(len(text), -1, np.int64)
    seed_ends = np.searchsorted(text[seeds], np.arange(BYTES + 1))
    heads = starts.copy()
    # The last suffix is larger than the empty one after it and comes first in its bucket.
    order[heads[text[-1]]] = len(text) - 1
    heads[text[-1]] += 1
    buckets = [(starts[b], lambda b=b: seeds[seed_ends[b] : seed_ends[b + 1]]) for b in range(BYTES)]
    _sweep(text, ~smaller, order, heads, buckets, 1)
    tails = ends - 1
    buckets = [(ends[b] - 1, lambda b=b: order[starts[b] : heads[b]][::-1]) for b in range(BYTES)]
    _sweep(text, smaller, order, tails, buckets, -1)
    return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text`` (bytes), in the order of their first ``depth`` bytes."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    step = np.sign(np.diff(text.astype(np.int16)))
    # Within a run of equal bytes, what follows the run decides.
    turn = np.where(step != 0, np.arange(n - 1), n - 1)
    turn = np.minimum.accumulate(turn[::-1])[::-1]
    smaller = np.append(np.append(step, -1)[turn] > 0, False)
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    if len(leftmost) < 2:
        return _induce(text, smaller, leftmost)
    # A first sweep from unsorted seeds sorts the substrings between them.
    by_byte = leftmost[np.argsort(text[leftmost], kind="stable")]
    order = _induce(text, smaller, by_byte)
    place = np.full(n, -1, np.int64)
    place[leftmost] = np.arange(len(leftmost))
    ranked = place[order]
    ranked = ranked[ranked >= 0]
    stops = np.append(leftmost[1:], n - 1) + 1
    length = (stops - leftmost)[ranked]
    same = np.append(False, length[1:] == length[:-1])
    at = np.flatnonzero(same)
    offset = 0
    while len(at):
        a, b = leftmost[ranked[at - 1]] + offset, leftmost[ranked[at]] + offset
        equal = text[a] == text[b]
        same[at[~equal]] = False
        offset += 1
        at = at[equal & (length[at] > offset)]
    names = np.empty(len(leftmost), np.int64)
    names[ranked] = np.cumsum(~same)
    # Names of ever more substrings in a row; each spans two bytes at least.
    span = 1
    while names.max() < len(names) and 2 * span < depth:
        following = np.append(names[span:], np.zeros(min(span, len(names)), np.int64))
        pair = names * (len(names) + 1) + following[: len(names)]
        ranked = np.argsort(pair, kind="stable")
        names[ranked] = np.cumsum(np.append(True, np.diff(pair[ranked]) != 0))
        span *= 2
    return _induce(text, smaller, leftmost[np.argsort(names, kind="stable")])


def permuted_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """Common prefix of each suffix with the one before it in ``order``, by position in ``text``.

    Lengths are exact below ``depth`` and at least ``depth`` otherwise; suffixes without
    one before them have 0.  Where a suffix and the one before it both move on by one byte,
    their common prefix is one shorter, so bytes are only compared where such a run begins,
    and again after every ``depth`` positions of it.
    """
    n = len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    moved = np.append(False, (before[:-1] >= 0) & (before[1:] == before[:-1] + 1))
    moved[1:] &= text[:-1] == text[before[:-1]]
    place = np.arange(n)
    run = np.maximum.accumulate(np.where(moved, 0, place))
    heads = np.flatnonzero((before >= 0) & ((place - run) % depth == 0))
    other = before[heads]
    padded = np.append(text, np.zeros(2 * depth + 16, np.uint8))
    words = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    equal = np.zeros(len(heads), np.int64)
    at = np.arange(len(heads))
    for offset in range(0, 2 * depth, 8):
        differ = words[heads[at] + offset] ^ words[other[at] + offset]
        # The lowest set bit lies in the first byte that differs.
        low = np.frexp((differ & (~differ + np.uint64(1))).astype(np.float64))[1] - 1
        equal[at] += np.where(differ == 0, 8, low // 8)
        at = at[differ == 0]
    equal = np.minimum(equal, n - np.maximum(heads, other))
    common = np.zeros(n, np.int64)
    common[heads] = equal
    last = np.maximum.accumulate(np.where((place - run) % depth == 0, place, 0))
    return np.where(before >= 0, common[last] - (place - last), 0)


def repeated_windows(text: np.ndarray, valid: np.ndarray, length: int) -> np.ndarray:
    """Which positions of ``text`` start a string of ``length`` bytes that starts at another valid one too.

    ``valid`` marks the positions that count; their strings must lie within the text.
    """
    order = suffix_array(text, length)
    order = order[valid[order]]
    same = np.flatnonzero(permuted_prefixes(text, order, length)[order] >= length)
    repeated = np.zeros(len(text), bool)
    repeated[order[same]] = True
    repeated[order[same - 1]] = True
    return repeated
