"""Boolean trigram queries derived from regular expressions.

A text can match an expression only if it holds certain strings.  Those are read off the
parsed expression as alternatives, each a set of literal runs that must all occur, and
broken into trigrams.  An expression with an alternative that is sure of no trigram has
no usable query.
"""

from __future__ import annotations

from itertools import product
from re import _constants as code
from re import _parser as parser

#: Alternatives kept per expression; beyond it, a part counts as unknown text.
MAX_ALTERNATIVES = 64

#: Marks a place where unknown text may stand between two literal runs.
GAP = "\0"


def _strings(parsed) -> list[str]:
    """Every string that ``parsed`` may stand for, with GAP for what isn't literal."""
    options = [""]
    for kind, value in parsed:
        if kind is code.LITERAL:
            parts = [chr(value)]
        elif kind is code.SUBPATTERN:
            parts = _strings(value[3])
        elif kind is code.BRANCH:
            parts = [s for branch in value[1] for s in _strings(branch)]
        elif kind in (code.MAX_REPEAT, code.MIN_REPEAT):
            low, high, body = value
            inner = _strings(body)
            if high == 1:
                parts = ["", *inner]
            else:
                parts = [s * min(low, 3) + GAP for s in inner] if low else [GAP]
        elif kind is code.AT:
            parts = [""]
        else:
            parts = [GAP]
        joined = [a + b for a, b in product(options, dict.fromkeys(parts))]
        options = joined if len(joined) <= MAX_ALTERNATIVES else [a + GAP for a in options]
    return list(dict.fromkeys(options))


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Alternatives of lower-case trigrams, one of which a matching text must hold in full.

    None means that some alternative is sure of no trigram, so every text must be scanned.
    """
    alternatives = set()
    for text in _strings(parser.parse(pattern)):
        runs = text.lower().split(GAP)
        alternatives.add(frozenset(run[i : i + 3] for run in runs for i in range(len(run) - 2)))
    return None if frozenset() in alternatives else sorted(alternatives, key=sorted)
