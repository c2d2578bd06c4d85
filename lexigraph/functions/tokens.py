"""Token expressions shared by counting, association, index and search.

A token is a maximal run of characters other than the six ASCII white-space
separators (space, tab, newline, vertical tab, form feed, carriage return).  Case,
punctuation and every other character (no-break spaces, U+0085, U+2028 ...) stay
inside the token, and terms compare by exact code points.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six separators, as a Java regular-expression character class body.
SEPARATORS = r" \t\n\x0B\f\r"
# One token: a maximal run of non-separators.
TOKEN_PATTERN = f"[^{SEPARATORS}]+"
# A token made only of ASCII letters, anchored at both ends of the input.
ALPHABETIC_PATTERN = r"\A[A-Za-z]+\z"


def as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """ARRAY<STRING> of the tokens of ``text``, in order; NULL text gives []."""
    return F.regexp_extract_all(F.coalesce(as_column(text), F.lit("")), F.lit(TOKEN_PATTERN), 0)


def alphabetic(token_array: Column) -> Column:
    """Keep only tokens made entirely of ASCII letters; others are dropped, never cleaned."""
    return F.filter(token_array, lambda t: t.rlike(ALPHABETIC_PATTERN))


def bigrams(token_array: Column) -> Column:
    """Adjacent pairs of one line as ``"w1 w2"``; fewer than two tokens give []."""
    n = F.size(token_array)
    span = F.greatest(n - 1, F.lit(0))
    return F.zip_with(
        F.slice(token_array, 1, span),
        F.slice(token_array, 2, span),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )


def is_operator(token: Column) -> Column:
    """True for the Boolean operators of postfix queries: exactly ``AND`` or ``OR``."""
    return token.isin("AND", "OR")
