"""Column expressions shared by the operators."""

from lexigraph.functions.tokens import alphabetic, bigrams, is_operator, tokens

__all__ = ["alphabetic", "bigrams", "is_operator", "tokens"]
