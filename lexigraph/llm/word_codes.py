"""64-bit codes of words, each computed once per worker, and of runs of words."""

from __future__ import annotations

import numpy as np
import xxhash

_LOWERED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
#: Words kept per Python worker before the table starts afresh; about 150 bytes each.
TABLE_LIMIT = 500_000
#: Multiplier that makes codes of runs depend on the order of their words.
ODD = np.uint64(0x9E3779B97F4A7C15)


class WordCodes(dict):
    """Maps UTF-8 words to 64-bit hashes that are never 0."""

    def __init__(self, seed: int = 0):
        self.seed = seed

    def __missing__(self, word: bytes) -> int:
        if len(self) >= TABLE_LIMIT:
            self.clear()
        code = self[word] = xxhash.xxh64_intdigest(word, self.seed) or 1
        return code

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def mixed(codes: np.ndarray) -> np.ndarray:
    """Codes spread evenly over all 64-bit numbers (one to one)."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def run_codes(words: np.ndarray, width: int) -> np.ndarray:
    """One code for every run of ``width`` consecutive words."""
    runs = words[: len(words) - width + 1].copy()
    for k in range(1, width):
        runs *= ODD
        runs += words[k : len(words) - width + 1 + k]
    return mixed(runs)


def shingle_set(text: str | None, codes: WordCodes, width: int) -> np.ndarray:
    """Sorted distinct codes of a text's runs of ``width`` words; a shorter text is one run.

    Words stand between ASCII white space; A-Z count as a-z.
    """
    words = codes.of((text or "").encode("utf-8", "surrogatepass").translate(_LOWERED).split())
    return np.unique(run_codes(words, min(width, len(words)))) if len(words) else words
