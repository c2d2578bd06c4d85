"""Token ids of whole texts, computed once per distinct word and kept in a bounded table.

A byte-pair encoder splits a text into pre-tokens that never influence each other.
White space separates them, so a text can be encoded word by word, and a word met
before costs one dictionary lookup.  The words a batch of texts needs for the first
time go to the tokenizer together.  Every result equals the tokenizer's own ids for
the whole text; texts whose white space is unusual are given to it whole.

Control strings of the tokenizer, such as ``<|endoftext|>``, become control tokens, as the
tokenizer itself does it.  With ``plain_controls`` they are ordinary text, so that no document
can forge the end of another one.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

from tokenizers import Tokenizer

#: Words kept per Python worker before the table starts afresh; about 200 bytes each.
TABLE_LIMIT = 600_000
#: Characters of text whose new words are encoded in one call.
BLOCK_CHARS = 4_000_000

_TIGHT_SPACE = re.compile(r"\s ")
_NOT_LATIN = re.compile("[^\x00-\xff]")
_SEPARATORS = re.compile("[\x1c-\x1f]")


def _packed(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


class TextEncoder:
    """Encodes texts into little-endian unsigned 32-bit token ids.

    With ``keeps_space`` the tokenizer glues one space to the word after it and keeps
    all white space (byte-level pair encoding).  Without it, white space only
    separates words and letter case is ignored.
    """

    def __init__(self, path: str, keeps_space: bool, plain_controls: bool = False):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = plain_controls
        controls = self.tokenizer.get_added_tokens_decoder().values()
        self.controls = [] if plain_controls else [token.content for token in controls]
        self.keeps_space = keeps_space
        self.table: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _words(self, text: str) -> list[str] | None:
        """The independent words of a text, or None when it must be encoded whole."""
        if any(control in text for control in self.controls):
            return None
        if self.keeps_space:
            if _TIGHT_SPACE.search(text):
                return None
            first, *rest = text.split(" ")
            words = [" " + w for w in rest]
            return [first, *words] if first else words
        if _SEPARATORS.search(text):
            return None
        return (text if _NOT_LATIN.search(text) else text.lower()).split()

    def _parts(self, word: str) -> list[str]:
        """Pre-token runs of a word, so that `word,` and `word` share one encoding."""
        if "\n" in word and self.keeps_space:
            first, *rest = lines = word.split("\n")
            if any(not x.strip() or x[-1].isspace() for x in lines) or any(x[0].isspace() for x in rest):
                return [word]
            return self._parts(first) + [p for x in rest for p in ("\n", *self._parts(x))]
        if word[-1:] in (".", ",") and (word[:-1].isalpha() or word[:1] == " " and word[1:-1].isalpha()):
            return [word[:-1], word[-1]]
        return [word]

    def _learn(self, words: set[str]) -> None:
        table = self.table
        split = {w: self._parts(w) for w in words}
        new = [p for p in {p for parts in split.values() for p in parts} if p not in table]
        for part, encoded in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            table[part] = _packed(encoded.ids)
        for word, parts in split.items():
            if len(parts) > 1:
                table[word] = b"".join([table[p] for p in parts])

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Ids of each text in order; a null text has none."""
        block, chars = [], 0
        for text in texts:
            block.append(text or "")
            chars += len(block[-1])
            if chars >= BLOCK_CHARS:
                yield from self._encode_block(block)
                block, chars = [], 0
        yield from self._encode_block(block)

    def _encode_block(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.table) > TABLE_LIMIT:
            self.table.clear()
        split = [self._words(t) for t in texts]
        new: set[str] = set()
        for words in split:
            new.update(words or ())
        self._learn(new.difference(self.table))
        look = self.table.__getitem__
        for text, words in zip(texts, split):
            yield self.whole(text) if words is None else b"".join(map(look, words))


@lru_cache(maxsize=2)
def text_encoder(path: str, keeps_space: bool, plain_controls: bool = False) -> TextEncoder:
    """The encoder of a tokenizer file, shared by all tasks of one Python worker."""
    return TextEncoder(path, keeps_space, plain_controls)
