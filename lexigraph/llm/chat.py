"""Chat examples for supervised training: every assistant turn becomes one example.

An example is the conversation up to and including one assistant turn.  Only that reply
is trainable; a span of code points in the formatted text marks it.  Turns after the last
reply have nothing to train on, but they are kept in a last example without a trainable
part, so that the examples hold the whole conversation.

Template: ``<|turn|>ROLE<|text|>TEXT<|end|>`` for each turn.  Strings that this or other
widespread templates use as controls (``<|``, ``<s>``, ``</s>``, ``[INST]``, ``[/INST]``)
get a backslash after their first character when they occur inside a role or a text, so
no user can forge a turn.  Reading an example takes the backslashes out again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.arrow import map_arrow, rows_to_batch

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TRAINED_ROLE = "assistant"
#: Characters of formatted text that go back to Spark at once.
BATCH_CHARS = 8_000_000

_CONTROL = re.compile(r"([<\[])(\\*)(?=\||/?s>|/?INST\])")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(?=\||/?s>|/?INST\])")

EXAMPLE_SCHEMA = "conv_id bigint, example int, complete boolean, formatted string, loss_start bigint, loss_end bigint"
DIGEST_SCHEMA = "conv_id bigint, example int, n_turns bigint, turns_sha256 string, reply string, chars bigint"


def escape(text: str) -> str:
    return _CONTROL.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted example."""
    turns = (part.split(TEXT, 1) for part in formatted.removeprefix(TURN).removesuffix(END).split(END + TURN))
    return [(unescape(role), unescape(text)) for role, text in turns]


def chat_examples(conversations: DataFrame) -> DataFrame:
    """One row per assistant turn, and one for turns after the last reply.

    ``loss_start`` and ``loss_end`` bound the trainable code points of ``formatted``;
    both are 0 where nothing is trainable.  ``complete`` marks the example that holds the
    whole conversation.  Turns are ordered by turn number, nulls first; equal numbers by
    role and text, so repeated rows stay repeated turns.  A null role or text is empty.
    Columns besides conv_id, turn, role and text are ignored.
    """

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, chars = [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                conv_id, turns = batch.column(0)[i].as_py(), batch.column(1)[i].as_py()
                context, example = "", 0
                for k, turn in enumerate(turns, 1):
                    head = f"{context}{TURN}{escape(turn['role'])}{TEXT}"
                    reply = escape(turn["text"])
                    context = f"{head}{reply}{END}"
                    trained = turn["role"] == TRAINED_ROLE
                    if trained or k == len(turns):
                        span = (len(head), len(head) + len(reply)) if trained else (0, 0)
                        rows.append((conv_id, example, k == len(turns), context, *span))
                        example += 1
                        chars += len(context)
                    if chars >= BATCH_CHARS:
                        yield rows_to_batch(rows, EXAMPLE_SCHEMA)
                        rows, chars = [], 0
        yield rows_to_batch(rows, EXAMPLE_SCHEMA)

    turn = F.struct(
        F.col("turn"), F.coalesce(F.col("role"), F.lit("")).alias("role"), F.coalesce(F.col("text"), F.lit("")).alias("text")
    )
    grouped = conversations.groupBy(F.col("conv_id").cast("bigint").alias("conv_id")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )
    return map_arrow(grouped, expand, EXAMPLE_SCHEMA)


def chat_digests(examples: DataFrame) -> DataFrame:
    """Read formatted examples back and summarise each conversation.

    Gives the number of turns and the SHA-256 of all turns (role, newline, text, newline),
    the length and SHA-256 of everything trainable in turn order, and the code points of
    all formatted examples.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                conv_id, example, complete, formatted, start, end = (c[i].as_py() for c in batch.columns)
                n_turns = digest = None
                if complete:
                    turns = parse_turns(formatted)
                    n_turns = len(turns)
                    digest = hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
                rows.append((conv_id, example, n_turns, digest, unescape(formatted[start:end]), len(formatted)))
            yield rows_to_batch(rows, DIGEST_SCHEMA)

    parts = map_arrow(examples, read, DIGEST_SCHEMA)
    replies = F.sort_array(F.collect_list(F.struct("example", "reply")))
    return (
        parts.groupBy("conv_id")
        .agg(
            F.max("n_turns").alias("n_turns"),
            F.max("turns_sha256").alias("turns_sha256"),
            F.concat_ws("", F.transform(replies, lambda r: r["reply"])).alias("_trained"),
            F.sum("chars").alias("formatted_chars"),
        )
        .select(
            "conv_id",
            "n_turns",
            "turns_sha256",
            F.length("_trained").cast("bigint").alias("loss_chars"),
            F.sha2("_trained", 256).alias("loss_sha256"),
            "formatted_chars",
        )
    )
