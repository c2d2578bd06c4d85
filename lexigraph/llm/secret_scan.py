"""Secrets in texts: candidates from a trigram index, verified by regular expressions.

Each rule's expression is turned into a Boolean query over trigrams.  The index holds,
for every trigram that some query asks for, the documents in which it occurs.  Posting
lists are intersected per query alternative, and only documents that satisfy a rule's
query are scanned with its expression.  Rules without mandatory trigrams scan all texts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.columns import ascii_lower, match_spans
from lexigraph.llm.saving import saved
from lexigraph.llm.trigrams import trigram_query


class Rule(NamedTuple):
    """A kind of secret.  A match counts only if ``keep`` is found in it too."""

    kind: str
    pattern: str
    keep: str = ""


_ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]"""
_KEY_NAME = r"(?:[A-Z]+ )*PRIVATE KEY(?: BLOCK)?-----"
#: What stands between the lines of a key: line ends, also escaped ones, indentation and quoting.
_KEY_GAP = r"""[\s\\"'+,>#*|]*+"""
#: A private key up to its END line.  Without one it runs as far as the lines look like a key: headers,
#: long runs of base64, a shorter last line and a check sum.
_PRIVATE_KEY = (
    f"-----BEGIN {_KEY_NAME}(?:"
    rf"(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END {_KEY_NAME}"
    rf"|(?:(?:(?:{_KEY_GAP}[A-Za-z][A-Za-z0-9-]*+:[^\n\\]*+)*+{_KEY_GAP}[A-Za-z0-9+/=]{{24,}}+)++"
    r"(?:[\x20\t\r]*+\n[\x20\t>]*+[A-Za-z0-9+/]++={0,2}+(?=[\x20\t\r]*+(?![^\n])))?+(?:[\x20\t\r]*+\n[\x20\t>]*+=[A-Za-z0-9+/]{4})?+)?+)"
)
BASE_RULES = [
    Rule("assign", _ASSIGNED + "+", "^" + _ASSIGNED + "{6,}$"),
    Rule("access", "AKIA[A-Z0-9]+", "^.{20,}$"),
    Rule("hex", "[0-9a-f]{24,}"),
]
RULES = [
    *BASE_RULES,
    Rule("private_key", _PRIVATE_KEY),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("github_pat", r"github_pat_[A-Za-z0-9_]{22,}"),
    Rule("gitlab", r"glpat-[A-Za-z0-9_-]{20,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("slack_hook", r"hooks\.slack\.com/services/[A-Za-z0-9/]{20,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("google", r"AIza[0-9A-Za-z_-]{35}"),
    Rule("stripe", r"[rs]k_live_[0-9a-zA-Z]{16,}"),
    Rule("sendgrid", r"SG\.[A-Za-z0-9_-]{16,}\.[A-Za-z0-9_-]{16,}"),
    Rule("npm", r"npm_[A-Za-z0-9]{36}"),
    Rule("pypi", r"pypi-[A-Za-z0-9_-]{50,}"),
    Rule("bearer", r"(?i:authorization)\x20*:\x20*(?i:bearer)\x20+[A-Za-z0-9._~+/=-]{8,}"),
    Rule("login_url", r"[a-zA-Z][a-zA-Z0-9+.-]{1,15}://[^\s/:@]+:[^\s/:@]+@"),
]

SPAN = "array<struct<start:int,rank:int,kind:string,end:int>>"


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Posting lists (trigram, doc_id) of the given trigrams over all texts, letter case ignored."""
    lower = docs.select("doc_id", ascii_lower(F.col("text")).alias("lower"))
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda g: F.contains(F.col("lower"), g))
    return lower.select(F.explode(held).alias("trigram"), "doc_id")


def candidates(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """(doc_id, kinds): the rules whose trigram query a document satisfies."""
    asked = [
        (rule.kind, number, trigram, len(alternative))
        for rule in rules
        for number, alternative in enumerate(trigram_query(rule.pattern) or [])
        for trigram in sorted(alternative)
    ]
    postings = saved(trigram_index(docs, sorted({trigram for _, _, trigram, _ in asked})), "trigram-index")
    # As many rows as the rules have trigrams, whatever the corpus holds.
    queries = docs.sparkSession.createDataFrame(asked, "kind string, alternative int, trigram string, size int")
    met = (
        postings.distinct()
        .join(F.broadcast(queries), "trigram")
        .groupBy("doc_id", "kind", "alternative", "size")
        .count()
        .where("count = size")
    )
    return met.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def _spans(text: Column, kinds: Column, rules: list[Rule]) -> Column:
    """All spans of the rules that are due for a text, by start and then by rule."""
    table = F.array(
        *(
            F.struct(
                F.lit(rank).alias("rank"),
                F.lit(rule.kind).alias("kind"),
                F.lit(rule.pattern).alias("pattern"),
                F.lit(rule.keep).alias("keep"),
                F.lit(trigram_query(rule.pattern) is None).alias("always"),
            )
            for rank, rule in enumerate(rules)
        )
    )

    def places(rule: Column) -> Column:
        kept = F.filter(match_spans(text, rule["pattern"]), lambda s: F.rlike(s["found"], rule["keep"]))
        named = F.transform(
            kept,
            lambda s: F.struct(s["start"].alias("start"), rule["rank"].alias("rank"), rule["kind"].alias("kind"), s["end"].alias("end")),
        )
        return F.when(F.rlike(text, rule["pattern"]), named).otherwise(F.expr("array()").cast(SPAN))

    due = F.filter(table, lambda rule: rule["always"] | F.coalesce(F.array_contains(kinds, rule["kind"]), F.lit(False)))
    return F.array_sort(F.flatten(F.transform(due, places)))


def secret_spans(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``docs`` with a column spans: (start, rank, kind, end) of every secret, in code points.

    Matches are leftmost and do not overlap within a kind; kinds may overlap each other.
    Spans are ordered by start, then by the order of the rules.  A null or empty text has
    none.  Repeated rows come back repeated, and a column spans of ``docs`` is replaced.
    """
    found = saved(candidates(docs, rules), "secret-candidates").withColumnRenamed("doc_id", "_candidate")
    joined = docs.drop("spans").join(found.withColumnRenamed("kinds", "_kinds"), F.col("doc_id").eqNullSafe(F.col("_candidate")), "left")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return joined.withColumn("spans", _spans(text, F.col("_kinds"), rules)).drop("_candidate", "_kinds")


def redacted(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every run of overlapping spans replaced by ``mark``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, s["start"] - state["at"])
        out = F.when(s["start"] >= state["at"], F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"])
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), out.alias("out"))

    cut = F.aggregate(spans, start, step, lambda state: F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, cut).otherwise(text)


def span_digest(docs: DataFrame) -> DataFrame:
    """Counts of the base kinds, and all spans as text, for documents with a column spans."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))
    counts = [count(rule.kind) for rule in BASE_RULES]
    return docs.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
