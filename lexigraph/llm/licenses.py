"""License detection by ordered signature rules.

Every license has a name pattern.  Four forms turn it into rules of falling priority: an
identifier line, a notice that grants the license, the license named as such, and the
bare name with a version.  Further rules know the wording of common license texts and
notices, which often don't name their license.  That makes a few hundred patterns over the
words of a text.
Two filters keep them off most texts: a text must hold one of a few stems that every rule
needs, and a rule runs only where its keyword occurs.

Rules overlap on purpose: "licensed under the Apache License, Version 2.0" also names the
Apache License.  A detection that lies within another one of at least its priority is
suppressed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.llm.columns import match_spans, spaces, word_count, word_line

#: Phrases whose every place counts, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label, keyword, and name pattern over lower-case words.
LICENSES = [
    ("0bsd", "0bsd", r"0bsd"),
    ("0bsd", "bsd", r"bsd (?:zero|0) clause|(?:zero|0) clause bsd"),
    ("afl-3.0", "academic", r"academic free licen[cs]e(?: (?:version|v) ?3(?: 0)?)?"),
    ("agpl-3.0", "affero", r"(?:gnu )?affero general public licen[cs]e(?: (?:version|v) ?3(?: 0)?)?"),
    ("agpl-3.0", "agpl", r"agpl ?v?3?(?: 0)?(?: only| or later)?"),
    ("apache-1.1", "apache", r"apache (?:software )?licen[cs]e (?:version |v ?)?1 1"),
    ("apache-2.0", "apache", r"apache (?:software )?(?:licen[cs]e )?(?:version |v ?)?2(?: 0)?"),
    ("artistic-1.0", "artistic", r"artistic licen[cs]e(?: (?:version |v ?)?1 0)?"),
    ("artistic-2.0", "artistic", r"artistic (?:licen[cs]e )?(?:version |v ?)?2 0"),
    ("bsd-2-clause", "bsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd|two clause bsd)(?: licen[cs]e)?"),
    ("bsd-2-clause", "freebsd", r"freebsd licen[cs]e"),
    ("bsd-3-clause", "bsd", r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd|three clause bsd)(?: licen[cs]e)?"),
    ("bsd-4-clause", "bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd)(?: licen[cs]e)?"),
    ("bsd", "bsd", r"bsd(?: style)? licen[cs]e"),
    ("bsl-1.0", "boost", r"boost software licen[cs]e(?: (?:version |v ?)?1 0)?"),
    ("busl-1.1", "business", r"business source licen[cs]e(?: (?:version |v ?)?1 1)?"),
    ("cc0-1.0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc0-1.0", "zero", r"creative commons zero(?: v?1 0)?(?: universal)?"),
    ("cc-by", "commons", r"creative commons attribution(?: [1-4] [05])?(?: international| unported| generic)?(?: licen[cs]e)?"),
    ("cc-by", "cc", r"cc by(?: [1-4] [05])?"),
    ("cc-by-sa", "commons", r"creative commons attribution share ?alike(?: [1-4] [05])?(?: international| unported| generic)?(?: licen[cs]e)?"),
    ("cc-by-sa", "cc", r"cc by sa(?: [1-4] [05])?"),
    ("cc-by-nd", "commons", r"creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: [1-4] [05])?(?: international| unported)?"),
    ("cc-by-nd", "cc", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by-nc", "commons", r"creative commons attribution non ?commercial(?: [1-4] [05])?(?: international| unported| generic)?"),
    ("cc-by-nc", "cc", r"cc by nc(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "commons", r"creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?(?: international| unported)?"),
    ("cc-by-nc-sa", "cc", r"cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "cc", r"cc by nc nd(?: [1-4] [05])?"),
    ("cddl-1.0", "cddl", r"cddl(?: (?:version |v ?)?1 [01])?"),
    ("cddl-1.0", "distribution", r"common development and distribution licen[cs]e(?: (?:version |v ?)?1 [01])?"),
    ("cecill-2.1", "cecill", r"cecill(?: (?:version |v ?)?2(?: [01])?)?"),
    ("cpl-1.0", "common", r"common public licen[cs]e(?: (?:version |v ?)?1 0)?"),
    ("ecl-2.0", "educational", r"educational community licen[cs]e(?: (?:version |v ?)?2 0)?"),
    ("epl-1.0", "eclipse", r"eclipse public licen[cs]e (?:version |v ?)?1 0"),
    ("epl-2.0", "eclipse", r"eclipse public licen[cs]e(?: (?:version |v ?)?2 0)?"),
    ("elastic-2.0", "elastic", r"elastic licen[cs]e(?: (?:version |v ?)?2 0)?"),
    ("eupl-1.2", "european", r"european union public licen[cs]e(?: (?:version |v ?)?1 [12])?"),
    ("eupl-1.2", "eupl", r"eupl(?: (?:version |v ?)?1 [12])?"),
    ("gfdl-1.3", "documentation", r"(?:gnu )?free documentation licen[cs]e(?: (?:version |v ?)?1 [123])?"),
    ("gpl-2.0", "general", r"(?:gnu )?general public licen[cs]e (?:version |v ?)?2(?: 0)?(?: only| or later)?"),
    ("gpl-2.0", "gpl", r"gpl ?(?:version |v ?)?2(?: 0)?(?: only| or later)?"),
    ("gpl-3.0", "general", r"(?:gnu )?general public licen[cs]e (?:version |v ?)?3(?: 0)?(?: only| or later)?"),
    ("gpl-3.0", "gpl", r"gpl ?(?:version |v ?)?3(?: 0)?(?: only| or later)?"),
    ("gpl", "general", r"gnu general public licen[cs]e"),
    ("gpl", "gpl", r"gnu gpl"),
    ("isc", "isc", r"isc(?: licen[cs]e)"),
    ("lgpl-2.1", "lesser", r"(?:gnu )?lesser general public licen[cs]e (?:version |v ?)?2(?: 1)?(?: only| or later)?"),
    ("lgpl-2.1", "lgpl", r"lgpl ?(?:version |v ?)?2(?: 1)?(?: only| or later)?"),
    ("lgpl-2.0", "library", r"(?:gnu )?library general public licen[cs]e(?: (?:version |v ?)?2(?: 0)?)?"),
    ("lgpl-3.0", "lesser", r"(?:gnu )?lesser general public licen[cs]e (?:version |v ?)?3(?: 0)?(?: only| or later)?"),
    ("lgpl-3.0", "lgpl", r"lgpl ?(?:version |v ?)?3(?: 0)?(?: only| or later)?"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[cs]e"),
    ("lppl-1.3c", "latex", r"latex project public licen[cs]e(?: (?:version |v ?)?1 3c?)?"),
    ("mit", "mit", r"(?:the )?mit licen[cs]e"),
    ("mit", "expat", r"expat licen[cs]e"),
    ("mit-0", "mit", r"mit (?:no attribution|0)(?: licen[cs]e)?"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[cs]e (?:version |v ?)?1 [01]"),
    ("mpl-2.0", "mozilla", r"mozilla public licen[cs]e(?: (?:version |v ?)?2 0)?"),
    ("mpl-2.0", "mpl", r"mpl (?:version |v ?)?2 0"),
    ("ms-pl", "microsoft", r"microsoft public licen[cs]e"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[cs]e"),
    ("ncsa", "illinois", r"university of illinois ncsa open source licen[cs]e"),
    ("odbl-1.0", "database", r"open (?:data commons open )?database licen[cs]e(?: (?:version |v ?)?1 0)?"),
    ("ofl-1.1", "font", r"(?:sil )?open font licen[cs]e(?: (?:version |v ?)?1 1)?"),
    ("osl-3.0", "open", r"open software licen[cs]e(?: (?:version |v ?)?3 0)?"),
    ("postgresql", "postgresql", r"postgresql licen[cs]e"),
    ("psf-2.0", "python", r"python software foundation licen[cs]e(?: (?:version |v ?)?2(?: 0)?)?"),
    ("public-domain", "domain", r"public domain(?: dedication)?"),
    ("sspl-1.0", "server", r"server side public licen[cs]e(?: (?:version |v ?)?1)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("upl-1.0", "universal", r"universal permissive licen[cs]e(?: (?:version |v ?)?1 0)?"),
    ("vim", "vim", r"vim licen[cs]e"),
    ("wtfpl", "wtfpl", r"wtfpl(?: (?:version |v ?)?2)?"),
    ("zlib", "zlib", r"zlib(?: libpng)? licen[cs]e"),
    ("zpl-2.1", "zope", r"zope public licen[cs]e(?: (?:version |v ?)?2 [01])?"),
]

_GRANT = "permission is hereby granted free of charge"
_MIT_COPY = f"{_GRANT} to any person obtaining a copy of this software and associated documentation files(?: the software)?"
_BSD = "redistribution and use in source and binary forms"
_DISCLAIMER = "this software is provided"


def _bsd_until(end: str, without: str = "") -> str:
    """The BSD wording up to ``end``, short of its disclaimer, the next license text and the words ``without``."""
    stops = "|".join([_BSD, _DISCLAIMER, _GRANT, "permission to use copy", *filter(None, [without])])
    return f"{_BSD}(?:(?! (?:{stops}) ).)*? {end}"


_FSF = "general public licen[cs]e as published by the free software foundation (?:either )?(?:version )"
#: Label, keyword, and wording of license texts and notices over lower-case words.
TEXTS = [
    ("mit", "hereby granted", rf"{_GRANT}(?! to any person (?:or organi[sz]ation|obtaining a copy of (?:the font|the unicode|unicode)) )(?!{_MIT_COPY[len(_GRANT):]} to deal with )"),
    ("mit-0", "hereby granted", rf"{_MIT_COPY} to deal in .{{0,300}}? furnished to do so the software is provided"),
    ("ncsa", "hereby granted", rf"{_MIT_COPY} to deal with"),
    ("bsl-1.0", "hereby granted", rf"{_GRANT} to any person or organi[sz]ation obtaining a copy"),
    ("ofl-1.1", "hereby granted", rf"{_GRANT} to any person obtaining a copy of the font software"),
    ("unicode", "hereby granted", rf"{_GRANT} to any person obtaining a copy of (?:the )?unicode"),
    ("upl-1.0", "hereby granted", r"permission is hereby granted to any person obtaining a copy of this software associated documentation and or data"),
    ("isc", "hereby granted", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided"),
    ("0bsd", "hereby granted", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted(?! provided)"),
    ("postgresql", "hereby granted", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("hpnd", "hereby granted", r"permission to use copy modify(?: and)? distribute(?: and sell)? this software and its documentation for any purpose(?: and without fee| is hereby granted without fee)"),
    ("bsd", "redistribution and use", _BSD),
    ("bsd-2-clause", "redistribution and use", _bsd_until(f"provided with the distribution {_DISCLAIMER}", "the end user documentation included")),
    ("bsd-3-clause", "redistribution and use", _bsd_until("(?:neither the names? of|may not be used to endorse)", "all advertising materials|the end user documentation included")),
    ("bsd-4-clause", "redistribution and use", _bsd_until("all advertising materials mentioning features")),
    ("apache-1.1", "redistribution and use", _bsd_until("the end user documentation included with the redistribution")),
    ("apache-2.0", "unless required", r"unless required by applicable law or agreed to in writing software distributed under the licen[cs]e is distributed on an as is basis"),
    ("zlib", "this software", r"this software is provided as is without any express or implied warranty in no event will the authors? be held liable"),
    ("unlicense", "unencumbered", r"unencumbered software released into the public domain"),
    ("cc0-1.0", "who associated", r"who associated a work with this deed has dedicated the work to the public domain"),
    ("artistic-1.0", "intent of", r"intent of this document is to state the conditions under which a package may be copied"),
    ("beerware", "retain this", r"retain this notice you can do whatever you want with this stuff"),
    ("wtfpl", "just do", r"just do what the fuck you want to"),
    ("gpl-2.0", "designed to", r"designed to take away your freedom to share and change it by contrast the gnu general public licen[cs]e is"),
    ("lgpl-2.1", "designed to", r"designed to take away your freedom to share and change it by contrast the gnu general public licen[cs]es are"),
    ("gpl-3.0", "designed to", r"designed to take away your freedom to share and change the works by contrast the gnu general public licen[cs]e is"),
    ("agpl-3.0", "designed to", r"designed to take away your freedom to share and change the works by contrast our general public licen[cs]es are"),
    ("gpl-2.0", "gnu general", rf"gnu {_FSF}2"),
    ("gpl-3.0", "gnu general", rf"gnu {_FSF}3"),
    ("lgpl-2.1", "gnu lesser", rf"gnu lesser {_FSF}2(?: 1)?"),
    ("lgpl-3.0", "gnu lesser", rf"gnu lesser {_FSF}3"),
    ("lgpl-2.0", "gnu library", rf"gnu library {_FSF}2"),
]
TEXT_PRIORITY, TEXT_CONFIDENCE = 3, 0.9

#: Priority, confidence and pattern of each form; NAME stands for the license.
FORMS = [
    (4, 1.0, r" (?:spdx )?licen[cs]e(?: identifier)? (?:is )?(?:NAME)(?= )"),
    (3, 0.95, r" (?:licen[cs]ed|released|distributed|available|provided|published|covered|made available) under"
              r"(?: the)?(?: terms of)?(?: the)?(?: conditions of)?(?: the)? (?:NAME)(?= )"),
    (2, 0.85, r" (?:use|see|read|accept|under|subject to|terms of|copy of)(?: the)? (?:NAME)(?= )"),
    (1, 0.7, r" (?:NAME)(?= )"),
]
PRIORITIES = len(FORMS)

#: Every name pattern holds one of these stems or is only looked for next to one.
STEMS = ["licen", "gpl", "public domain", " cc0 ", " cc by ", "creative commons", "wtfpl", "cecill", "cddl", "eupl", "0bsd", "bsd", "apache", " mpl ", "artistic", " mit 0 ", " mit no "]
STEMS += sorted({f" {keyword} " for _, keyword, _ in TEXTS})


def rules() -> Column:
    """All rules in order, as one constant array."""
    named = [
        (label, keyword, priority, confidence, form.replace("NAME", name))
        for priority, confidence, form in FORMS
        for label, keyword, name in LICENSES
    ]
    worded = [(label, keyword, TEXT_PRIORITY, TEXT_CONFIDENCE, f" {text}(?= )") for label, keyword, text in TEXTS]
    return F.array(
        *(
            F.struct(
                F.lit(label).alias("label"),
                F.lit(f" {keyword}").alias("keyword"),
                F.lit(priority).alias("priority"),
                F.lit(confidence).alias("confidence"),
                F.lit(pattern).alias("pattern"),
            )
            for label, keyword, priority, confidence, pattern in named + worded
        )
    )


def _suppress(found: Column) -> Column:
    """Drop each detection that lies within another of at least its priority.

    Detections come sorted by start and falling end, so whatever can hold a detection
    comes before it, and the furthest end per priority is all there is to remember.
    """
    kind = "array<struct<start:int,wide:int,rank:int,label:string,confidence:double>>"
    start = F.struct(
        F.array_repeat(F.lit(-1), PRIORITIES).alias("ends"), F.expr("array()").cast(kind).alias("kept")
    )

    def step(state: Column, x: Column) -> Column:
        end, priority = -x["wide"], -x["rank"]
        held = F.exists(F.slice(state["ends"], priority, PRIORITIES), lambda e: e >= end)
        ends = F.transform(state["ends"], lambda e, i: F.when(i + 1 == priority, F.greatest(e, end)).otherwise(e))
        kept = F.when(held, state["kept"]).otherwise(F.concat(state["kept"], F.array(x)))
        return F.struct(ends.alias("ends"), kept.alias("kept"))

    return F.aggregate(F.array_sort(found), start, step, lambda state: state["kept"])


def detections(line: Column) -> Column:
    """Detections in a ``word_line``: (start, -end, -priority, label, confidence), suppressed ones left out."""

    def places(rule: Column) -> Column:
        return F.transform(
            match_spans(line, rule["pattern"]),
            lambda s: F.struct(
                s["start"].alias("start"),
                (-s["end"]).alias("wide"),
                (-rule["priority"]).alias("rank"),
                rule["label"].alias("label"),
                rule["confidence"].alias("confidence"),
            ),
        )

    due = F.filter(rules(), lambda rule: F.contains(line, rule["keyword"]))
    return _suppress(F.flatten(F.transform(due, places)))


def license_labels(docs: DataFrame) -> DataFrame:
    """License labels of every document, and where the base phrases stand.

    Columns: doc_id, n_words, n_base (places of all phrases), first_word and last_word
    (smallest and largest start, null without a place), base_labels, labels, and score,
    the highest confidence of a detection (0 without one).  Words are runs of digits,
    letters and non-ASCII characters.  A null or empty text has no words and no labels.
    Columns besides doc_id and text are ignored; repeated rows come back repeated.
    """
    lines = docs.select("doc_id", word_line(F.col("text")).alias("line"))
    line = F.col("line")
    marked = F.exists(F.array(*map(F.lit, STEMS)), lambda stem: F.contains(line, stem))
    none = F.expr("array()").cast("array<string>")
    gaps = {phrase: F.when(marked, F.split(line, f" {phrase}(?= )", -1)) for phrase in PHRASES}
    scanned = lines.select(
        "doc_id",
        word_count(line).alias("n_words"),
        F.array(
            *(
                F.struct(
                    F.lit(label).alias("label"),
                    (F.size(gaps[phrase]) - 1).alias("n"),
                    spaces(gaps[phrase][0]).alias("first"),
                    (word_count(line) - spaces(F.element_at(gaps[phrase], -1)) + 1 - len(phrase.split())).alias("last"),
                )
                for phrase, label in PHRASES.items()
            )
        ).alias("phrases"),
        F.when(marked, detections(line)).alias("found"),
    )
    present = F.filter("phrases", lambda p: p["n"] > 0)
    base = F.transform(present, lambda p: p["label"])
    own = F.coalesce(F.transform("found", lambda d: d["label"]), none)
    return scanned.select(
        "doc_id",
        "n_words",
        F.aggregate(present, F.lit(0).cast("bigint"), lambda n, p: n + p["n"]).alias("n_base"),
        F.array_min(F.transform(present, lambda p: p["first"])).cast("bigint").alias("first_word"),
        F.array_max(F.transform(present, lambda p: p["last"])).cast("bigint").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, own)), ",").alias("labels"),
        F.greatest(
            F.coalesce(F.array_max(F.transform("found", lambda d: d["confidence"])), F.lit(0.0)),
            F.when(F.size(present) > 0, F.lit(0.5)).otherwise(F.lit(0.0)),
        ).alias("score"),
    )
