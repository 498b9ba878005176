"""License detection with ordered signature rules.

Texts are reduced to lower-case words joined by single spaces. Hundreds of
regular expressions over that form name licenses; a rule runs only on texts
that hold its keyword, found for all rules in one pass. Where detections
overlap, one that lies inside another of the same or a higher priority is
suppressed, so "GNU General Public License, version 3" is one GPL-3.0 and not
also an unversioned GPL.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gridcase.llm.textbatch import ALPHANUMERIC, add_columns

# Phrases that always count, with their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# License families: SPDX stem, the names texts use (as words, regular
# expressions allowed), the keyword that must occur, and the known versions.
FAMILIES = [
    ("gpl", r"(?:gnu )?(?:general public licen[sc]e|gpl)", ("general public", "gpl"), ("1.0", "2.0", "3.0")),
    ("lgpl", r"(?:gnu )?(?:(?:lesser|library) general public licen[sc]e|lgpl)", ("general public", "lgpl"), ("2.0", "2.1", "3.0")),
    ("agpl", r"(?:gnu )?(?:affero general public licen[sc]e|agpl)", ("affero", "agpl"), ("1.0", "3.0")),
    ("gfdl", r"(?:gnu )?(?:free documentation licen[sc]e|gfdl)", ("free documentation", "gfdl"), ("1.1", "1.2", "1.3")),
    ("apache", r"apache(?: software)?(?: licen[sc]e)?", ("apache",), ("1.0", "1.1", "2.0")),
    ("mpl", r"(?:mozilla public licen[sc]e|mpl)", ("mozilla", "mpl"), ("1.0", "1.1", "2.0")),
    ("epl", r"(?:eclipse public licen[sc]e|epl)", ("eclipse", "epl"), ("1.0", "2.0")),
    ("cddl", r"(?:common development and distribution licen[sc]e|cddl)", ("common development", "cddl"), ("1.0", "1.1")),
    ("eupl", r"(?:european union public licen[sc]e|eupl)", ("european union", "eupl"), ("1.0", "1.1", "1.2")),
    ("osl", r"(?:open software licen[sc]e|osl)", ("open software", "osl"), ("1.0", "2.0", "2.1", "3.0")),
    ("afl", r"(?:academic free licen[sc]e|afl)", ("academic free", "afl"), ("1.1", "1.2", "2.0", "2.1", "3.0")),
    ("artistic", r"artistic licen[sc]e", ("artistic",), ("1.0", "2.0")),
    ("bsl", r"(?:boost software licen[sc]e|bsl)", ("boost software", "bsl"), ("1.0",)),
    ("lppl", r"(?:latex project public licen[sc]e|lppl)", ("latex project", "lppl"), ("1.0", "1.1", "1.2", "1.3c")),
    ("cecill", r"cecill(?: free software licen[sc]e)?(?: agreement)?", ("cecill",), ("1.0", "1.1", "2.0", "2.1")),
    ("ofl", r"(?:sil )?(?:open font licen[sc]e|ofl)", ("open font", "ofl"), ("1.0", "1.1")),
    ("zpl", r"(?:zope public licen[sc]e|zpl)", ("zope", "zpl"), ("1.1", "2.0", "2.1")),
    ("php", r"php licen[sc]e", ("php lic",), ("3.0", "3.01")),
    ("cpl", r"(?:common public licen[sc]e|cpl)", ("common public", "cpl"), ("1.0",)),
    ("ms-pl", r"(?:microsoft public licen[sc]e|ms pl)", ("microsoft public", "ms pl"), ()),
    ("mit", r"(?:mit|expat|x11)(?: x11)?(?: style)? licen[sc]e", ("mit", "expat", "x11"), ()),
    ("isc", r"isc licen[sc]e", ("isc lic",), ()),
    ("zlib", r"zlib(?: libpng)? licen[sc]e", ("zlib",), ()),
    ("wtfpl", r"(?:do what the fuck you want to public licen[sc]e|wtfpl)", ("do what the", "wtfpl"), ("2.0",)),
    ("unlicense", r"(?:the )?unlicense", ("unlicense",), ()),
    ("bsd-2-clause", r"(?:2 clause|simplified|freebsd) bsd(?: licen[sc]e)?|bsd 2 clause(?: licen[sc]e)?", ("bsd",), ()),
    ("bsd-3-clause", r"(?:3 clause|new|revised|modified) bsd(?: licen[sc]e)?|bsd 3 clause(?: licen[sc]e)?", ("bsd",), ()),
    ("bsd", r"bsd(?: style)? licen[sc]e", ("bsd",), ()),
]
CREATIVE_COMMONS = {  # element codes and the words that spell them out
    "by-nc-nd": "attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?",
    "by-nc-sa": "attribution non ?commercial share ?alike",
    "by-nc": "attribution non ?commercial",
    "by-nd": "attribution no ?deriv(?:ative)?s?(?: works)?",
    "by-sa": "attribution share ?alike",
    "by": "attribution",
}
# Sentences that licenses or notices are made of.
SENTENCES = [
    ("mit", r"permission is hereby granted free of charge to any person obtaining a copy", "hereby granted free"),
    ("isc", r"permission to use copy modify and or distribute this software for any purpose", "copy modify and"),
    ("bsd", r"redistribution and use in source and binary forms with or without modification", "source and binary"),
    ("gpl", r"this program is free software you can redistribute it and or modify it", "redistribute it and"),
    ("unlicense", r"this is free and unencumbered software released into the public domain", "unencumbered"),
    ("zlib", r"this software is provided as is without any express or implied warranty", "provided as is"),
    ("cc0", r"(?:cc0(?: 1 0)?(?: universal)?|no rights reserved)", "cc0"),
    ("cc0", r"no rights reserved", "no rights"),
    ("public-domain", r"(?:released|dedicated|placed|is) (?:in|into|to) the public domain", "public domain"),
    ("proprietary", r"(?:confidential and proprietary|proprietary and confidential)", "proprietary"),
    ("proprietary", r"(?:unauthori[sz]ed (?:copying|reproduction|distribution)) [^ ]+(?: [^ ]+){0,8} prohibited", "unauthori"),
]
# Short names with other meanings: they count only near a word for a license.
AMBIGUOUS = frozenset("afl bsl cpl epl mpl ofl osl zpl".split())
LICENSE_WORD = re.compile(r"licen[sc]|spdx|open source|copyleft")
NEAR = 40  # characters before and after
GRANT = r"(?:(?:licensed|released|distributed|available|published|provided) under (?:the )?(?:terms of )?(?:the )?)"


class Rule(NamedTuple):
    """A signature. A smaller ``priority`` wins; ``weight`` is its confidence.

    One that is ``ambiguous`` needs a word for a license in or near it.
    """

    priority: int
    label: str
    pattern: re.Pattern
    keywords: tuple[str, ...]
    weight: float
    ambiguous: bool = False


def _spoken(version: str) -> str:
    """A version as the words of a text: 2.0 is "2 0", or "2" at the end of a name."""
    whole, _, part = version.partition(".")
    return f"{whole}(?: 0)?" if part == "0" else f"{whole} {part}"


@lru_cache(maxsize=1)
def signature_rules() -> tuple[Rule, ...]:
    """All rules in order: tagged identifiers, grants, versioned names, names, sentences."""
    found: list[Rule] = []

    def rule(priority: int, label: str, pattern: str, keywords: tuple[str, ...], weight: float,
             ambiguous: bool = False) -> None:
        found.append(Rule(priority, label, re.compile(rf"(?<= )(?:{pattern})(?= )"), keywords, weight, ambiguous))

    for stem, name, keywords, versions in FAMILIES:
        tag = re.sub(r"[^a-z0-9]+", " ", stem)
        for version in versions:
            spoken = _spoken(version)
            named = rf"(?:{name})(?: licen[sc]e)?(?: v| version| v ersion)? ?v?{spoken}(?: or (?:any )?later(?: version)?)?"
            rule(0, f"{stem}-{version}", rf"spdx license identifier {tag} {spoken}(?: only| or later)?", ("spdx",), 1.0)
            rule(1, f"{stem}-{version}", GRANT + named, keywords, 1.0)
            rule(2, f"{stem}-{version}", named, keywords, 0.9, stem in AMBIGUOUS)
        rule(0, stem, rf"spdx license identifier {tag}", ("spdx",), 1.0)
        rule(3, stem, rf"{GRANT}(?:{name})", keywords, 0.9)
        rule(4, stem, name, keywords, 0.6, stem in AMBIGUOUS or stem == "apache")
    for code, words in CREATIVE_COMMONS.items():
        elements = rf"(?:cc {code.replace('-', ' ')}|creative commons {words})"
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            spoken = rf"(?:{elements})(?: international| unported)?(?: licen[sc]e)?(?: version)? {version.replace('.', ' ')}(?: international| unported)?"
            rule(1, f"cc-{code}-{version}", GRANT + spoken, ("cc by", "creative"), 1.0)
            rule(2, f"cc-{code}-{version}", spoken, ("cc by", "creative"), 0.9)
        rule(3, f"cc-{code}", GRANT + elements, ("cc by", "creative"), 0.9)
        rule(4, f"cc-{code}", elements, ("cc by", "creative"), 0.7)
    for label, pattern, keyword in SENTENCES:
        rule(2, label, pattern, (keyword,), 0.8)
    return tuple(sorted(found, key=lambda r: r.priority))


@lru_cache(maxsize=1)
def _gates() -> tuple[ahocorasick.Automaton, tuple[Rule, ...]]:
    """One automaton over all keywords; each leads to the rules it opens."""
    rules, opens = signature_rules(), {}
    for number, r in enumerate(rules):
        for keyword in r.keywords:
            opens.setdefault(f" {keyword}", set()).add(number)
    automaton = ahocorasick.Automaton()
    for keyword, numbers in opens.items():
        automaton.add_word(keyword, numbers)
    automaton.make_automaton()
    return automaton, rules


class Cover:
    """Intervals none of which lies inside another, in order of their starts."""

    def __init__(self) -> None:
        self.starts: list[int] = []
        self.ends: list[int] = []

    def holds(self, start: int, end: int) -> bool:
        """Whether one interval contains this one; the last one that starts in time reaches furthest."""
        at = bisect_right(self.starts, start)
        return at > 0 and self.ends[at - 1] >= end

    def add(self, start: int, end: int) -> None:
        """Adds an interval that none holds, and drops those that it holds."""
        at = bisect_left(self.starts, start)
        last = bisect_right(self.ends, end, lo=at)
        self.starts[at:last], self.ends[at:last] = [start], [end]


# A-Z to lower case, bytes outside words to spaces.
FOLD = bytes((b + 32 if 65 <= b <= 90 else b) if ALPHANUMERIC[b + 32 if 65 <= b <= 90 else b] else 32
             for b in range(256))


def normal_words(text: str | None) -> tuple[str, int]:
    """The text's words, each between single spaces, and their number."""
    words = (text or "").encode().translate(FOLD).split()
    return f" {b' '.join(words).decode()} ", len(words)


def detect(words: str) -> list[tuple[int, int, str, float]]:
    """Detections in a text of ``normal_words``: first character, end, label, weight.

    Smaller priorities come first, longer ones first within a priority; a
    detection inside one that came before is left out.
    """
    automaton, rules = _gates()
    opened: set[int] = set()
    for _, numbers in automaton.iter(words):
        opened |= numbers
    found = [(rules[n].priority, m.start() - m.end(), n, m.start(), m.end())
             for n in opened for m in rules[n].pattern.finditer(words)
             if not rules[n].ambiguous or LICENSE_WORD.search(words, max(0, m.start() - NEAR), m.end() + NEAR)]
    kept: list[tuple[int, int, str, float]] = []
    cover = Cover()
    for _, _, number, start, end in sorted(found):
        if not cover.holds(start, end):
            cover.add(start, end)
            kept.append((start, end, rules[number].label, rules[number].weight))
    return kept


def word_gaps(words: str) -> np.ndarray:
    """Where the spaces of a text of ``normal_words`` are; number i stands before word i."""
    return np.flatnonzero(np.frombuffer(words.encode("utf-32-le"), np.uint32) == 32)


def phrase_places(words: str, gaps: np.ndarray | None = None) -> list[tuple[int, str]]:
    """Every place of ``PHRASES``: the word it starts at, and its label."""
    places = []
    gaps = word_gaps(words) if gaps is None else gaps
    for phrase, label in PHRASES.items():
        at = words.find(f" {phrase} ")
        while at >= 0:
            places.append((int(np.searchsorted(gaps, at)), label))
            at = words.find(f" {phrase} ", at + 1)
    return places


SCHEMA = ("n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double, detections array<struct<first:long,last:long,label:string>>")


def scan(docs: DataFrame, text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with the licenses that each whole text names.

    Adds the number of words, the places of the fixed phrases (their number,
    first and last word, labels), all labels with those of the rules, the
    confidence of the best detection, and the rules' detections as word spans
    (``last`` included). Null and empty texts have no words, empty label lists
    and score 0. Columns of the same names are replaced.
    """

    def compute(column: pa.Array) -> list:
        rows = []
        for value in column.to_pylist():
            words, n = normal_words(value)
            gaps = word_gaps(words)
            places = phrase_places(words, gaps)
            found = detect(words)
            base = sorted({label for _, label in places})
            starts = [at for at, _ in places]
            spans = sorted((int(np.searchsorted(gaps, s)) - 1, int(np.searchsorted(gaps, e)) - 1, label)
                           for s, e, label, _ in found)
            rows.append((n, len(places), min(starts, default=None), max(starts, default=None),
                         ",".join(base), ",".join(sorted({*base, *(f[2] for f in found)})),
                         max([f[3] for f in found] + [0.5] * bool(places), default=0.0),
                         [dict(first=a, last=b, label=c) for a, b, c in spans]))
        types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(
            pa.struct([("first", pa.int64()), ("last", pa.int64()), ("label", pa.string())]))]
        return [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]

    return add_columns(docs, text, SCHEMA, compute, drop)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses named in every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return scan(docs, drop=("text",)).drop("detections")
