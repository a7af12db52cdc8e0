"""License detection with ordered signature rules over whole texts.

Texts are reduced to their lower-cased words, one space apart, so line breaks and punctuation
inside a notice do not matter.  A rule runs only where its keyword occurs.  Rules have a
priority, and a detection that lies inside the words of a stronger one is suppressed.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from seismolake.llm.arrays import Texts, plain_words, with_columns

# Licenses: label, keyword that every name of it holds, names (regular expressions over
# words), SPDX identifier as words.
LICENSES = [
    ("mit", "mit", "mit(?: x11)?", "mit"),
    ("mit", "expat", "expat", "mit"),
    ("apache-1.1", "apache", "apache(?: software)? license(?: version | v ?| )1 1", "apache 1 1"),
    ("apache-2.0", "apache", "apache(?: software)? license(?: version | v ?| )2(?: 0)?", "apache 2 0"),
    ("agpl-3.0", "affero", "(?:gnu )?affero general public license(?: as published | version | v ?| )3(?: 0)?", "agpl 3 0"),
    ("gpl-1.0", "general", "(?:gnu )?general public license(?: version | v ?| )1(?: 0)?", "gpl 1 0"),
    ("gpl-2.0", "general", "(?:gnu )?general public license(?: version | v ?| )2(?: 0)?", "gpl 2 0"),
    ("gpl-3.0", "general", "(?:gnu )?general public license(?: version | v ?| )3(?: 0)?", "gpl 3 0"),
    ("lgpl-2.1", "lesser", "(?:gnu )?lesser general public license(?: version | v ?| )2 1", "lgpl 2 1"),
    ("lgpl-3.0", "lesser", "(?:gnu )?lesser general public license(?: version | v ?| )3(?: 0)?", "lgpl 3 0"),
    ("lgpl-2.0", "library", "(?:gnu )?library general public license(?: version | v ?| )2(?: 0)?", "lgpl 2 0"),
    ("fdl-1.3", "documentation", "(?:gnu )?free documentation license(?:(?: version | v ?| )1 3)?", "gfdl 1 3"),
    ("bsd-2-clause", "bsd", "(?:(?:simplified|freebsd|2 clause|two clause) bsd|bsd 2 clause)", "bsd 2 clause"),
    ("bsd-3-clause", "bsd", "(?:(?:new|modified|revised|3 clause|three clause) bsd|bsd 3 clause)", "bsd 3 clause"),
    ("bsd-4-clause", "bsd", "(?:(?:original|4 clause|four clause) bsd|bsd 4 clause)", "bsd 4 clause"),
    ("0bsd", "bsd", "(?:zero clause bsd|bsd zero clause)", "0bsd"),
    ("isc", "isc", "isc", "isc"),
    ("mpl-1.1", "mozilla", "mozilla public license(?: version | v ?| )1 1", "mpl 1 1"),
    ("mpl-2.0", "mozilla", "mozilla public license(?: version | v ?| )2(?: 0)?", "mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse public license(?: version | v ?| )1(?: 0)?", "epl 1 0"),
    ("epl-2.0", "eclipse", "eclipse public license(?: version | v ?| )2(?: 0)?", "epl 2 0"),
    ("eupl-1.2", "european", "european union public licen[cs]e(?:(?: version | v ?| )1 2)?", "eupl 1 2"),
    ("cddl-1.0", "distribution", "common development and distribution license", "cddl 1 0"),
    ("cpl-1.0", "common", "common public license", "cpl 1 0"),
    ("artistic-2.0", "artistic", "artistic license(?:(?: version | v ?| )2 0)?", "artistic 2 0"),
    ("bsl-1.0", "boost", "boost software license", "bsl 1 0"),
    ("busl-1.1", "business", "business source license", "busl 1 1"),
    ("zlib", "zlib", "zlib(?: libpng)?", "zlib"),
    ("unlicense", "unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl", "wtfpl"),
    ("psf-2.0", "python", "python(?: software foundation)? license", "psf 2 0"),
    ("ofl-1.1", "font", "(?:sil )?open font license", "ofl 1 1"),
    ("ms-pl", "microsoft", "microsoft public license", "ms pl"),
    ("odbl-1.0", "database", "open database license", "odbl 1 0"),
    ("cc0-1.0", "cc0", "(?:creative commons )?cc0(?: 1 0)?(?: universal)?", "cc0 1 0"),
    ("cc-by-4.0", "commons", "creative commons attribution(?: 4 0)?(?: international)?", "cc by 4 0"),
    ("cc-by-sa-4.0", "commons", "creative commons attribution share ?alike(?: 4 0)?(?: international)?", "cc by sa 4 0"),
    ("cc-by-nc-4.0", "commons", "creative commons attribution non ?commercial(?: 4 0)?(?: international)?", "cc by nc 4 0"),
    ("cc-by-nd-4.0", "commons", "creative commons attribution no ?derivatives(?: 4 0)?(?: international)?", "cc by nd 4 0"),
]

_CC = {"by": "", "by sa": "-sa", "by nc": "-nc", "by nd": "-nd", "by nc sa": "-nc-sa", "by nc nd": "-nc-nd"}

# Licenses named without a version: label, keyword, name.  A short name counts only where a notice names it.
FAMILIES = [
    ("gpl", "gpl", "(?:gnu )?gpl"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("lgpl", "lesser", "(?:gnu )?lesser general public license"),
    ("agpl", "affero", "(?:gnu )?affero general public license"),
    ("mpl", "mpl", "mpl"),
    ("mpl", "mozilla", "mozilla public license"),
    ("epl", "epl", "epl"),
    ("epl", "eclipse", "eclipse public license"),
    ("apache", "apache", "apache"),
    ("eupl", "eupl", "eupl"),
    ("cddl", "cddl", "cddl"),
    ("artistic", "artistic", "artistic license"),
    ("cc", "creative", "creative commons"),
]

# Names that stand for a license wherever they occur: label, keyword, name.
PLAIN_NAMES = [
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("apache-2.0", "apache", "apache(?: version | v ?| )2 0"),
    ("apache-2.0", "asl", "asl(?: version | v ?| )2(?: 0)?"),
    *[(f"{kind}-{version.replace(' ', '.')}", kind, f"{kind}(?: version | v ?| ){version}")
      for kind, version in [("mpl", "1 1"), ("mpl", "2 0"), ("epl", "1 0"), ("epl", "2 0"), ("eupl", "1 1"), ("eupl", "1 2"),
                            ("cddl", "1 0"), ("cddl", "1 1")]],
    *[family for family in FAMILIES if " public license" in family[2]],
    *[(label, word, name) for label, word, name, _ in LICENSES if " licen" in name],
    *[(f"{kind}-{version.replace(' ', '.')}", word, f"(?:gnu )?{name}(?: only| or later)?")
      for kind, version, number in [("gpl", "2 0", "2(?: 0)?"), ("gpl", "3 0", "3(?: 0)?"), ("agpl", "3 0", "3(?: 0)?"),
                                    ("lgpl", "2 1", "2 1"), ("lgpl", "3 0", "3(?: 0)?")]
      for word, name in [(kind, f"{kind}(?: version | v ?| ){number}"), (kind, f"{kind} v{number}"),
                         (f"{kind}v{number[0]}", f"{kind}v{number}")]],
    *[(f"cc-by{end}-{version.replace(' ', '.')}", "cc", f"cc {name} {version}(?: international| unported)?")
      for name, end in _CC.items() for version in ("1 0", "2 0", "2 5", "3 0", "4 0")],
    *[(f"cc-by{end}", "cc", f"cc {name}(?! (?:sa|nc|nd|[0-9]) )") for name, end in _CC.items()],
]

# How a notice names a license: priority, score, form over words.  {name} and {spdx} come from
# the table above; each license gives one rule per form.
FORMS = [
    (5, 1.0, "spdx license identifier {spdx}(?: only| or later)?"),
    (4, 0.95, "(?:licensed|released|distributed|published|provided|made available|available|covered)"
              "(?: to you)?(?: under| by)(?: the)?(?: terms of)?(?: the)? {name}(?: licen[cs]e)?"),
    (4, 0.9, "subject to(?: the)?(?: terms(?: and conditions)? of)?(?: the)? {name}(?: licen[cs]e)?"),
    (3, 0.9, "permission is hereby granted under(?: the)? {name}(?: licen[cs]e)?"),
    (2, 0.8, "{name} licen[cs]e(?: agreement| notice| text| applies)?"),
    (1, 0.7, "see(?: the)? {name}(?: licen[cs]e)? for(?: more)? details"),
]

# Rules of their own: label, keyword, priority, score, pattern.
CLAUSES = [
    ("mit", "granted", 5, 1.0, "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("isc", "purpose", 5, 1.0, "permission to use copy modify and or distribute this software for any purpose"),
    ("bsd-3-clause", "redistribution", 5, 0.9, "redistribution and use in source and binary forms with or without modification are permitted"),
    ("gpl", "redistribute", 4, 0.9, "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl", "general", 1, 0.7, "(?:gnu )?general public license"),
    ("apache", "apache", 1, 0.7, "apache(?: software)? license"),
    ("bsd", "bsd", 1, 0.7, "(?:(?:licensed|released|distributed|published|available) under(?: the| a)? bsd|bsd(?: style)? licen[cs]e)"),
    ("public-domain", "domain", 3, 0.8, "(?:released|dedicated|placed) (?:in ?to|to|in) the public domain"),
    ("public-domain", "domain", 2, 0.6, "(?:is|are|was|now|work|works|code|software|text) (?:now )?in the public domain"),
    ("public-domain", "domain", 2, 0.7, "public domain (?:dedication|mark|notice|work|software)"),
    ("proprietary", "reserved", 2, 0.6, "copyright(?: c)? [0-9]{4} (?:[^ ]+ ){1,8}all rights reserved"),
]

# Phrases whose every occurrence is counted, with their labels.
PHRASES = {b"mit license": "mit", b"apache license": "apache", b"general public license": "gpl"}


class Rule(NamedTuple):
    """``keyword`` is a whole word, spaces included, that every match of ``pattern`` holds."""

    label: str
    keyword: bytes
    priority: int
    score: float
    pattern: re.Pattern[bytes]


def license_rules() -> list[Rule]:
    """All rules, strongest first; at equal strength in the order of the tables."""
    made = [(label, word if "{name}" in form else "spdx", rank, score,
             form.replace("{name}", name).replace("{spdx}", spdx))
            for label, word, name, spdx in LICENSES for rank, score, form in FORMS]
    made += [(label, word, rank, score, form.replace("{name}", name)) for label, word, name in PLAIN_NAMES
             for rank, score, form in [*FORMS[1:2], (1, 0.7, "{name}")]]
    made += [(label, word, rank, score, form.replace("{name}", name)) for label, word, name in FAMILIES
             for rank, score, form in FORMS[1:5]]
    rules = [Rule(label, f" {word} ".encode(), rank, score, re.compile(f" {pattern}(?= )".encode()))
             for label, word, rank, score, pattern in [*made, *CLAUSES]]
    return sorted(rules, key=lambda r: -r.priority)


def detect(words: bytes, rules: list[Rule]) -> list[tuple[Rule, int, int]]:
    """Detections in ``words`` (one space apart and around) that no stronger one contains."""
    present: dict[bytes, bool] = {}
    found = []
    for order, rule in enumerate(rules):
        if rule.keyword not in present:
            present[rule.keyword] = rule.keyword in words
        if present[rule.keyword]:
            found += [(m.start(), -m.end(), -rule.priority, order) for m in rule.pattern.finditer(words)]
    # From left to right and from long to short, whatever holds a match comes before it.  Of two rules of
    # one strength over the same words, the first holds.
    kept, reached = [], {rule.priority: 0 for rule in rules}
    for start, end, _, order in sorted(found):
        rule = rules[order]
        if -end > max(at for strength, at in reached.items() if strength >= rule.priority):
            kept.append((rule, start, -end))
            reached[rule.priority] = -end
    return kept


def phrase_places(words: bytes) -> tuple[list[int], set[str]]:
    """The word index of every place of every phrase, and the phrases' labels."""
    places, labels = [], set()
    for phrase, label in PHRASES.items():
        last, place, at = 0, 0, words.find(b" " + phrase + b" ")
        while at >= 0:
            place += words.count(b" ", last, at)
            places.append(place)
            labels.add(label)
            last, at = at, words.find(b" " + phrase + b" ", at + 1)
    return places, labels


FIELDS = {"n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long",
          "base_labels": "string", "labels": "string", "score": "double"}


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the licenses that each whole text names.

    Adds ``n_words``, the phrase places (``n_base``, ``first_word``, ``last_word``,
    ``base_labels``), all ``labels`` (sorted, comma-joined) and ``score``, the strongest
    detection's confidence or 0.  Null and empty texts have no words and no labels.
    """
    table, rules = plain_words(), license_rules()
    # Phrases hold a keyword too.
    keywords = sorted({rule.keyword for rule in rules})

    def compute(batch: pa.RecordBatch) -> list:
        t = Texts(batch.column(text_col), table)
        counts = np.bincount(t.words()[0], minlength=t.rows)
        folded = np.where(t.bytes == 0, 32, t.bytes).astype(np.uint8).tobytes()
        out: list[tuple] = []
        for low, high in zip(t.bounds, t.bounds[1:], strict=False):
            text = b" " + folded[low:high] + b" "
            if not any(word in text for word in keywords):
                out.append((0, None, None, "", "", 0.0))
                continue
            words = b" " + b" ".join(filter(None, text.split(b" "))) + b" "
            places, base = phrase_places(words)
            found = detect(words, rules)
            out.append((len(places), min(places, default=None), max(places, default=None),
                        ",".join(sorted(base)), ",".join(sorted(base | {r.label for r, _, _ in found})),
                        max([0.7 * bool(base), *(r.score for r, _, _ in found)])))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64()]
        return [counts, *(pa.array(x, k) for x, k in zip(zip(*out, strict=True), kinds, strict=True))]

    return with_columns(docs, text_col, FIELDS, compute)
