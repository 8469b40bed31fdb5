"""Licence statements in texts, by ordered signature rules.

A text is reduced to its lower-case words.  Every rule is a regular expression
over those words with a keyword that any match contains, or that the text must
hold for the match to count; only rules whose keyword occurs are run.  Where
detections overlap, one that lies inside another of the same or a higher
priority is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.rows import without

#: Phrases that always count as a licence mark, with their labels.
PHRASES = {b"cc by": "cc-by", b"general public license": "gpl", b"all rights reserved": "reserved"}

#: Label: keyword, expression for the licence's name in running text.
NAMES = {
    "0bsd": (b"zero clause", rb"(?:bsd )?zero clause(?: bsd)?"),
    "afl-3.0": (b"academic free", rb"academic free licen[cs]e(?: (?:version|v) ?3 0)?"),
    "agpl-3.0": (b"affero", rb"(?:gnu )?affero general public licen[cs]e(?: (?:version|v) ?3(?: 0)?)?"),
    "apache-1.1": (b"apache", rb"apache (?:software )?licen[cs]e (?:version |v)?1 1"),
    "apache-2.0": (b"apache", rb"apache (?:software )?licen[cs]e(?: (?:version |v)?2(?: 0)?)?"),
    "artistic-2.0": (b"artistic", rb"(?:perl )?artistic licen[cs]e(?: (?:version |v)?2(?: 0)?)?"),
    "beerware": (b"beer", rb"beer ?ware(?: licen[cs]e)?"),
    "bsd-2-clause": (b"bsd", rb"(?:(?:simplified|2 clause|two clause) bsd|freebsd(?: bsd)?) licen[cs]e"),
    "bsd-3-clause": (b"bsd", rb"(?:(?:new|modified|revised|3 clause|three clause) bsd|bsd (?:3|three) clause) ?(?:licen[cs]e)?"),
    "bsd-4-clause": (b"bsd", rb"(?:original|old|4 clause|four clause) bsd licen[cs]e"),
    "bsl-1.0": (b"boost", rb"boost software licen[cs]e(?: (?:version |v)?1 0)?"),
    "busl-1.1": (b"business source", rb"business source licen[cs]e(?: 1 1)?"),
    "cc0-1.0": (b"cc0", rb"(?:creative commons )?cc0(?: 1 0)?(?: universal)?"),
    "cc-by-4.0": (b"attribution", rb"creative commons attribution(?: 4 0)?(?: international)?(?: licen[cs]e)?"),
    "cc-by-nc": (b"noncommercial", rb"creative commons attribution noncommercial(?: [1-4] [05])?"),
    "cc-by-nc-nd": (b"noderiv", rb"creative commons attribution noncommercial noderiv(?:s|atives)(?: [1-4] [05])?"),
    "cc-by-nc-sa": (b"sharealike", rb"creative commons attribution noncommercial sharealike(?: [1-4] [05])?"),
    "cc-by-nd": (b"noderiv", rb"creative commons attribution noderiv(?:s|atives)(?: [1-4] [05])?"),
    "cc-by-sa": (b"sharealike", rb"creative commons attribution sharealike(?: [1-4] [05])?"),
    "cddl-1.0": (b"common development", rb"common development and distribution licen[cs]e(?: 1 [01])?"),
    "cecill-2.1": (b"cecill", rb"cecill(?: free software licen[cs]e)?(?: v?2 [01])?"),
    "cpl-1.0": (b"common public", rb"common public licen[cs]e(?: (?:version |v)?1 0)?"),
    "ecl-2.0": (b"educational community", rb"educational community licen[cs]e(?: 2 0)?"),
    "epl-1.0": (b"eclipse", rb"eclipse public licen[cs]e (?:version |v)?1 0"),
    "epl-2.0": (b"eclipse", rb"eclipse public licen[cs]e(?: (?:version |v)?2(?: 0)?)?"),
    "eupl-1.2": (b"european union", rb"european union public licen[cs]e(?: 1 [012])?"),
    "gfdl-1.3": (b"free documentation", rb"(?:gnu )?free documentation licen[cs]e(?: (?:version |v)?1 [123])?"),
    "gpl-2.0": (b"general public", rb"(?:gnu )?general public licen[cs]e (?:version |v)?2(?: 0)?"),
    "gpl-3.0": (b"general public", rb"(?:gnu )?general public licen[cs]e (?:version |v)?3(?: 0)?"),
    "hpnd": (b"historical permission", rb"historical permission notice and disclaimer"),
    "isc": (b"isc", rb"isc licen[cs]e"),
    "lgpl-2.1": (b"lesser general", rb"(?:gnu )?lesser general public licen[cs]e(?: (?:version |v)?2(?: 1)?)?"),
    "lgpl-3.0": (b"lesser general", rb"(?:gnu )?lesser general public licen[cs]e (?:version |v)?3(?: 0)?"),
    "lppl-1.3": (b"latex project", rb"latex project public licen[cs]e(?: 1 3)?"),
    "mit": (b"mit", rb"mit licen[cs]e"),
    "mit-0": (b"mit", rb"mit no attribution(?: licen[cs]e)?"),
    "mpl-1.1": (b"mozilla", rb"mozilla public licen[cs]e (?:version |v)?1 [01]"),
    "mpl-2.0": (b"mozilla", rb"mozilla public licen[cs]e(?: (?:version |v)?2(?: 0)?)?"),
    "ms-pl": (b"microsoft public", rb"microsoft public licen[cs]e"),
    "ms-rl": (b"microsoft reciprocal", rb"microsoft reciprocal licen[cs]e"),
    "ncsa": (b"ncsa", rb"(?:university of illinois )?ncsa (?:open source )?licen[cs]e"),
    "odbl-1.0": (b"open database", rb"open database licen[cs]e(?: 1 0)?"),
    "odc-by": (b"open data commons", rb"open data commons attribution(?: licen[cs]e)?"),
    "ofl-1.1": (b"open font", rb"(?:sil )?open font licen[cs]e(?: 1 1)?"),
    "openssl": (b"openssl", rb"openssl licen[cs]e"),
    "osl-3.0": (b"open software", rb"open software licen[cs]e(?: 3 0)?"),
    "php-3.01": (b"php", rb"php licen[cs]e(?: (?:version |v)?3(?: 01)?)?"),
    "postgresql": (b"postgresql", rb"postgresql licen[cs]e"),
    "psf-2.0": (b"python software", rb"python software foundation licen[cs]e(?: 2)?"),
    "public-domain": (b"public domain", rb"(?:released|dedicated|placed|is) (?:in|into|to) the public domain"),
    "sspl-1.0": (b"server side public", rb"server side public licen[cs]e(?: 1)?"),
    "unlicense": (b"unlicense", rb"(?:the )?unlicense"),
    "upl-1.0": (b"universal permissive", rb"universal permissive licen[cs]e(?: 1 0)?"),
    "w3c": (b"w3c", rb"w3c software (?:notice and )?licen[cs]e"),
    "wtfpl": (b"wtfpl", rb"wtfpl"),
    "zlib": (b"zlib", rb"zlib(?: libpng)? licen[cs]e"),
    "zpl-2.1": (b"zope", rb"zope public licen[cs]e(?: 2 [01])?"),
}

#: Further names of these licences, which lack the keyword above: expression, label, keyword.
OTHER_NAMES = {
    rb"expat licen[cs]e": ("mit", b"expat"),
    rb"x11 licen[cs]e": ("mit", b"x11"),
    rb"(?:2|two) clause licen[cs]e": ("bsd-2-clause", b"clause licen"),
}

#: Phrases that name a licence only in a text that also holds the keyword.
NAMES_IN_CONTEXT = {rb"simplified licen[cs]e": ("bsd-2-clause", b"bsd")}

#: Sentences that stand only in one licence's own text.
CLAUSES = {
    rb"permission is hereby granted free of charge to any person obtaining a copy": ("mit", b"hereby granted"),
    rb"permission to use copy modify and or distribute this software for any purpose": ("isc", b"permission to use"),
    rb"redistributions of source code must retain the above copyright notice": ("bsd", b"redistributions"),
    rb"neither the name of .{1,80}? nor the names of its contributors may be used": ("bsd-3-clause", b"neither the name"),
    rb"this software is provided as is without any express or implied warranty": ("zlib", b"provided as is"),
    rb"you may not use this file except in compliance with the licen[cs]e": ("apache-2.0", b"except in compliance"),
    rb"this is free and unencumbered software released into the public domain": ("unlicense", b"unencumbered"),
    rb"this source code form is subject to the terms of the mozilla public licen[cs]e": ("mpl-2.0", b"source code form"),
    rb"no part of this (?:publication|book|work) may be reproduced": ("reserved", b"may be reproduced"),
}


#: Highest priority of a rule.
STRONGEST = 5


@dataclass(frozen=True)
class Signature:
    label: str
    keyword: bytes
    expression: re.Pattern
    priority: int


def signatures() -> list[Signature]:
    """All rules, strongest first: identifiers, licence clauses, grants, links, then bare names."""
    rules = [(label, keyword, clause, 4) for clause, (label, keyword) in CLAUSES.items()]
    for label in NAMES:
        identifier = re.escape(re.sub(rb"[^0-9a-z]+", b" ", label.encode())).replace(b"\\ ", b" ")
        rules += [
            (label, b"spdx", rb"spdx licen[cs]e identifier " + identifier, STRONGEST),
            (label, b"org licen", rb"(?:opensource|spdx) org licen[cs]es " + identifier, 2),
        ]
    names = [(label, keyword, name) for label, (keyword, name) in NAMES.items()]
    names += [(label, keyword, name) for name, (label, keyword) in (OTHER_NAMES | NAMES_IN_CONTEXT).items()]
    for label, keyword, name in names:
        rules += [
            (
                label,
                keyword,
                rb"(?:licen[cs]ed|released|distributed|available|published|provided|used) under (?:the )?"
                rb"(?:terms (?:and conditions )?of )?(?:the )?" + name,
                3,
            ),
            (label, keyword, name, 1),
        ]
    return sorted(
        (Signature(a, b, re.compile(rb" (?:" + c + rb")(?= )"), d) for a, b, c, d in rules), key=lambda r: (-r.priority, r.label)
    )


#: Maps A-Z to a-z, and ASCII bytes that are neither letters nor digits to spaces.
WORDS_ONLY = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def statements(padded: bytes, rules: dict[bytes, list[Signature]]) -> list[Signature]:
    """The rules that fit the words and are not covered by a match of equal or higher priority."""
    found = [
        (*match.span(), rule) for keyword, gated in rules.items() if keyword in padded for rule in gated for match in rule.expression.finditer(padded)
    ]
    found.sort(key=lambda d: (d[0], -d[1], -d[2].priority, d[2].label))
    kept: list[Signature] = []
    reach = [0] * (STRONGEST + 1)  # of each priority, how far the matches seen so far extend
    for _, end, rule in found:
        if max(reach[rule.priority :]) < end:
            kept.append(rule)
        reach[rule.priority] = max(reach[rule.priority], end)
    return kept


def scan(text: bytes, rules: dict[bytes, list[Signature]]) -> dict:
    """What ``find_licenses`` adds for one text."""
    words = text.translate(WORDS_ONLY).split()
    padded = b" " + b" ".join(words) + b" "
    places, marks = [], set()
    for phrase, label in PHRASES.items():
        place, counted = 0, 0
        at = padded.find(b" " + phrase + b" ")
        while at >= 0:
            place += padded.count(b" ", counted, at)
            counted = at
            places.append(place)
            marks.add(label)
            at = padded.find(b" " + phrase + b" ", at + 1)
    kept = statements(padded, rules)
    return {
        "n_words": len(words),
        "phrase_starts": sorted(places),
        "phrase_labels": sorted(marks),
        "labels": sorted(marks | {r.label for r in kept}),
        "score": max([0.5 * bool(places), *(r.priority / STRONGEST for r in kept)]),
    }


FOUND = pa.struct(
    [
        ("n_words", pa.int64()),
        ("phrase_starts", pa.list_(pa.int64())),
        ("phrase_labels", pa.list_(pa.string())),
        ("labels", pa.list_(pa.string())),
        ("score", pa.float64()),
    ]
)


def find_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``licenses``, a struct: word count, places and labels of the fixed phrases, all labels, score.

    Words are runs of letters, digits and non-ASCII characters.  The score is 0
    without any statement and rises to 1 with the strongest kind found.  A null
    text counts as empty.  A column named ``licenses`` in the input is replaced.
    """

    @F.arrow_udf(
        "n_words long, phrase_starts array<long>, phrase_labels array<string>, labels array<string>, score double"
    )
    def scanned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        gated: dict[bytes, list[Signature]] = {}
        for rule in signatures():
            gated.setdefault(rule.keyword, []).append(rule)
        for batch in batches:
            yield pa.array([scan(x.as_buffer().to_pybytes() if x.is_valid else b"", gated) for x in batch], FOUND)

    return without(docs, "licenses").withColumn("licenses", scanned(F.col(text).cast("binary")))
