"""Detect licenses in text by an ordered list of signature patterns.

Text is reduced to lower-case words joined by single spaces.  Each rule is a pattern over
those words with a keyword that must occur before the pattern is tried.  Rules are ordered:
where one detection lies within another of an earlier rule, only the earlier rule's counts,
so "licensed under the Apache License, Version 2.0" is one grant and not also a mention.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kervan.functions.json import evaluate_once
from kervan.llm.common import count_char, let

# label, SPDX identifier and names, as patterns over words; more specific names first
FAMILIES = [
    ("agpl", "agpl 3 0", ["gnu affero general public license", "affero general public license", "agpl ?v?3"]),
    ("lgpl", "lgpl [23] [01]", ["gnu lesser general public license", "lesser general public license", "gnu library general public license", "gnu lgpl", "lgpl ?v?[23]"]),
    ("gfdl", "gfdl 1 [123]", ["gnu free documentation license", "gfdl"]),
    ("gpl", "gpl [123] 0", ["gnu general public license", "gnu gpl", "gpl ?v?[123]"]),
    ("apache", "apache [12] [01]", ["apache license", "apache software license", "apache 2 0 license"]),
    ("mit", "mit(?: 0)?", ["mit license", "mit x11 license", "expat license"]),
    ("bsd-4", "bsd 4 clause", ["bsd 4 clause license", "4 clause bsd license", "original bsd license"]),
    ("bsd-3", "bsd 3 clause", ["bsd 3 clause license", "3 clause bsd license", "new bsd license", "modified bsd license"]),
    ("bsd-2", "bsd 2 clause", ["bsd 2 clause license", "2 clause bsd license", "simplified bsd license", "freebsd license"]),
    ("bsd", "0bsd", ["bsd license", "bsd style license", "zero clause bsd license"]),
    ("mpl", "mpl [12] [01]", ["mozilla public license"]),
    ("epl", "epl [12] 0", ["eclipse public license"]),
    ("edl", "edl 1 0", ["eclipse distribution license"]),
    ("cddl", "cddl 1 [01]", ["common development and distribution license"]),
    ("cpl", "cpl 1 0", ["common public license"]),
    ("eupl", "eupl 1 [012]", ["european union public licen[cs]e"]),
    ("osl", "osl [123] [01]", ["open software license"]),
    ("afl", "afl [123] [012]", ["academic free license"]),
    ("artistic", "artistic [12] 0", ["artistic license"]),
    ("bsl", "bsl 1 0", ["boost software license"]),
    ("busl", "busl 1 1", ["business source license"]),
    ("sspl", "sspl 1 0", ["server side public license"]),
    ("elastic", "elastic 2 0", ["elastic license"]),
    ("isc", "isc", ["isc license"]),
    ("zlib", "zlib", ["zlib license", "zlib libpng license"]),
    ("openssl", "openssl", ["openssl license"]),
    ("psf", "psf 2 0", ["python software foundation license"]),
    ("php", "php 3 0", ["php license"]),
    ("ruby", "ruby", ["ruby license"]),
    ("unlicense", "unlicense", ["the unlicense"]),
    ("openrail", "openrail", ["bigscience openrail m license", "openrail license"]),
    ("llama", "llama [23]", ["llama [23] community license"]),
    ("ofl", "ofl 1 1", ["sil open font license", "open font license"]),
    ("odbl", "odbl 1 0", ["open database license"]),
    ("odc-by", "odc by 1 0", ["open data commons attribution license"]),
    ("cdla", "cdla [a-z]+ [12] 0", ["community data license agreement"]),
    ("cc0", "cc0 1 0", ["cc0", "creative commons zero", "creative commons public domain dedication"]),
    ("cc-by-nc-nd", "cc by nc nd [1-4] [05]", ["cc by nc nd", "creative commons attribution noncommercial noderiv(?:ative)?s"]),
    ("cc-by-nc-sa", "cc by nc sa [1-4] [05]", ["cc by nc sa", "creative commons attribution noncommercial sharealike"]),
    ("cc-by-nc", "cc by nc [1-4] [05]", ["cc by nc", "creative commons attribution noncommercial"]),
    ("cc-by-nd", "cc by nd [1-4] [05]", ["cc by nd", "creative commons attribution noderiv(?:ative)?s"]),
    ("cc-by-sa", "cc by sa [1-4] [05]", ["cc by sa", "creative commons attribution sharealike"]),
    ("cc-by", "cc by [1-4] [05]", ["cc by", "creative commons attribution"]),
    ("public-domain", "pd", ["released into the public domain", "dedicated to the public domain"]),
    ("proprietary", "proprietary", ["all rights reserved"]),
]

# label, sentence of the license's own text or of the notice it asks for, as a pattern over words
SENTENCES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    ("isc", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice"),
    ("bsd", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software is provided"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("bsd-3", "the names? of (?:its|any|other) contributors may be used to endorse or promote products derived from this software"),
    ("bsd-4", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("apache", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("apache", "software distributed under the license is distributed on an as is basis without warranties or conditions of any kind"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl", "the gnu general public license is intended to guarantee your freedom to share and change"),
    ("gpl", "the gnu general public license is a free copyleft license for software"),
    ("agpl", "you can redistribute it and or modify it under the terms of the gnu affero general public license"),
    ("agpl", "the gnu affero general public license is a free copyleft license for software"),
    ("lgpl", "you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license"),
    ("lgpl", "this version of the gnu lesser general public license incorporates the terms and conditions of version 3"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("epl", "the accompanying program is provided under the terms of this eclipse public license"),
    ("bsl", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license"),
    ("zlib", "altered source versions must be plainly marked as such and must not be misrepresented as being the original software"),
    ("artistic", "the copyright holder maintains some semblance of artistic control"),
    ("psf", "psf hereby grants licensee a nonexclusive royalty free world wide license"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("unlicense", "anyone is free to copy modify publish use compile sell or distribute this software"),
    ("cc0", "has dedicated the work to the public domain by waiving all of his or her rights"),
]

# form, confidence, pattern around an SPDX identifier {s} or a name {n}; earlier forms win
FORMS = [
    ("identifier", 1.0, "spdx license identifier {s}"),
    ("grant", 0.9, "(?:licen[sc]ed|released|distributed|available|published|covered) (?:under|by) (?:the )?(?:terms of )?(?:the )?{n}(?: (?:version )?v?[0-9]+(?: [0-9]+)?)?"),
    ("version", 0.8, "{n} (?:version )?v?[0-9]+(?: [0-9]+)?"),
    ("mention", 0.6, "{n}"),
]

# Text without any of these strings matches no rule.
GATES = ["hereby granted", "permission notice", "redistribution", "contributors", "advertising materials", "source versions", "artistic control", "anyone is free", "licen", "gpl", "gfdl", "cc by", "cc0", "creative commons", "public domain", "all rights reserved"]

_HIT = "struct<first:int,last:int,rule:int>"
_OPEN, _CLOSE = "\x01", "\x02"  # marks around matches: no word contains them


def keyword(pattern: str) -> str:
    """The longest plain text that every match of a name's ``pattern`` contains."""
    plain = re.sub(r"\(\?:.*?\)\??|\[.*?\]|.\?", "|", pattern)
    return max(plain.split("|"), key=len).strip()


def signature_rules() -> list[dict]:
    """All rules in order: label, form, name (a pattern), confidence, keyword and regex."""
    out = [{"label": label, "form": "text", "name": text, "confidence": 1.0, "keyword": keyword(text), "regex": f"(?<= ){text}(?= )"} for label, text in SENTENCES]
    for form, confidence, pattern in FORMS:
        for label, spdx, names in FAMILIES:
            for name in [spdx] if "{s}" in pattern else names:
                regex = pattern.replace("{s}", f"(?:{spdx})").replace("{n}", f"(?:{name})")
                gate = "spdx license identifier" if "{s}" in pattern else keyword(name)
                out.append({"label": label, "form": form, "name": name, "confidence": confidence, "keyword": gate, "regex": f"(?<= ){regex}(?= )"})
    return out


def license_words(text: Column | str) -> Column:
    """Lower-case words of ``text``, each between single spaces: runs of digits, letters
    a-z and characters beyond ASCII.  Null gives the same as empty text: two spaces."""
    text = F.col(text) if isinstance(text, str) else text
    parts = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    return F.concat(F.lit(" "), F.trim(parts), F.lit(" "))


def _places(words: Column, rule: Column) -> Column:
    """Each match of one rule as (first word, last word, rule)."""

    def numbers(parts: Column, marked: Callable[[Column], Column]) -> Column:
        return F.array_compact(F.transform(parts, lambda word, i: F.when(marked(word), i - 1)))

    def pairs(parts: Column) -> Column:
        firsts, lasts = numbers(parts, lambda w: F.startswith(w, F.lit(_OPEN))), numbers(parts, lambda w: F.endswith(w, F.lit(_CLOSE)))
        return F.zip_with(firsts, lasts, lambda a, b: F.struct(a.alias("first"), b.alias("last"), rule["id"].alias("rule")))

    marked = F.regexp_replace(words, rule["regex"], F.lit(f"{_OPEN}$0{_CLOSE}"))
    return let(marked, lambda t: F.when(F.contains(t, F.lit(_OPEN)), let(F.split(t, " "), pairs)).otherwise(F.array().cast(f"array<{_HIT}>")))


def detect_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``n_words`` and ``licenses`` to ``docs``, replacing columns of these names.

    ``licenses`` is an array of (label, form, name, confidence, first, last, kept): every
    match of every rule, with the places of its first and last word from 0.  ``kept`` is
    false where an earlier rule's match contains it.  Null and empty text have no words
    and an empty array.  Everything happens within the row, so nothing is shuffled, in time
    that grows with the text's length, however many matches it has.
    """
    rules = signature_rules()
    table = F.array(*[F.struct(F.lit(i).alias("id"), F.lit(r["keyword"]).alias("keyword"), F.lit(r["regex"]).alias("regex")) for i, r in enumerate(rules)])
    facts = F.array(*[F.struct(*[F.lit(r[k]).alias(k) for k in ("label", "form", "name", "confidence")]) for r in rules])

    docs = docs.drop("n_words", "licenses")
    read = docs.select("*", license_words(F.col(text_col)).alias("__words"))
    words = F.col("__words")
    gated = F.lit(False)
    for gate in GATES:
        gated = gated | words.contains(gate)
    tried = F.filter(table, lambda r: F.contains(words, r["keyword"]))
    hits = F.when(gated, F.array_sort(F.flatten(F.transform(tried, lambda r: _places(words, r))))).otherwise(F.array().cast(f"array<{_HIT}>"))
    n_words = F.when(words == "  ", F.lit(0)).otherwise(count_char(words, " ") - 1)
    found = evaluate_once(read.select("*", n_words.cast("long").alias("n_words"), hits.alias("__hits")).drop("__words"), ["n_words", "__hits"])

    # Hits are sorted by place.  One that contains another starts at most the longest hit's length
    # before it, and a rule starts at most one hit at each word: so only that many neighbours matter.
    all_hits = F.col("__hits")
    n_rules = F.size(F.array_distinct(F.transform(all_hits, lambda h: h["rule"])))
    longest = F.array_max(F.transform(all_hits, lambda h: h["last"] - h["first"] + 1))
    found = evaluate_once(found.select("*", n_rules.alias("__rules"), (n_rules * longest).alias("__before")), ["__rules", "__before"])

    def contained(h: Column, i: Column) -> Column:
        start = F.greatest(i - F.col("__before"), F.lit(0))
        near = F.slice(all_hits, start + 1, i - start + F.col("__rules"))
        return F.exists(near, lambda o: (o["rule"] < h["rule"]) & (o["first"] <= h["first"]) & (o["last"] >= h["last"]))

    def described(h: Column, i: Column) -> Column:
        fact = F.get(facts, h["rule"])
        return F.struct(*[fact[k].alias(k) for k in ("label", "form", "name", "confidence")], h["first"].alias("first"), h["last"].alias("last"), (~contained(h, i)).alias("kept"))

    return found.select("*", F.transform(all_hits, described).alias("licenses")).drop("__hits", "__rules", "__before")
