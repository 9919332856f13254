"""Licence detection with ordered signature rules.

A text is reduced to lower-case words. Where a keyword starts, the rules of that keyword are tried
in order, and the first that matches gives a detection: an interval of words with a label and a
weight. A detection inside an earlier one of at least its own weight is suppressed, so "apache
license" within "licensed under the apache license version 2 0" does not count again. Everything
happens within the row: no text is shuffled, and texts without a keyword cost one regular expression.
"""

from __future__ import annotations

import json
import re
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.llm.common import ascii_lower, read_table
from snapline.operators.once import compute_once

#: What stands between words, after A-Z became lower case.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The words that a rule may look at, from its keyword on.
REACH = 32

#: Phrases that count at every place, with their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

V = r"(?: (?:version|v|ver))?"
LICEN = "licen[cs]e"

#: Names of licences: label and pattern, the specific ones before those they contain.
NAMES = [
    ("agpl-3.0", rf"gnu affero general public {LICEN}{V} (?:3|v3)(?: 0)?"),
    ("agpl", rf"gnu affero general public {LICEN}"),
    ("agpl-3.0", r"agpl ?v?3(?: 0)?"),
    ("agpl", r"agpl"),
    ("lgpl-3.0", rf"gnu lesser general public {LICEN}{V} (?:3|v3)(?: 0)?"),
    ("lgpl-2.1", rf"gnu lesser general public {LICEN}{V} (?:2|v2) 1"),
    ("lgpl-2.0", rf"gnu library general public {LICEN}"),
    ("lgpl", rf"gnu lesser general public {LICEN}"),
    ("lgpl-3.0", r"lgpl ?v?3(?: 0)?"),
    ("lgpl-2.1", r"lgpl ?v?2 1"),
    ("lgpl", r"lgpl"),
    ("gpl-3.0", rf"gnu general public {LICEN}{V} (?:3|v3)(?: 0)?"),
    ("gpl-2.0", rf"gnu general public {LICEN}{V} (?:2|v2)(?: 0)?"),
    ("gpl-1.0", rf"gnu general public {LICEN}{V} (?:1|v1)(?: 0)?"),
    ("gpl", rf"gnu general public {LICEN}"),
    ("gpl-3.0", r"gnu gpl ?v?3(?: 0)?"),
    ("gpl-2.0", r"gnu gpl ?v?2(?: 0)?"),
    ("gpl", r"gnu gpl"),
    ("gpl-3.0", r"gpl ?v?3(?: 0)?"),
    ("gpl-2.0", r"gpl ?v?2(?: 0)?"),
    ("gfdl-1.3", rf"gnu free documentation {LICEN}{V} 1 3"),
    ("gfdl", rf"gnu free documentation {LICEN}"),
    ("gfdl", r"gfdl"),
    ("apache-2.0", rf"apache {LICEN}{V} 2(?: 0)?"),
    ("apache-1.1", rf"apache (?:software )?{LICEN}{V} 1 1"),
    ("apache-2.0", r"apache 2(?: 0)?"),
    ("apache", rf"apache (?:software )?{LICEN}"),
    ("mit", rf"mit {LICEN}"),
    ("mit", r"mit x11"),
    ("x11", rf"x11 {LICEN}"),
    ("bsd-4-clause", rf"bsd 4 clause(?: {LICEN})?"),
    ("bsd-3-clause", rf"bsd 3 clause(?: {LICEN})?"),
    ("bsd-2-clause", rf"bsd 2 clause(?: {LICEN})?"),
    ("0bsd", rf"bsd zero clause(?: {LICEN})?"),
    ("bsd-3-clause", rf"new bsd {LICEN}"),
    ("bsd-3-clause", rf"modified bsd {LICEN}"),
    ("bsd-2-clause", rf"simplified bsd {LICEN}"),
    ("bsd", rf"bsd(?: style)? {LICEN}"),
    ("isc", rf"isc {LICEN}"),
    ("zlib", rf"zlib(?: libpng)? {LICEN}"),
    ("boost-1.0", rf"boost software {LICEN}"),
    ("unlicense", r"unlicen[cs]e"),
    ("wtfpl", r"wtfpl"),
    ("mpl-2.0", rf"mozilla public {LICEN}{V} 2(?: 0)?"),
    ("mpl-1.1", rf"mozilla public {LICEN}{V} 1 1"),
    ("mpl", rf"mozilla public {LICEN}"),
    ("mpl-2.0", r"mpl 2(?: 0)?"),
    ("epl-2.0", rf"eclipse public {LICEN}{V} 2(?: 0)?"),
    ("epl-1.0", rf"eclipse public {LICEN}{V} 1(?: 0)?"),
    ("epl", rf"eclipse public {LICEN}"),
    ("eupl", rf"european union public {LICEN}"),
    ("eupl", r"eupl"),
    ("cddl", rf"common development and distribution {LICEN}"),
    ("cpl-1.0", rf"common public {LICEN}"),
    ("ms-pl", rf"microsoft public {LICEN}"),
    ("ms-rl", rf"microsoft reciprocal {LICEN}"),
    ("artistic-2.0", rf"artistic {LICEN}{V} 2(?: 0)?"),
    ("artistic", rf"artistic {LICEN}"),
    ("python-2.0", rf"python software foundation {LICEN}"),
    ("php-3.0", rf"php {LICEN}"),
    ("ofl-1.1", rf"sil open font {LICEN}"),
    ("odbl-1.0", rf"open (?:data commons open )?database {LICEN}"),
    ("odc-by-1.0", rf"open data commons attribution {LICEN}"),
    ("ogl", rf"open government {LICEN}"),
    ("bsl-1.1", rf"business source {LICEN}"),
    ("sspl-1.0", rf"server side public {LICEN}"),
    ("elastic-2.0", rf"elastic {LICEN}"),
    ("openrail", r"openrail(?: m)?"),
    ("cc0-1.0", r"cc0(?: 1 0)?"),
    ("cc0-1.0", r"creative commons zero"),
    ("cc-by-nc-nd", r"cc by nc nd(?: \d \d)?"),
    ("cc-by-nc-sa", r"cc by nc sa(?: \d \d)?"),
    ("cc-by-nc", r"cc by nc(?: \d \d)?"),
    ("cc-by-nd", r"cc by nd(?: \d \d)?"),
    ("cc-by-sa", r"cc by sa(?: \d \d)?"),
    ("cc-by-4.0", r"cc by 4 0"),
    ("cc-by-3.0", r"cc by 3 0"),
    ("cc-by", r"cc by"),
    ("cc-by-nc-nd", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s"),
    ("cc-by-nc-sa", r"creative commons attribution non ?commercial share ?alike"),
    ("cc-by-nc", r"creative commons attribution non ?commercial"),
    ("cc-by-nd", r"creative commons attribution no ?deriv(?:ative)?s"),
    ("cc-by-sa", r"creative commons attribution share ?alike"),
    ("cc-by", r"creative commons attribution"),
    ("cc", rf"creative commons(?: {LICEN})?"),
    ("public-domain", r"public domain dedication"),
]

#: Sentences of licence texts, which name no licence but belong to one.
TEXTS = [
    ("mit", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", r"redistribution and use in source and binary forms with or without modification"),
    ("bsd-3-clause", r"neither the name of [^ ]+(?: [^ ]+){0,8} nor the names of its contributors"),
    ("zlib", r"this software is provided as is without any express or implied warranty"),
    ("gpl", r"this program is free software you can redistribute it and or modify it"),
    ("lgpl", r"this library is free software you can redistribute it and or modify it"),
    ("gpl", r"this program is distributed in the hope that it will be useful"),
    ("apache-2.0", r"unless required by applicable law or agreed to in writing software"),
    ("mpl", r"this source code form is subject to the terms of the mozilla public"),
    ("unlicense", r"this is free and unencumbered software released into the public domain"),
    ("wtfpl", r"do what the fuck you want to"),
    ("artistic", r"the intent of this document is to state the conditions under which a package may be copied"),
    ("proprietary", r"all rights reserved"),
]

#: Openings that make a name a statement about the text at hand.
OPENINGS = (
    r"spdx license identifier",
    r"(?:licen[cs]ed|released|distributed|published|available|provided|shared) under(?: the)?(?: terms of)?(?: the| an?)?",
    r"under the terms(?: and conditions)? of(?: the| an?)?",
    r"licen[cs]e(?: is)?(?: the)?",
)
#: How sure a name with an opening, a licence text and a bare name make a detection; also their order of priority.
NOTICE, TEXT, NAME = 0.95, 0.9, 0.6


class Rule(NamedTuple):
    """A signature. Its keyword, a plain string that it starts with, decides whether the pattern is tried."""

    keyword: str
    pattern: str
    label: str
    weight: float


def _plain_start(pattern: str) -> str:
    return re.match(r"(?:[a-z0-9 ](?!\?))+", pattern).group()


#: Every rule applies alone and after each of the openings.
RULES = [Rule(_plain_start(p), f"^{p} ", label, weight) for weight, of in ((TEXT, TEXTS), (NAME, NAMES)) for label, p in of]


def _shortest(strings: set[str]) -> list[str]:
    """The strings that contain none of the others."""
    return sorted(s for s in strings if not any(other in s for other in strings - {s}))


def _stems() -> list[str]:
    """Plain strings, one of which is in every text that a rule or phrase can match."""
    patterns = [re.sub(r"\(\?:[^()]*\)\?", "", pattern) for _, pattern in NAMES + TEXTS]  # without optional parts
    return _shortest({"licen" if LICEN in p else _plain_start(p) for p in patterns} | set(PHRASES))


def _spaces(text: Column) -> Column:
    return F.char_length(text) - F.char_length(F.replace(text, F.lit(" "), F.lit("")))


def _detections(words: Column) -> Column:
    """What the rules and phrases find in a text of single-spaced words, folded into one struct.

    ``words`` starts and ends with a space, so each keyword is a space followed by it.
    """
    starts = "|".join([*OPENINGS, *sorted({rule.keyword for rule in RULES} | set(PHRASES))])
    windows = F.regexp_extract_all(words, F.lit(f" (?=((?:{starts})[^ ]*+(?: [^ ]++){{0,{REACH}}}+ ))"), F.lit(1))
    # The words before each keyword, counted from the keyword before it.
    steps = F.transform(F.split(words, f" (?={starts})"), lambda part, i: _spaces(part) + F.when(i > 0, 1).otherwise(0))

    phrases = F.from_json(F.lit(json.dumps([{"p": f"{p} ", "l": label} for p, label in PHRASES.items()])), "array<struct<p:string,l:string>>")
    rules = F.from_json(F.lit(json.dumps([r._asdict() for r in RULES])), "array<struct<keyword:string,pattern:string,label:string,weight:double>>")
    # Each step works on the results of the one before, so nothing is matched twice.
    hits = F.transform(windows, lambda w: F.struct(w.alias("all"), F.regexp_extract(w, f"^(?:{'|'.join(OPENINGS)}) ", 0).alias("opening")))
    hits = F.transform(hits, lambda h: F.struct(h["all"], h["opening"], F.substr(h["all"], F.char_length(h["opening"]) + 1).alias("rest")))
    hits = F.transform(hits, lambda h: F.struct(
        F.get(F.filter(phrases, lambda p: F.startswith(h["all"], p["p"])), F.lit(0))["l"].alias("phrase"), h["opening"], h["rest"],
        F.get(F.filter(rules, lambda r: F.startswith(h["rest"], r["keyword"]) & F.rlike(h["rest"], r["pattern"])), F.lit(0)).alias("rule"),
    ))
    found = F.zip_with(steps, hits, lambda step, h: F.struct(
        step.alias("step"), h["phrase"].alias("phrase"), h["rule"]["label"].alias("label"),
        F.when(h["opening"] != "", NOTICE).otherwise(h["rule"]["weight"]).alias("weight"),
        (_spaces(h["opening"]) + _spaces(F.regexp_substr(h["rest"], h["rule"]["pattern"]))).alias("words"),
    ))

    none = F.array().cast("array<string>")
    start = F.struct(
        F.lit(0).alias("at"), F.lit(0).cast("long").alias("n"), F.lit(None).cast("long").alias("first"), F.lit(None).cast("long").alias("last"),
        none.alias("base"), none.alias("labels"),
        F.array(*[F.struct(F.lit(w).alias("weight"), F.lit(0).alias("end")) for w in (NOTICE, TEXT, NAME)]).alias("reach"),
        F.lit(1.0).alias("doubt"),
    )

    def merge(so_far: Column, hit: Column) -> Column:
        at = so_far["at"] + hit["step"]
        end, base = at + hit["words"], hit["phrase"].isNotNull()
        # Detections come by their start, so one that ends within an earlier one lies inside it.
        inside = F.exists(so_far["reach"], lambda r: (r["weight"] >= hit["weight"]) & (r["end"] >= end))
        counts = hit["label"].isNotNull() & ~F.coalesce(inside, F.lit(False))
        reach = F.transform(so_far["reach"], lambda r: F.struct(
            r["weight"].alias("weight"), F.when(counts & (r["weight"] == hit["weight"]), F.greatest(r["end"], end)).otherwise(r["end"]).alias("end")
        ))
        return F.struct(
            at.alias("at"),
            (so_far["n"] + base.cast("long")).alias("n"),
            F.when(base, F.coalesce(so_far["first"], at.cast("long"))).otherwise(so_far["first"]).alias("first"),
            F.when(base, at.cast("long")).otherwise(so_far["last"]).alias("last"),
            F.when(base, F.array_union(so_far["base"], F.array(hit["phrase"]))).otherwise(so_far["base"]).alias("base"),
            F.when(counts, F.array_union(so_far["labels"], F.array(hit["label"]))).otherwise(so_far["labels"]).alias("labels"),
            reach.alias("reach"),
            F.when(counts, so_far["doubt"] * (1 - hit["weight"])).otherwise(so_far["doubt"]).alias("doubt"),
        )

    gate = reduce(or_, [words.contains(stem) for stem in _stems()])
    # The text behind the last keyword has a step but no hit, which adds nothing.
    return F.when(gate, F.aggregate(found, start, merge))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences per document, judged on the whole text.

    Returns ``doc_id``, ``n_words``, the places of the ``PHRASES`` (``n_base``, ``first_word``,
    ``last_word``, counted in words from 0, and ``base_labels``), all ``labels`` and a ``score``: how
    sure it is that the text states a licence, 0 without a detection. Labels are distinct, sorted and
    joined by commas. Null and empty texts have no words. Each input row gives one row, also where
    rows or ids repeat or are null; other columns of ``docs`` are left out.
    """
    text = ascii_lower(F.concat(F.lit(" "), F.coalesce("text", F.lit("")), F.lit(" ")))
    words = compute_once(docs.select("doc_id", "text"), words=F.regexp_replace(text, SEPARATORS, " "))
    found = compute_once(words, found=_detections(F.col("words")))
    none = F.array().cast("array<string>")
    base = F.coalesce("found.base", none)

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(labels), ",")

    return found.select(
        "doc_id",
        F.greatest(_spaces(F.col("words")) - 1, F.lit(0)).cast("long").alias("n_words"),
        F.coalesce("found.n", F.lit(0)).cast("long").alias("n_base"),
        F.col("found.first").alias("first_word"),
        F.col("found.last").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.array_union(base, F.coalesce("found.labels", none))).alias("labels"),
        F.coalesce(1 - F.col("found.doubt"), F.lit(0.0)).alias("score"),
    )


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases, labels and score of every document."""
    return scan_licenses(read_table(spark, root, "documents"))
