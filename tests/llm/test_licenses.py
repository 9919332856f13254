"""Licence detection against a plain word-by-word search. All texts are made up for the tests."""

from __future__ import annotations

import re

from snapline.llm import licenses

SCHEMA = "doc_id long, text string, words string, found int"
TEXTS = [
    None, "", " \n", "---", "License", "CC-BY, cc_by and CC  by; ccby", "GNU General\nPublic License v3.0 and the GNU general public licenses",
    "Released under the MIT License. " * 3, "Mit einer Lizenz, mit License", "x " * 50_000 + "apache license " + "y " * 50_000,
    "Licensed under the Apache License, Version 2.0. See the Apache License.", "É gnu général public license", "SPDX-License-Identifier: BSD-3-Clause",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this", "An \U0001F600 emoji by cc by",
]


def plain(text: str | None) -> tuple:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [(i, label) for phrase, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    at = [i for i, _ in places]
    return len(words), len(places), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in places}))


def test_phrases_match_a_plain_search(spark):
    rows = [(i if i % 4 else None, t, "extra", 1) for i, t in enumerate(TEXTS)] + [(1, TEXTS[5], "extra", 1)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    expected = sorted((str(i), *map(str, plain(t))) for i, t, _, _ in rows)
    assert sorted((str(r["doc_id"]), *(str(r[c]) for c in ("n_words", "n_base", "first_word", "last_word", "base_labels"))) for r in found) == expected
    assert all(0 <= r["score"] <= 1 and set(r["base_labels"].split(",")) <= set(r["labels"].split(",")) | {""} for r in found)


def test_overlapping_detections_are_resolved(spark):
    found = licenses.scan_licenses(spark.createDataFrame([(i, t, "", 0) for i, t in enumerate(TEXTS)], SCHEMA)).collect()
    labels = {r["doc_id"]: r["labels"] for r in found}
    assert labels[12] == "bsd-3-clause" and labels[13] == "mit" and labels[4] == labels[0] == labels[8].replace("mit", "") == ""
    # The base label of the phrase stays; the name within the notice adds none, the bare name behind it does.
    assert labels[10] == "apache,apache-2.0" and labels[6] == "gpl,gpl-3.0"


def test_every_name_is_found_alone_and_after_an_opening(spark):
    def example(pattern: str) -> str:
        plain = re.sub(r"\(\?:([^()|]*)(?:\|[^()]*)?\)\?", "", pattern).replace(" ?", " ").replace("[cs]", "c").replace("v?", "").replace(r"\d", "4")
        return re.sub(r"\(\?:([^()|]*)\|[^()]*\)", r"\1", plain)

    names = [example(pattern) for _, pattern in licenses.NAMES]
    rows = [(2 * i + k, f"{opening} {name}.", "", 0) for i, name in enumerate(names) for k, opening in enumerate(("see", "licensed under the"))]
    found = licenses.scan_licenses(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [rows[r["doc_id"]][1] for r in found if not r["labels"]] == []
    assert all((r["score"] > 0.9) == (r["doc_id"] % 2 == 1) for r in found)


def test_an_empty_table_gives_no_rows(spark):
    assert licenses.scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0
