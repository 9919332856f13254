"""Spelling variants against all pairs. The words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from snapline.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words: list[str | None]) -> set[tuple]:
    counts = {w: n for w, n in Counter(w for w in words if w).items() if n >= 2 and len(w) >= 7}
    near = defaultdict(list)
    for a in counts:
        near[a] = [b for b in counts if one_edit(a, b)]
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 10 * counts[w] else None for w, b in best.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts[form[w]] if form[w] else None) for w, n in counts.items()}


@pytest.mark.parametrize("cell_words, leaf", [(20_000, 48), (30, 4)])
def test_variants_match_all_pairs(spark, monkeypatch, cell_words, leaf):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    monkeypatch.setattr(spelling, "LEAF", leaf)
    rng = random.Random(7)
    letters = "abéÿ"
    stems = ["".join(rng.choices(letters, k=rng.randint(7, 10))) for _ in range(150)] + ["a" * 12, "a" * 13, "b" + "a" * 12]
    words: list[str | None] = [None, "", "abc"]
    for stem in stems:
        words += [stem] * rng.choice([1, 2, 3, 30, 300])
        at = rng.randrange(len(stem))
        words += [stem[:at] + stem[at + 1 :]] * 2 + [stem[:at] + rng.choice(letters) + stem[at + 1 :]] * 3
    frame = spark.createDataFrame([(w, 1, "extra") for w in words], "word string, n int, near string")
    assert {tuple(r) for r in spelling.spelling_variants(frame).collect()} == expected(words)


def test_words_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Éclairage’s ABCDEFG1abcdefgh x×straßenbahn"), (None, None), (2, "")], "doc_id long, text string")
    assert sorted(r["word"] for r in spelling.words_of(docs).collect()) == ["abcdefg", "abcdefgh", "x×straßenbahn", "Éclairage"]


def test_an_empty_table_gives_no_rows(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
