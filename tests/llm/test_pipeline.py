"""The stages from raw documents to a training mix, and ids at the edges of their range. All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from snapline.llm import decontamination, line_dedup, passage_dedup, pii, simhash, suffix_dedup, toxicity

RNG = random.Random(8)
LARGE = 4611686018427387905
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, toxic int"
LINE = "This line stands in very many documents"


def words(n: int) -> str:
    return " ".join("".join(RNG.choices("abcdefghij", k=RNG.randint(2, 8))) for _ in range(n))


PASSAGE, COPIED = words(70), words(90)
TEXTS = {
    1: words(80), 2: f"{words(60)}\n{LINE}", 3: f"{words(50)}\n{LINE}", 4: f"{words(50)}\n{LINE}", 5: f"{words(9)} {PASSAGE} {words(9)}",
    6: COPIED, 7: COPIED, 8: f"zorgul {words(50)} zorgul", LARGE: words(60), LARGE - 1: words(60), 9: "", 10: None,
}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, t, "en", f"s{i % 3}", len(t or ""), 5) for i, t in TEXTS.items()]
    rows += [(None, t, None, None, None, None) for t in (words(70), words(70), COPIED)]
    rows += [(100 + i, f"{words(30)} {'zorgul' if i % 4 == 0 else ''} {words(30)}", "en", "s", 1, 0) for i in range(500)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(100 + i, int(i % 4 == 0)) for i in range(500)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(LARGE, PASSAGE), (None, words(50))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_drops_what_it_should_and_nothing_else(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")

    def kept(result) -> list:
        assert result.columns == docs.columns
        return sorted((r["doc_id"] or -1 for r in result.collect() if (r["doc_id"] or 0) < 100 or r["doc_id"] >= LARGE - 1))

    everyone = sorted([*TEXTS, -1, -1, -1])
    assert kept(corpus_pipeline.drop_toxic(spark, docs, root)) == [i for i in everyone if i != 8]
    lines = corpus_pipeline.drop_repeated_lines(spark, docs, root)
    assert kept(lines) == everyone
    assert [r["doc_id"] for r in lines.where(F.col("text").contains(LINE)).collect()] == [4]
    # The copy without an id goes with its group; the other texts without one stay.
    assert kept(corpus_pipeline.drop_near_duplicates(spark, docs, root)) == [i for i in everyone[1:] if i not in (7, 10)]
    assert kept(corpus_pipeline.drop_benchmark_leaks(spark, docs, root)) == [i for i in everyone if i != 5]


def test_the_whole_run_mixes_what_is_left(spark, root):
    text = " ".join(r["text"] for r in corpus_pipeline.run(spark, root).collect())
    assert PASSAGE not in text and "zorgul" not in text and text.split()


def test_large_ids_beside_null_ones_stay_as_they_are(spark):
    docs = spark.createDataFrame([(None, PASSAGE), (LARGE, f"{PASSAGE} {words(9)} a@b.example"), (LARGE - 1, f"{words(9)} {PASSAGE}"), (LARGE, f"{PASSAGE} {words(9)} a@b.example")], "doc_id long, text string")
    items = spark.createDataFrame([(LARGE, PASSAGE), (None, PASSAGE)], "item_id long, text string")
    ids = sorted([None, LARGE, LARGE - 1, LARGE], key=str)
    for found in (
        pii.find_personal_data(docs), line_dedup.dedupe_lines(docs), suffix_dedup.remove_repeated_bytes(docs), passage_dedup.remove_repeats(docs),
        simhash.near_duplicate_groups(docs), toxicity.score_documents(docs, spark.createDataFrame([], "doc_id long, toxic int")),
    ):
        assert sorted((r["doc_id"] for r in found.collect()), key=str) == ids
    leaks = decontamination.benchmark_matches(docs, items).collect()
    assert sorted((r["doc_id"] for r in leaks), key=str) == sorted(ids * 2, key=str) and {r["item_id"] for r in leaks} == {LARGE, None}
    texts = {r["doc_id"]: r["text"] for r in passage_dedup.remove_repeats(docs).collect()}
    assert texts[None] == PASSAGE and not any(PASSAGE in texts[i] for i in (LARGE, LARGE - 1))


def test_leaks_are_verified_on_real_characters():
    passage = "".join(chr(0x1F600 + RNG.randrange(60)) for _ in range(60))
    others = ["".join(chr(ord(c) + 80) for c in passage), "".join(chr(0x4E00 + i) for i in range(60))]
    index = decontamination.PassageIndex(["1", "2"], [passage, "".join(chr(0x4E00 + 255 + i) for i in range(60))])
    assert list(index.search([*others, f"x{passage}"])) == [(2, "1", 1, 61, 0)]


def test_no_later_copy_of_a_run_of_fifty_words_stays(spark):
    """Runs repeat within longer texts, with edits around them, and within one document."""
    passages = [words(RNG.randint(50, 160)) for _ in range(6)]
    texts = []
    for _ in range(60):
        parts = [words(RNG.randint(1, 60)), RNG.choice(passages), words(RNG.randint(0, 9)), RNG.choice(passages)]
        cut = parts[1].split()
        cut[RNG.randrange(len(cut))] = "edited"
        parts[1] = " ".join(cut) if RNG.random() < 0.5 else parts[1]
        texts.append(" ".join(parts))
    rows = passage_dedup.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    gone = {r["doc_id"]: {c for s in r["removed"] for c in range(s["start"], s["end"])} for r in rows}
    seen: dict[tuple, tuple[int, int]] = {}
    repeated: dict[int, set[int]] = {i: set() for i in range(len(texts))}
    for i, text in enumerate(texts):
        found, edges = text.split(), [word.span() for word in re.finditer(r"\S+", text)]
        for k in range(len(found) - 49):
            first = seen.setdefault(tuple(found[k : k + 50]), (i, k))
            if first[0] != i or k >= first[1] + 50:
                repeated[i] |= set(range(edges[k][0], edges[k + 49][1]))
    assert sum(map(len, repeated.values())) > 10_000
    assert all(repeated[i] == gone[i] for i in repeated)
