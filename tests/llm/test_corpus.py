"""Corpus operators against brute-force versions on small tables with odd rows. All texts are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapline.llm import decontamination, line_dedup, mixing, neighbours, passage_dedup, pii, simhash, suffix_dedup, toxicity, url_lists
from snapline.llm.common import having_keys
from snapline.llm.components import connected_components

SCHEMA = "doc_id long, text string, source string, line string, pos int"
RNG = random.Random(4)
VOCABULARY = ["".join(RNG.choices("abcdefghij", k=RNG.randint(2, 8))) for _ in range(400)]


def words(n: int) -> str:
    return " ".join(RNG.choices(VOCABULARY, k=n))


PASSAGE = words(60)
LINE = "This line is in Many documents"
TEXTS = [
    None, "", " \n\t", "\n\n", LINE, f"{words(5)}\n  {LINE.upper()}\t\n{words(9)}", f"{LINE}\n{LINE}", words(30), PASSAGE, PASSAGE,
    f"{words(20)} {PASSAGE} {words(8)}", words(6000), "é" * 500, "a" * 900, f"Ünï {words(50)}\n{PASSAGE}",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 2}", "extra", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).cache()


def test_operators_accept_an_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    for result in (
        line_dedup.dedupe_lines(none), simhash.near_duplicate_groups(none), simhash.keep_one_per_group(none), mixing.words_taken(none),
        mixing.mixed_blocks(none), decontamination.remove_contaminated(none, items), passage_dedup.remove_repeats(none),
        suffix_dedup.remove_repeated_bytes(none), pii.find_personal_data(none), toxicity.score_documents(none, labels),
        neighbours.nearest_neighbours(*[spark.createDataFrame([], "vec_id long, embedding array<float>")] * 2),
    ):
        assert result.count() == 0


def test_repeated_lines_stay_in_the_last_document_only(docs):
    rows = {r["doc_id"]: r for r in line_dedup.dedupe_lines(docs).collect()}
    assert [i for i, t in enumerate(TEXTS) if t and LINE.lower() in t.lower() and LINE.lower() in rows[i]["text"].lower()] == [6]
    assert rows[6]["n_dropped"] == 0 and rows[5]["n_lines"] == 3 and rows[5]["n_dropped"] == 1 and rows[4]["text"] == ""
    assert rows[0]["text"] == "" and rows[0]["n_lines"] == 1 and rows[5]["line"] == "extra" and len(rows) == len(TEXTS)


def test_components_follow_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 if i <= 40 else 100 for i in found} and len(found) == 101


def test_fingerprint_links_match_all_pairs(spark):
    # A crowd within a few bits of each other, beside fingerprints far from any.
    crowd = [0b1011 ^ (1 << a) ^ (1 << b) for a in range(20) for b in range(a)]
    prints = sorted({*crowd, *(RNG.getrandbits(62) for _ in range(300))})
    frame = spark.createDataFrame([(p, i) for i, p in enumerate(prints)], "print long, root long")
    found = dict(connected_components(simhash.near_links(frame)).collect())
    parent = list(range(len(prints)))
    for i, p in enumerate(prints):
        for j in range(i):
            if (p ^ prints[j]).bit_count() <= 2:
                low, high = sorted((parent[i], parent[j]))
                parent = [low if x == high else x for x in parent]
    assert {i: found.get(i, i) for i in range(len(prints))} == dict(enumerate(parent))


def test_thresholds_add_up_and_cost_least():
    costs = np.random.default_rng(1).integers(0, 50, (40, 4, 3)).astype(float)
    thresholds, cost = simhash.allocate_thresholds(costs, -1)
    assert (thresholds.sum(1) == -1).all()
    for c, best in zip(costs, cost):
        options = [c[range(4), t].sum() for t in np.ndindex(3, 3, 3, 3) if sum(t) == 3]
        assert best == min(options)


def test_one_document_of_each_group_stays(docs):
    kept = {r["doc_id"] for r in simhash.keep_one_per_group(docs).collect()}
    assert 8 in kept and 9 not in kept and {0, 7, 11} <= kept and not kept & {1, 2, 3}


def test_mix_meets_targets_and_blocks_hold_whole_words(docs):
    taken = mixing.words_taken(docs, block_words=4).toPandas()
    assert len(taken) == len(TEXTS) and (taken["taken"] <= 2 * taken["size"]).all()
    by_source = taken.groupby("source", dropna=False).agg({"taken": "sum", "target": "first"})
    assert (abs(by_source["taken"] - by_source["target"]) <= 0.02 * by_source["target"] + 8).all()
    assert by_source["target"].sum() == pytest.approx(1.5 * taken["size"].sum())
    blocks = mixing.mixed_blocks(docs, block_words=4).toPandas()
    assert blocks["text"].str.split().map(len).sum() == taken["taken"].sum()
    assert not blocks.duplicated(["shard", "slot"]).any()


@pytest.mark.parametrize("n", [1, 2, 6, 333_334])
def test_index_permutations_hold_every_place_once(spark, n):
    place = mixing.permuted(F.col("id"), F.lit(n).cast("long"), F.col("key"))
    keys = spark.createDataFrame([(1,), (2,)], "key int")
    rows = spark.range(n).join(F.broadcast(keys)).select("key", "id", place.alias("place")).toPandas()
    one, other = (rows[rows["key"] == key].sort_values("id")["place"].to_numpy() for key in (1, 2))
    assert (np.sort(one) == np.arange(n)).all() and (np.sort(other) == np.arange(n)).all()
    if n > 6:
        # Neighbours part by a different distance each time, and another key gives another order.
        assert len(np.unique(np.diff(one))) > n / 3 and (one == other).mean() < 0.001


def test_shards_draw_their_sources_at_random(spark):
    targets = spark.createDataFrame([("a", 40_000, 40_000.0), ("b", 120_000, 120_000.0)], "source string, source_size long, target double")
    slots = mixing.draw_slots(targets, block_words=1, shard_blocks=400).toPandas()
    counts = slots[slots["source"] == "a"].groupby("shard").size()
    # A draw without replacement: the spread of 400 slots at a quarter each, around 8.7.
    assert len(counts) == 400 and counts.sum() == 40_000 and 7 < counts.std() < 10.5
    assert not slots.duplicated(["source", "block"]).any()


def test_edited_benchmark_passages_are_found(spark, docs):
    edited = list(PASSAGE)
    for i in range(5, len(edited), 25):
        edited[i] = "#"
    more = spark.createDataFrame([(99, f"{words(30)} {''.join(edited)} {words(9)}", None, None, 0)], SCHEMA)
    items = spark.createDataFrame([(1, PASSAGE), (2, None), (3, "short"), (None, words(50))], "item_id long, text string")
    found = decontamination.benchmark_matches(docs.unionByName(more), items).toPandas()
    assert set(found["doc_id"]) == {8, 9, 10, 14, 99} and set(found["item_id"]) == {1}
    row = found[found["doc_id"] == 10].iloc[0]
    assert TEXTS[10][row["start"] : row["end"]] == PASSAGE and row["edits"] == 0


def test_leaks_that_lack_their_first_characters_stay_in_their_text():
    passage = words(40)
    texts = [words(50), passage[2:], passage[:-2], words(50), f"{passage[1:]} {words(9)}"]
    found = list(decontamination.PassageIndex([7], [passage]).search(texts))
    assert [f[0] for f in found] == [1, 2, 4]
    assert all(texts[row][start:end] in passage and start == 0 for row, _, start, end, _ in found)


def test_every_copy_of_a_short_passage_is_found_beside_a_long_one():
    short, long = words(40)[:50], words(200)[:900]
    found = list(decontamination.PassageIndex([1, 2], [short, long]).search([f"{short}{short[:25]}#{short[26:]}{short}"]))
    assert found == [(0, 1, 0, 50, 0), (0, 1, 50, 100, 1), (0, 1, 100, 150, 0)]


def test_later_units_go_with_their_offsets(docs):
    rows = {r["doc_id"]: r for r in passage_dedup.remove_repeats(docs).collect()}
    assert rows[8]["text"] == PASSAGE and rows[9]["text"] == "" and rows[0]["text"] == "" and rows[7]["removed"] == []
    for i, text in enumerate(TEXTS):
        cut = {c for span in rows[i]["removed"] for c in range(span["start"], span["end"])}
        assert rows[i]["text"] == "".join(c for at, c in enumerate(text or "") if at not in cut)


def test_passages_pasted_within_sentences_go_whole(spark):
    passage = words(70)
    texts = [f"{words(30)} {passage} {words(40)}", f"{words(11)} {passage.upper()} {words(23)}", "  " + words(30), "ab " * 200]
    rows = passage_dedup.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    removed = {r["doc_id"]: [texts[r["doc_id"]][s["start"] : s["end"]] for s in r["removed"]] for r in rows}
    assert removed[0] == [] and removed[1] == [passage.upper()]
    # The only copy of an indented line stays, and so does the first run of a text that repeats itself.
    assert removed[2] == [] and len(removed[3]) == 1 and len(removed[3][0].split()) == 150


@pytest.mark.parametrize("crowd", [1, 10_000])
def test_repeated_byte_strings_match_a_full_count(docs, monkeypatch, crowd):
    monkeypatch.setattr(suffix_dedup, "CROWD", crowd)
    data, seen, n = [(t or "").encode() for t in TEXTS], {}, suffix_dedup.LENGTH
    for text in data:
        for i in range(len(text) - n + 1):
            seen[text[i : i + n]] = seen.get(text[i : i + n], 0) + 1
    for row in suffix_dedup.remove_repeated_bytes(docs).collect():
        text = data[row["doc_id"]]
        gone = {b for i in range(len(text) - n + 1) if seen[text[i : i + n]] > 1 for b in range(i, i + n)}
        assert bytes(row["data"]) == bytes(b for i, b in enumerate(text) if i not in gone)


def test_suffix_order_matches_plain_sorting():
    rng = np.random.default_rng(0)
    for _ in range(40):
        data = rng.integers(97, 97 + rng.integers(1, 4), rng.integers(1, 300)).astype(np.uint8)
        raw, order = data.tobytes(), suffix_dedup.suffix_order(data)
        assert [raw[i : i + 200] for i in order] == sorted(raw[i : i + 200] for i in range(len(raw)))


def test_similar_mentions_share_a_label(spark):
    text = "Call +1 (988) 555-2485 now or 988-555-2485 later; mail bob.42@mail.example.com, bob.42 answers. Order 1234567."
    others = [(10 + i, f"{words(9)} user.{i}@mail{i}.example.com {words(9)} +1 (200) 555-{1000 + i} {words(5)} {i + 1000000}") for i in range(100)]
    rows = [(1, text), (2, None), (3, "Order 988-555-2485"), *others]
    rows = pii.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    spans = [s.split(":") for s in rows[0]["spans"].split(",")]
    assert [(k, text[int(a) : int(b)]) for k, a, b in spans] == [
        ("phone", "+1 (988) 555-2485"), ("phone", "988-555-2485"), ("email", "bob.42@mail.example.com"), ("email", "bob.42"),
    ]
    assert rows[0]["n_phone"] == 1 and rows[1]["spans"] == rows[2]["spans"] == ""


def test_rare_personal_data_counts_alike_in_a_large_corpus(spark):
    rare = spark.createDataFrame([(f"user.{i}@mail{i}.example.com, +1 (200) 555-{1000 + i}, user.{i}@mail{i}.example.com {i + 1000000}",) for i in range(50)], "text string")
    few, many = pii.fit(rare), pii.fit(rare.unionByName(spark.range(60_000).select(F.concat(F.lit("Clean text "), "id").alias("text"))))
    assert np.allclose(few.shape, many.shape) and np.allclose(few.chain, many.chain) and np.allclose(few.skip, many.skip)


def test_toxicity_is_learned_from_labels(spark):
    rows = [(i, f"{words(40)} {'zorgul' if i % 4 == 0 else ''}{RNG.choice('abc')} {words(40)}") for i in range(600)] + [(600, None), (601, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(0, None)], "doc_id long, toxic int")
    scored = toxicity.score_documents(docs, labels).where(toxicity.held_out(F.col("doc_id")) | F.col("text").isNull()).collect()
    assert len(scored) > 90 and all((r["toxicity"] >= 0.5) == (r["doc_id"] % 4 == 0 and r["doc_id"] < 600) for r in scored)


def test_neighbours_reach_most_of_the_exact_ones(spark):
    vectors = np.random.default_rng(3).normal(size=(1500, 24))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(frame, frame.where("vec_id % 100 = 0")).toPandas()
    hits = 0
    for query, near in found.groupby("query_id"):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(1))
        distance[query] = np.inf
        hits += len(set(np.argsort(distance)[:10]) & set(near["vec_id"]))
        assert sorted(near["rank"]) == list(range(1, 11)) and np.allclose(distance[near["vec_id"]], near["score"])
    assert hits >= 0.9 * 150


def test_url_lists_hold_from_their_date(spark):
    day = lambda n: dt.datetime(2024, 1, n)
    changes = [("example.com", True, day(5)), ("example.com", False, day(10)), ("a.example.org/x", True, day(1)), (None, True, day(1))]
    urls = ["https://www.Example.com/a?b", "http://a.example.org/x/y", "http://a.example.org/xy", None, "", "notexample.com"]
    captures = [(i, u, day(n)) for i, u in enumerate(urls) for n in (4, 5, 10)]
    found = url_lists.listed_captures(
        spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
        spark.createDataFrame(changes, "entry string, listed boolean, changed_at timestamp"),
    ).collect()
    assert len(found) == len(captures)
    assert {(r["page_id"], r["fetched_at"].day) for r in found if r["listed"]} == {(0, 5), (1, 4), (1, 5), (1, 10)}


def test_rows_of_frequent_and_rare_keys_are_both_found(spark):
    keys = [7] * 3000 + [1, 1, 2, 3, 3]
    rows = spark.createDataFrame(list(enumerate(keys)), "row long, key long")
    repeated = rows.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    found = [r["row"] for r in having_keys(rows, repeated, ["key"], len(keys)).collect()]
    assert sorted(found) == [i for i, k in enumerate(keys) if k != 2]
