"""Operators across news and index against brute-force versions. All articles and levels are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from snapline.operators.asof import around
from snapline.operators.series import bursts
from snapline.plans import coverage, news

T0 = dt.datetime(2024, 3, 1, 23, 0)
RNG = random.Random(11)


def minutes(n: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=n)


def test_rows_around_each_time(spark):
    series = {minutes(n): float(n) for n in (0, 30, 200, 4000, 4001)}
    times = [minutes(n) for n in (-5, 0, 1, 30, 31, 199, 200, 2000, 4000.5, 9000)]
    rows = around(
        spark.createDataFrame([(t,) for t in times * 3 + [None]], "at timestamp"),
        spark.createDataFrame([(t, v) for t, v in series.items()] + [(None, 1.0)], "at timestamp, level double"), "at", ["level"],
    ).collect()
    expected = {(t, max((s for s in series if s < t), default=None), min((s for s in series if s >= t), default=None)) for t in times}
    assert len(rows) == len(times) and {(r["at"], r["before"] and r["before"]["at"], r["after"] and r["after"]["at"]) for r in rows} == expected
    assert all(r["before"] is None or r["before"]["level"] == series[r["before"]["at"]] for r in rows)


def test_bursts_join_events_within_the_gap(spark):
    events = [(RNG.choice("ab"), minutes(RNG.randrange(3000)), RNG.choice([None, 1.0, 4.0])) for _ in range(300)] + [("c", minutes(0), None), ("c", minutes(15), None), ("c", minutes(30.001), None)]
    expected = set()
    for group in "abc":
        run: list[tuple] = []
        for event in [*sorted((e for e in events if e[0] == group), key=lambda e: e[1]), (group, minutes(10**6), None)]:
            if run and event[1] - run[-1][1] > dt.timedelta(minutes=15):
                known = [e[2] for e in run if e[2] is not None]
                expected.add((group, run[0][1], run[-1][1], len(run), sum(known) / len(known) if known else None))
                run = []
            run.append(event)
    found = bursts(spark.createDataFrame(events, "g string, t timestamp, v double"), "g", "t", 900, {"mean": "v"})
    assert {tuple(r) for r in found.collect()} == expected


def test_watchlists_match_articles_that_name_all_their_tickers(spark):
    tickers = ["CRYPTO:ARX", "FOREX:USD", " crypto:arx", "QRNX", "RARE"]
    articles = [(i, f"u{i % 50}", RNG.choices([*tickers, None], k=RNG.randint(0, 4)) if i % 9 else None) for i in range(80)]
    lists = [(i, RNG.choices(tickers, k=RNG.randint(1, 3))) for i in range(30)] + [(90, []), (91, [None]), (92, None), (93, ["NOWHERE", "QRNX"]), (94, ["QRNX", None])]
    frame = spark.createDataFrame([(i, u, None if t is None else [(x,) for x in t]) for i, u, t in articles], "item_id long, url string, ticker_sentiment array<struct<ticker:string>>")
    first = {}
    for _, url, named in articles:
        first.setdefault(url, set(named or []) - {None})
    expected = sorted((i, url, len(set(w) - {None})) for i, w in lists if w and set(w) - {None} for url, named in first.items() if set(w) - {None} <= named)
    found = news.watchlist_matches(frame, spark.createDataFrame(lists, "list_id long, tickers array<string>"))
    assert sorted(map(tuple, found.collect())) == expected


def test_watchlists_meet_only_the_articles_that_match(spark):
    """Every article has the same two tickers and a rare one, so lists share their rarest ticker with many articles."""
    articles = [(i, f"u{i}", [(f"R{i % 3}",), (f"T{i}",), ("COMMON",)]) for i in range(600)]
    long = [(700 + i, f"long{i}", [(f"L{k}",) for k in range(i, i + 12)]) for i in range(3)]
    frame = spark.createDataFrame(articles + long, "item_id long, url string, ticker_sentiment array<struct<ticker:string>>")
    lists = [(i, [f"R{i % 3}", f"T{i}", "COMMON"]) for i in range(600)] + [(900, ["L2", "L5", "L11"]), (901, ["L1"]), (902, ["L0", "L13"]), (903, [f"L{k}" for k in range(1, 13)])]
    found = news.watchlist_matches(frame, spark.createDataFrame(lists, "list_id long, tickers array<string>"))
    expected = [(i, f"u{i}", 3) for i in range(600)] + [(900, f"long{i}", 3) for i in range(3)] + [(901, "long0", 1), (901, "long1", 1), (903, "long1", 12)]
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def _runs(title: str | None, summary: str | None) -> frozenset:
    words = re.findall(r"[^\W_]+", f"{title or ''} {summary or ''}".lower())
    return frozenset(zip(words, words[1:], words[2:]))


def test_coverage_comes_from_stored_summaries(spark, scratch):
    articles = []
    for i in range(3000):
        tickers = [(t, str(RNG.choice([i % 97 / 97, "NaN", ""]))) for t in RNG.sample(["A", "B", "C"], k=2)]
        articles.append((i, f"u{i % 2500}", f"202403{1 + i % 28:02}T1015{i % 60:02}", [f"author {RNG.randrange(900)}", None], tickers))
    schema = "item_id long, url string, time_published string, authors array<string>, ticker_sentiment array<struct<ticker:string,ticker_sentiment_score:string>>"
    frame = spark.createDataFrame(articles, schema)
    early = F.col("time_published") < "20240315"
    coverage.store_summaries(frame.where(early), scratch + "/days")
    coverage.store_summaries(frame.where(~early), scratch + "/days")
    coverage.store_summaries(frame.where(~early), scratch + "/days")
    first = {}
    for item in articles:
        first.setdefault((item[1], item[2][:8]), item)
    for low, high in ((1, 28), (10, 20)):
        authors, scores = defaultdict(set), defaultdict(list)
        for _, _, time, names, tickers in first.values():
            for ticker, score in tickers:
                if low <= int(time[6:8]) <= high:
                    authors[ticker] |= set(names) - {None}
                    scores[ticker] += [float(score)] if score not in ("NaN", "") else []
        found = coverage.coverage(spark.read.parquet(scratch + "/days"), F.lit(1), dt.date(2024, 3, low), dt.date(2024, 3, high)).collect()
        assert len(found) == 3
        for r in found:
            exact = sorted(scores[r["ticker"]])
            assert r["scores"] == len(exact) and abs(r["est_authors"] - len(authors[r["ticker"]])) <= 0.05 * len(authors[r["ticker"]])
            for value, q in ((r["p50"], 0.5), (r["p90"], 0.9)):
                ranks = [i for i, v in enumerate(exact) if v == value]
                assert ranks and ranks[0] - 0.02 * len(exact) - 1 <= q * len(exact) <= ranks[-1] + 0.02 * len(exact) + 1
