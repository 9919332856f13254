"""Unnesting, payload parsing, de-duplication and series operators on small invented inputs."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from snapline.operators.dedup import first_per_key, first_per_rare_key, latest_landing_wins, null_safe_anti_join
from snapline.operators.reshape import index_history_rows, index_snapshot_rows, news_element_rows
from snapline.operators.series import day_runs, neighbour_instants
from snapline.sources.payloads import gauge_records, with_envelope

INDEX_SCHEMA = (
    "doc_id bigint, path string, modified_at timestamp, "
    "data struct<value:double,value_24h_percentage_change:double,last_update:string,next_update:string,"
    "constituents:array<struct<id:bigint,name:string,symbol:string,url:string,weight:double>>>"
)
ARTICLE_SCHEMA = (
    "item_id bigint, title string, url string, time_published string, summary string, source string, "
    "overall_sentiment_score double, overall_sentiment_label string, "
    "topics array<struct<topic:string,relevance_score:string>>, "
    "ticker_sentiment array<struct<ticker:string,relevance_score:string,ticker_sentiment_score:string,"
    "ticker_sentiment_label:string>>"
)
T0 = dt.datetime(2024, 3, 1, 12, 0)


def test_index_snapshot_rows_skip_null_and_empty_constituents(spark):
    docs = spark.createDataFrame(
        [
            (1, "a", T0, (100.0, 1.0, "2024-03-01T23:55:00Z", None, [(7, "Alpha", "ALP", "u", 60.0), (8, None, "B", None, 40.0)])),
            (2, "b", T0, (100.0, 1.0, "2024-03-01T23:55:00Z", None, [])),
            (3, "c", T0, (100.0, 1.0, "2024-03-01T23:55:00Z", None, None)),
            (4, "d", T0, None),
        ],
        INDEX_SCHEMA,
    )
    rows = index_snapshot_rows(docs).orderBy("doc_id", "ordinal").collect()
    assert [(r.doc_id, r.ordinal, r.id, r.name) for r in rows] == [(1, 0, 7, "Alpha"), (1, 1, 8, None)]
    assert rows[0].last_update == dt.datetime(2024, 3, 1, 23, 55)
    assert rows[0].percent_change_24h == 1.0


def test_index_history_rows_two_levels(spark):
    schema = (
        "doc_id bigint, path string, modified_at timestamp, data array<struct<value:double,update_time:string,"
        "constituents:array<struct<id:bigint,name:string,symbol:string,url:string,weight:double>>>>"
    )
    docs = spark.createDataFrame(
        [(1, "p", T0, [(1.0, "2024-01-01T00:00:00.000Z", [(7, "A", "A", None, 1.0), (8, "B", "B", None, 2.0)]),
                       (2.0, "2024-01-02T00:00:00.000Z", None),
                       (3.0, "bad", [(9, "C", None, None, 3.0)])])],
        schema,
    )
    rows = index_history_rows(docs).orderBy("entry", "ordinal").collect()
    assert [(r.entry, r.ordinal, r.id) for r in rows] == [(0, 0, 7), (0, 1, 8), (2, 0, 9)]
    assert rows[2].last_update is None and rows[2].index_value == 3.0


def _articles(spark):
    # Made-up articles for the test: one with 4 topics and 3 tickers, one-sided ones and an empty one.
    topics4 = [("A", "1.0"), ("B", "0.5"), ("C", "0.25"), ("D", "0")]
    tickers3 = [("X", "0.9", "-0.2", "Somewhat-Bearish"), ("Y", "0.1", "", "Neutral"), ("Z", "0.3", "NaN", None)]
    return spark.createDataFrame(
        [
            (1, "t1", "u1", "20240301T101500", "s", "Wire", 0.4, "Bullish", topics4, tickers3),
            (2, "t2", "u2", "20240301T101500", "s", "Wire", 0.1, "Neutral", None, [("X", "1", "0.5", "Bullish")]),
            (3, "t3", "u3", "20240301T101500", "s", "Wire", 0.1, "Neutral", [("A", "1")], None),
            (4, "t4", "u4", None, "s", None, None, None, None, []),
        ],
        ARTICLE_SCHEMA,
    )


def test_news_rows_are_topics_plus_tickers_not_their_product(spark):
    rows = news_element_rows(_articles(spark), "both", keep=["item_id"]).orderBy("item_id", "ordinal").collect()
    by_article = {}
    for r in rows:
        by_article.setdefault(r.item_id, []).append(r)
    assert len(by_article[1]) == 7
    assert [r.type for r in by_article[1]] == ["topic"] * 4 + ["ticker"] * 3
    assert [r.ordinal for r in by_article[1]] == list(range(7))
    assert [r.type for r in by_article[2]] == ["ticker"]
    assert [r.type for r in by_article[3]] == ["topic"]
    assert 4 not in by_article
    first_ticker = by_article[1][4]
    assert (first_ticker.topic, first_ticker.ticker, first_ticker.ticker_sentiment_score) == (None, "X", "-0.2")


def test_news_rows_one_side(spark):
    topics = news_element_rows(_articles(spark), "topics", keep=["item_id"]).count()
    tickers = news_element_rows(_articles(spark), "tickers", keep=["item_id"]).count()
    assert (topics, tickers) == (5, 4)


def test_gauge_records_accept_both_shapes(spark):
    # Made-up gauge response bodies, including a truncated one and an error envelope.
    bodies = [
        (1, '{"data": {"value": 35, "value_classification": "Fear", "update_time": "2024-03-01T08:15:10.125Z"}}'),
        (2, '{"data": [{"value": 64, "value_classification": "Greed", "timestamp": "1709251200"},'
            ' {"value": "7", "timestamp": 1709164800}]}'),
        (3, '{"data": {"value": 5'),
        (4, '{"status": {"error_code": 1002, "error_message": "API key missing."}}'),
        (5, '{"data": null}'),
        (6, '{"data": []}'),
        (7, '{"data": 5}'),
    ]
    docs = spark.createDataFrame(bodies, "doc_id bigint, body string")
    env = {r.doc_id: r for r in with_envelope(docs).collect()}
    assert [env[i].data_shape for i in range(1, 8)] == ["object", "array", None, "absent", "null", "array", "other"]
    assert env[4].error_code == "1002" and env[3].is_json is False
    recs = gauge_records(with_envelope(docs), ["doc_id"]).orderBy("doc_id", "ordinal").collect()
    assert [(r.doc_id, r.ordinal, r.value, r.timestamp) for r in recs] == [
        (1, 0, 35, None),
        (2, 0, 64, "1709251200"),
        (2, 1, None, "1709164800"),
    ]


def test_only_one_complete_json_object_is_a_document(spark):
    # Made-up corrupted bodies: text after the object, two objects, brackets that close an enclosing array.
    bodies = ['{"data": {}} trailing', '{"data": {}}{"data": {}}', '{"data": {}}] [1', '{"data": {}},0] x', "[1]", "", None,
              '"{}"', "{'data': 1}"]
    docs = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert [r.is_json for r in with_envelope(docs).collect()] == [False] * len(bodies)
    quoted = spark.createDataFrame([('\n {"data": "{\\"value\\": 1}"} ',)], "body string")
    assert [(r.is_json, r.data_shape) for r in with_envelope(quoted).collect()] == [(True, "other")]


def test_latest_landing_wins_with_null_keys(spark):
    rows = [
        (1, "p1", T0, 0, None, "old"),
        (2, "p2", T0 + dt.timedelta(hours=1), 0, None, "new"),
        (3, "p3", T0, 0, "k", "a"),
        (4, "p3", T0, 1, "k", "b-later-path-same-time"),
        (5, "p4", T0, 0, "k", "c"),
    ]
    df = spark.createDataFrame(rows, "doc_id long, path string, modified_at timestamp, ordinal int, key string, v string")
    got = {r.key: r.v for r in latest_landing_wins(df, ["key"]).collect()}
    assert got == {None: "new", "k": "c"}


def test_rare_repeats_are_found_without_moving_the_other_rows(spark):
    rows = [(i % 95 if i % 7 else None, "k", i, "text " * 50) for i in range(100)]
    df = spark.createDataFrame(rows, "a int, b string, version int, body string")
    latest = [F.col("version").desc()]
    found = first_per_rare_key(df, ["a", "b"], latest)
    assert sorted(r["version"] for r in found.collect()) == sorted(r["version"] for r in first_per_key(df, ["a", "b"], latest).collect())
    once = first_per_rare_key(df.where("version < 7 AND a IS NOT NULL"), ["a", "b"], latest)
    assert once.count() == 6
    plan = found._jdf.queryExecution().executedPlan().toString()
    # Rows whose key occurs once pass an anti join with a broadcast table.
    assert "BroadcastHashJoin" in plan and "LeftAnti" in plan and "SortMergeJoin" not in plan


def test_null_safe_anti_join(spark):
    new = spark.createDataFrame([(None, 1), ("a", 2), ("b", 3)], "k string, v int")
    old = spark.createDataFrame([(None,), ("a",)], "k string")
    assert [r.v for r in null_safe_anti_join(new, old, ["k"]).collect()] == [3]


def test_neighbour_instants_match_a_global_ordering(spark):
    rnd = random.Random(7)
    base = dt.datetime(2024, 1, 1)
    instants = sorted({base + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 9)) for _ in range(300)})
    df = spark.createDataFrame([(t,) for t in instants] + [(instants[3],), (None,)], "t timestamp")
    got = {r.t: (r.prev_t, r.next_t) for r in neighbour_instants(df, "t").collect()}
    expected = {t: (instants[i - 1] if i else None, instants[i + 1] if i + 1 < len(instants) else None) for i, t in enumerate(instants)}
    assert got == expected


def test_day_runs_match_brute_force(spark):
    rnd = random.Random(3)
    base = dt.date(2024, 1, 1)
    rows = [(g, base + dt.timedelta(days=d)) for g in ("a", "b") for d in sorted(rnd.sample(range(60), 35))]
    df = spark.createDataFrame(rows, "g string, d date")
    runs = day_runs(df, ["g"], "d").groupBy("g", "run_id").agg(F.min("d").alias("s"), F.max("d").alias("e"), F.count("*").alias("n"))
    got = sorted((r.g, r.s, r.e, r.n) for r in runs.collect())
    expected = []
    for g in ("a", "b"):
        days = sorted(d for gg, d in rows if gg == g)
        start = prev = days[0]
        n = 1
        for d in days[1:]:
            if (d - prev).days == 1:
                n += 1
            else:
                expected.append((g, start, prev, n))
                start, n = d, 1
            prev = d
        expected.append((g, start, prev, n))
    assert got == sorted(expected)


def test_top_n_per_group_and_global(spark):
    from snapline.operators.dedup import top_n

    rows = [(g, v) for g in ("a", "b") for v in range(7)] + [("c", 1)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = sorted((r.g, r.rank, r.v) for r in top_n(df, ["g"], [F.col("v").desc()], 3).collect())
    assert got == [("a", 1, 6), ("a", 2, 5), ("a", 3, 4), ("b", 1, 6), ("b", 2, 5), ("b", 3, 4), ("c", 1, 1)]
    glob = [(r.rank, r.v) for r in top_n(df, [], [F.col("v").desc(), F.col("g").asc()], 3).orderBy("rank").collect()]
    assert glob == [(1, 6), (2, 6), (3, 5)]
