"""Raw JSON files to lake, exports and warehouse. All documents are made up for the test."""

from __future__ import annotations

import glob
import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from snapline.__main__ import main

OK = {"timestamp": "2024-06-03T06:50:00Z", "error_code": "0", "elapsed": 1, "credit_count": 1}
MEMBERS = [{"id": i, "name": f"Coin {i}", "symbol": f"C{i}", "url": f"u{i}", "weight": 50.0} for i in (1, 2)]
SNAPSHOT = {"value": 100.0, "value_24h_percentage_change": 1.5, "last_update": "2024-06-03T06:45:00Z", "constituents": MEMBERS}
ARTICLE = {
    "title": "T", "url": "https://example.com/1", "time_published": "20240602T101500", "source": "S", "overall_sentiment_score": 0.2,
    "topics": [{"topic": "Blockchain", "relevance_score": "0.5"}],
    "ticker_sentiment": [{"ticker": "CRYPTO:ARX", "relevance_score": "0.4", "ticker_sentiment_score": "0.1", "ticker_sentiment_label": "Neutral"}],
}
FILES = {
    "index/daily/index_daily_2024-06-03T0645_a.json": {"data": SNAPSHOT, "status": OK},
    "index/daily/index_daily_2024-06-03T0650_b.json": '{"data": {"value": 1',
    "index/historical/index_historical_2024-06-04_c.json": {
        "data": [{"value": 90.0, "update_time": f"2024-06-0{d}T00:00:00.000Z", "constituents": MEMBERS} for d in (1, 2)]
    },
    "gauge/daily/gauge_daily_2024-06-03_d.json": {
        "data": {"value": 50, "update_time": "2024-06-03T00:00:00.000Z", "value_classification": "Neutral"}, "status": OK
    },
    "gauge/historical/gauge_historical_2024-06-03_e.json": {
        "data": [{"timestamp": "1717286400", "value": "60", "value_classification": "Greed"}], "status": OK
    },
    "news/daily/news_2024-06-03_f.json": {"items": "1", "feed": [ARTICLE]},
    "news/daily/news_2024-06-04_g.json": {"information": "Too many requests"},
    "news/historical/news_historical_h_p0001.json": {"items": "2", "feeds": [ARTICLE, {**ARTICLE, "url": "https://example.com/2"}]},
    "funds/historical/etf_flow_history.json": {"data": [{"date": "2024-06-03", "totalNetInflow": 1.0}]},
    "prices/prices_7_2024-06-03_i.json": {
        "data": {"id": 7, "symbol": "ARX", "quotes": [{"time_close": "2024-06-02T23:59:59.999Z", "close": 2.5}, {"time_close": "soon", "close": 1.0}]},
        "status": OK,
    },
    "other/notes.json": {"data": 1},
}


def test_raw_files_reach_the_warehouse_and_exports(spark, scratch, capsys):
    for name, content in FILES.items():
        path = f"{scratch}/raw/{name}"
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as file:
            file.write(content if isinstance(content, str) else json.dumps(content, indent=1))
    main(["raw", "--source", f"{scratch}/raw", "--out", f"{scratch}/out"])
    lines = [[cell.strip() for cell in line.split("|")[1:-1]] for line in capsys.readouterr().out.splitlines() if "20" in line]
    assert lines == [
        ["coin_prices", "2024-06-02", "1"],
        ["fund_flows", "2024-06-03", "1"],
        ["index_constituents", "2024-06-01", "2"], ["index_constituents", "2024-06-02", "2"], ["index_constituents", "2024-06-03", "2"],
        ["news_sentiment", "2024-06-02", "4"],
        ["sentiment_gauge", "2024-06-02", "1"], ["sentiment_gauge", "2024-06-03", "1"],
    ]
    refused = spark.read.parquet(f"{scratch}/out/quarantine/raw").select(F.element_at(F.split("path", "/"), -1), "reject_reason")
    assert sorted(map(tuple, refused.collect())) == [("index_daily_2024-06-03T0650_b.json", "invalid_json"), ("notes.json", "unknown_feed")]
    assert glob.glob(f"{scratch}/out/exports/news_csv/part-*") and glob.glob(f"{scratch}/out/exports/index_history/week_start=*")
