"""Queries without an exact reference statement: round trips, brute force and held-out accuracy."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict
from decimal import Decimal
from html.parser import HTMLParser

import pyarrow.parquet as pq
import pytest

from snapline.plans import index, news
from tests.compare import duckdb_over, table_folder

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_index_history_bundle_round_trips_to_snapshots(spark, data_dir, folder):
    root = table_folder(data_dir, folder)
    got = {r.week_start: (r.snapshot_count, json.loads(r.doc)) for r in index.index_history_bundle(spark, root).collect()}
    con = duckdb_over(root)
    expected = con.sql(
        """
        WITH d AS (
          SELECT data.value AS value, data.last_update AS update_time, data.constituents AS constituents,
                 CASE WHEN regexp_full_match(data.last_update, '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})?')
                      THEN date_trunc('millisecond', timezone('UTC', try_cast(data.last_update AS TIMESTAMPTZ))) END AS instant,
                 modified_at, path, doc_id
          FROM index_docs WHERE data IS NOT NULL AND status.error_code = '0'
        )
        SELECT CAST(date_trunc('week', instant) AS DATE) AS week_start, instant, update_time, value,
               to_json(constituents) AS constituents
        FROM d WHERE instant IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY instant ORDER BY modified_at DESC, path DESC, doc_id DESC) = 1
        ORDER BY instant
        """
    ).fetchall()
    weeks = defaultdict(list)
    for week, _, text, value, cons in expected:
        weeks[week].append((text, value, json.loads(cons) if cons is not None else None))
    assert set(got) == set(weeks)
    for week, entries in weeks.items():
        count, doc = got[week]
        assert list(doc) == ["data"] and count == len(entries)
        assert [(e["update_time"], e["value"], e["constituents"]) for e in doc["data"]] == entries


class _FirstTbody(HTMLParser):
    """Collects the cell texts of the rows of the first tbody of a page."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.depth = 0
        self.done = False
        self.rows: list[list[str]] = []
        self.cell: list[str] | None = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if tag == "tbody":
            self.depth += 1
        elif self.depth and tag == "tr":
            self.rows.append([])
        elif self.depth and tag == "td":
            self.cell = []

    def handle_endtag(self, tag):
        if self.done:
            return
        if tag == "tbody":
            self.done = True
        elif tag == "td" and self.cell is not None:
            self.rows[-1].append("".join(self.cell).strip())
            self.cell = None

    def handle_data(self, data):
        if self.cell is not None:
            self.cell.append(data)


def _flow(text: str):
    t = text.replace(",", "").strip()
    if t in ("-", ""):
        return None
    m = re.fullmatch(r"\((.*)\)", t)
    return Decimal("-" + m.group(1).strip()) if m else Decimal(t)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_within_five_percent(spark, data_dir, folder):
    root = table_folder(data_dir, folder)
    got = {(r.source, r.event_date): r.est_articles for r in news.approx_distinct_articles_by_source_day(spark, root).collect()}
    exact = duckdb_over(root).sql(
        """
        SELECT source, CAST(t AS DATE) AS d, count(DISTINCT url) FROM (
          SELECT source, url, coalesce(
            CASE WHEN regexp_full_match(time_published, '\\d{8}T\\d{6}') THEN try_strptime(time_published, '%Y%m%dT%H%M%S') END,
            CASE WHEN regexp_full_match(time_published, '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})')
                 THEN timezone('UTC', try_cast(time_published AS TIMESTAMPTZ)) END) AS t
          FROM news_articles WHERE url IS NOT NULL)
        WHERE t IS NOT NULL GROUP BY 1, 2
        """
    ).fetchall()
    assert set(got) == {(s, d) for s, d, _ in exact}
    for s, d, n in exact:
        assert abs(got[(s, d)] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quantiles_within_rank_tolerance(spark, data_dir, folder):
    root = table_folder(data_dir, folder)
    values = defaultdict(list)
    rows = duckdb_over(root).sql(
        """
        WITH arts AS (SELECT * FROM news_articles WHERE url IS NOT NULL
                      QUALIFY row_number() OVER (PARTITION BY url ORDER BY item_id) = 1)
        SELECT e.ticker, TRY_CAST(trim(e.ticker_sentiment_score) AS DOUBLE)
        FROM (SELECT unnest(ticker_sentiment) AS e FROM arts)
        WHERE regexp_full_match(trim(e.ticker_sentiment_score), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
        """
    ).fetchall()
    for t, v in rows:
        values[t].append(v)
    got = {r.ticker: r for r in news.approx_ticker_score_quantiles(spark, root).collect()}
    assert set(got) == set(values)
    for t, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[t].n == n
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, got[t].p50), (0.9, got[t].p90)):
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks, (t, v)
            assert min(abs(r - q * n) for r in ranks) <= tol + 1


@pytest.mark.parametrize("folder", FOLDERS)
def test_flatten_news_rows_equal_topics_plus_tickers(spark, data_dir, folder):
    root = table_folder(data_dir, folder)
    total = duckdb_over(root).sql(
        "SELECT sum(coalesce(len(topics), 0) + coalesce(len(ticker_sentiment), 0)) FROM news_articles"
    ).fetchall()[0][0]
    assert news.flatten_news(spark, root).count() == total
