"""Physical-plan properties that matter at scale."""

from __future__ import annotations

import pytest

from snapline.plans import  files, gauge, index, news

BATCH_QUERIES = {
    m.__name__.rsplit(".", 1)[-1] + "." + name: getattr(m, name)
    for m, names in [
        (index, ["daily_index_load", "index_weight_sum_check", "coin_daily_weight", "index_level_daily",
                 "index_history_bundle", "index_backfill_load", "coin_top_k_daily"]),
        (gauge, ["daily_gauge_load", "gauge_regime_runs", "gauge_newest_n"]),
        (news, ["daily_news_load", "ticker_daily_sentiment", "news_ticker_pairs", "concat_pages",
                "approx_ticker_score_quantiles"]),
        (files, ["latest_snapshot", "validate_payload_shape"]),
    ]
    for name in names
}

UNNEST_QUERIES = [
    index.flatten_index_snapshot,
    index.flatten_index_history,
    index.flag_missing_fields,
    news.flatten_news,
    news.flatten_news_topics,
    news.flatten_news_tickers,
    gauge.object_or_list_records,
    gauge.gauge_payload_scan,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BATCH_QUERIES))
def test_no_python_in_plans(spark, data_dir, name):
    text = plan_text(BATCH_QUERIES[name](spark, f"{data_dir}/sf0.01"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


@pytest.mark.parametrize("query", UNNEST_QUERIES, ids=lambda f: f.__name__)
def test_unnesting_does_not_shuffle(spark, data_dir, query):
    assert "Exchange" not in plan_text(query(spark, f"{data_dir}/sf0.01"))


def test_dedup_limits_each_key_before_the_shuffle(spark, data_dir):
    text = plan_text(index.daily_index_load(spark, f"{data_dir}/sf0.01"))
    partial = text.find("WindowGroupLimit")
    assert partial != -1 and "Partial" in text
    # The partial limit sits below (is printed after) the exchange that feeds the final window.
    assert text.find("Exchange") < text.rfind("Partial")


def test_hot_group_aggregates_are_partial(spark, data_dir):
    text = plan_text(news.ticker_daily_sentiment(spark, f"{data_dir}/sf0.01"))
    assert "partial_sum" in text and "partial_count" in text


def test_scans_read_only_needed_fields(spark, data_dir):
    df = index.daily_index_load(spark, f"{data_dir}/sf0.01")
    scan = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line][0]
    assert "value_24h_percentage_change" not in scan and "next_update" not in scan and "credit_count" not in scan
    text = plan_text(news.source_daily_article_counts(spark, f"{data_dir}/sf0.01"))
    scan = [line for line in text.splitlines() if "FileScan" in line][0]
    assert "summary" not in scan and "topics" not in scan and "authors" not in scan


def test_newest_file_per_feed_is_a_partial_aggregate(spark, data_dir):
    text = plan_text(files.latest_snapshot(spark, f"{data_dir}/sf0.01"))
    assert "Window" not in text and "partial_max" in text
