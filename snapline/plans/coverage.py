"""Press coverage of tickers from small stored summaries, one per ticker and UTC day.

A summary holds a sketch of the authors, a sketch of the sentiment scores and their exact number.
Sketches of any days can be merged, so a report over months reads no article.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.functions.text import finite_double
from snapline.functions.timestamps import parse_news_time, utc_date
from snapline.operators.dedup import first_per_key
from snapline.session import scratch_dir
from snapline.sinks.files import write_lake
from snapline.sources.landed import read_landed

#: Distinct counts err by 0.8% or so, ranks by 0.4%.
AUTHOR_BITS, SCORE_K = 14, 800


def daily_summaries(articles: DataFrame) -> DataFrame:
    """One summary per ticker and UTC day of the given articles; an article counts once per url and day."""
    dated = articles.select("url", "item_id", "authors", "ticker_sentiment", utc_date(parse_news_time("time_published")).alias("event_date"))
    dated = first_per_key(dated.where("url IS NOT NULL AND event_date IS NOT NULL"), ["url", "event_date"], [F.col("item_id").asc()])
    mentions = F.filter("ticker_sentiment", lambda e: e["ticker"].isNotNull())
    dated = dated.select("event_date", mentions.alias("mentions"), F.array_distinct("authors").alias("authors"))

    def row(ticker: Column, author: Column, score: Column) -> Column:
        return F.struct(ticker.alias("ticker"), author.alias("author"), score.alias("score"))

    # One row per score and one per author and ticker, from a single generator.
    scores = F.transform("mentions", lambda e: row(e["ticker"], F.lit(None).cast("string"), finite_double(e["ticker_sentiment_score"])))
    tickers = F.array_distinct(F.transform("mentions", lambda e: e["ticker"]))
    authors = F.flatten(F.transform(tickers, lambda t: F.transform("authors", lambda a: row(t, a, F.lit(None).cast("double")))))
    rows = dated.select("event_date", F.inline(F.concat(scores, F.coalesce(authors, F.array()))))
    return rows.groupBy("ticker", "event_date").agg(
        F.hll_sketch_agg("author", AUTHOR_BITS).alias("authors"), F.kll_sketch_agg_double("score", F.lit(SCORE_K)).alias("scores"),
        F.count("score").alias("n_scores"),
    )


def store_summaries(articles: DataFrame, path: str) -> None:
    """Add the summaries of the days that ``articles`` cover; a day that is stored already is replaced as a whole."""
    write_lake(daily_summaries(articles), path, "event_date")


def coverage(summaries: DataFrame, period: Column, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Authors, scores and score quantiles per ticker and ``period`` (an expression of ``event_date``), from summaries alone.

    ``first`` and ``last`` bound the days that count, both included.
    """
    if first:
        summaries = summaries.where(F.col("event_date") >= F.lit(first))
    if last:
        summaries = summaries.where(F.col("event_date") <= F.lit(last))
    merged = summaries.groupBy("ticker", period.alias("period")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("est_authors"), F.sum("n_scores").alias("scores"),
        F.kll_merge_agg_double(F.when(F.col("n_scores") > 0, F.col("scores")), F.lit(SCORE_K)).alias("_scores"),
    )
    quantiles = [F.when(F.col("scores") > 0, F.kll_sketch_get_quantile_double("_scores", F.lit(q))).alias(name) for name, q in (("p50", 0.5), ("p90", 0.9))]
    return merged.select("ticker", "period", "est_authors", "scores", *quantiles)


def ticker_monthly_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and month: estimated authors, number of scores, and their median and 90th percentile."""
    path = scratch_dir(spark, "coverage")
    store_summaries(read_landed(spark, root, "news_articles"), path)
    month = F.trunc("event_date", "month")
    return coverage(spark.read.parquet(path), month).withColumnRenamed("period", "month")
