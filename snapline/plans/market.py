"""Views across feeds: one market row per day, and the days that each feed's daily runs missed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapline.functions.timestamps import date_after, utc_date
from snapline.operators.asof import around
from snapline.plans import funds, gauge, index, news
from snapline.sources.landed import read_landed


def market_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Index close and return, last gauge reading, news sentiment and fund flows, one row per UTC day.

    A day is listed when any source has it; the columns of the others are null.
    """
    levels = index.index_level_daily(spark, root).select("event_date", F.col("close").alias("index_close"))
    # One row per calendar day: a single ordered window is enough.
    before = F.lag("index_close").over(Window.orderBy("event_date"))
    levels = levels.withColumn("index_return", F.when(before != 0, F.col("index_close") / before - 1))
    moods = news.news_vs_gauge_daily(spark, root)
    flows = funds.daily_fund_totals_load(spark, root).select(
        F.when(F.col("date").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date("date", "yyyy-MM-dd")).alias("event_date"),
        F.col("totalNetInflow").alias("net_inflow"),
        F.col("totalNetAssets").alias("net_assets"),
    ).where(F.col("event_date").isNotNull())
    return levels.join(moods, "event_date", "full_outer").join(flows, "event_date", "full_outer").select(
        "event_date", "index_close", "index_return", "gauge_value", "gauge_label", "articles", "avg_score",
        "net_inflow", "net_assets",
    )


def feed_gap_report(spark: SparkSession, root: str) -> DataFrame:
    """Unbroken ranges of days that a feed does not cover, between its first and last covered day.

    A daily news page covers the day before its run date, a backfill page all days its articles span.
    """

    def days(df: DataFrame, feed: str, date) -> DataFrame:
        return df.select(F.lit(feed).alias("feed"), date.alias("day"))

    refused = F.col("envelope_key").isNull()
    pages = read_landed(spark, root, "news_pages").where(~refused)
    daily_pages = pages.where(F.col("path").contains(news.DAILY))
    spans = news.page_cursor(spark, root).join(pages.select("page_id"), "page_id", "left_semi")
    span_days = F.explode(F.sequence(utc_date("oldest_published"), utc_date("newest_published")))
    covered = [
        days(index.daily_index_load(spark, root), "index", utc_date("last_update")),
        days(index.index_backfill_load(spark, root), "index", utc_date("last_update")),
        days(gauge.daily_gauge_load(spark, root), "gauge", utc_date("update_time")),
        days(daily_pages, "news", F.date_sub(date_after("path", "news_"), 1)),
        days(spans.where(F.col("oldest_published").isNotNull()), "news", span_days),
    ]
    # Days are few (feeds times calendar days) once repeats are gone, so a window per feed is small.
    known = reduce(DataFrame.unionByName, covered).where(F.col("day").isNotNull()).distinct()
    after = F.lead("day").over(Window.partitionBy("feed").orderBy("day"))
    gaps = known.withColumn("_next", after).where(F.datediff("_next", "day") > 1)
    return gaps.select(
        "feed",
        F.date_add("day", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", "day") - 1).alias("missing_days"),
    )


def backfill_request_plan(spark: SparkSession, root: str, reach_days: int = 9) -> DataFrame:
    """The fewest requests that cover all days of ``feed_gap_report``.

    A request fetches its first day and up to ``reach_days`` more. Starting each one at the first day
    that is still missing needs the fewest, since that day must be covered and no later start reaches
    further. The missing days of a feed are a list bounded by the calendar, walked in order.
    """
    missing = feed_gap_report(spark, root).select("feed", F.explode(F.sequence("gap_start", "gap_end")).alias("day"))
    listed = missing.groupBy("feed").agg(F.array_sort(F.collect_set("day")).alias("days"))

    def add(requests, day):
        last = F.try_element_at(requests, F.lit(-1))
        fits = F.coalesce(F.datediff(day, last["start"]) <= reach_days, F.lit(False))
        begun = F.struct(day.alias("start"), day.alias("end"), F.lit(1).alias("days"))
        longer = F.struct(last["start"].alias("start"), day.alias("end"), (last["days"] + 1).alias("days"))
        done = F.slice(requests, 1, F.greatest(F.size(requests) - fits.cast("int"), F.lit(0)))
        return F.concat(done, F.array(F.when(fits, longer).otherwise(begun)))

    none = F.array().cast("array<struct<start:date,end:date,days:int>>")
    requests = listed.select("feed", F.posexplode(F.aggregate("days", none, add)).alias("i", "r"))
    return requests.select(
        "feed", (F.col("i") + 1).alias("request_no"), F.col("r.start").alias("request_start"), F.col("r.end").alias("request_end"),
        F.col("r.days").alias("missing_days"),
    )


def index_reaction_to_news(spark: SparkSession, root: str, minutes: int = 60) -> DataFrame:
    """Per article: the index level last seen before it, the first one ``minutes`` after it, and the move between them."""
    articles = news.dated_articles(spark, root).select("url", "time_published")
    levels = index.level_snapshots(spark, root).select(F.col("instant").alias("at"), F.col("value").alias("level"))
    wait = F.expr(f"INTERVAL {minutes} MINUTES")
    times = articles.select(F.col("time_published").alias("at"))
    before = around(times, levels, "at", ["level"]).select(F.col("at").alias("time_published"), "before")
    after = around(times.select((F.col("at") + wait).alias("at")), levels, "at", ["level"]).select((F.col("at") - wait).alias("time_published"), "after")
    joined = articles.join(before, "time_published").join(after, "time_published")
    return joined.select(
        "url", "time_published", F.col("before.at").alias("before_at"), F.col("before.level").alias("level_before"),
        F.col("after.at").alias("after_at"), F.col("after.level").alias("level_after"),
        F.try_divide("after.level", "before.level").alias("_ratio"),
    ).select("*", (F.col("_ratio") - 1).alias("reaction")).drop("_ratio")
