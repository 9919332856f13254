"""News sentiment: article pages to the ``news_sentiment`` table, plus article-level analyses.

``news_articles`` is the largest landing table. Flattening is a single generator projection; every
aggregate is pre-aggregated per (group, article) before the final grouping, so hot groups (a
ticker present in half of all articles, a source with a tenth of all rows) are reduced map-side
instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapline.functions.bands import news_label, normalise_label
from snapline.functions.statistics import correlation
from snapline.functions.text import finite_double
from snapline.functions.timestamps import base_name, date_after, parse_news_time, utc_date
from snapline.operators.dedup import first_per_key, first_per_rare_key
from snapline.operators.reshape import news_element_rows
from snapline.session import materialize
from snapline.sources.landed import read_landed

NEWS_COLUMNS = [
    "title",
    "url",
    "time_published",
    "summary",
    "source",
    "overall_sentiment_score",
    "overall_sentiment_label",
    "type",
    "topic",
    "topic_relevance_score",
    "ticker",
    "ticker_sentiment_score",
    "ticker_sentiment_label",
]
NEWS_KEY = ["url", "time_published", "type", "topic", "ticker"]
DAILY = "/news/daily/"
HISTORICAL = "/news/historical/"
WATCHLIST = ["CRYPTO:ARX", "FOREX:USD"]


def _articles(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "news_articles")


def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "news_pages")


def page_articles(pages: DataFrame, articles: DataFrame, folder: str | None, refused_give_nothing: bool = True) -> DataFrame:
    """Articles of the pages in ``folder`` with the page's landing time.

    The page side is one row per landed page; the join lets adaptive execution broadcast it when
    its measured size is small and fall back to a shuffle join when it is not.
    """
    p = pages
    if folder:
        p = p.where(F.col("path").contains(folder))
    if refused_give_nothing:
        p = p.where(F.col("envelope_key").isNotNull())
    p = p.select("page_id", F.col("path").alias("page_path"), F.col("modified_at"))
    return articles.join(p, "page_id")


def warehouse_rows(page_rows: DataFrame) -> DataFrame:
    """Flatten page articles into ``news_sentiment`` rows with lineage, before de-duplication."""
    flat = news_element_rows(
        page_rows, "both", keep=["page_id", "position", "modified_at", "page_path"], zone_required=False
    )
    return flat.select(
        "page_id",
        "position",
        "modified_at",
        "page_path",
        "ordinal",
        "title",
        "url",
        "time_published",
        "summary",
        "source",
        "overall_sentiment_score",
        "overall_sentiment_label",
        "type",
        "topic",
        "topic_relevance_score",
        "ticker",
        finite_double("ticker_sentiment_score").alias("ticker_sentiment_score"),
        "ticker_sentiment_label",
    )


def latest_page_wins(rows: DataFrame) -> DataFrame:
    """One row per news key (null-safe): latest page landing, then greater page id, then position.

    Every row carries its article's texts, and few articles come twice, so most rows are not moved.
    """
    order = [
        F.col("modified_at").desc(),
        F.col("page_id").desc(),
        F.col("position").asc(),
        F.col("ordinal").asc(),
    ]
    return first_per_rare_key(rows, NEWS_KEY, order)


def news_table(
    pages: DataFrame, articles: DataFrame, folder: str | None, keep_lineage: bool = False, refused_give_nothing: bool = True
) -> DataFrame:
    best = latest_page_wins(warehouse_rows(page_articles(pages, articles, folder, refused_give_nothing)))
    return best if keep_lineage else best.select(*NEWS_COLUMNS)


def daily_news_load(spark: SparkSession, root: str) -> DataFrame:
    """Daily pages as ``news_sentiment`` rows: one per article topic and per article ticker."""
    return news_table(_pages(spark, root), _articles(spark, root), DAILY)


def news_backfill_load(spark: SparkSession, root: str) -> DataFrame:
    """Backfill pages as ``news_sentiment`` rows; articles repeated across pages collapse to one."""
    return news_table(_pages(spark, root), _articles(spark, root), HISTORICAL, refused_give_nothing=False)


def _flat(spark: SparkSession, root: str, which: str) -> DataFrame:
    return news_element_rows(_articles(spark, root), which, keep=["item_id"], zone_required=True)


def _article_out() -> list:
    return [
    "item_id",
    F.col("ordinal").cast("int").alias("ordinal"),
    "title",
    "url",
    "time_published",
    "summary",
    "source",
    "overall_sentiment_score",
    "overall_sentiment_label",
    "type",
    ]


def flatten_news_topics(spark: SparkSession, root: str) -> DataFrame:
    """One row per article and topic, for every landed article; repeats stay."""
    return _flat(spark, root, "topics").select(*_article_out(), "topic", "topic_relevance_score")


def flatten_news_tickers(spark: SparkSession, root: str) -> DataFrame:
    """One row per article and ticker; scores stay text and the ticker's relevance is dropped."""
    return _flat(spark, root, "tickers").select(*_article_out(), "ticker", "ticker_sentiment_score", "ticker_sentiment_label")


def flatten_news(spark: SparkSession, root: str) -> DataFrame:
    """Topic rows then ticker rows of every article in one 15-column shape."""
    return _flat(spark, root, "both").select(
        *_article_out(),
        "topic",
        "topic_relevance_score",
        "ticker",
        "ticker_sentiment_score",
        "ticker_sentiment_label",
    )


def news_csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the daily news CSV export: raw text kept, duplicates kept, one line per element."""
    rows = page_articles(_pages(spark, root), _articles(spark, root), DAILY)
    flat = news_element_rows(rows, "both", keep=["page_id", "position"])
    return flat.select(
        "page_id",
        "position",
        F.col("ordinal").cast("int").alias("ordinal"),
        "title",
        "url",
        F.col("time_published_text").alias("time_published"),
        "summary",
        "source",
        "overall_sentiment_score",
        "overall_sentiment_label",
        "type",
        "topic",
        "topic_relevance_score",
        "ticker",
        "ticker_relevance_score",
        "ticker_sentiment_score",
        "ticker_sentiment_label",
    )


# ---------------------------------------------------------------- page-level operators


def _run_and_page(path: Column) -> tuple[Column, Column]:
    name = base_name(path)
    run = F.regexp_extract(name, r"news_historical_(.*)_p\d+", 1)
    page_no = F.regexp_extract(name, r"_p(\d+)", 1).try_cast("int")
    return F.when(run != "", run), page_no


def _backfill_pages(spark: SparkSession, root: str) -> DataFrame:
    pages = _pages(spark, root).where(F.col("path").contains(HISTORICAL))
    run, page_no = _run_and_page(F.col("path"))
    return pages.select("page_id", run.alias("run"), page_no.alias("page_no"))


def _backfill_articles(spark: SparkSession, root: str) -> DataFrame:
    """Articles of backfill pages with run, page number and parsed time (one scan of each table)."""
    pages = _backfill_pages(spark, root)
    arts = _articles(spark, root).select(
        "page_id", "position", "item_id", "url", parse_news_time("time_published").alias("t")
    )
    return arts.join(pages, "page_id")


def _page_stats(spark: SparkSession, root: str, arts: DataFrame | None = None) -> DataFrame:
    arts = arts if arts is not None else _backfill_articles(spark, root)
    stats = arts.groupBy("page_id").agg(
        F.count(F.lit(1)).alias("article_count"), F.min("t").alias("oldest_published"), F.max("t").alias("newest_published")
    )
    # Pages without articles still get a row.
    out = _backfill_pages(spark, root).join(stats, "page_id", "left")
    return out.select(
        "page_id",
        "run",
        "page_no",
        F.coalesce("article_count", F.lit(0)).cast("long").alias("article_count"),
        "oldest_published",
        "newest_published",
        (F.col("oldest_published") - F.expr("INTERVAL 1 MINUTE")).alias("next_cursor"),
    )


def page_cursor(spark: SparkSession, root: str) -> DataFrame:
    """Per backfill page: article count, oldest and newest publication time, next request cursor."""
    return _page_stats(spark, root)


def backfill_edge_check(spark: SparkSession, root: str) -> DataFrame:
    """Gap or overlap between each backfill page and the page before it in its run.

    The backfill articles (page, url, time) are materialised once; page statistics and the url
    overlap of neighbouring pages are both computed from that copy.
    """
    arts = materialize(_backfill_articles(spark, root).select("page_id", "url", "t"))
    cur = materialize(_page_stats(spark, root, arts))
    prev = cur.select(
        F.col("run").alias("p_run"),
        F.col("page_no").alias("p_page_no"),
        F.col("page_id").alias("prev_page_id"),
        F.col("oldest_published").alias("prev_oldest"),
    )
    pairs = cur.join(prev, (cur["run"] == prev["p_run"]) & (cur["page_no"] - 1 == prev["p_page_no"]))
    urls = arts.where(F.col("url").isNotNull()).select("page_id", "url").distinct()
    u1 = urls.select(F.col("page_id").alias("u1_page"), F.col("url").alias("u1_url"))
    u2 = urls.select(F.col("page_id").alias("u2_page"), F.col("url").alias("u2_url"))
    shared = (
        pairs.select("page_id", "prev_page_id")
        .join(u1, F.col("page_id") == F.col("u1_page"))
        .join(u2, (F.col("prev_page_id") == F.col("u2_page")) & (F.col("u1_url") == F.col("u2_url")))
        .groupBy("page_id", "prev_page_id")
        .agg(F.count(F.lit(1)).alias("repeated"))
    )
    out = pairs.join(shared, ["page_id", "prev_page_id"], "left")
    gap = F.when(
        F.col("prev_oldest").isNotNull() & F.col("newest_published").isNotNull(),
        ((F.unix_micros("prev_oldest") - F.unix_micros("newest_published")) / F.lit(1_000_000)).cast("long"),
    )
    return out.select(
        "run",
        "page_no",
        "prev_oldest",
        F.col("newest_published").alias("this_newest"),
        gap.alias("gap_seconds"),
        F.coalesce("repeated", F.lit(0)).cast("long").alias("repeated"),
    )


def concat_pages(spark: SparkSession, root: str) -> DataFrame:
    """Each backfill run's articles as one ordered list (page order, then position), repeats kept.

    Ordinals are page offsets plus the rank inside the page, so no run is sorted in one task: a
    page is bounded by the provider's page size, and the offsets come from per-page counts. The
    narrow article projection is materialised once, so the landing table is read once.
    """
    arts = materialize(
        _backfill_articles(spark, root).select("run", "page_no", "page_id", "position", "item_id", "url")
    )
    in_page = Window.partitionBy("page_id").orderBy("position", "item_id")
    whole_page = Window.partitionBy("page_id")
    arts = arts.withColumn("_i", F.row_number().over(in_page) - 1).withColumn("_n", F.count(F.lit(1)).over(whole_page))
    counts = arts.select("run", "page_no", "page_id", "_n").distinct()
    offsets = Window.partitionBy("run").orderBy("page_no", "page_id").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("page_id", F.coalesce(F.sum("_n").over(offsets), F.lit(0)).alias("_offset"))
    out = arts.join(counts, "page_id")
    return out.select(
        "run",
        (F.col("_offset") + F.col("_i")).cast("long").alias("run_ordinal"),
        "page_no",
        "position",
        "item_id",
        "url",
    )


def skip_empty_payloads(spark: SparkSession, root: str) -> DataFrame:
    """News pages that carry at least one article, with their article counts."""
    counts = _articles(spark, root).groupBy("page_id").agg(F.count(F.lit(1)).alias("article_count"))
    return _pages(spark, root).join(counts, "page_id").select("page_id", "path", "items", "article_count")


def previous_day_filter(spark: SparkSession, root: str) -> DataFrame:
    """Articles of daily pages published on the day before the page's run date."""
    pages = _pages(spark, root).where(F.col("path").contains(DAILY))
    pages = pages.select("page_id", date_after("path", "news_").alias("run_date"))
    arts = _articles(spark, root).select("page_id", "item_id", "url", parse_news_time("time_published").alias("time_published"))
    j = arts.join(pages, "page_id")
    start = F.to_timestamp(F.date_sub("run_date", 1))
    end = F.to_timestamp(F.col("run_date"))
    return j.where((F.col("time_published") >= start) & (F.col("time_published") < end)).select(
        "page_id", "item_id", "url", "time_published", "run_date"
    )


def ticker_watchlist_filter(spark: SparkSession, root: str, watchlist: list[str] | None = None) -> DataFrame:
    """Articles whose ticker sentiment names every watchlist ticker, with the match count."""
    wl = watchlist or WATCHLIST
    wl_col = F.array(*[F.lit(t) for t in wl])
    ts = F.col("ticker_sentiment")
    all_present = F.forall(wl_col, lambda w: F.exists(ts, lambda e: e["ticker"] == w))
    matches = F.size(F.filter(ts, lambda e: F.array_contains(wl_col, e["ticker"])))
    return (
        _articles(spark, root)
        .where(ts.isNotNull() & (F.size(ts) > 0) & all_present)
        .select("item_id", "url", matches.cast("int").alias("match_count"))
    )


# ---------------------------------------------------------------- distinct-article analyses


def distinct_articles(articles: DataFrame) -> DataFrame:
    """One row per non-null url: the row with the smallest item_id."""
    return first_per_key(articles.where(F.col("url").isNotNull()), ["url"], [F.col("item_id").asc()])


def dated_articles(spark: SparkSession, root: str) -> DataFrame:
    arts = distinct_articles(_articles(spark, root))
    arts = arts.withColumn("time_published", parse_news_time("time_published"))
    return arts.where(F.col("time_published").isNotNull()).withColumn("event_date", utc_date("time_published"))


def ticker_daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and UTC day: distinct articles, mean score and relevance-weighted score."""
    arts = dated_articles(spark, root).select("url", "event_date", F.explode("ticker_sentiment").alias("e"))
    score = finite_double(F.col("e.ticker_sentiment_score"))
    rel = finite_double(F.col("e.relevance_score"))
    weighted = score.isNotNull() & rel.isNotNull() & (rel > 0)
    per_article = arts.groupBy(F.col("e.ticker").alias("ticker"), "event_date", "url").agg(
        F.sum(score).alias("s"),
        F.count(score).alias("n"),
        F.sum(F.when(weighted, score * rel)).alias("sw"),
        F.sum(F.when(weighted, rel)).alias("w"),
    )
    agg = per_article.groupBy("ticker", "event_date").agg(
        F.count(F.lit(1)).alias("articles"),
        F.sum("s").alias("s"),
        F.sum("n").alias("n"),
        F.sum("sw").alias("sw"),
        F.sum("w").alias("w"),
    )
    return agg.select(
        "ticker",
        "event_date",
        "articles",
        F.when(F.col("n") > 0, F.col("s") / F.col("n")).alias("avg_score"),
        F.when(F.col("w") > 0, F.col("sw") / F.col("w")).alias("weighted_score"),
    )


def topic_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per topic and UTC day: distinct articles listing it and their mean topic relevance."""
    arts = dated_articles(spark, root).select("url", "event_date", F.explode("topics").alias("e"))
    rel = finite_double(F.col("e.relevance_score"))
    per_article = arts.groupBy(F.col("e.topic").alias("topic"), "event_date", "url").agg(
        F.sum(rel).alias("s"), F.count(rel).alias("n")
    )
    agg = per_article.groupBy("topic", "event_date").agg(
        F.count(F.lit(1)).alias("articles"), F.sum("s").alias("s"), F.sum("n").alias("n")
    )
    return agg.select("topic", "event_date", "articles", F.when(F.col("n") > 0, F.col("s") / F.col("n")).alias("avg_relevance"))


def source_daily_article_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per source and UTC day: distinct articles and their mean overall sentiment."""
    return dated_articles(spark, root).groupBy("source", "event_date").agg(
        F.count(F.lit(1)).alias("articles"), F.avg("overall_sentiment_score").alias("avg_score")
    )


def news_label_check(spark: SparkSession, root: str) -> DataFrame:
    """Distinct articles whose sentiment label is missing or disagrees with the score bands."""
    arts = distinct_articles(_articles(spark, root)).where(F.col("overall_sentiment_score").isNotNull())
    arts = arts.withColumn("expected_label", news_label("overall_sentiment_score"))
    differs = F.col("overall_sentiment_label").isNull() | (
        normalise_label("overall_sentiment_label", True) != normalise_label("expected_label", True)
    )
    return arts.where(differs).select("url", "overall_sentiment_score", "overall_sentiment_label", "expected_label")


def news_ticker_pairs(spark: SparkSession, root: str) -> DataFrame:
    """How many distinct articles mention each unordered pair of different tickers.

    Pairs are generated inside each article's own (de-duplicated, sorted) ticker array, so the work
    per article is bounded by the number of tickers the provider tags it with; no join is used.
    """
    arts = distinct_articles(_articles(spark, root)).select(
        F.array_sort(F.array_distinct(F.filter(F.col("ticker_sentiment.ticker"), lambda t: t.isNotNull()))).alias("t")
    )
    idx = F.sequence(F.lit(0), F.size("t") - 1)
    pairs = F.flatten(
        F.transform(
            idx,
            lambda i: F.transform(
                F.slice("t", i + 2, F.greatest(F.size("t") - i - 1, F.lit(0))),
                lambda b: F.struct(F.get("t", i).alias("ticker_a"), b.alias("ticker_b")),
            ),
        )
    )
    exploded = arts.where(F.size("t") >= 2).select(F.explode(pairs).alias("p"))
    return exploded.groupBy(F.col("p.ticker_a").alias("ticker_a"), F.col("p.ticker_b").alias("ticker_b")).agg(
        F.count(F.lit(1)).alias("articles")
    )


#: Sketches of 2^14 buckets: small counts come out exact and large ones within one percent or so.
SKETCH_BITS = 14


def approx_distinct_articles_by_source_day(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct urls per source and UTC day, from HyperLogLog sketches."""
    arts = _articles(spark, root).select("source", "url", parse_news_time("time_published").alias("t"))
    arts = arts.where(F.col("url").isNotNull() & F.col("t").isNotNull())
    return arts.groupBy("source", utc_date("t").alias("event_date")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("url", SKETCH_BITS)).alias("est_articles")
    )


def approx_ticker_score_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of ticker sentiment per ticker; n is exact."""
    arts = distinct_articles(_articles(spark, root)).select(F.explode("ticker_sentiment").alias("e"))
    vals = arts.select(F.col("e.ticker").alias("ticker"), finite_double(F.col("e.ticker_sentiment_score")).alias("v"))
    vals = vals.where(F.col("v").isNotNull())
    q = vals.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("v", [0.5, 0.9], accuracy).alias("q")
    )
    return q.select("ticker", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def news_daily_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day: distinct articles and mean overall sentiment."""
    return dated_articles(spark, root).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("articles"), F.avg("overall_sentiment_score").alias("avg_score")
    )


def news_vs_gauge_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per day, mean news sentiment beside the day's last fear-and-greed reading."""
    from snapline.plans.gauge import daily_gauge_load, daily_last_reading

    news = news_daily_sentiment(spark, root)
    gauge = daily_last_reading(daily_gauge_load(spark, root)).select(
        "event_date", F.col("value").alias("gauge_value"), F.col("value_classification").alias("gauge_label")
    )
    return news.join(gauge, "event_date", "full_outer").select(
        "event_date", "articles", "avg_score", "gauge_value", "gauge_label"
    )


def news_gauge_lead_lag(spark: SparkSession, root: str, window_pairs: int = 30) -> DataFrame:
    """Rolling correlation between a day's mean news sentiment and the next day's gauge value.

    Pairs are days with a mean overall sentiment (distinct articles) whose following calendar
    day has a gauge reading with a value (the day's last reading). For each pair, ``correlation``
    is Pearson's r over the latest ``window_pairs`` pairs up to it, null with fewer than two pairs
    or no variance. Days are few (bounded by the calendar), so the ordered window runs over one
    small per-day table.
    """
    from snapline.plans.gauge import daily_gauge_load, daily_last_reading

    daily = news_daily_sentiment(spark, root).where(F.col("avg_score").isNotNull())
    gauge = daily_last_reading(daily_gauge_load(spark, root).where(F.col("value").isNotNull())).select(
        F.date_sub("event_date", 1).alias("event_date"), F.col("value").alias("next_gauge_value")
    )
    pairs = daily.join(gauge, "event_date").select("event_date", "avg_score", "next_gauge_value")
    w = Window.orderBy("event_date").rowsBetween(-(window_pairs - 1), Window.currentRow)
    r = correlation(F.col("avg_score"), F.col("next_gauge_value").cast("double"), w)
    n = F.count(F.lit(1)).over(w)
    return pairs.select(
        "event_date",
        "avg_score",
        "next_gauge_value",
        n.alias("pairs"),
        F.when((n >= 2) & ~F.isnan(r), r).alias("correlation"),
    )


# ---------------------------------------------------------------- watchlists


#: All subsets of so many tickers are looked up (1,023); of a longer set only its tickers and pairs are.
SMALL_SET = 10


def ticker_sets(articles: DataFrame) -> DataFrame:
    """(url, item_id, tickers) of every distinct article with a ticker: different tickers, sorted."""
    tickers = F.array_sort(F.array_distinct(F.filter(F.col("ticker_sentiment.ticker"), lambda t: t.isNotNull())))
    narrow = articles.select("url", "item_id", tickers.alias("tickers"))
    return distinct_articles(narrow).where(F.size("tickers") > 0)


def _subsets(tickers: Column) -> Column:
    """All subsets of a sorted array, each sorted."""
    start = F.array(F.array().cast("array<string>"))
    return F.aggregate(tickers, start, lambda found, t: F.concat(found, F.transform(found, lambda s: F.concat(s, F.array(t)))))


def _pairs(tickers: Column) -> Column:
    """Every ticker of a sorted array alone and with each later one."""
    return F.flatten(F.transform(tickers, lambda a: F.transform(F.filter(tickers, lambda b: b >= a), lambda b: F.array_distinct(F.array(a, b)))))


def watchlist_matches(articles: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Every article with each watchlist (list_id, tickers) whose tickers it all mentions.

    Articles with the same tickers are matched as one. A list is found by equality with a subset of an
    article's tickers, so the work grows with the matches and not with lists times articles. Sets of
    more than ``SMALL_SET`` tickers have too many subsets: they find lists by the two tickers that the
    fewest sets mention, and are then compared with them. Null tickers are ignored; lists without a
    ticker match nothing.
    """
    found = materialize(ticker_sets(articles).select("url", "tickers"))
    sets = materialize(found.select("tickers").distinct())
    wanted = F.array_sort(F.array_distinct(F.filter("tickers", lambda t: t.isNotNull())))
    lists = materialize(watchlists.select("list_id", wanted.alias("wanted")).where(F.size("wanted") > 0))

    small = sets.where(F.size("tickers") <= SMALL_SET).select("tickers", F.explode(_subsets(F.col("tickers"))).alias("wanted"))
    matches = small.join(lists, "wanted").select("tickers", "list_id", F.size("wanted").alias("list_size"))

    large = sets.where(F.size("tickers") > SMALL_SET)
    if not large.isEmpty():
        mentions = large.select(F.explode("tickers").alias("ticker")).groupBy("ticker").agg(F.count(F.lit(1)).alias("n"))
        # A list with a ticker that no large set mentions has nothing to look up there.
        known = lists.select("wanted").distinct().select("wanted", F.explode("wanted").alias("ticker")).join(mentions, "ticker")
        rarest = F.slice(F.array_sort(F.collect_list(F.struct("n", "ticker"))), 1, 2)["ticker"]
        keys = known.groupBy("wanted").agg(F.array_sort(rarest).alias("key"), F.count(F.lit(1)).alias("found")).where(F.col("found") == F.size("wanted"))
        candidates = large.select("tickers", F.explode(_pairs(F.col("tickers"))).alias("key")).join(keys, "key")
        covered = candidates.where(F.size(F.array_except("wanted", "tickers")) == 0).select("tickers", "wanted")
        matches = matches.unionByName(covered.join(lists, "wanted").select("tickers", "list_id", F.size("wanted").alias("list_size")))
    return matches.join(found, "tickers").select("list_id", "url", "list_size")
