"""Unnesting of landed payloads into flat rows.

Every flattener is a generator (``posexplode``) in a single projection, so scan, unnest and
projection fuse into one stage with no shuffle. Null and empty arrays give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapline.functions.timestamps import parse_iso_instant, parse_news_time

LINEAGE = ["doc_id", "path", "modified_at"]

# One flattened news element: a topic or a ticker, all fields as landed text.
NEWS_ELEMENT = (
    "struct<type:string,topic:string,topic_relevance_score:string,ticker:string,"
    "ticker_relevance_score:string,ticker_sentiment_score:string,ticker_sentiment_label:string>"
)

NEWS_ARTICLE_FIELDS = [
    "title",
    "url",
    "time_published",
    "summary",
    "source",
    "overall_sentiment_score",
    "overall_sentiment_label",
]


def index_snapshot_rows(docs: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per constituent of each index snapshot document whose data is not null.

    Keeps the parent's level, 24-hour change and raw update text beside each constituent.
    """
    extra = extra or []
    return docs.where(F.col("data").isNotNull()).select(
        *LINEAGE,
        *extra,
        F.col("data.value").alias("index_value"),
        F.col("data.value_24h_percentage_change").alias("percent_change_24h"),
        F.col("data.last_update").alias("last_update_text"),
        parse_iso_instant("data.last_update").alias("last_update"),
        F.posexplode("data.constituents").alias("ordinal", "c"),
    ).select(
        *LINEAGE,
        *extra,
        "ordinal",
        F.col("c.id").alias("id"),
        F.col("c.name").alias("name"),
        F.col("c.symbol").alias("symbol"),
        F.col("c.url").alias("url"),
        F.col("c.weight").alias("weight"),
        "index_value",
        "percent_change_24h",
        "last_update_text",
        "last_update",
    )


def index_history_rows(docs: DataFrame) -> DataFrame:
    """Two-level unnest of backfill runs: snapshots in ``data``, then their constituents."""
    snaps = docs.select(*LINEAGE, F.posexplode("data").alias("entry", "s"))
    return snaps.select(
        *LINEAGE,
        "entry",
        F.col("s.value").alias("index_value"),
        F.col("s.update_time").alias("update_time_text"),
        parse_iso_instant("s.update_time").alias("last_update"),
        F.posexplode("s.constituents").alias("ordinal", "c"),
    ).select(
        *LINEAGE,
        "entry",
        "ordinal",
        F.col("c.id").alias("id"),
        F.col("c.name").alias("name"),
        F.col("c.symbol").alias("symbol"),
        F.col("c.url").alias("url"),
        F.col("c.weight").alias("weight"),
        "index_value",
        "update_time_text",
        "last_update",
    )


def _topic_elements(topics: Column) -> Column:
    return F.transform(
        F.coalesce(topics, F.array().cast("array<struct<topic:string,relevance_score:string>>")),
        lambda t: F.struct(
            F.lit("topic").alias("type"),
            t["topic"].alias("topic"),
            t["relevance_score"].alias("topic_relevance_score"),
            F.lit(None).cast("string").alias("ticker"),
            F.lit(None).cast("string").alias("ticker_relevance_score"),
            F.lit(None).cast("string").alias("ticker_sentiment_score"),
            F.lit(None).cast("string").alias("ticker_sentiment_label"),
        ),
    )


def _ticker_elements(tickers: Column) -> Column:
    return F.transform(
        F.coalesce(
            tickers,
            F.array().cast(
                "array<struct<ticker:string,relevance_score:string,ticker_sentiment_score:string,"
                "ticker_sentiment_label:string>>"
            ),
        ),
        lambda t: F.struct(
            F.lit("ticker").alias("type"),
            F.lit(None).cast("string").alias("topic"),
            F.lit(None).cast("string").alias("topic_relevance_score"),
            t["ticker"].alias("ticker"),
            t["relevance_score"].alias("ticker_relevance_score"),
            t["ticker_sentiment_score"].alias("ticker_sentiment_score"),
            t["ticker_sentiment_label"].alias("ticker_sentiment_label"),
        ),
    )


def news_element_rows(
    articles: DataFrame, which: str = "both", keep: list[str] | None = None, zone_required: bool | None = None
) -> DataFrame:
    """Flatten articles into one row per topic and/or ticker element.

    ``which`` is 'topics', 'tickers' or 'both'. With 'both', an article gives its topic rows then its
    ticker rows (their sum, never their product) and ``ordinal`` runs over both. Article fields are
    kept as landed, plus ``time_published_text``; element fields stay text. With ``zone_required``
    set (True or False), ``time_published`` is parsed once per article, before the unnest.
    """
    keep = list(keep or [])
    if zone_required is not None:
        articles = articles.withColumn("_time", parse_news_time("time_published", zone_required))
        keep.append("_time")
    if which == "topics":
        elements = _topic_elements(F.col("topics"))
    elif which == "tickers":
        elements = _ticker_elements(F.col("ticker_sentiment"))
    else:
        elements = F.concat(_topic_elements(F.col("topics")), _ticker_elements(F.col("ticker_sentiment")))
    exploded = articles.select(
        *keep,
        *NEWS_ARTICLE_FIELDS,
        F.posexplode(elements).alias("ordinal", "e"),
    )
    out = exploded.select(
        *keep,
        "ordinal",
        *[c for c in NEWS_ARTICLE_FIELDS if c != "time_published"],
        F.col("time_published").alias("time_published_text"),
        F.col("e.*"),
    )
    if zone_required is not None:
        out = out.withColumnRenamed("_time", "time_published")
    return out

