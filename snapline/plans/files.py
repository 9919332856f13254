"""Landed files across feeds: manifest, newest file per feed, backfill selection, load validation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.functions.timestamps import base_name
from snapline.sources.landed import read_landed
from snapline.sources.payloads import asset_rejection, gauge_rejection, with_envelope

# Feed name of each landing table that holds whole landed documents, with its id column.
FEEDS = [
    ("index", "index_docs", "doc_id"),
    ("index_history", "index_history_docs", "doc_id"),
    ("gauge", "gauge_docs", "doc_id"),
    ("news", "news_pages", "page_id"),
    ("categories", "category_docs", "doc_id"),
    ("assets", "asset_docs", "doc_id"),
    ("funds", "fund_docs", "doc_id"),
]


def file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every landed document of every feed with its path and modification time."""
    parts = [
        read_landed(spark, root, table).select(
            F.lit(feed).alias("feed"), F.col(id_col).alias("doc_id"), "path", F.col("modified_at").alias("modificationTime")
        )
        for feed, table, id_col in FEEDS
    ]
    return reduce(DataFrame.unionByName, parts)


def list_files(spark: SparkSession, folder: str, glob: str = "*.parquet") -> DataFrame:
    """List a storage folder's files with path and modification time, without reading contents."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .load(folder)
        .select("path", "modificationTime")
    )


def newest_per_feed(manifest: DataFrame) -> DataFrame:
    """Newest file per feed: greatest modification time, then greater path, then greater id.

    A grouped max over a struct is aggregated partially on every map task, so a feed with most of
    the files is reduced before the shuffle.
    """
    best = manifest.groupBy("feed").agg(F.max(F.struct("modificationTime", "path", "doc_id")).alias("m"))
    return best.select("feed", "m.doc_id", "m.path", "m.modificationTime")


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest landed file of each feed; content is not inspected."""
    return newest_per_feed(file_manifest(spark, root))


def select_backfill_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed backfill files: JSON files whose base name contains 'historical'."""
    name = base_name("path")
    return (
        file_manifest(spark, root)
        .where(name.contains("historical") & name.endswith(".json"))
        .select("feed", "doc_id", "path")
    )


def validate_payload_shape(spark: SparkSession, root: str) -> DataFrame:
    """Landed documents that must not be loaded, each with the first failing check as reason."""
    ec = F.coalesce(F.col("status.error_code"), F.lit(""))

    def docs(table: str) -> DataFrame:
        return read_landed(spark, root, table)

    def structured(table: str, feed: str) -> DataFrame:
        d = docs(table)
        reason = F.when(ec != "0", F.lit("error_envelope")).when(F.col("data").isNull(), F.lit("missing_data"))
        return d.select(F.lit(feed).alias("feed"), "doc_id", reason.alias("reject_reason"))

    def text(table: str, feed: str, rule) -> DataFrame:
        env = with_envelope(docs(table))
        reason = rule(F.col("data_shape"), F.col("error_code"), F.col("is_json"))
        return env.select(F.lit(feed).alias("feed"), "doc_id", reason.alias("reject_reason"))

    news = docs("news_pages").select(
        F.lit("news").alias("feed"),
        F.col("page_id").alias("doc_id"),
        F.when(F.col("envelope_key").isNull(), F.lit("error_envelope")).alias("reject_reason"),
    )
    funds = docs("fund_docs").select(
        F.lit("funds").alias("feed"), "doc_id", F.when(F.col("data").isNull(), F.lit("missing_data")).alias("reject_reason")
    )
    parts = [
        structured("index_docs", "index"),
        text("gauge_docs", "gauge", gauge_rejection),
        news,
        structured("category_docs", "categories"),
        text("asset_docs", "assets", asset_rejection),
        funds,
    ]
    return reduce(DataFrame.unionByName, parts).where(F.col("reject_reason").isNotNull())


def timestamp_parse_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct raw event-time text across the feeds and the UTC instant it converts to."""
    from snapline.functions.timestamps import parse_any_event_time

    texts = [
        read_landed(spark, root, "index_docs").select(F.col("data.last_update").alias("raw")),
        read_landed(spark, root, "index_history_docs").select(F.explode("data.update_time").alias("raw")),
        read_landed(spark, root, "category_docs").select(F.explode("data.last_updated").alias("raw")),
        read_landed(spark, root, "news_articles").select(F.col("time_published").alias("raw")),
    ]
    raw = reduce(DataFrame.unionByName, texts).where(F.col("raw").isNotNull()).distinct()
    parsed = parse_any_event_time("raw")
    return raw.select("raw", parsed.alias("parsed"), parsed.isNotNull().alias("ok"))
