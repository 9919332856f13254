"""Removal of lines that many documents share, keeping each in the document with the largest id.

A line's key is the line without blanks at its ends and with A-Z in lower case. Only digests of
keys travel: they are range-partitioned and sorted by document and position, so each key's
occurrences stream past in order and its first one is kept. The outcome is a bitmap of dropped
lines per document, from which the text is rebuilt.

Keys so frequent that one task would get too many rows are found with a frequency sketch over all
lines (at most ``HEAVY_KEYS`` of them), counted with map-side aggregation and joined as a small
table; they never travel row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapline.llm.common import BLANKS, ascii_lower, digest, read_table, stage

HEAVY_KEYS = 1000


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _line_keys(docs: DataFrame, min_chars: int) -> DataFrame:
    """One row per line whose key is long enough: document, text digest, position, key digest."""
    lines = docs.select(
        F.col("doc_id").alias("doc"), F.xxhash64("text").alias("version"), F.posexplode(_lines(F.col("text"))).alias("pos", "line")
    )
    # Short lines leave before the costlier steps.
    trimmed = lines.where(F.char_length("line") >= min_chars).withColumn("line", F.btrim("line", F.lit(BLANKS)))
    long_enough = trimmed.where(F.char_length("line") >= min_chars)
    high, low = digest(ascii_lower(F.col("line")))
    return long_enough.select("doc", "version", "pos", high.alias("high"), low.alias("low"))


def dropped_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """(doc, version, pos) of every line that goes."""
    keys = stage(_line_keys(docs, min_chars), "line-keys")
    heavy = keys.agg(F.expr(f"approx_top_k(high, {HEAVY_KEYS}, {20 * HEAVY_KEYS})").alias("top")).select(
        F.explode("top.item").alias("high")
    )
    heavy = F.broadcast(stage(heavy, "heavy-lines"))

    # Frequent keys: documents are counted in two aggregation steps, both combined before shuffling.
    in_docs = keys.join(heavy, "high", "left_semi").groupBy("high", "low", "doc").agg(F.count(F.lit(1)).alias("n"))
    winners = (
        in_docs.groupBy("high", "low")
        .agg(F.count(F.lit(1)).alias("docs"), F.max("doc").alias("last"))
        .where(F.col("docs") >= min_docs)
    )
    heavy_drops = keys.join(F.broadcast(winners), ["high", "low"]).where(~F.col("doc").eqNullSafe(F.col("last")))

    # All others: range partitions, sorted by key, document and position, hold each key in one piece.
    ordered = (
        keys.join(heavy, "high", "left_anti")
        .repartitionByRange("high", "low")
        .sortWithinPartitions("high", "low", F.desc_nulls_last("doc"), "pos")
    )
    key = Window.partitionBy("high", "low")
    ranked = ordered.withColumn("nth_doc", F.dense_rank().over(key.orderBy(F.desc_nulls_last("doc"))))
    light_drops = ranked.withColumn("docs", F.max("nth_doc").over(key)).where(
        (F.col("docs") >= min_docs) & (F.col("nth_doc") > 1)
    )
    columns = ["doc", "version", "pos"]
    return heavy_drops.select(columns).unionByName(light_drops.select(columns))


def drop_bitmaps(drops: DataFrame) -> DataFrame:
    """Per document version, the dropped lines as 64-bit words up to the last word with a dropped line."""
    words = drops.groupBy("doc", "version", F.expr("cast(pos div 64 as int)").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, pos % 64)")).alias("bits")
    )
    packed = words.groupBy("doc", "version").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("sparse"), F.max("word").alias("last")
    )
    return packed.select("doc", "version", F.expr("transform(sequence(0, last), w -> coalesce(sparse[w], 0L))").alias("dropped"))


def dedupe_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    A key of at least ``min_chars`` code points that occurs in at least ``min_docs`` documents
    loses all its lines, except in the document with the largest ``doc_id``. A null or empty text
    is one empty line and comes back as an empty text. A null ``doc_id`` counts as the smallest
    id; rows that repeat a ``doc_id`` are one document. An empty table gives an empty result. All
    other columns are passed through.
    """
    bitmaps = drop_bitmaps(dropped_lines(docs, min_chars, min_docs))
    bitmaps = bitmaps.select(
        F.col("doc").alias("_bitmap_doc"), F.col("version").alias("_bitmap_version"), F.col("dropped").alias("_bitmap")
    ).hint("shuffle_hash")
    joined = docs.join(
        bitmaps,
        docs["doc_id"].eqNullSafe(F.col("_bitmap_doc")) & (F.xxhash64(docs["text"]) == F.col("_bitmap_version")),
        "left",
    )
    lines = _lines(docs["text"])
    kept = F.filter(lines, lambda _, i: F.expr("1L") != _bit(F.col("_bitmap"), i))
    others = [docs[c] for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    rebuilt = joined.select(
        *others,
        F.when(F.col("_bitmap").isNull(), F.coalesce(docs["text"], F.lit(""))).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.aggregate("_bitmap", F.lit(0).cast("long"), lambda n, w: n + F.bit_count(w)), F.lit(0)).cast("long").alias("n_dropped"),
    )
    return rebuilt.select(*docs.columns, *[c for c in ("n_lines", "n_dropped") if c not in docs.columns])


def _bit(bitmap: Column, i: Column) -> Column:
    word = F.coalesce(F.get(bitmap, F.floor(i / 64).cast("int")), F.lit(0).cast("long"))
    return F.getbit(word, i % 64).cast("long")


def line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Per document: lines before dropping, dropped lines and the SHA-256 of the text that stays."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return dedupe_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
