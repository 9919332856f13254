"""Fear-and-greed gauge: raw JSON bodies of two shapes to the ``sentiment_gauge`` table.

A latest-reading response carries one object with an ISO ``update_time``; a history response
carries a list with epoch seconds in ``timestamp``. Both share one folder, so the body is kept as
text and its payload is read as a list of records, a lone object being a list of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapline.functions.bands import gauge_band, normalise_label
from snapline.functions.timestamps import epoch_seconds_to_timestamp, parse_iso_instant, utc_date
from snapline.operators.dedup import latest_landing_wins, top_n
from snapline.sources.landed import read_landed
from snapline.sources.payloads import gauge_records, gauge_rejection, payload_elements, with_envelope

GAUGE_COLUMNS = ["value", "value_classification", "update_time"]
LINEAGE = ["doc_id", "path", "modified_at"]


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_landed(spark, root, "gauge_docs")


def gauge_payload_scan(spark: SparkSession, root: str) -> DataFrame:
    """Envelope and payload shape of each landed gauge body."""
    env = with_envelope(_docs(spark, root))
    count = (
        F.when(~F.col("is_json"), F.lit(None).cast("int"))
        .when(F.col("data_shape") == "object", F.lit(1))
        .when(F.col("data_shape") == "array", F.size(payload_elements()))
        .otherwise(F.lit(0))
    )
    return env.select("doc_id", "is_json", "data_shape", "error_code", count.cast("int").alias("record_count"))


def object_or_list_records(spark: SparkSession, root: str) -> DataFrame:
    """One row per reading record of either payload shape, fields as raw text."""
    recs = gauge_records(with_envelope(_docs(spark, root)), ["doc_id"])
    return recs.select("doc_id", F.col("ordinal").cast("int"), "value", "value_classification", "update_time", "timestamp")


def rejected(docs: DataFrame) -> DataFrame:
    """Quarantine rows for whole documents: unparseable, error and data-less bodies."""
    env = with_envelope(docs)
    reason = gauge_rejection(F.col("data_shape"), F.col("error_code"), F.col("is_json"))
    return env.select("doc_id", "path", "modified_at", reason.alias("reject_reason")).where(
        F.col("reject_reason").isNotNull()
    )


def reading_rows(docs: DataFrame) -> DataFrame:
    """Typed readings of loadable documents, with lineage and ``update_time`` (null if unusable)."""
    env = with_envelope(docs)
    ok = env.where(gauge_rejection(F.col("data_shape"), F.col("error_code"), F.col("is_json")).isNull())
    recs = gauge_records(ok, LINEAGE)
    time = F.when(F.col("update_time").isNotNull(), parse_iso_instant("update_time")).otherwise(
        epoch_seconds_to_timestamp("timestamp")
    )
    return recs.select(
        *LINEAGE,
        "ordinal",
        "value",
        "value_classification",
        F.col("update_time").alias("update_time_text"),
        F.col("timestamp").alias("timestamp_text"),
        time.alias("update_time"),
    )


def rejected_records(docs: DataFrame) -> DataFrame:
    """Quarantine rows for single records whose time is missing or unparseable."""
    return reading_rows(docs).where(F.col("update_time").isNull()).select(
        *LINEAGE, "ordinal", "update_time_text", "timestamp_text", F.lit("bad_time").alias("reject_reason")
    )


def readings_from_docs(docs: DataFrame, keep_lineage: bool = False) -> DataFrame:
    rows = reading_rows(docs).where(F.col("update_time").isNotNull())
    best = latest_landing_wins(rows, ["update_time"])
    return best if keep_lineage else best.select(*GAUGE_COLUMNS)


def daily_gauge_load(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse rows of ``sentiment_gauge``: one per reading time, latest landing winning."""
    return readings_from_docs(_docs(spark, root))


def history_rows(docs: DataFrame) -> DataFrame:
    """Records of history-list bodies with their epoch ``timestamp`` as ``update_time``."""
    env = with_envelope(docs).where(F.col("data_shape") == "array")
    recs = gauge_records(env, LINEAGE)
    return recs.select(
        *LINEAGE,
        "ordinal",
        epoch_seconds_to_timestamp("timestamp").alias("update_time"),
        "value",
        "value_classification",
    ).where(F.col("update_time").isNotNull())


def history_readings(docs: DataFrame, keep_lineage: bool = False) -> DataFrame:
    """Readings of history lists, one per time, latest landing winning."""
    best = latest_landing_wins(history_rows(docs), ["update_time"])
    return best if keep_lineage else best.select("update_time", "value", "value_classification")


def gauge_backfill_load(spark: SparkSession, root: str) -> DataFrame:
    """History lists as ``sentiment_gauge`` rows, one per day, latest landing winning."""
    return history_readings(_docs(spark, root))


def gauge_newest_n(spark: SparkSession, root: str, n: int = 500) -> DataFrame:
    """The newest n readings, rank 1 the newest: the cap the history request applies."""
    newest = top_n(daily_gauge_load(spark, root), [], [F.col("update_time").desc()], n)
    return newest.select("rank", "update_time", "value", "value_classification")


def gauge_label_check(spark: SparkSession, root: str) -> DataFrame:
    """Readings whose label is missing or disagrees with the value bands."""
    rows = daily_gauge_load(spark, root).where(F.col("value").isNotNull())
    rows = rows.withColumn("expected_label", gauge_band("value"))
    differs = (
        F.col("value_classification").isNull()
        | F.col("expected_label").isNull()
        | (normalise_label("value_classification") != normalise_label("expected_label"))
    )
    return rows.where(differs).select("update_time", "value", "value_classification", "expected_label")


def daily_last_reading(readings: DataFrame) -> DataFrame:
    """Per UTC date, the reading with the greatest update_time."""
    return readings.groupBy(utc_date("update_time").alias("event_date")).agg(
        F.max("update_time").alias("update_time"),
        F.max_by("value", "update_time").alias("value"),
        F.max_by("value_classification", "update_time").alias("value_classification"),
        F.count(F.lit(1)).alias("readings"),
    )


def gauge_regime_runs(spark: SparkSession, root: str) -> DataFrame:
    """Runs of calendar-consecutive days whose last reading falls in the same band."""
    days = daily_last_reading(daily_gauge_load(spark, root).where(F.col("value").isNotNull()))
    days = days.select("event_date", "value", gauge_band("value").alias("band"))
    w = Window.partitionBy("band").orderBy("event_date")
    runs = days.withColumn("run_id", F.datediff("event_date", F.lit("1970-01-01")) - F.row_number().over(w))
    return runs.groupBy("band", "run_id").agg(
        F.min("event_date").alias("run_start"),
        F.max("event_date").alias("run_end"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.avg("value").alias("avg_value"),
    ).select("run_start", "run_end", "band", "days", "avg_value")
