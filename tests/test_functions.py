"""Column functions on small invented values, including malformed ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from snapline.functions.bands import gauge_band, news_label, normalise_label
from snapline.functions.statistics import correlation
from snapline.functions.text import accounting_number, decode_entities, finite_double, join_distinct
from snapline.functions.timestamps import (
    date_after,
    epoch_nanos_to_timestamp,
    epoch_seconds_to_timestamp,
    parse_iso_instant,
    parse_news_time,
)

UTC = dt.timezone.utc


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).collect()[0]["out"]


def ts(*a):
    return dt.datetime(*a)


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-06-03T06:45:00Z", ts(2024, 6, 3, 6, 45)),
        ("2024-06-03 06:45:00", ts(2024, 6, 3, 6, 45)),
        ("2024-06-03T06:45:00.123Z", ts(2024, 6, 3, 6, 45, 0, 123000)),
        ("2024-06-03T06:45:00.1239Z", ts(2024, 6, 3, 6, 45, 0, 123000)),
        ("2024-06-03T06:45:00.999999999Z", ts(2024, 6, 3, 6, 45, 0, 999000)),
        ("2024-06-03T06:45:00.5+02:00", ts(2024, 6, 3, 4, 45, 0, 500000)),
        ("2024-06-03T06:45:00-05:30", ts(2024, 6, 3, 12, 15)),
        ("2024-02-30T06:45:00Z", None),
        ("2024-06-03T24:00:00Z", None),
        ("31/01/2025 23:15", None),
        ("2024-06-03", None),
        ("2024-06-03T06:45:00.Z", None),
        (" 2024-06-03T06:45:00Z", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_iso_instant(spark, text, expected):
    assert one(spark, parse_iso_instant("v"), text) == expected


def test_parse_iso_does_not_depend_on_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2024-06-03T06:45:00Z",), ("2024-06-03 06:45:00",)], "v string")
        got = df.select(F.unix_seconds(parse_iso_instant("v")).alias("s")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.s for r in got] == [1717397100, 1717397100]


@pytest.mark.parametrize(
    "text, zone_required, expected",
    [
        ("20240301T101500", True, ts(2024, 3, 1, 10, 15)),
        ("20240301T101500", False, ts(2024, 3, 1, 10, 15)),
        ("2024-03-01T10:15:00Z", True, ts(2024, 3, 1, 10, 15)),
        ("2024-03-01T10:15:00", True, None),
        ("2024-03-01T10:15:00", False, ts(2024, 3, 1, 10, 15)),
        ("20240399T101500", True, None),
        ("20240301 101500", True, None),
        ("n/a", True, None),
    ],
)
def test_parse_news_time(spark, text, zone_required, expected):
    assert one(spark, parse_news_time("v", zone_required), text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("1709251200", ts(2024, 3, 1)),
        ("0", ts(1970, 1, 1)),
        ("1709251200.5", ts(2024, 3, 1, 0, 0, 0, 500000)),
        ("abc", None),
        ("", None),
        (None, None),
    ],
)
def test_epoch_seconds(spark, text, expected):
    assert one(spark, epoch_seconds_to_timestamp("v"), text) == expected


def test_epoch_nanos_exact_for_every_microsecond(spark):
    base = 1_717_397_100_123_456_000
    rows = [(base + i * 1_000 + j,) for i in range(0, 2000, 7) for j in (0, 999)]
    df = spark.createDataFrame(rows, "v long").select("v", F.unix_micros(epoch_nanos_to_timestamp("v")).alias("us"))
    for r in df.collect():
        assert r.us == r.v // 1000


def test_epoch_nanos_floors_negative_values(spark):
    assert one(spark, F.unix_micros(epoch_nanos_to_timestamp("v")), -1, "v long") == -1


@pytest.mark.parametrize(
    "text, expected",
    [("0.25", 0.25), ("-1e-3", -0.001), (" 0.5 ", 0.5), ("", None), ("NaN", None), ("n/a", None), ("Infinity", None), ("1e999", None), ("-1e999", None), (None, None)],
)
def test_finite_double(spark, text, expected):
    assert one(spark, finite_double("v"), text) == expected


@pytest.mark.parametrize(
    "arr, expected",
    [(["b", "a", None, "b"], "b,a"), (None, ""), ([], ""), (["x"], "x"), (["B", "b", "B"], "B,b"), ([None], "")],
)
def test_join_distinct(spark, arr, expected):
    assert one(spark, join_distinct("v"), arr, "v array<string>") == expected


@pytest.mark.parametrize(
    "text, expected",
    [
        ("(95.1)", Decimal("-95.1")),
        ("1,045.0", Decimal("1045.0")),
        ("-", None),
        (" 36.9 ", Decimal("36.9")),
        ("-12.5", Decimal("-12.5")),
        ("( 7.2 )", Decimal("-7.2")),
        ("", None),
        ("abc", None),
        (None, None),
    ],
)
def test_accounting_number(spark, text, expected):
    assert one(spark, accounting_number("v"), text) == expected


def test_decode_entities(spark):
    assert one(spark, decode_entities("v"), "Flows &amp; totals &lt;b&gt; &amp;lt;") == "Flows & totals <b> &lt;"


@pytest.mark.parametrize(
    "value, label",
    [(0, "Extreme fear"), (19, "Extreme fear"), (20, "Fear"), (39, "Fear"), (40, "Neutral"), (59, "Neutral"),
     (60, "Greed"), (79, "Greed"), (80, "Extreme greed"), (100, "Extreme greed"), (101, None), (-1, None), (None, None)],
)
def test_gauge_band(spark, value, label):
    assert one(spark, gauge_band("v"), value, "v int") == label


@pytest.mark.parametrize(
    "score, label",
    [(-0.35, "Bearish"), (-0.3499, "Somewhat-Bearish"), (-0.15, "Somewhat-Bearish"), (-0.1499, "Neutral"),
     (0.1499, "Neutral"), (0.15, "Somewhat-Bullish"), (0.3499, "Somewhat-Bullish"), (0.35, "Bullish"), (None, None)],
)
def test_news_label(spark, score, label):
    assert one(spark, news_label("v"), score, "v double") == label


def test_normalise_label_treats_underscore_as_dash(spark):
    assert one(spark, normalise_label("v", True), " Somewhat_Bullish ") == "somewhat-bullish"


@pytest.mark.parametrize(
    "path, expected",
    [
        ("s3a://b/index/daily/2024/06/03/index_daily_2024-06-03T0645_72953a.json", dt.date(2024, 6, 3)),
        ("s3a://b/index_daily_2024-06-03/other.json", None),
        ("index_daily_2024-13-03T0645.json", None),
        ("nothing.json", None),
    ],
)
def test_date_after(spark, path, expected):
    assert one(spark, date_after("v", "index_daily_"), path) == expected


def test_correlation_is_null_where_a_column_does_not_vary(spark):
    rows = spark.createDataFrame([(1, 0.1, 5.0), (2, 0.2, 5.0), (3, 0.3, 5.0), (4, 0.1, 7.0), (5, 0.5, 1.0)], "i int, x double, y double")
    latest = Window.orderBy("i").rowsBetween(-1, 0)
    found = [r["r"] for r in rows.select("i", correlation(F.col("x"), F.col("y"), latest).alias("r")).orderBy("i").collect()]
    assert found[:3] == [None] * 3 and found[3:] == [pytest.approx(-1), pytest.approx(-1)]
    assert rows.where("i <= 3").select(correlation(F.col("x"), F.col("y")).alias("r")).first()["r"] is None
    assert rows.select((correlation(F.col("x"), F.col("y")) - F.corr("x", "y")).alias("d")).first()["d"] == pytest.approx(0)
