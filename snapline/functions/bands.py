"""Provider band rules for the fear-and-greed gauge and the news sentiment label."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Fear-and-greed labels by value band: 0-19, 20-39, 40-59, 60-79, 80-100.
GAUGE_BANDS = [
    (0, 19, "Extreme fear"),
    (20, 39, "Fear"),
    (40, 59, "Neutral"),
    (60, 79, "Greed"),
    (80, 100, "Extreme greed"),
]

# News sentiment labels by overall score: <= -0.35, <= -0.15, < 0.15, < 0.35, otherwise.
NEWS_LABELS = ["Bearish", "Somewhat-Bearish", "Neutral", "Somewhat-Bullish", "Bullish"]


def gauge_band(value: Column | str) -> Column:
    """The label a gauge value should carry; null outside 0-100."""
    v = _col(value)
    out = F.lit(None).cast("string")
    for lo, hi, label in reversed(GAUGE_BANDS):
        out = F.when((v >= lo) & (v <= hi), F.lit(label)).otherwise(out)
    return out


def news_label(score: Column | str) -> Column:
    """The label the provider's score bands give an overall sentiment score."""
    s = _col(score)
    return (
        F.when(s <= -0.35, F.lit(NEWS_LABELS[0]))
        .when(s <= -0.15, F.lit(NEWS_LABELS[1]))
        .when(s < 0.15, F.lit(NEWS_LABELS[2]))
        .when(s < 0.35, F.lit(NEWS_LABELS[3]))
        .when(s.isNotNull(), F.lit(NEWS_LABELS[4]))
    )


def normalise_label(label: Column | str, dash_underscore: bool = False) -> Column:
    """Lower-cased, trimmed label for comparisons; optionally '_' and '-' compare equal."""
    out = F.lower(F.trim(_col(label)))
    return F.replace(out, F.lit("_"), F.lit("-")) if dash_underscore else out
