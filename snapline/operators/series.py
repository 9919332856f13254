"""Ordered-series operators: neighbouring instants, runs of consecutive days.

Neighbours are found in two levels so that no step sorts a whole series in one task: instants are
ordered within their UTC day (a window partitioned by day), and the first and last instant of each
day are linked through a small per-day table whose size is bounded by the number of calendar days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def neighbour_instants(instants: DataFrame, col: str) -> DataFrame:
    """For distinct, non-null values of ``col``: columns ``prev_<col>`` and ``next_<col>``."""
    d = instants.select(col).where(F.col(col).isNotNull()).distinct().withColumn("_day", F.to_date(col))
    in_day = Window.partitionBy("_day").orderBy(col)
    d = d.withColumn("_prev", F.lag(col).over(in_day)).withColumn("_next", F.lead(col).over(in_day))
    days = d.groupBy("_day").agg(F.min(col).alias("_first"), F.max(col).alias("_last"))
    # One row per calendar day that has instants: small and bounded by the date span.
    across = Window.orderBy("_day")
    days = days.select(
        "_day",
        F.lag("_last").over(across).alias("_prev_day_last"),
        F.lead("_first").over(across).alias("_next_day_first"),
    )
    return d.join(days, "_day").select(
        col,
        F.coalesce("_prev", "_prev_day_last").alias(f"prev_{col}"),
        F.coalesce("_next", "_next_day_first").alias(f"next_{col}"),
    )


def day_runs(df: DataFrame, group: list[str], day: str, day_index: str | None = None) -> DataFrame:
    """Label maximal runs of consecutive days per group with ``run_id``.

    Consecutive means calendar-consecutive, or, with ``day_index``, consecutive in a supplied dense
    numbering of days (so that days without data are skipped rather than breaking a run). Rows must
    be unique per group and day.
    """
    idx = F.col(day_index) if day_index else F.datediff(F.col(day), F.lit("1970-01-01"))
    w = Window.partitionBy(*group).orderBy(day)
    return df.withColumn("run_id", idx - F.row_number().over(w))


def bursts(events: DataFrame, group: str, time: str, gap_seconds: int, values: dict[str, str]) -> DataFrame:
    """Runs of events of a group, each at most ``gap_seconds`` after the one before it.

    Returns ``burst_start``, ``burst_end`` and ``events`` per run, and for each of ``values`` (name to
    column) the mean of its non-null values. Events within one slot of the gap's length always belong together,
    so they are aggregated first; a group with a third of all events is then only as long as its slots.
    """
    micros = F.unix_micros(time)
    slot = F.floor(micros / F.lit(gap_seconds * 1_000_000)).alias("_slot")
    parts = [column for name, c in values.items() for column in (F.sum(c).alias(f"_sum_{name}"), F.count(c).alias(f"_n_{name}"))]
    slots = events.groupBy(group, slot).agg(F.min(time).alias("_start"), F.max(time).alias("_end"), F.count(F.lit(1)).alias("_events"), *parts)
    in_order = Window.partitionBy(group).orderBy("_slot")
    before = F.lag("_end").over(in_order)
    starts = before.isNull() | (F.unix_micros("_start") - F.unix_micros(before) > gap_seconds * 1_000_000)
    marked = slots.withColumn("_starts", starts.cast("int"))
    numbered = marked.withColumn("_run", F.sum("_starts").over(in_order))
    means = [F.try_divide(F.sum(f"_sum_{name}"), F.sum(f"_n_{name}")).alias(name) for name in values]
    return numbered.groupBy(group, "_run").agg(
        F.min("_start").alias("burst_start"), F.max("_end").alias("burst_end"), F.sum("_events").alias("events"), *means
    ).drop("_run")
