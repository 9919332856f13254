"""As-of joins: for each time, the row of a series that stood before it or comes after it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def around(times: DataFrame, series: DataFrame, time: str, values: list[str]) -> DataFrame:
    """For each distinct value of ``time`` in ``times``: ``before`` and ``after``, structs of ``time`` and ``values``.

    ``before`` is the latest row of ``series`` earlier than the time, ``after`` the earliest one at or
    after it; null if there is none. ``series`` has one row per time; null times are left out.

    No pair of rows is formed. Times and series are put in order day by day, and a table with one row
    per day carries the nearest rows across days. Repeated times count once, so a moment at which very
    many rows fall costs no more than any other.
    """
    row = F.struct(F.col(time).alias(time), *values)
    asked = times.select(time).where(F.col(time).isNotNull()).distinct().select(time, F.lit(0).alias("_kind"), F.lit(None).alias("_row"))
    given = series.where(F.col(time).isNotNull()).select(time, F.lit(1).alias("_kind"), row.alias("_row"))
    ordered = asked.unionByName(given).withColumn("_day", F.to_date(time))
    # At equal times the question comes first, so a row at that very time is after it.
    day = Window.partitionBy("_day").orderBy(time, "_kind")
    found = ordered.select(
        time, "_kind", "_day",
        F.last("_row", ignorenulls=True).over(day.rowsBetween(Window.unboundedPreceding, 0)).alias("_before"),
        F.first("_row", ignorenulls=True).over(day.rowsBetween(0, Window.unboundedFollowing)).alias("_after"),
    ).where("_kind = 0")
    days = ordered.groupBy("_day").agg(F.min("_row").alias("_first"), F.max("_row").alias("_last"))
    across = Window.orderBy("_day")
    days = days.select(
        "_day",
        F.last("_last", ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"),
        F.first("_first", ignorenulls=True).over(across.rowsBetween(1, Window.unboundedFollowing)).alias("_later"),
    )
    return found.join(days, "_day").select(time, F.coalesce("_before", "_earlier").alias("before"), F.coalesce("_after", "_later").alias("after"))
