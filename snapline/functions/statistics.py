"""Statistics of two columns that hold for any values."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F


def correlation(x: Column, y: Column, window: WindowSpec | None = None) -> Column:
    """Pearson's r of two columns without nulls, as an aggregate or over ``window``; null where either does not vary.

    ``corr`` divides by the spread, which is an error in ANSI mode when all values are equal.
    """
    parts = [F.covar_pop(x, y), F.stddev_pop(x), F.stddev_pop(y)]
    together, spread_x, spread_y = [part.over(window) for part in parts] if window else parts
    return F.try_divide(together, spread_x * spread_y)
