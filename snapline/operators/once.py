"""Expressions that must be evaluated once per row, however often their result is used."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add ``columns`` to ``df``, each computed once per row.

    Spark copies the expression of a projected column to every place that uses it, filters below the
    projection included. The result of a generator is not copied, so a costly expression (a parse, a
    rewrite of a whole text) is wrapped in a generator of one row.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))
