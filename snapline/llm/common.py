"""Helpers shared by the corpus operators: staged tables, ASCII text rules and text identities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.session import scratch_dir

#: The blanks that separate words and pad lines: space, tab, line feed, vertical tab, form feed, return.
BLANKS = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"

#: A key in more than one of so many rows is joined apart from the others.
FREQUENT = 1000


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Used where several branches read one intermediate result. The files outlive any executor, and
    the file sizes let Spark choose its joins.
    """
    path = scratch_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def having_keys(rows: DataFrame, keys: DataFrame, on: list[str], total: int) -> DataFrame:
    """The ``total`` rows whose ``on`` columns are in ``keys``, which has how often each occurs as ``n``.

    Keys that hold more than one row in ``FREQUENT`` are broadcast, so their rows stay where they
    are; there are never more than ``FREQUENT`` of them. The others meet their rows in a shuffle.
    """
    is_frequent = F.col("n") * FREQUENT > total
    frequent = F.broadcast(keys.where(is_frequent).select(*on))
    others = rows.join(frequent, on, "left_anti").join(keys.where(~is_frequent).select(*on), on, "left_semi")
    return rows.join(frequent, on, "left_semi").unionByName(others)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it was."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower())
    )


def digest(*values: Column) -> list[Column]:
    """A 128-bit digest as two longs; the leading constant gives the second one its own seed."""
    return [F.xxhash64(*values), F.xxhash64(F.lit(1), *values)]


def keyed(docs: DataFrame) -> DataFrame:
    """(doc, missing, text) of documents: the id, 0 where it is null, and whether it is.

    pandas turns integers beside a null into floats, which rounds large ids. Split in two columns they
    pass through Python as they are; ``with_ids`` puts them together again.
    """
    return docs.select(F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc"), F.col("doc_id").isNull().alias("missing"), "text")


def with_ids(rows: DataFrame) -> DataFrame:
    """``rows`` with ``doc_id`` first, in place of the columns ``doc`` and ``missing``."""
    rest = [c for c in rows.columns if c not in ("doc", "missing")]
    return rows.select(F.when(~F.col("missing"), F.col("doc")).alias("doc_id"), *rest)
