"""Keyed de-duplication: one row per key, chosen by an explicit order.

Rows are ranked with ``row_number`` over a window partitioned by the key and only rank 1 is kept.
Spark plans this as a partial ``WindowGroupLimit`` before the shuffle, so every map task already
cuts each key down to one row: a key that holds a large share of all rows does not travel whole to
one task. Null keys form their own group (null equals null).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapline.session import materialize


def landing_order(
    modified_at: str = "modified_at", path: str = "path", doc_id: str = "doc_id", ordinal: str | None = "ordinal"
) -> list[Column]:
    """Latest landing first: greatest modified_at, then path, then document id; then array order."""
    order = [F.col(modified_at).desc(), F.col(path).desc(), F.col(doc_id).desc()]
    if ordinal:
        order.append(F.col(ordinal).asc())
    return order


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order``."""
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


#: So many repeated keys are sent to every task; with more, all rows are brought together by key.
FEW_KEYS = 2_000_000


def first_per_rare_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """The rows of ``first_per_key``, for wide rows whose keys seldom repeat.

    The keys alone are counted first. Rows whose key occurs once then stay where they are, so their
    texts are not shuffled; only the others are ranked. ``df`` is read again for that and must give the same rows.
    """
    key = F.xxhash64(*keys)
    # Keys with equal hashes are only taken for repeated ones; the ranking below tells them apart.
    repeated = materialize(df.groupBy(key.alias("_key")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_key"))
    if repeated.count() > FEW_KEYS:
        return first_per_key(df, keys, order)
    marked, repeated = df.withColumn("_key", key), F.broadcast(repeated)
    ranked = first_per_key(marked.join(repeated, "_key", "left_semi"), keys, order)
    return marked.join(repeated, "_key", "left_anti").unionByName(ranked).drop("_key")


def top_n(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group under ``order``, numbered 1..n in ``rank``.

    With no group this is a global cap; Spark then keeps the top rows per partition before a
    single final merge. Per group, a partial ``WindowGroupLimit`` trims each map task first.
    """
    if not group:
        capped = df.orderBy(*order).limit(n)
        w = Window.orderBy(*order)
    else:
        capped = df
        w = Window.partitionBy(*[F.col(g) for g in group]).orderBy(*order)
    ranked = capped.withColumn(rank, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank) <= n) if group else ranked


def latest_landing_wins(df: DataFrame, keys: Sequence[str], ordinal: str | None = "ordinal") -> DataFrame:
    """One row per key: the row from the latest landing, then the first in array order."""
    return first_per_key(df, keys, landing_order(ordinal=ordinal))


def null_safe_anti_join(new: DataFrame, existing: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``new`` whose key is not in ``existing``, comparing nulls as equal."""
    old = existing.select(*[F.col(k).alias(f"_old_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        c = new[k].eqNullSafe(old[f"_old_{k}"])
        cond = c if cond is None else cond & c
    return new.join(old, cond, "left_anti")
