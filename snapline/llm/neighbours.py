"""Nearest neighbours of vectors by cross-polytope hashing.

Each table turns a unit vector with a fast pseudo-rotation (random signs and Hadamard transforms,
three times) and assigns it to the nearest signed axis. Queries also look at the next nearest axes.
The vectors and queries of an axis meet in cells of bounded size, where distances to the original
vectors are computed; each cell returns its nearest few, and these are merged for each query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.llm.common import read_table, stage

TABLES, PROBES = 10, 10
#: Vectors and queries of one cell; fuller axes are split.
CELL_VECTORS, CELL_QUERIES = 4096, 512


def _hadamard(x: np.ndarray) -> np.ndarray:
    size, half = x.shape[1], 1
    while half < size:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(x), size)
        half *= 2
    return x / np.sqrt(size)


def signed_axes(vectors: np.ndarray, table: int, probes: int = 1) -> np.ndarray:
    """The ``probes`` nearest signed axes of each vector after the table's rotation, nearest first."""
    size = 1 << max(0, vectors.shape[1] - 1).bit_length()
    turned = np.zeros((len(vectors), size))
    turned[:, : vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (3, size))
    for flip in signs:
        turned = _hadamard(turned * flip)
    both = np.concatenate([turned, -turned], axis=1)
    return np.argsort(-both, axis=1, kind="stable")[:, :probes]


def _usable(vectors: DataFrame) -> DataFrame:
    """(id, vector) of the vectors that can be compared: finite, not zero, and as long as most."""
    bad = F.exists("embedding", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    good = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda v: v != 0))
    sizes = good.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return good.where(F.size("embedding") == (sizes["size"] if sizes else 0)).select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))


def _axes(rows: DataFrame, tables: int, probes: int) -> DataFrame:
    """``rows`` with ``axes``: for each table the numbers of its ``probes`` nearest axes."""
    kind = rows.schema["vector"].dataType.simpleString()

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                vectors = np.stack(frame["vector"].to_numpy()).astype(float)
                width = 2 << max(0, vectors.shape[1] - 1).bit_length()
                found = [signed_axes(vectors, t, probes) + t * width for t in range(tables)]
                yield frame.assign(axes=list(np.concatenate(found, axis=1).astype(np.int32)))

    return rows.mapInPandas(find, f"id long, vector {kind}, axes array<int>")


def _nearest(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest vectors of each query, other than its own."""
    rows = []
    if len(queries) and len(vectors):
        vectors = vectors.sort_values("id")
        ids, all_ = vectors["id"].to_numpy(), np.stack(vectors["vector"].to_numpy()).astype(float)
        squares = (all_**2).sum(1)
        for query, vector in zip(queries["id"], queries["vector"]):
            vector = np.asarray(vector, float)
            rough = squares - 2 * (all_ @ vector)
            rough[ids == query] = np.inf
            few = min(k, len(rough)) - 1
            # The quick form rounds differently: take all that may be among the nearest, then be exact.
            slack = 1e-9 * (squares.max() + vector @ vector)
            near = np.flatnonzero((rough <= np.partition(rough, few)[few] + slack) & np.isfinite(rough))
            exact = np.sqrt(((all_[near] - vector) ** 2).sum(1))
            best = np.lexsort((ids[near], exact))[:k]
            rows += zip([query] * len(best), ids[near][best], exact[best])
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])


def _search(indexed: DataFrame, fill: pd.DataFrame, queries: DataFrame, k: int, tables: int, probes: int) -> DataFrame:
    """(query_id, vec_id, score) of the nearest vectors that share a probed axis with each query."""
    asked = stage(_axes(queries, tables, probes), "query-axes")
    load = asked.select(F.explode("axes").alias("axis")).groupBy("axis").count().toPandas()
    # Both tables have one entry for each axis, whatever the number of vectors.
    parts = {int(a): -(-int(n) // CELL_VECTORS) for a, n in zip(fill["axis"], fill["count"])}
    asks = {int(a): -(-int(n) // CELL_QUERIES) for a, n in zip(load["axis"], load["count"])}
    grid = queries.sparkSession.createDataFrame([(a, parts[a], asks[a]) for a in parts if a in asks], "axis int, parts int, asks int")
    grid = F.broadcast(grid)

    def cells(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one of its axis's ``own`` parts, for every one of the ``other`` parts."""
        placed = rows.select("id", "vector", F.explode("axes").alias("axis")).join(grid, "axis")
        mine = F.pmod(F.xxhash64("id"), F.col(own)).cast("int")
        return placed.select("id", "vector", "axis", mine.alias(own), F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))

    cell = ["axis", "parts", "asks"]
    met = cells(asked, "asks", "parts").groupBy(*cell).cogroup(cells(indexed, "parts", "asks").groupBy(*cell))
    return met.applyInPandas(lambda q, v: _nearest(q, v, k), "query_id long, vec_id long, score double")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest ``vectors`` found for each query.

    Both inputs have vec_id and embedding; a query's own id is no candidate. The score is the
    Euclidean distance in double precision; ties go to the smaller id. Queries that find fewer
    than ``k`` search all axes. Vectors that are null, zero or of a rare length, or hold null or
    non-finite components, take no part. An empty table gives an empty result.
    """
    columns = ["vec_id", "embedding"]
    usable = stage(_usable(vectors.select(columns)), "vectors")
    asking = stage(_usable(queries.select(columns)).dropDuplicates(["id"]), "queries")
    indexed = stage(_axes(usable, tables, 1), "vector-axes")
    fill = indexed.select(F.explode("axes").alias("axis")).groupBy("axis").count().toPandas()
    found = stage(_search(indexed, fill, asking, k, tables, probes).distinct(), "neighbours")
    enough = found.groupBy("query_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k)
    short = asking.join(enough, asking["id"] == enough["query_id"], "left_anti")
    if not short.isEmpty():
        width = 2 << max(0, len(short.first()["vector"]) - 1).bit_length()
        one_table = indexed.withColumn("axes", F.slice("axes", 1, 1))
        found = found.unionByName(_search(one_table, fill, short, k, 1, width)).distinct()
    # A query has at most k rows from each cell, so its list is short.
    ranked = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct("score", "vec_id"))), 1, k).alias("near"))
    return ranked.select("query_id", F.posexplode("near").alias("rank", "near")).select(
        "query_id", (F.col("rank") + 1).cast("int").alias("rank"), "near.vec_id", "near.score"
    )


def vector_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector, by id."""
    vectors = read_table(spark, root, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))
