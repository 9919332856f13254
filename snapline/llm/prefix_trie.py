"""Prefix trie of conversations as hashed node tables.

Conversations that begin alike share nodes. A node is named by a digest of its turns, so the trie is
a table of digests. Its counts are grouped over all conversations; what has to be summed over whole
subtrees is summed in shards. A shard takes the paths of some conversations, gives each of their
distinct digests a slot with a minimal perfect hash, scatters the counts into flat arrays and adds
them up through an array of parent slots, deepest nodes first. Shards hold a bounded number of turns
and only their sums per digest meet again, so a turn or conversation that is everywhere is summed in
each shard first. Very long conversations are cut into stretches that meet through their totals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapline.llm.common import FREQUENT, WORD, stage

#: Turns per shard, about, and turns of a conversation that always share one.
SHARD_TURNS, STRETCH = 100_000, 10_000
PART_TURNS = 500_000


def _order(*more: str) -> list[Column]:
    return [F.col("turn").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in more]]


def numbered_turns(turns: DataFrame, *tie: str) -> DataFrame:
    """``turns`` with ``position``, counted from 1 in each ``conv_id`` by turn (null first) and ``tie``.

    Rows are dealt by range, so a conversation may lie in several parts; each part numbers its own
    rows, and the few conversations that cross a border are moved on by what lies before it.
    """
    order = _order(*tie)
    ranges = turns.repartitionByRange(max(1, turns.count() // PART_TURNS + 1), "conv_id", *order, F.monotonically_increasing_id())
    dealt = stage(ranges.withColumn("part", F.spark_partition_id()), "turn-parts")
    sizes = dealt.groupBy("conv_id", "part").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One conversation at most crosses each border between two parts.
    moved = sizes.withColumn("moved", F.sum("n").over(before)).where("moved > 0").drop("n")
    inside = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy(*order))
    placed = dealt.withColumn("inside", inside).join(F.broadcast(moved), ["conv_id", "part"], "left")
    return placed.withColumn("position", F.col("inside") + F.coalesce("moved", F.lit(0))).drop("inside", "moved", "part")


def _running_xor(turns: DataFrame, names: dict[str, Column]) -> DataFrame:
    """Add the exclusive or of each column over the turns of a conversation up to this one."""
    stretch = (F.col("depth") / STRETCH).cast("int")
    rows = turns.select("*", stretch.alias("stretch"), *[c.alias(f"own_{name}") for name, c in names.items()])
    within = Window.partitionBy("conv_id", "stretch").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    whole = rows.groupBy("conv_id", "stretch").agg(*[F.bit_xor(f"own_{n}").alias(n) for n in names])
    carried = whole.select("conv_id", "stretch", *[F.bit_xor(n).over(earlier).alias(f"before_{n}") for n in names]).where("stretch > 0")
    found = rows.select("*", *[F.bit_xor(f"own_{n}").over(within).alias(n) for n in names]).join(carried, ["conv_id", "stretch"], "left")
    return found.select(*turns.columns, "stretch", *[
        column for n in names for column in (
            F.col(n).bitwiseXOR(F.coalesce(f"before_{n}", F.lit(0))).alias(n),
            F.col(n).bitwiseXOR(F.coalesce(f"before_{n}", F.lit(0))).bitwiseXOR(F.col(f"own_{n}")).alias(f"parent_{n}"),
        )
    ])


def perfect_hash(keys: np.ndarray) -> list[np.ndarray]:
    """Levels of a minimal perfect hash for distinct (n, 2) ``keys``: slots by rank among the taken places.

    Each level hashes the keys that are left to as many places as there are keys. A key that has a
    place to itself stays there; the others go on to the next level.
    """
    levels, left = [], keys
    while len(left):
        place = _places(left, len(levels), len(left))
        alone = np.bincount(place, minlength=len(left)) == 1
        levels.append(alone)
        left = left[~alone[place]]
    return levels


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    mixed = keys[:, 0] * np.uint64(2 * level + 0x9E3779B97F4A7C15) ^ (keys[:, 1] + np.uint64(level))
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return ((mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)


def slots_of(levels: list[np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The slot of each of ``keys``; those that the hash was not made for get any slot, or -1."""
    slots, left, taken = np.full(len(keys), -1), np.arange(len(keys)), 0
    for level, alone in enumerate(levels):
        place = _places(keys[left], level, len(alone))
        rank = np.cumsum(alone) - 1
        here = alone[place]
        slots[left[here]] = taken + rank[place[here]]
        left, taken = left[~here], taken + int(alone.sum())
    return slots


def _keys(frame: pd.DataFrame, *columns: str) -> np.ndarray:
    return np.stack([frame[c].to_numpy(np.int64).view(np.uint64) for c in columns], axis=1)


def subtree_sums(frame: pd.DataFrame) -> pd.DataFrame:
    """Sums of ``leaves``, ``once`` and ``every`` over the subtree of each digest (a, b) of one shard."""
    keys, parents = _keys(frame, "a", "b"), _keys(frame, "parent_a", "parent_b")
    distinct, first = np.unique(keys, axis=0, return_index=True)
    levels = perfect_hash(distinct)
    slot = slots_of(levels, distinct)
    table = np.zeros_like(distinct)
    table[slot] = distinct
    if len(np.unique(slot)) != len(distinct):
        raise ValueError("two digests share a slot")
    # Flat arrays by slot: parents that are no nodes of this shard end the climb.
    parent, depth = np.full(len(distinct), -1), np.zeros(len(distinct), np.int64)
    up = slots_of(levels, parents[first])
    real = (up >= 0) & (table[up] == parents[first]).all(1) & frame["climbs"].to_numpy(bool)[first]
    parent[slot], depth[slot] = np.where(real, up, -1), frame["depth"].to_numpy()[first]
    sums = np.zeros((len(distinct), 3), np.int64)
    np.add.at(sums, slots_of(levels, keys), frame[["leaves", "once", "every"]].to_numpy(np.int64))
    order = np.argsort(-depth, kind="stable")
    for level in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        level = level[parent[level] >= 0]
        np.add.at(sums, parent[level], sums[level])
    a, b = table.view(np.int64).T
    return pd.DataFrame({"a": a, "b": b, "leaves": sums[:, 0], "once": sums[:, 1], "every": sums[:, 2]})


def _end_digests(paths: DataFrame) -> DataFrame:
    """(a, b, ends_sha256): the SHA-256 of the comma-joined ids of the conversations that end at a node.

    Ids are joined in parallel, range by range; a digest depends on all that came before, so the
    ranges of one node are then hashed one after the other, without being held together.
    """
    last = paths.groupBy("conv_id").agg(F.max_by(F.struct("a", "b"), "depth").alias("node")).select("node.*", "conv_id")
    ranges = stage(last.repartitionByRange("a", "b", "conv_id").withColumn("part", F.spark_partition_id()), "trie-ends")
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    joined = ranges.groupBy("a", "b", "part").agg(ids.alias("ids"))

    def digests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for frame in frames:
            found = []
            for a, b, ids in zip(frame["a"].tolist(), frame["b"].tolist(), frame["ids"]):
                if (a, b) == node:
                    digest.update(b",")
                else:
                    if node:
                        found.append((*node, digest.hexdigest()))
                    node, digest = (a, b), hashlib.sha256()
                digest.update(ids.encode())
            yield pd.DataFrame(found, columns=["a", "b", "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=["a", "b", "ends_sha256"])

    return joined.repartition("a", "b").sortWithinPartitions("a", "b", "part").mapInPandas(digests, "a long, b long, ends_sha256 string")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``. Parents with very many children are broadcast; there are fewer than ``FREQUENT``."""
    total = nodes.count()
    parents = nodes.where("n_children > 0").select(
        F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("depth").alias("above"), F.col("conv_id").alias("parent_conv_id"), "n_children"
    )
    crowded = F.col("n_children") * FREQUENT > total
    on = ["parent_a", "parent_b"]
    few = F.broadcast(parents.where(crowded).drop("n_children", "above"))
    found = nodes.where("depth > 0")
    rest = found.join(few, on, "left_anti").join(parents.where(~crowded).drop("n_children", "above"), on)
    root = nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return found.join(few, on).unionByName(rest).unionByName(root)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The prefix trie of all conversations, one row per distinct sequence of first turns.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may list further ids
    that have no turns. Turns are ordered by number, null first, then by role and a digest of the
    text; null roles and texts are empty, and repeated rows are repeated turns. Rows without a
    ``conv_id`` belong to no conversation and are left out; so are other columns. Without any
    conversation there is no node, not even the root.

    Returns per node the smallest member (``conv_id``), ``depth``, ``parent_conv_id``, members
    (``n_convs``), ``n_children``, childless nodes in the subtree (``n_leaves``), the words that a cache of
    shared prefixes saves in the subtree (``saved_tokens``) and a digest of the members that end here.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    short = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", role.alias("role"), F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit(1), role, text).alias("y"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    depths = numbered_turns(stage(short, "turn-digests"), "role", "x", "y").select("conv_id", F.col("position").alias("depth"), "x", "y", "words")
    ids = depths.select("conv_id").distinct()
    if conversations is not None:
        ids = ids.unionByName(conversations.select("conv_id").where("conv_id IS NOT NULL")).distinct()
    paths = _running_xor(depths, {"a": F.xxhash64("depth", "x", "y"), "b": F.xxhash64(F.lit(1), "depth", "x", "y")}).drop("x", "y")
    tops = ids.select("conv_id", F.lit(0).alias("depth"), F.lit(0).cast("long").alias("words"), F.lit(0).alias("stretch"), *[
        F.lit(0).cast("long").alias(c) for c in ("a", "parent_a", "b", "parent_b")
    ])
    paths = stage(tops.unionByName(paths), "trie-paths")

    same = [F.first(c).alias(c) for c in ("depth", "words", "parent_a", "parent_b")]
    nodes = stage(paths.groupBy("a", "b").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *same), "trie-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stage(nodes.join(children, ["a", "b"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long")), "trie-nodes")

    # Every path carries its words; what counts once per node is carried by its smallest member.
    stretch = (F.col("depth") / STRETCH).cast("int")
    place = ["conv_id", "stretch", "depth", "a", "b", "parent_a", "parent_b"]
    none = F.lit(0).cast("long")
    every = paths.select(*place, none.alias("leaves"), none.alias("once"), F.col("words").alias("every"))
    once = nodes.withColumn("stretch", stretch).select(*place, (F.col("n_children") == 0).cast("long").alias("leaves"), F.col("words").alias("once"), none.alias("every"))
    carried = every.unionByName(once)
    # The last node of a stretch also gets the totals of the conversation's further stretches.
    later = Window.partitionBy("conv_id").orderBy(F.col("stretch").desc()).rowsBetween(Window.unboundedPreceding, -1)
    sums = ("leaves", "once", "every")
    totals = carried.join(ids_with_stretches(paths), "conv_id", "left_semi").groupBy("conv_id", "stretch").agg(
        F.max_by(F.struct("depth", "a", "b", "parent_a", "parent_b"), "depth").alias("end"), *[F.sum(c).alias(c) for c in sums]
    )
    totals = totals.select("conv_id", "stretch", "end.*", *[F.sum(c).over(later).alias(c) for c in sums]).where("leaves IS NOT NULL")
    carried = carried.unionByName(totals).withColumn("climbs", (F.col("depth") % STRETCH) != 0)

    shards = max(1, paths.count() // SHARD_TURNS)
    shard = F.pmod(F.xxhash64("conv_id", "stretch"), F.lit(shards))
    added = carried.groupBy(shard.alias("shard")).applyInPandas(subtree_sums, "a long, b long, leaves long, once long, every long")
    added = added.groupBy("a", "b").agg(*[F.sum(c).alias(c) for c in sums])
    found = _with_parents(nodes).join(added, ["a", "b"]).join(_end_digests(paths), ["a", "b"], "left")
    return found.select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", F.col("leaves").alias("n_leaves"),
        (F.col("every") - F.col("once")).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
    )


def ids_with_stretches(paths: DataFrame) -> DataFrame:
    """The conversations that are longer than one stretch."""
    return paths.where((F.col("stretch") > 0)).select("conv_id").distinct()
