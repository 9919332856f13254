"""Near-duplicate groups by SimHash fingerprints, found with the generalised pigeonhole principle.

Fingerprints that differ in at most two bits are linked. The 64 bits are put into four groups of
correlated bits. Each fingerprint gives every group a threshold of its own: -1 skips the group, 0
looks for equal values and 1 also for values one bit away. If the thresholds add up to two minus
the number of groups plus one, every partner within two bits agrees with at least one group within
its threshold. Dynamic programming picks the thresholds with the fewest expected candidates, which
are read from exact counts of all group values (65,536 a group, whatever the data size).

A fingerprint in a crowd, for which every choice gives more candidates than it has neighbours one
bit away, meets others at those neighbours instead: all fingerprints that share one differ by two
bits at most, so one link each to the smallest of them connects the crowd without listing its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.llm.common import read_table, stage
from snapline.llm.components import connected_components

BITS, GROUPS, MAX_DISTANCE = 64, 4, 2
WIDTH = BITS // GROUPS
SEED = 42
ONE = np.uint64(1)
#: Rows hashed at once, which bounds the memory a long text takes.
CHUNK = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The SimHash of one text: a bit is set if over half of the shingles' hashes have it set.

    Shingles are runs of words in lower case (A-Z only), repeats included. A text with fewer words
    is one shingle; a text without words, or null, gives zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    total = len(words) - size + 1
    ones = np.zeros(BITS, np.int64)
    for at in range(0, total, CHUNK):
        to = min(total, at + CHUNK)
        spans = zip(starts[at:to].tolist(), ends[at + size - 1 : to + size - 1].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """The fingerprint of each text as a signed long."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def _bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _correlated_groups(prints: DataFrame) -> list[list[int]]:
    """The 64 bit positions in four equal groups, each grown from its most correlated bits."""

    def together(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS + 1, BITS + 1), np.int64)
        for frame in frames:
            for at in range(0, len(frame), CHUNK):
                bits = _bits(frame["print"].to_numpy()[at : at + CHUNK])
                bits = np.hstack([bits, np.ones((len(bits), 1), np.uint8)]).astype(np.float32)
                total += (bits.T @ bits).astype(np.int64)
        yield pd.DataFrame({"i": range(BITS + 1), "row": list(total)})

    rows = prints.select("print").mapInPandas(together, "i int, row array<long>").groupBy("i")
    sums = rows.agg(*[F.sum(F.col("row")[j]).alias(str(j)) for j in range(BITS + 1)]).collect()
    both = np.zeros((BITS + 1, BITS + 1))
    for row in sums:
        both[row[0]] = row[1:]
    n = max(both[BITS, BITS], 1)
    mean = both[BITS, :BITS] / n
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    linked = np.abs((both[:BITS, :BITS] / n - np.outer(mean, mean)) / np.outer(spread, spread))
    np.fill_diagonal(linked, 0)
    left, groups = list(range(BITS)), []
    while left:
        group = [max(left, key=lambda i: linked[i, left].max())]
        left.remove(group[0])
        while len(group) < WIDTH:
            group.append(max(left, key=lambda i: linked[i, group].sum()))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def _project(values: np.ndarray, groups: list[list[int]]) -> np.ndarray:
    """The value of each bit group: an array of one row per fingerprint."""
    bits = _bits(values)
    return np.stack([bits[:, g].astype(np.int32) @ (1 << np.arange(WIDTH, dtype=np.int32)) for g in groups], axis=1)


def _value_counts(prints: DataFrame, groups: list[list[int]]) -> np.ndarray:
    """How many fingerprints have each value of each bit group."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(GROUPS << WIDTH, np.int64)
        for frame in frames:
            values = _project(frame["print"].to_numpy(), groups) + (np.arange(GROUPS, dtype=np.int32) << WIDTH)
            total += np.bincount(values.ravel(), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"value": seen, "n": total[seen]})

    summed = prints.select("print").mapInPandas(count, "value long, n long").groupBy("value").agg(F.sum("n").alias("n"))
    table = summed.toArrow()
    counts = np.zeros(GROUPS << WIDTH, np.int64)
    counts[table["value"].to_numpy()] = table["n"].to_numpy()
    return counts.reshape(GROUPS, 1 << WIDTH)


def allocate_thresholds(costs: np.ndarray, total: int) -> tuple[np.ndarray, np.ndarray]:
    """The cheapest thresholds per fingerprint that add up to ``total``, and their cost.

    ``costs[f, g, t + 1]`` is the cost of threshold ``t`` for group ``g`` of fingerprint ``f``.
    """
    n, groups, levels = costs.shape
    goal = total + groups
    best = np.full((n, goal + 1), np.inf)
    best[:, 0] = 0
    choice = np.zeros((n, groups, goal + 1), np.int8)
    for g in range(groups):
        following = np.full_like(best, np.inf)
        for level in range(min(levels, goal + 1)):
            offer = best[:, : goal + 1 - level] + costs[:, g, level, None]
            better = offer < following[:, level:]
            following[:, level:][better] = offer[better]
            choice[:, g, level:][better] = level
        best = following
    thresholds, rest = np.zeros((n, groups), np.int8), np.full(n, goal)
    for g in reversed(range(groups)):
        level = choice[np.arange(n), g, rest]
        thresholds[:, g] = level - 1
        rest = rest - level
    return thresholds, best[:, goal]


def near_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) between the ``root`` ids of distinct fingerprints ``print`` at most two bits apart.

    Outside crowds every link is listed; within one, enough links to connect it.
    """
    groups = _correlated_groups(prints)
    counts = _value_counts(prints, groups)
    flips = 1 << np.arange(WIDTH)
    values = np.arange(1 << WIDTH)
    around = counts + sum(counts[:, values ^ f] for f in flips)
    # Skip: free. Equal: one probe and its candidates. One bit away: a probe for each value around.
    table = prints.sparkSession.sparkContext.broadcast(np.stack([np.zeros_like(counts), counts + 1, around + WIDTH + 1], axis=2))
    crowd = BITS + 1

    def probes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        costs = table.value
        for frame in frames:
            for at in range(0, len(frame), CHUNK // 4):
                part = frame.iloc[at : at + CHUNK // 4]
                print_, root = part["print"].to_numpy(), part["root"].to_numpy()
                value = _project(print_, groups)
                thresholds, cost = allocate_thresholds(
                    np.stack([costs[g, value[:, g]] for g in range(GROUPS)], axis=1).astype(float), MAX_DISTANCE - GROUPS + 1
                )
                alone = cost <= crowd
                for g in range(GROUPS):
                    for level, changes in ((0, [0]), (1, [0, *flips])):
                        rows = alone & (thresholds[:, g] == level)
                        for change in changes if rows.any() else ():
                            yield pd.DataFrame({"kind": g, "value": (value[rows, g] ^ change).astype("int64"), "print": print_[rows], "root": root[rows]})
                if not alone.all():
                    for change in (0, *(ONE << np.arange(BITS, dtype=np.uint64)).view(np.int64)):
                        yield pd.DataFrame({"kind": GROUPS, "value": print_[~alone] ^ change, "print": print_[~alone], "root": root[~alone]})

    def index(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        equal = table.value[:, :, 1] - 1
        for frame in frames:
            value = _project(frame["print"].to_numpy(), groups)
            for g in range(GROUPS):
                # No probe goes to values with more fingerprints than this.
                rows = equal[g, value[:, g]] <= crowd
                yield pd.DataFrame({"kind": g, "value": value[rows, g].astype("int64"), "other": frame["print"][rows], "other_root": frame["root"][rows]})

    schema = "kind int, value long, print long, root long"
    probe = stage(prints.mapInPandas(probes, schema), "simhash-probes")
    indexed = prints.mapInPandas(index, "kind int, value long, other long, other_root long")
    found = probe.where(F.col("kind") < GROUPS).join(indexed, ["kind", "value"]).where(
        (F.col("print") != F.col("other")) & (F.bit_count(F.col("print").bitwiseXOR(F.col("other"))) <= MAX_DISTANCE)
    )
    # Two fingerprints of a crowd can share a neighbour one bit away, or one can be the other's.
    met = probe.where(F.col("kind") == GROUPS).select("value", "root")
    smallest = met.groupBy("value").agg(F.min("root").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    crowded = met.join(smallest, "value").where(F.col("root") != F.col("first"))
    return (
        found.select(F.least("root", "other_root").alias("a"), F.greatest("root", "other_root").alias("b"))
        .unionByName(crowded.select(F.col("first").alias("a"), F.col("root").alias("b")))
        .distinct()
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, print, component_id) per document: its fingerprint and the smallest ``doc_id`` reachable.

    Documents are linked if their fingerprints differ in at most two bits, and groups follow links
    of links. Empty and null texts have fingerprint zero and are linked like any other. A null
    ``doc_id`` is kept, and never names a group unless all the group's ids are null. Repeated rows
    come back as often as they came. An empty table gives an empty result.
    """
    known = stage(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("print")), "fingerprints")
    prints = stage(known.groupBy("print").agg(F.min("doc_id").alias("root")), "distinct-fingerprints")
    named = prints.where(F.col("root").isNotNull())
    components = connected_components(near_links(named))
    groups = prints.join(components, prints["root"] == components["node"], "left").select(
        "print", F.coalesce("component", "root").alias("component_id")
    )
    return known.join(groups, "print").select("doc_id", "print", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """One document of each near-duplicate group: the rows of ``docs`` with the smallest ``doc_id`` in it.

    Rows that repeat this id in the group stay with it. Rows without an id have none to be told
    apart by, so each different text among them counts as a document with an id of its own, greater
    than all others; repeated rows of the one that stays stay too. An empty table gives an empty result.
    """
    # A stand-in id orders by the real one first; texts without one follow by their digest.
    named = docs.withColumn("_document", F.struct(F.col("doc_id").isNull().alias("missing"), F.coalesce("doc_id", F.xxhash64("text")).alias("id")))
    known = stage(named.select("_document", fingerprints(F.col("text"), shingle_words).alias("print")), "fingerprints")
    prints = stage(known.groupBy("print").agg(F.min("_document").alias("first"), F.min("print").alias("root")), "distinct-fingerprints")
    groups = prints.join(connected_components(near_links(prints.select("print", "root"))), prints["root"] == F.col("node"), "left")
    kept = groups.groupBy(F.coalesce("component", "root").alias("group")).agg(F.min("first").alias("_document")).select("_document").distinct()
    return named.join(kept, "_document", "left_semi").select(*docs.columns)


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its fingerprint in hexadecimal digits and its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, root, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")
