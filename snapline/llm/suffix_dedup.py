"""Removal of byte strings that occur elsewhere, by two-stage suffix sorting.

A string of ``LENGTH`` bytes repeats only if the run of ``GRAM`` bytes with the least hash in it
does. These runs, the anchors, split all strings of the corpus into groups that can be compared
apart. Anchors that occur once are dropped, and an anchor whose surroundings are the same at each
occurrence is settled by their digests. The surroundings of the others are sorted as suffixes, in
blocks of whole groups: suffixes smaller than their successor are sorted directly, the rest are
induced from them by one scan over the buckets, and neighbours with a common prefix of ``LENGTH``
bytes are repeats. Anchors with very many different surroundings do not fit a block; their strings
are counted by digest over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.llm.common import having_keys, read_table, stage
from snapline.llm.spans import cut, places

LENGTH, GRAM = 200, 32
STARTS = LENGTH - GRAM + 1
#: An anchor with more different surroundings than this is counted by digest.
CROWD = 10_000
BLOCK_BYTES = 1 << 20
#: Bytes of a text scanned at once; positions within take 24 bits.
SCAN_BYTES = 1 << 22
END = 255  # never part of UTF-8


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    mixed = np.random.default_rng(5).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
    hashes, length, factor = mixed[data], 1, 0x9E3779B97F4A7C15
    while length < GRAM:
        hashes = hashes[:-length] * np.uint64(factor) + hashes[length:]
        factor, length = (factor * factor + 2) % (1 << 64), 2 * length
    return hashes ^ (hashes >> np.uint64(29))


def anchors(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(anchor hash, first, last) arrays: the string starts for which each anchor has the least hash."""
    for begin in range(0, max(0, len(data) - LENGTH + 1), SCAN_BYTES):
        part = np.frombuffer(data, np.uint8)[begin : begin + SCAN_BYTES + LENGTH - 1]
        hashes = _gram_hashes(part)
        # The position in the low bits makes the leftmost of equal hashes the least.
        least = (hashes >> np.uint64(24) << np.uint64(24)) | np.arange(len(hashes), dtype=np.uint64)
        span = 1
        while 2 * span <= STARTS:
            least, span = np.minimum(least[:-span], least[span:]), 2 * span
        least = np.minimum(least[: len(least) - (STARTS - span)], least[STARTS - span :])
        first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
        last = np.concatenate([first[1:] - 1, [len(least) - 1]])
        where = (least[first] & np.uint64((1 << 24) - 1)).astype(np.int64)
        yield hashes[where].view(np.int64), first + begin, last + begin


def suffix_order(data: np.ndarray, depth: int = LENGTH) -> np.ndarray:
    """The suffixes of ``data`` in order of their first ``depth`` bytes at least.

    Suffixes smaller than their successor are sorted directly. The others follow from a scan over
    the buckets of first bytes: each suffix in its final place puts its predecessor into the next
    free place of the predecessor's bucket.
    """
    n = len(data)
    if not n:
        return np.zeros(0, np.int64)
    change = np.append(np.flatnonzero(data[1:] != data[:-1]), n - 1)
    run_end = change[np.searchsorted(change, np.arange(n))]
    after = np.append(data, 0)[run_end + 1]
    smaller = (after > data) & (run_end < n - 1)
    raw, direct = data.tobytes(), np.flatnonzero(smaller)
    direct = direct[np.argsort(data[direct], kind="stable")]
    edges = np.searchsorted(data[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    induced[data[-1]].append(np.array([n - 1]))
    order = []
    for byte in range(256):
        wave = np.concatenate(induced[byte]) if induced[byte] else np.zeros(0, np.int64)
        bucket = []
        while len(wave):  # runs of one byte induce within their own bucket
            bucket.append(wave)
            before = wave[wave > 0] - 1
            wave = before[data[before] == byte]
        own = direct[edges[byte] : edges[byte + 1]]
        heads = [raw[i : i + depth + 8] for i in own.tolist()]  # of one bucket at a time
        bucket.append(own[np.array(sorted(range(len(heads)), key=heads.__getitem__), np.int64)])
        placed = np.concatenate(bucket)
        order.append(placed)
        before = placed[placed > 0] - 1
        before = before[data[before] > byte]
        if len(before):
            before = before[np.argsort(data[before], kind="stable")]
            bytes_, at = np.unique(data[before], return_index=True)
            for value, part in zip(bytes_.tolist(), np.split(before, at[1:])):
                induced[value].append(part)
    return np.concatenate(order)


def repeated_starts(data: np.ndarray) -> np.ndarray:
    """The starts of strings of ``LENGTH`` bytes that occur more than once in ``data`` without ``END``."""
    stop = np.append(np.flatnonzero(data == END), len(data))
    room = stop[np.searchsorted(stop, np.arange(len(data)))] - np.arange(len(data))
    order = suffix_order(data)
    order = order[room[order] >= LENGTH]
    words = np.ndarray(max(0, len(data) - 7), np.dtype("<u8"), data.tobytes(), strides=(1,))
    same = np.arange(len(order) - 1) if len(order) else np.zeros(0, np.int64)
    for offset in range(0, LENGTH, 8):  # the common prefix of neighbours, eight bytes at a time
        same = same[words[order[same] + offset] == words[order[same + 1] + offset]]
    return np.unique(np.concatenate([order[same], order[same + 1]])) if len(same) else same


def _signed(value: int) -> int:
    return value - (1 << 63)


def _runs(starts: np.ndarray) -> list[tuple[int, int]]:
    """Covered (start, end) bytes for sorted string starts."""
    edge = np.flatnonzero(np.diff(starts) > 1)
    return list(zip(starts[np.append(0, edge + 1)].tolist(), (starts[np.append(edge, len(starts) - 1)] + LENGTH).tolist()))


def repeated_bytes(docs: DataFrame) -> DataFrame:
    """(doc, version, start, end): bytes covered by strings of ``LENGTH`` bytes that also start elsewhere."""

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = xxhash.xxh3_64_intdigest
        for frame in frames:
            for at in range(0, len(frame), 500):
                part = frame.iloc[at : at + 500]
                hashes, first, last, around, owner = [], [], [], [], []
                for row, text in enumerate(part["text"]):
                    data = (text or "").encode("utf-8", "surrogatepass")
                    for found in anchors(data):
                        for column, values in zip((hashes, first, last), found):
                            column.append(values)
                        around += [_signed(digest(data[a : b + LENGTH])) for a, b in zip(found[1].tolist(), found[2].tolist())]
                        owner.append(np.full(len(found[0]), row))
                if owner:
                    of = part[["doc", "version"]].iloc[np.concatenate(owner)].reset_index(drop=True)
                    columns = {"anchor": np.concatenate(hashes), "around": around, "doc": of["doc"], "version": of["version"]}
                    yield pd.DataFrame({**columns, "first": np.concatenate(first), "last": np.concatenate(last)})

    source = places(docs).drop("missing")
    place = "doc long, version int, first int, last int"
    every = stage(source.mapInPandas(scan, f"anchor long, around long, {place}"), "anchors")
    shared = stage(every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "anchor-counts")
    found = stage(having_keys(every, shared, ["anchor"], every.count()), "shared-anchors")
    kinds = found.groupBy("anchor", "around").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("doc", "version", "first", "last")).alias("sample"))
    kinds = stage(kinds, "anchor-kinds")
    spread = kinds.groupBy("anchor").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    mixed = stage(kinds.join(spread, "anchor"), "mixed-anchors")

    # Surroundings that occur twice are repeats as a whole.
    copies = kinds.where("copies > 1").withColumnRenamed("copies", "n")
    copied = having_keys(found, copies, ["anchor", "around"], found.count())
    whole = copied.select("doc", "version", F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end"))

    # One sample of each of the others is compared with the different surroundings of its anchor.
    listed = F.struct("first", "last", "anchor", "kinds")
    wanted = mixed.select("sample.*", "anchor", "kinds").groupBy("doc", "version").agg(F.collect_list(listed).alias("wanted"))
    located = source.join(wanted.hint("shuffle_hash"), ["doc", "version"])

    def surroundings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 500):
                rows = []
                for doc, version, text, wanted in frame.iloc[at : at + 500].itertuples(index=False, name=None):
                    data = text.encode("utf-8", "surrogatepass")
                    for w in wanted:
                        first, last = w["first"], w["last"]
                        rows.append((w["anchor"], w["kinds"], doc, version, first, last, data[first : last + LENGTH]))
                yield pd.DataFrame(rows, columns=["anchor", "kinds", "doc", "version", "first", "last", "data"])

    around = stage(located.mapInPandas(surroundings, f"anchor long, kinds long, {place}, data binary"), "surroundings")
    size = around.where(F.col("kinds") <= CROWD).agg(F.sum(F.length("data"))).first()[0] or 0

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        parts = [bytes(d) for d in frame["data"]]
        begins = np.cumsum([0] + [len(p) + 1 for p in parts])
        starts = repeated_starts(np.frombuffer(b"\xff".join(parts) + b"\xff" * 9, np.uint8))
        row = np.searchsorted(begins, starts, "right") - 1
        rows = []
        for r in np.unique(row):
            doc, version, first = frame["doc"].iat[r], frame["version"].iat[r], frame["first"].iat[r]
            rows += [(doc, version, int(first + a), int(first + b)) for a, b in _runs(starts[row == r] - begins[r])]
        return pd.DataFrame(rows, columns=["doc", "version", "start", "end"])

    spans = "doc long, version int, start int, end int"
    blocks = F.pmod(F.xxhash64("anchor"), F.lit(max(1, size // BLOCK_BYTES)))
    sorted_ = around.where(F.col("kinds") <= CROWD).groupBy(blocks.alias("block")).applyInPandas(compare, spans)

    def strings(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        digest = xxhash.xxh3_128_intdigest
        for frame in frames:
            for doc, version, first, data in zip(frame["doc"], frame["version"], frame["first"], frame["data"]):
                both = [digest(data[i : i + LENGTH]) for i in range(len(data) - LENGTH + 1)]
                yield pd.DataFrame({"high": [_signed(b >> 64) for b in both], "low": [_signed(b & (1 << 64) - 1) for b in both], "doc": doc, "version": version, "start": range(first, first + len(both))})

    crowded = around.where(F.col("kinds") > CROWD).mapInPandas(strings, "high long, low long, doc long, version int, start int")
    crowded = stage(crowded, "crowded-strings")
    often = crowded.groupBy("high", "low").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    counted = having_keys(crowded, often, ["high", "low"], crowded.count()).select("doc", "version", "start", (F.col("start") + LENGTH).alias("end"))
    return whole.unionByName(sorted_).unionByName(counted)


def _cut_bytes(text: str, spans: list[tuple[int, int]]) -> tuple[bytes, bytes]:
    data = text.encode("utf-8", "surrogatepass")
    edges = [0, *(edge for span in spans for edge in span), len(data)]
    return data, b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """(doc_id, data, removed): the bytes that stay of each UTF-8 text, and the removed spans.

    A byte goes if a string of ``LENGTH`` bytes that covers it also starts anywhere else, in the
    same document or another. Strings are judged on the texts as given; every occurrence goes.
    Null texts are empty, and null ids stay null. Rows that repeat a document count as occurrences. An empty table gives
    an empty result.
    """

    def row(text: str, spans: list[tuple[int, int]]) -> tuple:
        return _cut_bytes(text, spans)[1], [{"start": a, "end": b} for a, b in spans]

    source = docs.select("doc_id", "text")
    return cut(source, repeated_bytes(source), row, "data binary, removed array<struct<start:int,end:int>>")


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its bytes, removed bytes, removed runs and the SHA-256 of the bytes that stay."""

    def row(text: str, spans: list[tuple[int, int]]) -> tuple:
        data, kept = _cut_bytes(text, spans)
        return len(data), len(data) - len(kept), len(spans), hashlib.sha256(kept).hexdigest()

    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return cut(docs, repeated_bytes(docs), row, "n_bytes long, n_removed long, n_spans long, kept_sha256 string")
