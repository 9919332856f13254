"""Removal of repeated lines, sentences and passages, keeping the earliest occurrence of each.

A unit is a line, a sentence within one, or any run of ``RUN_WORDS`` words, wherever it starts. It
is normalised (lower case, single blanks) and hashed; digests are grouped over all documents, and
every occurrence after the first by document id and position is removed.

Hashing the run at every word would give as many rows as there are words. Each run therefore names
an anchor, the shorter run within it that has the least hash, and the runs around one anchor make a
stretch. Equal runs have equal anchors. So an anchor that occurs once settles its runs, and equal
stretches are settled by one digest, whose later copies go whole. Single runs are hashed only where
stretches around the same anchor differ, and only in the first copy of each.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapline.llm.common import FREQUENT, read_table, stage
from snapline.llm.spans import cut, places

MIN_CHARS = 40
#: Words of a passage that is found wherever it stands, and of its anchor.
RUN_WORDS, ANCHOR_WORDS = 50, 8
LINE = re.compile(r"[^\n]+")
SENTENCE = re.compile(r"[^\s.!?][^.!?]*[.!?]*")
#: Rows that Python holds before it hands them over.
FRAME_ROWS = 50_000
#: One row in so many is looked at to find very frequent digests.
SAMPLED = 256
#: The occurrences of a very frequent digest are compared in at least so many shares, of about so many rows.
SHARES, SHARE_ROWS = 64, 1_000_000


def _digest(unit: str) -> tuple[int, int]:
    both = xxhash.xxh3_128_intdigest(unit.encode("utf-8", "surrogatepass"))
    return (both >> 64) - (1 << 63), (both & (1 << 64) - 1) - (1 << 63)


def units(text: str | None, min_chars: int = MIN_CHARS) -> Iterator[tuple[int, int, int, int]]:
    """(start, end, digest, second digest) of every line and sentence of at least ``min_chars``."""
    for line in LINE.finditer(text or ""):
        if line.end() - line.start() < min_chars:
            continue
        whole = line.group()
        spans = [(0, len(whole))]
        spans += [s.span() for s in SENTENCE.finditer(whole) if min_chars <= s.end() - s.start() < len(whole)]
        for start, end in spans:
            unit = " ".join(whole[start:end].lower().split())
            if len(unit) >= min_chars:
                yield line.start() + start, line.start() + end, *_digest(unit)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


#: Blanks below 2^16, as ``str.split`` sees them, and an odd factor with its inverse modulo 2^64.
BLANK = np.array([chr(code).isspace() for code in range(1 << 16)])
FACTOR = 0xD1342543DE82EF95
INVERSE = pow(FACTOR, -1, 1 << 64)


@lru_cache(64)
def _powers(factor: int, size: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(size - 1, factor, np.uint64)]))


def _part_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of parts of a sequence: polynomials of its values, which all follow from one running sum."""
    size = 1 << len(values).bit_length()
    sums = np.zeros(len(values) + 1, np.uint64)
    np.add.accumulate(values * _powers(FACTOR, size)[: len(values)], out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * _powers(INVERSE, size)[starts])


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of the words of a text, in lower case."""
    lower = text.lower()
    if len(lower) != len(text):  # a few letters have a lower case of two characters
        lower = "".join(c if len(c.lower()) > 1 else c.lower() for c in text)
    chars = np.frombuffer(lower.encode("utf-32-le", "surrogatepass"), np.uint32)
    blank = np.concatenate([[True], BLANK[np.minimum(chars, (1 << 16) - 1)], [True]])
    edges = np.flatnonzero(blank[1:] != blank[:-1])
    starts, ends = edges[::2], edges[1::2]
    return _part_hashes(_mixed(chars + np.uint64(1)), starts, ends), starts, ends


def _run_hashes(hashes: np.ndarray, size: int, seed: int) -> np.ndarray:
    """A hash of the ``size`` words from each word on, built from runs of doubling length."""
    if len(hashes) < size:
        return hashes[:0]
    runs, length = _mixed(hashes ^ np.uint64(seed)), 1
    while length < size:
        step = min(length, size - length)
        runs = _mixed(runs[:-step] * np.uint64(0xD6E8FEB86659FD93) + runs[step:])
        length += step
    return runs


def _anchors(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The place of the anchor of each run of ``RUN_WORDS`` words, and the hashes by place."""
    short = _run_hashes(hashes, ANCHOR_WORDS, 1)
    if len(hashes) < RUN_WORDS:
        return np.zeros(0, np.int64), short
    # The upper half of a hash with its place below it: the least is the first of the least hashes.
    low = np.uint64((1 << 32) - 1)
    least, length, size = (short & ~low) | np.arange(len(short), dtype=np.uint64), 1, RUN_WORDS - ANCHOR_WORDS + 1
    while length < size:
        step = min(length, size - length)
        least = np.minimum(least[:-step], least[step:])
        length += step
    return (least & low).astype(np.int64), short


def _begins(where: np.ndarray) -> np.ndarray:
    """The first run of each stretch, given the places of the runs' anchors."""
    return np.concatenate([[0], np.flatnonzero(np.diff(where)) + 1])


Rows = tuple[np.ndarray, ...]  # start, end, own end, first word, digest, second digest


def _text_rows(text: str, min_chars: int) -> Rows:
    """The units of a text, the text itself and its stretches.

    ``own end`` is where the first run of a stretch ends, and ``first word`` its place; that of a unit
    is -1. The first digest of a stretch is that of its anchor.
    """
    found = np.array(list(units(text, min_chars)), np.int64).reshape(-1, 4).T
    rows = [(found[0], found[1], found[1], np.full(found.shape[1], -1), found[2], found[3])]
    hashes, starts, ends = _words(text)
    if len(hashes) >= RUN_WORDS:
        both = xxhash.xxh3_128_intdigest(hashes.tobytes())
        rows.append(tuple(np.array([x]) for x in (starts[0], ends[-1], ends[-1], -1, (both >> 64) - (1 << 63), (both & (1 << 64) - 1) - (1 << 63))))
        where, short = _anchors(hashes)
        first = _begins(where)
        last = np.append(first[1:], len(where)) - 1 + RUN_WORDS
        digest = _part_hashes(hashes, first, last)
        rows.append((starts[first], ends[last - 1], ends[first + RUN_WORDS - 1], first, short[where[first]].view(np.int64), digest.view(np.int64)))
    return tuple(np.concatenate(column) for column in zip(*rows))


def _apart(rows: Rows) -> Rows:
    """(start, end, first word, digest, second digest) of the rows of a text, in order, without self-overlap.

    A copy that begins within the first one of its text counts from that one's own end on. If the
    first one is removed as well, nothing is lost: it covers the part in between.
    """
    start, end, own_end, word, high, low = rows
    both = _mixed(high.view(np.uint64)) + low.view(np.uint64)
    _, first, same = np.unique(both, return_index=True, return_inverse=True)
    first = first[same]
    start = np.where(first == np.arange(len(start)), start, np.maximum(start, own_end[first]))
    kept = start < end
    return start[kept], end[kept], word[kept], high[kept], low[kept]


def _frames(found: Iterator[tuple[int, int, Rows]]) -> Iterator[pd.DataFrame]:
    """(doc, version, rows) of many texts as frames of about ``FRAME_ROWS`` rows, which bounds the rows held."""
    held: list[tuple[int, int, Rows]] = []
    size = 0

    def frame() -> pd.DataFrame:
        columns = [np.concatenate(column) for column in zip(*(rows for _, _, rows in held))]
        made = pd.DataFrame(dict(zip(["start", "end", "word", "high", "low"], columns)))
        lengths = [len(rows[0]) for _, _, rows in held]
        return made.assign(doc=np.repeat([d for d, _, _ in held], lengths), version=np.repeat([v for _, v, _ in held], lengths))

    for one in found:
        held.append(one)
        size += len(one[2][0])
        if size >= FRAME_ROWS:
            yield frame()
            held, size = [], 0
    if held:
        yield frame()


def _first_copies(found: DataFrame) -> DataFrame:
    """(doc, version, start, end, word, look) of what follows from equal digests (``high``, ``low``).

    Every unit after its first occurrence is to be removed. First copies of stretches that differ
    around one anchor are to be looked at (``look``). Digests that hold more than one row in
    ``FREQUENT`` are found in a sample; they are reduced before they are shuffled, and the others meet in
    a single shuffle. The sample decides only the way.
    """
    total = found.count()
    some = found.where(F.pmod(F.xxhash64("doc", "start", "high"), F.lit(SAMPLED)) == 0).groupBy("high").count()
    often = some.where(F.col("count") * FREQUENT * SAMPLED > total).select("high").limit(4 * FREQUENT).collect()
    is_frequent = F.col("high").isin([row["high"] for row in often])
    names = ["doc", "start", "version", "end", "word"]
    at = F.struct(*names)

    frequent = found.where(is_frequent)
    firsts = stage(frequent.groupBy("high", "low").agg(F.min(at).alias("first")).select("high", "low", "first.*"), "first-copies")
    differ = firsts.groupBy("high").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    looked = firsts.where("word >= 0").join(differ, "high", "left_semi").select(*names, F.lit(True).alias("look"))
    # Within a share of the documents all rows but the first are later ones; only those firsts are compared with the first of all.
    share = F.pmod(F.xxhash64("doc"), F.lit(max(SHARES, total // SHARE_ROWS)))
    shared = frequent.withColumn("own", F.min(at).over(Window.partitionBy("high", "low", share)))
    rivals = shared.where(at == F.col("own")).join(firsts, ["high", "low", "doc", "start", "version"], "left_anti")
    later = shared.where(at != F.col("own")).select(*names).unionByName(rivals.select(*names)).withColumn("look", F.lit(False))

    rare = found.where(~is_frequent).repartition("high")
    alike = rare.withColumn("all", F.count(F.lit(1)).over(Window.partitionBy("high"))).where(F.col("all") > 1)
    same = Window.partitionBy("high", "low")
    alike = alike.select(*names, "all", F.min(at).over(same).alias("first"), F.count(F.lit(1)).over(same).alias("n"))
    is_first = at == F.col("first")
    look = is_first & (F.col("word") >= 0) & (F.col("all") > F.col("n"))
    return looked.unionByName(later).unionByName(alike.where(~is_first | look).select(*names, look.alias("look")))


def repeated_units(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc, version, start, end) of every unit that occurs earlier, in code points."""

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _frames(
            (doc, version, _apart(_text_rows(text, min_chars)))
            for frame in frames for doc, version, text in zip(frame["doc"], frame["version"], frame["text"]) if text
        )

    def runs_of(text: str, first: np.ndarray) -> Rows:
        hashes, starts, ends = _words(text)
        where, _ = _anchors(hashes)
        # The stretch of a run is named by the first run that has its anchor.
        begins = _begins(where)
        named = np.repeat(begins, np.diff(np.append(begins, len(where))))
        at = np.flatnonzero(np.isin(named, first))
        high, low = (_run_hashes(hashes, RUN_WORDS, seed).view(np.int64)[at] for seed in (2, 3))
        end = ends[at + RUN_WORDS - 1]
        return _apart((starts[at], end, end, np.full(len(at), -1), high, low))

    def find_runs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _frames(
            (doc, version, runs_of(text, np.asarray(first)))
            for frame in frames for doc, version, text, first in zip(frame["doc"], frame["version"], frame["text"], frame["words"])
        )

    schema = "high long, low long, doc long, version int, start int, end int, word int"
    source = places(docs).drop("missing")
    judged = stage(_first_copies(stage(source.mapInPandas(find, schema), "text-units")), "repeated-units")
    differing = stage(judged.where("look").groupBy("doc", "version").agg(F.collect_set("word").alias("words")), "differing-stretches")
    # Rows that repeat a document are the same text; one of them is enough.
    texts = source.join(differing, ["doc", "version"])
    runs = stage(texts.mapInPandas(find_runs, schema).distinct(), "word-runs")
    columns = ["doc", "version", "start", "end"]
    return judged.where("NOT look").select(*columns).unionByName(_first_copies(runs).select(*columns))


def remove_repeats(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, text, removed): what stays of each text, and the removed spans of the original.

    Spans are (start, end) in code points, end exclusive, without overlaps. Null and empty texts
    give an empty text without spans. Of rows that repeat both id and text the first copy stays in
    all. A null ``doc_id`` ranks as 0. An empty table gives an empty result.
    """

    def row(text: str, spans: list[tuple[int, int]]) -> tuple:
        edges = [0, *(edge for span in spans for edge in span), len(text)]
        return "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])), [{"start": a, "end": b} for a, b in spans]

    source = docs.select("doc_id", "text")
    return cut(source, repeated_units(source, min_chars), row, "text string, removed array<struct<start:int,end:int>>")


def passage_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Per document: the removed spans, their characters and the SHA-256 of the text that stays."""

    def row(text: str, spans: list[tuple[int, int]]) -> tuple:
        edges = [0, *(edge for span in spans for edge in span), len(text)]
        kept = "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
        listed = ",".join(f"{a}:{b}" for a, b in spans)
        return len(text), len(text) - len(kept), listed, hashlib.sha256(kept.encode()).hexdigest()

    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return cut(docs, repeated_units(docs), row, "n_chars long, n_removed long, removed string, kept_sha256 string")
