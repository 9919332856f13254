"""Finds benchmark passages in documents, allowing for a share of edited characters.

By the q-gram lemma, a passage of m characters with at most k edits still shares m - q + 1 - k q
runs of q characters with the original. They lie within k diagonals (position in the document less
position in the passage), so they are counted in overlapping bands of diagonals. Bands that reach
the bound are verified by an alignment that stays in the band.

Characters are compared in lower case and blanks as spaces. The benchmark is sent to the tasks in
blocks of at most ``BLOCK_CHARS`` characters (or one longer passage), with one pass over the
documents for each block.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.llm.common import keyed, read_table, with_ids

Q = 8
EDIT_SHARE = 0.1
#: Shorter passages say too little to tell a leak from common wording.
MIN_CHARS = 40
BLOCK_CHARS = 4_000_000
#: Characters of documents, matches and alignment cells held at once by a task.
CHUNK_CHARS, CHUNK_MATCHES, CHUNK_CELLS = 1 << 20, 1 << 22, 1 << 21
HASH_BITS = 22
#: Stands between texts; no character has this code.
GAP = np.uint32(0xFFFFFFFF)


def _lower_case() -> np.ndarray:
    """The lower case of each code point below 2^16; blanks are spaces."""
    lower = np.arange(1 << 16, dtype=np.uint32)
    for code in range(1 << 16):
        if not 0xD800 <= code < 0xE000:
            low = chr(code).lower()
            lower[code] = 32 if chr(code).isspace() else ord(low) if len(low) == 1 else code
    return lower


def characters(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _grams(codes: np.ndarray) -> np.ndarray:
    """The run of ``Q`` classes at each position as one number."""
    return np.ndarray(max(0, len(codes) - Q + 1), np.dtype("<u8"), codes.tobytes(), strides=(1,))


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - HASH_BITS)


class PassageIndex:
    """The q-grams of a block of benchmark passages."""

    def __init__(self, ids: list[str | None], texts: list[str]):
        self.ids, self.texts = ids, texts
        self.lower = _lower_case()
        # The filter tells characters apart by 255 classes, the alignment by themselves.
        self.classes = (self.lower % 255 + 1).astype(np.uint8)
        self.exact = [self.fold(characters(t)) for t in texts]
        self.codes = [self.classes[np.minimum(characters(t), len(self.classes) - 1)] for t in texts]
        self.length = np.array([len(c) for c in self.codes], np.int64)
        self.edits = np.minimum((self.length * EDIT_SHARE).astype(np.int64), (self.length - Q) // Q)
        self.bound = self.length - Q + 1 - self.edits * Q
        self.band = int(self.edits.max(initial=1)) + 1
        grams = [_grams(c) for c in self.codes]
        owner = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
        place = np.concatenate([np.arange(len(g)) for g in grams])
        grams = np.concatenate(grams)
        order = np.argsort(grams, kind="stable")
        self.owner, self.place = owner[order], place[order]
        self.grams, self.first, self.count = np.unique(grams[order], return_index=True, return_counts=True)
        self.known = np.zeros(1 << HASH_BITS, bool)
        self.known[_slot(self.grams)] = True

    def fold(self, chars: np.ndarray) -> np.ndarray:
        return np.where(chars < len(self.lower), self.lower[np.minimum(chars, len(self.lower) - 1)], chars)

    def bands(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(passage, band) pairs of a document or chunk that reach the passage's bound."""
        grams = _grams(codes)
        at = np.flatnonzero(self.known[_slot(grams)])
        entry = np.minimum(np.searchsorted(self.grams, grams[at]), len(self.grams) - 1)
        hit = self.grams[entry] == grams[at]
        at, entry = at[hit], entry[hit]
        ends = np.cumsum(self.count[entry])
        wide = np.int64(len(codes) // self.band + self.length.max() // self.band + 4)
        keys, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        begin = 0
        while begin < len(at):
            to = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + CHUNK_MATCHES, "right")))
            many = self.count[entry[begin:to]]
            offset = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            row = np.repeat(self.first[entry[begin:to]], many) + offset
            diagonal = np.repeat(at[begin:to], many) - self.place[row] + self.length.max()
            found, n = np.unique(self.owner[row] * wide + diagonal // self.band, return_counts=True)
            keys, place = np.unique(np.concatenate([keys, found]), return_inverse=True)
            counts = np.bincount(place, np.concatenate([counts, n]), len(keys)).astype(np.int64)
            begin = to
        if not len(keys):
            return
        # A band is two neighbouring strips of diagonals; also try the one that starts a strip earlier.
        starts = np.unique(np.concatenate([keys, keys - 1]))
        total = np.zeros(len(starts), np.int64)
        for shift in (0, 1):
            place = np.minimum(np.searchsorted(keys, starts + shift), len(keys) - 1)
            total += np.where(keys[place] == starts + shift, counts[place], 0)
        starts = starts[total >= self.bound[np.clip(starts // wide, 0, len(self.ids) - 1)]]
        owner = starts // wide
        for passage in np.unique(owner):
            yield passage, (starts[owner == passage] % wide) * self.band - self.length.max()

    def align(self, chars: np.ndarray, passage: int, diagonals: np.ndarray) -> list[tuple[int, int, int]]:
        """(start, end, edits) of the matches in each band of two strips from ``diagonals`` on.

        A band can hold several copies of a short passage, so every end counts that takes fewer edits than
        the ends around it.
        """
        item, edits = self.exact[passage], int(self.edits[passage])
        width = 2 * self.band + 2 * edits + 1
        step = max(1, CHUNK_CELLS // (len(item) + width))
        found = []
        for begin in range(0, len(diagonals), step):
            first = diagonals[begin : begin + step] - edits
            where = first[:, None] + np.arange(len(item) + width)
            window = np.where((where >= 0) & (where < len(chars)), chars[np.clip(where, 0, len(chars) - 1)], GAP)
            # A cell holds edits and start together, so the least cell also knows where it began.
            one, slope = np.int64(1) << 20, np.arange(width, dtype=np.int64) << 20
            cells = np.broadcast_to(np.arange(width, dtype=np.int64), (len(first), width)).copy()
            for i, code in enumerate(item):
                following = cells + np.where(window[:, i : i + width] == code, 0, one)
                following[:, :-1] = np.minimum(following[:, :-1], cells[:, 1:] + one)
                cells = np.minimum.accumulate(following - slope, axis=1) + slope
            least = np.pad(cells >> 20, ((0, 0), (1, 1)), constant_values=len(item) + 1)
            here = least[:, 1:-1]
            for row, place in np.argwhere((here <= edits) & (here < least[:, :-2]) & (here <= least[:, 2:])).tolist():
                cell, f = int(cells[row, place]), int(first[row])
                found.append((max(0, f + (cell & int(one - 1))), min(len(chars), f + place + len(item)), cell >> 20))
        return found

    def search(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, int, int]]:
        """(text number, passage id, start, end, edits) of every match, the best of those that overlap."""
        for row, chars, offset, length in self._chunks(texts):
            codes, exact = self.classes[np.minimum(chars, len(self.classes) - 1)], None
            for end, following in zip((offset + length).tolist(), [*offset[1:].tolist(), len(codes)]):
                codes[end:following] = 0
            for passage, diagonals in self.bands(codes):
                found = set()
                exact = self.fold(chars) if exact is None else exact
                for start, end, edits in self.align(exact, passage, diagonals):
                    # A match may reach into the gaps around its text, but its middle never does.
                    number = int(np.searchsorted(offset, (start + end) // 2, "right")) - 1
                    found.add((edits, max(start, int(offset[number])), min(end, int(offset[number] + length[number]))))
                kept: list[tuple[int, int, int]] = []
                for edits, start, end in sorted(found):
                    at = bisect_left(kept, (start,))
                    if (at == 0 or kept[at - 1][1] <= start) and (at == len(kept) or end <= kept[at][0]):
                        kept.insert(at, (start, end, edits))
                for start, end, edits in kept:
                    number = int(np.searchsorted(offset, start, "right")) - 1
                    yield row + number, self.ids[passage], start - int(offset[number]), end - int(offset[number]), edits

    def _chunks(self, texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Texts laid end to end, with gaps that no match can bridge: (first text, characters, offsets, lengths)."""
        gap = np.zeros(int(self.edits.max(initial=0)) + Q, np.uint32) + GAP
        parts: list[np.ndarray] = []
        offsets, lengths, size, first = [], [], 0, 0
        for row, text in enumerate(texts):
            codes = characters(text or "")
            offsets.append(size)
            lengths.append(len(codes))
            parts += [codes, gap]
            size += len(codes) + len(gap)
            if size >= CHUNK_CHARS:
                yield first, np.concatenate(parts), np.array(offsets), np.array(lengths)
                parts, offsets, lengths, size, first = [], [], [], 0, row + 1
        if parts:
            yield first, np.concatenate(parts), np.array(offsets), np.array(lengths)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, start, end, edits) of every benchmark passage found in a document.

    Offsets count code points, ``end`` exclusive. At most a tenth of a passage's characters may be
    edited. Passages that are null or shorter than ``MIN_CHARS`` are not looked for; null and empty
    texts hold none. Rows that repeat a document are searched each. Without passages or documents
    the result is empty.
    """
    items = benchmark.where(F.char_length("text") >= MIN_CHARS).select("item_id", "text").distinct()
    size = items.agg(F.sum(F.char_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_CHARS)
    numbered = items.withColumn("block", F.pmod(F.xxhash64("text"), F.lit(max(1, 2 * blocks - 1))))
    schema = "doc long, missing boolean, item_id string, start int, end int, edits int"
    found = docs.sparkSession.createDataFrame([], schema)
    for block in range(max(0, 2 * blocks - 1)):
        passages = numbered.where(F.col("block") == block).orderBy("item_id", "text").select(F.col("item_id").cast("string"), "text").toPandas()
        if passages.empty:
            continue
        sent = docs.sparkSession.sparkContext.broadcast((passages["item_id"].tolist(), passages["text"].tolist()))

        def search(frames: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            index = PassageIndex(*sent.value)
            for frame in frames:
                docs_of, missing = frame["doc"].tolist(), frame["missing"].tolist()
                rows = [(docs_of[i], missing[i], *rest) for i, *rest in index.search(frame["text"].tolist())]
                yield pd.DataFrame(rows, columns=["doc", "missing", "item_id", "start", "end", "edits"])

        found = found.unionByName(keyed(docs).mapInPandas(search, schema))
    return with_ids(found).withColumn("item_id", F.col("item_id").cast("long"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage.

    A null ``doc_id`` is an id like others, so rows that share it or repeat an id go together. Null and
    empty texts stay. Without passages all rows stay; an empty table gives an empty result.
    """
    hit = benchmark_matches(docs, benchmark).select(F.col("doc_id").alias("_hit")).distinct()
    return docs.join(hit, docs["doc_id"].eqNullSafe(F.col("_hit")), "left_anti")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark passage found in a document, with its place and number of edits."""
    return benchmark_matches(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
