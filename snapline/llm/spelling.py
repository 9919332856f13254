"""Grouping of spelling variants with k-d trees over letter counts.

One inserted or deleted letter changes the letter counts of a word by one, one replaced letter by two.
The words of each length therefore stand in a k-d tree over their letter counts, and the words one
edit away are found by range searches that leave out every box beyond that distance: among the words
of the same length, and from each length into the next. What is left is verified letter by letter.

The upper splits of the trees come from a bounded sample of the vocabulary and deal the words to
tasks; each task builds the rest of its tree from all its words, so the sample never affects results.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapline.llm.common import ascii_lower, stage

MIN_LETTERS, MIN_COUNT, RATIO = 7, 2, 10
#: Words that are drawn to place the upper splits, and the words that a task's tree should hold.
SAMPLE, CELL_WORDS = 100_000, 5_000
#: Words at which a box is searched through instead of being split.
LEAF = 48
#: Letters are counted in so many classes, each up to 3: three bits in one of two 64-bit numbers.
CLASSES, MOST = 42, 3


class Node(NamedTuple):
    """A split (words with more than ``most`` letters of a class go right) or a cell."""

    letter: int
    most: int
    left: Node | None
    right: Node | None
    cell: int


def letters_of(words: list[str], length: int) -> np.ndarray:
    """The code points of words of one length, a row each."""
    return np.array(words, f"<U{length}").view(np.uint32).reshape(len(words), length)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How many letters of each class a word has, ``MOST`` at most; a to z have a class each."""
    plain = letters - ord("a")
    of_class = np.where(plain < 26, plain, 26 + letters % (CLASSES - 26))
    counts = np.zeros((len(letters), CLASSES), np.uint8)
    for at in range(letters.shape[1]):
        counts[np.arange(len(letters)), of_class[:, at]] += counts[np.arange(len(letters)), of_class[:, at]] < MOST
    return counts


def best_split(counts: np.ndarray) -> tuple[int, int] | None:
    """The class and count that halve the words best; None if their counts are all equal."""
    below = np.stack([(counts <= most).sum(0) for most in range(MOST)])
    balance = np.minimum(below, len(counts) - below)
    most, letter = np.unravel_index(balance.argmax(), balance.shape)
    return (int(letter), int(most)) if balance[most, letter] else None


def upper_tree(counts: np.ndarray, cells: int, first: int) -> Node:
    """A tree of about ``cells`` cells, numbered from ``first``, split as the sampled words are."""
    split = best_split(counts) if cells > 1 and len(counts) > 1 else None
    if split is None:
        return Node(-1, 0, None, None, first)
    goes_left = counts[:, split[0]] <= split[1]
    left = upper_tree(counts[goes_left], cells // 2, first)
    return Node(*split, left, upper_tree(counts[~goes_left], cells - cells // 2, first + cells // 2), -1)


def split_queries(counts: np.ndarray, more: np.ndarray, fewer: np.ndarray, letter: int, most: int) -> tuple:
    """The queries that reach the left and the right box: (rows, letters still to add, to remove) each.

    A query beside the split reaches the far box only by adding or removing a letter of this class.
    """
    have = counts[:, letter]
    near, add, remove = have <= most, (have == most) & (more > 0), (have == most + 1) & (fewer > 0)
    # Counts stop at MOST: one letter fewer may leave a capped count as it is, which is the near box.
    left, right = near | remove, ~near | add
    return (left, more[left], (fewer - remove)[left]), (right, (more - add)[right], fewer[right])


def reach(node: Node, counts: np.ndarray, more: int, fewer: int) -> Iterator[tuple[int, np.ndarray]]:
    """(cell, rows) for the cells that hold words within ``more`` added and ``fewer`` removed letters."""
    n = len(counts)
    waiting = [(node, np.arange(n), np.full(n, more, np.int8), np.full(n, fewer, np.int8))]
    while waiting:
        node, rows, up, down = waiting.pop()
        if node.left is None:
            yield node.cell, rows
            continue
        for child, (kept, up_left, down_left) in zip((node.left, node.right), split_queries(counts[rows], up, down, node.letter, node.most)):
            if kept.any():
                waiting.append((child, rows[kept], up_left, down_left))


def _codes(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Counts in unary, as two numbers per word, so that the L1 distance of two words is the number of bits that differ."""
    unary = np.array([0, 1, 3, 7], np.uint64)[counts]
    shift = np.arange(CLASSES // 2, dtype=np.uint64) * np.uint64(3)
    halves = unary.reshape(len(counts), 2, CLASSES // 2) << shift
    return tuple(np.bitwise_or.reduce(halves, axis=2).T.copy())


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether each word of ``a`` becomes that of ``b`` by one replaced letter, or by one more if ``b`` is longer."""
    n = a.shape[1]
    if b.shape[1] == n:
        return (a != b).sum(1) == 1
    head = np.logical_and.accumulate(a == b[:, :n], axis=1).sum(1)
    tail = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(1)
    return head + tail >= n


def near_pairs(queries: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(query row, word row) of all pairs one edit apart; both are letters, words as long or one longer."""
    fewer = int(words.shape[1] == queries.shape[1])
    q_counts, w_counts = letter_counts(queries), letter_counts(words)
    q_codes, w_codes = _codes(q_counts), _codes(w_counts)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    everyone = np.arange(len(queries))
    waiting = [(np.arange(len(words)), everyone, np.ones(len(queries), np.int8), np.full(len(queries), fewer, np.int8))]
    while waiting:
        at, rows, up, down = waiting.pop()
        if not len(rows) or not len(at):
            continue
        split = best_split(w_counts[at]) if len(at) > LEAF else None
        if split is None:
            step = max(1, (1 << 20) // len(at))
            for begin in range(0, len(rows), step):
                part = rows[begin : begin + step]
                apart = sum(np.bitwise_count(q[part, None] ^ w[at]) for q, w in zip(q_codes, w_codes))
                q, w = np.nonzero(apart <= 1 + fewer)
                q, w = part[q], at[w]
                real = _one_edit(queries[q], words[w])
                found.append((q[real], w[real]))
            continue
        goes_left = w_counts[at, split[0]] <= split[1]
        for side, (kept, up_left, down_left) in zip((goes_left, ~goes_left), split_queries(q_counts[rows], up, down, *split)):
            waiting.append((at[side], rows[kept], up_left, down_left))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(side) for side in zip(*found))


def words_of(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for every run of letters in ``text`` that has ``MIN_LETTERS`` or more, A-Z in lower case."""
    runs = F.regexp_extract_all(ascii_lower(F.col("text")), F.lit(rf"[a-zÀ-ÿ]{{{MIN_LETTERS},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def _plant(words: DataFrame) -> dict[int, Node]:
    """The upper tree of each word length, from a bounded sample; cells are numbered across the trees."""
    sizes = {r["length"]: r["count"] for r in words.groupBy("length").count().collect()}
    total = sum(sizes.values())
    drawn = words.select("length", "word").where(F.pmod(F.xxhash64("word"), F.lit(max(1, total // SAMPLE))) == 0).limit(2 * SAMPLE).collect()
    trees, first = {}, 0
    for length, size in sorted(sizes.items()):
        some = [r["word"] for r in drawn if r["length"] == length]
        cells = max(1, round(size / CELL_WORDS))
        trees[length] = upper_tree(letter_counts(letters_of(some, length)), cells, first)
        first += cells
    return trees


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): every pair of ``words`` (word, n, length) that one edit makes equal, both ways."""
    trees = _plant(words)

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for length, part in frame.groupby("length"):
                counts = letter_counts(letters_of(part["word"].tolist(), length))
                # A word stands in one cell and asks the cells of its own length and of the next.
                for role, of_length, more, fewer in ((0, length, 0, 0), (1, length, 1, 1), (2, length + 1, 1, 0)):
                    if of_length in trees:
                        for cell, rows in reach(trees[of_length], counts, more, fewer):
                            yield part.iloc[rows][["word", "n"]].assign(cell=cell, role=role)

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        stored = frame[frame["role"] == 0]
        found = []
        for role in (1, 2):
            asking = frame[frame["role"] == role]
            if not len(asking) or not len(stored):
                continue
            length = len(stored["word"].iat[0])
            q, w = near_pairs(letters_of(asking["word"].tolist(), length - (role == 2)), letters_of(stored["word"].tolist(), length))
            one, other = asking.iloc[q], stored.iloc[w]
            found.append((one, other))
            if role == 2:
                found.append((other, one))
        columns = ["word", "n", "near", "near_n"]
        pairs = [pd.DataFrame(dict(zip(columns, (a["word"].array, a["n"].array, b["word"].array, b["n"].array)))) for a, b in found]
        return pd.concat(pairs) if pairs else pd.DataFrame(columns=columns)

    dealt = words.mapInPandas(deal, "word string, n long, cell int, role int")
    return dealt.groupBy("cell").applyInPandas(search, "word string, n long, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form): the last word of each chain of forms.

    Every form is ``RATIO`` times as frequent as its word, so chains are short; each step doubles
    the part of them that is known.
    """
    known = stage(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        onward = known.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stage(known.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "spelling-roots")
        if longer.where("moved").isEmpty():
            return longer.select("word", "root")
        known = longer.select("word", "root")


def spelling_variants(words: DataFrame) -> DataFrame:
    """Frequent words with the form that each is a rare spelling of.

    ``words`` has a row per occurrence of a ``word``; other columns are ignored. Words of at least
    ``MIN_LETTERS`` letters that occur ``MIN_COUNT`` times or more give a row each: the ``form`` is the
    most frequent word one edit away (ties: the smallest) if it is ``RATIO`` times as frequent, or
    null; ``root`` is where following the forms ends; ``n`` and ``form_n`` count occurrences and
    ``n_near`` the words one edit away. Null and short words give nothing, nor does an empty table.
    """
    counted = words.where(F.char_length("word") >= MIN_LETTERS).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_COUNT)
    vocabulary = stage(counted.withColumn("length", F.char_length("word")), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    near = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    joined = vocabulary.join(near, "word", "left")
    is_form = -F.col("best.n") >= RATIO * F.col("n")
    judged = stage(joined.select(
        "word", F.when(is_form, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, -F.col("best.n")).alias("form_n"),
    ), "spelling-forms")
    roots = _roots(judged.where(F.col("form").isNotNull()))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
