"""Toxicity scores from weak supervision.

Many voters look at a text: short word lists, patterns of typography, and words and word
beginnings that labelled examples of toxic text have more often than clean ones. A generative
model takes the true class as hidden and estimates how often each voter fires in either class;
voters that fire together beyond what the class explains share one vote. Its posterior labels
train a linear classifier over the voters, which scores every text.

The model is fitted on about ``MAX_LABELLED`` labelled documents at most, taken by a hash of their
id. Everything else reads every document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.llm.common import read_table, stage

MAX_LABELLED, MAX_VOTERS = 20_000, 600
#: A mined pattern would turn up by chance with a probability of exp(-MIN_SURPRISE) at most; texts
#: offer millions of patterns to choose from.
MIN_SURPRISE = 16.0
#: Common insults in English, French, German and Spanish.
LEXICON = (
    "idiot moron stupid loser scum trash clown pathetic worthless disgusting "
    "imbécile crétin connard salaud abruti ordure "
    "dummkopf arschloch trottel abschaum schwachkopf "
    "imbécil estúpido gilipollas cabrón escoria"
).split()
TYPOGRAPHY = {"!shouting": re.compile(r"(?:\b[A-Z]{3,}\b\W+){3}"), "!exclaiming": re.compile(r"[!?]{3}"), "!masking": re.compile(r"\b\w+\*{2,}\w*")}
WORDS = re.compile(r"[^\W\d_]+")


def word_patterns(word: str) -> list[str]:
    """The word itself and its beginnings of three to six letters, marked by a hyphen."""
    return [word, *(word[:n] + "-" for n in range(3, 7) if len(word) >= n)]


def _typography(text: str) -> list[str]:
    return [name for name, pattern in TYPOGRAPHY.items() if pattern.search(text)]


def text_patterns(text: str | None) -> set[str]:
    text = text or ""
    return {p for w in set(WORDS.findall(text.lower())) for p in word_patterns(w)}.union(_typography(text))


class Voters:
    """Finds which of a fixed list of patterns occur in a text."""

    def __init__(self, patterns: Iterable[str]):
        self.patterns = list(patterns)
        self.place = {p: i for i, p in enumerate(self.patterns)}
        self.seen: dict[str, tuple[int, ...]] = {}

    def fired(self, text: str | None) -> list[int]:
        text, found = text or "", set()
        for word in set(WORDS.findall(text.lower())):
            places = self.seen.get(word)
            if places is None:
                if len(self.seen) >= 500_000:
                    self.seen.clear()
                places = self.seen[word] = tuple(self.place[p] for p in word_patterns(word) if p in self.place)
            if places:
                found.update(places)
        found.update(self.place[p] for p in _typography(text) if p in self.place)
        return sorted(found)


def _sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic) of the labelled documents the model is fitted on."""
    docs = docs.select("doc_id", "text")
    known = labels.where(F.col("toxic").isin(0, 1)).groupBy(F.col("doc_id").alias("labelled")).agg(F.max("toxic").cast("int").alias("toxic"))
    present = known.join(docs, known["labelled"] == docs["doc_id"], "left_semi")
    share = min(1.0, MAX_LABELLED / max(present.count(), 1))
    # The chosen ids number about MAX_LABELLED, so they go to the texts.
    chosen = F.broadcast(present.where(F.pmod(F.xxhash64(F.lit(3), "labelled"), F.lit(1 << 30)) < int((1 << 30) * share)))
    return docs.join(chosen, docs["doc_id"] == F.col("labelled")).select("text", "toxic")


def _mined_patterns(sample: DataFrame) -> list[str]:
    """Patterns that toxic examples have far more often than clean ones, the most telling first."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        of = (Counter(), Counter())
        for frame in frames:
            for text, toxic in zip(frame["text"], frame["toxic"]):
                of[int(toxic)].update(text_patterns(text))
        if of[1]:
            yield pd.DataFrame({"pattern": of[1].keys(), "toxic": of[1].values(), "clean": [of[0][p] for p in of[1]]})
        if rest := {p: n for p, n in of[0].items() if p not in of[1]}:
            yield pd.DataFrame({"pattern": rest.keys(), "toxic": 0, "clean": rest.values()})

    sizes = sample.agg(F.count(F.lit(1)), F.sum("toxic")).first()
    toxic, clean = sizes[1] or 0, sizes[0] - (sizes[1] or 0)
    sums = sample.mapInPandas(count, "pattern string, toxic long, clean long").groupBy("pattern").agg(F.sum("toxic").alias("a"), F.sum("clean").alias("b"))
    # The Chernoff bound on seeing this many toxic examples by chance, at the rate of clean ones.
    expected = (F.col("b") + 1) * toxic / (clean + 1)
    surprise = F.col("a") * F.log(F.col("a") / expected) - F.col("a") + expected
    telling = sums.where((F.col("a") > expected) & (surprise >= MIN_SURPRISE))
    best = telling.orderBy(surprise.desc(), "pattern").limit(MAX_VOTERS)
    return [r["pattern"] for r in best.select("pattern").collect()]


def fit_label_model(votes: np.ndarray, labels: np.ndarray, rounds: int = 20) -> np.ndarray:
    """The posterior probability of class 1 per row.

    ``votes`` is a 0/1 matrix of rows by voters, ``labels`` has 1, 0 or -1 (none) per row. A given
    label counts as one more voter, whose reliability is estimated like the others'.
    """
    votes = votes.astype(np.float32)
    known = labels >= 0
    belief = np.where(known, np.where(labels == 1, 0.95, 0.02), np.clip(votes.mean(1) * 10, 0.02, 0.9)).astype(np.float32)
    for step in range(rounds):
        toxic = max(float(belief.sum()), 1e-3)
        clean = max(float((1 - belief).sum()), 1e-3)
        fires = (belief @ votes + 0.1) / (toxic + 1), ((1 - belief) @ votes + 0.1) / (clean + 1)
        if step == 0:
            # What two voters share beyond the class: correlation of what the class leaves unexplained.
            rest = votes - np.outer(belief, fires[0]) - np.outer(1 - belief, fires[1])
            norm = np.sqrt((rest**2).sum(0)) + 1e-6
            share = 1 / np.maximum((((rest.T @ rest) / np.outer(norm, norm)) ** 2).sum(0), 1)
        odds = np.log(toxic / clean) + (votes * (np.log(fires[0] / fires[1]) * share)).sum(1)
        odds += ((1 - votes) * (np.log((1 - fires[0]) / (1 - fires[1])) * share)).sum(1)
        right = (belief[labels == 1].sum() + 1) / (belief[known].sum() + 1.1), ((1 - belief)[labels == 0].sum() + 1) / ((1 - belief)[known].sum() + 1.1)
        right = np.clip(right, 0.5, 0.99)
        odds += np.where(labels == 1, np.log(right[0] / (1 - right[1])), np.where(labels == 0, np.log((1 - right[0]) / right[1]), 0))
        belief = (1 / (1 + np.exp(-np.clip(odds, -30, 30)))).astype(np.float32)
    return belief


def fit_classifier(votes: np.ndarray, belief: np.ndarray, penalty: float = 1.0, rounds: int = 15) -> np.ndarray:
    """Logistic regression on soft labels by Newton steps; the last weight is the constant."""
    x = np.hstack([votes, np.ones((len(votes), 1))]).astype(np.float32)
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (belief - p) - ridge * weights
        curve = (x * (p * (1 - p) + 1e-4)[:, None]).T @ x + np.diag(ridge)
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def fit(docs: DataFrame, labels: DataFrame) -> tuple[list[str], np.ndarray]:
    """The voters' patterns and the classifier's weights."""
    sample = stage(_sample(docs, labels), "toxicity-sample")
    patterns = list(dict.fromkeys([*LEXICON, *TYPOGRAPHY, *_mined_patterns(sample)]))

    def vote(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        voters = Voters(patterns)
        for frame in frames:
            yield pd.DataFrame({"fired": [voters.fired(t) for t in frame["text"]], "toxic": frame["toxic"]})

    rows = sample.mapInPandas(vote, "fired array<int>, toxic int").toArrow()
    votes = np.zeros((rows.num_rows, len(patterns)), np.uint8)
    for row, fired in enumerate(rows["fired"].to_pylist()):
        votes[row, fired] = 1
    given = np.array(rows["toxic"].to_pylist(), np.int64)
    if not len(votes):
        return patterns, np.concatenate([np.zeros(len(patterns)), [-5.0]])
    return patterns, fit_classifier(votes, fit_label_model(votes, given))


def toxicity_score(text: Column, model: tuple[list[str], np.ndarray]) -> Column:
    """The probability, from 0 to 1, that each text is toxic; null and empty texts get the lowest evidence."""
    patterns, weights = model

    @F.pandas_udf("double")
    def score(frames: Iterator[pd.Series]) -> Iterator[pd.Series]:
        voters = Voters(patterns)
        for texts in frames:
            odds = np.array([weights[voters.fired(t)].sum() + weights[-1] for t in texts], float)
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -30, 30))))

    return score(text)


def held_out(doc_id: Column) -> Column:
    """The fifth of the documents, by a checksum of their id, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with ``toxicity``, learned from the ``labels`` (doc_id, toxic) outside the held-out fifth.

    Labels other than 0 and 1 are ignored; of repeated labels the toxic one counts. Without any
    label only the word lists vote. All rows and columns of ``docs`` are kept, a column named
    ``toxicity`` excepted; an empty table gives an empty result.
    """
    model = fit(docs, labels.where(~held_out(F.col("doc_id"))))
    return docs.withColumn("toxicity", toxicity_score(F.col("text"), model))


def toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Per document: whether its label is held out, its toxicity score and the predicted class."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = score_documents(docs, read_table(spark, root, "labels").select("doc_id", "toxic"))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )
