"""Personal data in texts: patterns, and a skip-chain conditional random field that adds to them.

Patterns find e-mail addresses, IP addresses, card and phone numbers in their usual form. The same
data often returns in the same document in a looser form: a phone number without its country code,
the name part of an address alone, an address with "at" and "dot" spelled out. Each mention is a
variable of the field. Neighbours in the text form the chain; skip edges join mentions that are
equal or similar, however far apart, and share a potential that favours equal labels. Loopy message
passing gives every mention's label, with the patterns' own finds as evidence.

The potentials are fitted piece by piece on counts of the mentions of all documents with a pattern find.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.llm.common import keyed, read_table, with_ids

KINDS = ("email", "ip", "card", "phone")
OTHER = len(KINDS)
#: Equal and unequal labels assumed among similar mentions before any are counted.
SKIP_PRIOR = (20.0, 1.0)
#: Added mentions need this posterior probability.
CONFIDENCE = 0.9
#: Mentions this many characters apart are neighbours in the chain.
NEAR = 40

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A number is tried at its first digit only: a later one would fail alike.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NUMBER = re.compile(r"\(?[0-9][0-9 ().-]{5,}[0-9]")
SPELLED = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?[(\[]at[)\]] ?[A-Za-z0-9-]{1,63}(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]{1,63}){1,8}", re.I)
AT = re.compile(r"[(\[]at[)\]]", re.I)

Mention = tuple[int, int, int]  # start, end, kind


def passes_luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def pattern_mentions(text: str) -> list[Mention]:
    """The patterns' finds by start, then kind; within a kind leftmost and without overlaps."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_CHARS:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append((start, domain.end(), 0))
            free = domain.end()
        else:
            free = at + 1
        at = text.find("@", max(free, at + 1))
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in match.group().split(".")):
            found.append((*match.span(), 1))
    for match in CARD.finditer(text):
        digits = _digits(match.group()) if match.end() - match.start() >= 12 else ""
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((*match.span(), 2))
    for match in PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_digits(match.group())) <= 15:
            found.append((*match.span(), 3))
    return sorted(found, key=lambda m: (m[0], m[2]))


def _keys(text: str, mention: Mention) -> list[str]:
    """What makes mentions similar: the last nine digits, or an address and its name part."""
    part = text[mention[0] : mention[1]]
    spelled = re.sub(r" ?[(\[]at[)\]] ?", "@", part.lower())
    spelled = re.sub(r" ?(?:\.|[(\[]dot[)\]]) ?", ".", spelled)
    if "@" in spelled:
        return [spelled, spelled.split("@")[0]]
    digits = _digits(part)
    return [digits[-9:]] if len(digits) >= 9 and not re.search("[A-Za-z]", part) else [part.lower()]


def loose_mentions(text: str, known: list[Mention]) -> list[Mention]:
    """Numbers, spelled-out addresses and known name parts outside the patterns' finds."""
    found = [m.span() for m in NUMBER.finditer(text) if len(_digits(m.group())) >= 7]
    found += [m.span() for m in SPELLED.finditer(text)] if AT.search(text) else []
    names = {text[a:b].split("@")[0] for a, b, kind in known if kind == 0}
    names = {n for n in names if len(n) >= 6 and re.search("[0-9._]", n)}
    if names:
        found += [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+", text) if m.group().rstrip(".") in names]
    loose, taken = [], sorted((a, b) for a, b, _ in known)
    starts = np.array([a for a, _ in taken])
    ends = np.maximum.accumulate([b for _, b in taken]) if taken else np.zeros(0)
    last = 0
    for start, end in sorted(set(found), key=lambda s: (s[0], -s[1])):  # the longest of those that start together
        before = int(np.searchsorted(starts, end)) - 1
        if start >= last and (before < 0 or ends[before] <= start):
            loose.append((start, end, OTHER))
            last = end
    return loose


def _shape(text: str, mention: Mention) -> np.ndarray:
    part = text[mention[0] : mention[1]]
    n = len(_digits(part))
    return np.array([1, bool(re.search("[A-Za-z]", part)), "@" in part or "at" in part.lower(), part.count(".") == 3, n < 9, 9 <= n <= 11, n >= 12], float)


class Field:
    """The potentials of the random field, as logarithms."""

    def __init__(self, shape: np.ndarray, chain: np.ndarray, skip: float):
        self.shape, self.chain = shape, chain
        self.skip = np.eye(OTHER + 1) * skip

    def label(self, text: str, known: list[Mention], loose: list[Mention]) -> list[Mention]:
        """The loose mentions that get a kind, by loopy sum-product message passing."""
        nodes = sorted([*known, *loose])
        same: dict[str, int] = {}
        skips = []
        for i, node in enumerate(nodes):
            for key in _keys(text, node):
                # Each mention is joined to the latest similar one, which keeps edges linear in mentions.
                if key in same:
                    skips.append((same[key], i))
                same[key] = i
        chains = [(i, i + 1) for i in range(len(nodes) - 1) if nodes[i + 1][0] - nodes[i][1] <= NEAR]
        if not skips:
            return []  # only mentions that are linked to a similar one get a kind
        edges = np.array(skips + chains, int).reshape(-1, 2)
        potential = np.concatenate([np.repeat(self.skip[None], len(skips), 0), np.repeat(self.chain[None], len(chains), 0)])
        own = np.stack([self.shape @ _shape(text, n) if n[2] == OTHER else np.where(np.arange(OTHER + 1) == n[2], 0, -50.0) for n in nodes])
        source, target = np.concatenate([edges, edges[:, ::-1]]).T
        potential = np.exp(np.concatenate([potential, potential.transpose(0, 2, 1)]))
        back = np.roll(np.arange(len(source)), len(edges))
        messages = np.zeros((len(source), OTHER + 1))
        for _ in range(20):
            belief = own.copy()
            np.add.at(belief, target, messages)
            sent = belief[source] - messages[back]
            sent = np.exp(sent - sent.max(1, keepdims=True))
            fresh = np.log(np.einsum("ei,eij->ej", sent, potential) + 1e-30)
            fresh -= fresh.max(1, keepdims=True)
            moved = np.abs(fresh - messages).max(initial=0)
            messages = (messages + fresh) / 2
            if moved < 1e-3:
                break
        belief = own.copy()
        np.add.at(belief, target, messages)
        share = np.exp(belief - belief.max(1, keepdims=True))
        share /= share.sum(1, keepdims=True)
        linked = {i for edge in skips for i in edge}
        return [
            (n[0], n[1], int(p[:OTHER].argmax()))
            for i, (n, p) in enumerate(zip(nodes, share))
            if n[2] == OTHER and i in linked and p[:OTHER].max() >= CONFIDENCE
        ]


def fit(docs: DataFrame) -> Field:
    """Fit each potential on its own piece of the documents' mentions."""

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shapes: dict[tuple, int] = {}
        chain, skip = np.zeros((OTHER + 1, OTHER + 1)), np.zeros(2)
        for frame in frames:
            for text in frame["text"]:
                text = text or ""
                known = pattern_mentions(text)
                # Loose mentions similar to a find are left out: their label is what the field is to tell.
                similar = {key for mention in known for key in _keys(text, mention)}
                loose = [m for m in loose_mentions(text, known) if similar.isdisjoint(_keys(text, m))] if known else []
                nodes = sorted([*known, *loose])
                seen: dict[str, int] = {}
                for i, node in enumerate(nodes):
                    shape = (*_shape(text, node).astype(int).tolist(), node[2])
                    shapes[shape] = shapes.get(shape, 0) + 1
                    if i and node[0] - nodes[i - 1][1] <= NEAR:
                        chain[nodes[i - 1][2], node[2]] += 1
                    for key in _keys(text, node) if node[2] != OTHER else ():
                        if key in seen:
                            skip[int(seen[key] != node[2])] += 1
                        seen[key] = node[2]
        rows = [("shape", list(shape), float(n)) for shape, n in shapes.items()]
        rows += [("chain", [int(a), int(b)], float(chain[a, b])) for a, b in np.argwhere(chain)]
        yield pd.DataFrame(rows + [("skip", [i], float(n)) for i, n in enumerate(skip)], columns=["piece", "of", "n"])

    pieces = docs.select("text").mapInPandas(count, "piece string, of array<int>, n double").groupBy("piece", "of").agg(F.sum("n").alias("n")).orderBy("piece", "of").collect()
    chain, skip = np.ones((OTHER + 1, OTHER + 1)), np.array(SKIP_PRIOR)
    shapes = [(r["of"][:-1], r["of"][-1], r["n"]) for r in pieces if r["piece"] == "shape"]
    for r in pieces:
        if r["piece"] == "chain":
            chain[tuple(r["of"])] += r["n"]
        elif r["piece"] == "skip":
            skip[r["of"][0]] += r["n"]
    weights = np.zeros((OTHER + 1, 7))
    if shapes:
        x, y, n = np.array([s[0] for s in shapes], float), np.array([s[1] for s in shapes]), np.array([s[2] for s in shapes])
        n = np.sqrt(n)  # rare shapes count for more than their share
        for _ in range(500):
            p = np.exp(x @ weights.T)
            p /= p.sum(1, keepdims=True)
            weights += 0.5 * (((np.eye(OTHER + 1)[y] - p) * n[:, None]).T @ x / n.sum() - 0.02 * weights)
    expected = np.outer(chain.sum(1), chain.sum(0)) / chain.sum()
    return Field(weights, np.clip(np.log(chain / expected), -1, 1), float(np.log(skip[0] / skip[1])))


def _listed(mentions: list[Mention]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, end, kind in mentions)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document: ``base``, the patterns' finds, and ``spans``, these and what the field adds.

    Both list kind:start:end in code points, end exclusive, by start and then kind. ``n_email``,
    ``n_ip``, ``n_card`` and ``n_phone`` count the patterns' finds. Null and empty texts hold none;
    rows are kept as they come, nulls and repeats included. An empty table gives an empty result.
    """
    source = docs.select("doc_id", "text")
    field = fit(source)

    def find(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame["text"]:
                text = text or ""
                known = pattern_mentions(text)
                loose = loose_mentions(text, known)
                added = field.label(text, known, loose) if loose else []
                counts = [sum(m[2] == kind for m in known) for kind in range(OTHER)]
                rows.append((*counts, _listed(known), _listed(sorted([*known, *added], key=lambda m: (m[0], m[2])))))
            made = pd.DataFrame(rows, columns=["n_email", "n_ip", "n_card", "n_phone", "base", "spans"], index=frame.index)
            yield made.assign(doc=frame["doc"], missing=frame["missing"])

    return with_ids(keyed(source).mapInPandas(find, "doc long, missing boolean, n_email long, n_ip long, n_card long, n_phone long, base string, spans string"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Per document: counts by kind, a digest of the patterns' finds, and all spans."""
    found = find_personal_data(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2("base", 256).alias("base_sha256"), "spans")
