"""The prefix trie against plain dictionaries. The chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from snapline.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int, a string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv in sorted(conversations):
        for d in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:d])].append(conv)
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for p, inside in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not children[p]
            saved[p[:d]] += (len(inside) - 1) * (len(p[-1][1].split()) if p else 0)
    ends = {p: ",".join(str(c) for c in inside if len(conversations[c]) == len(p)) for p, inside in members.items()}
    return {
        (inside[0], len(p), members[p[:-1]][0] if p else None, len(inside), children[p], leaves[p], saved[p], hashlib.sha256(ends[p].encode()).hexdigest())
        for p, inside in members.items()
    }


@pytest.mark.parametrize("sizes", [(10_000, 100_000, 500_000), (3, 40, 50)])
def test_nodes_match_plain_dictionaries(spark, monkeypatch, sizes):
    for name, size in zip(("STRETCH", "SHARD_TURNS", "PART_TURNS"), sizes):
        monkeypatch.setattr(prefix_trie, name, size)
    rng = random.Random(5)
    said = [("user", "Hello there"), ("user", "Hello"), ("assistant", "Hello"), ("", "one two  three"), ("user", "")]
    # Many equal conversations, some long ones, and ids beyond 2^53.
    conversations = {i * (1 << 50): [rng.choice(said) for _ in range(rng.choice([1, 2, 3, 20]))] for i in range(60)}
    conversations |= {10**6 + i: [said[0], said[2], said[1]] for i in range(50)}
    rows = [(conv, t - 1 if t else None, r or None, x or None, 9, "extra") for conv, turns in conversations.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "lost", 9, "extra")], SCHEMA)
    conversations |= {5: [], 7: []}
    found = prefix_trie.conversation_trie(turns, spark.createDataFrame([(5,), (7,), (None,)], "conv_id long")).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected(conversations)


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, (5000, 2), np.uint64), axis=0)
    levels = prefix_trie.perfect_hash(keys)
    assert sorted(prefix_trie.slots_of(levels, keys)) == list(range(len(keys)))


def test_no_conversation_gives_no_node(spark):
    assert prefix_trie.conversation_trie(spark.createDataFrame([], SCHEMA)).count() == 0
