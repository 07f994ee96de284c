"""The conversation trie against a plain dictionary of prefixes. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from eventide.llm.prefix_trie import Parentheses, conversation_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, convs in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        for d in range(len(node) + 1):
            leaves[node[:d]] += node not in children
            saved[node[:d]] += (len(convs) - 1) * words
    out = set()
    for node, convs in members.items():
        ended = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        digest = hashlib.sha256(ended.encode()).hexdigest()
        parent = members[node[:-1]][0] if node else None
        out.add((convs[0], len(node), parent, len(convs), children[node], leaves[node], saved[node], digest))
    return out


def made_conversations(seed: int) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(seed)
    texts = ["hello", "How are you?", "", "a  b\tc\n", "été"]
    out = {i: [(rng.choice(["user", "bot", ""]), rng.choice(texts)) for _ in range(rng.choice([0, 1, 2, 3, 6]))] for i in range(-5, 120)}
    common = [("system", "Be kind."), ("user", "hello")]
    for i in range(200, 280):  # many equal ones, and many that start alike
        out[i] = common if i % 2 else [*common, ("bot", str(i % 7))]
    return out


@pytest.mark.parametrize("shard_turns", [1 << 19, 40, 6])
def test_trie_equals_plain_prefixes(spark, shard_turns):
    conversations = made_conversations(3)
    rows = [(c, t or None, role or None, text or None, "kept out") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "no id", None)], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    got = conversation_trie(turns, ids, shard_turns).collect()
    want = plain_trie(conversations)
    assert len(got) == len(want) > 150
    assert {tuple(r) for r in got} == want


def test_no_conversations_and_only_empty_ones(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert conversation_trie(none).collect() == []
    got = conversation_trie(none, spark.createDataFrame([(4,), (2,), (4,)], "conv_id long")).collect()
    assert [tuple(r)[:-1] for r in got] == [(2, 0, None, 2, 0, 1, 0)]
    assert got[0].ends_sha256 == hashlib.sha256(b"2,4").hexdigest()


def test_parentheses_match():
    rng = random.Random(7)
    for _ in range(50):
        steps, stack, want = [], [], {}
        for _ in range(rng.choice([1, 5, 300])):
            while stack and rng.random() < 0.45:
                want[stack.pop()] = len(steps)
                steps.append(-1)
            stack.append(len(steps))
            steps.append(1)
        while stack:
            want[stack.pop()] = len(steps)
            steps.append(-1)
        tree = Parentheses(np.array(steps))
        assert dict(zip(tree.opens.tolist(), tree.closes().tolist())) == want
