"""The trie of conversation prefixes against one built prefix by prefix."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from folioflow.llm import conversation_trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TURNS = "conv_id long, turn long, role string, text string"


def plain_trie(conversations):
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for prefix in members:
        if prefix:
            children[prefix[:-1]].append(prefix)
    leaves, saved, rows = {}, {}, []
    for prefix in sorted(members, key=len, reverse=True):
        below, n = children[prefix], len(members[prefix])
        leaves[prefix] = sum(leaves[c] for c in below) or 1
        saved[prefix] = sum(saved[c] for c in below) + ((n - 1) * len(WORD.findall(prefix[-1][1])) if prefix else 0)
        ends = ",".join(str(c) for c in sorted(members[prefix]) if len(conversations[c]) == len(prefix))
        above = min(members[prefix[:-1]]) if prefix else None
        rows.append((min(members[prefix]), len(prefix), above, n, len(below), leaves[prefix], saved[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


def found_rows(frame):
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    return sorted(map(tuple, frame.select(*columns).collect()), key=lambda r: r[:2])


def test_closing_parentheses_are_found_over_many_blocks():
    rng = random.Random(5)
    for n in (1, 3, 40, 3000):
        brackets, depth = [1], 1
        for _ in range(n):
            step = 1 if depth == 1 or rng.random() < 0.52 else -1
            brackets.append(step)
            depth += step
        brackets += [-1] * depth
        stack, closes = [], {}
        for at, bracket in enumerate(brackets):
            if bracket == 1:
                stack.append(at)
            else:
                closes[stack.pop()] = at
        opens = np.flatnonzero(np.array(brackets) == 1)
        assert conversation_trie.find_close(np.cumsum(brackets), opens).tolist() == [closes[o] for o in opens.tolist()]


@pytest.mark.parametrize("parts", ["1", "7", "40"])
def test_trie_equals_one_built_by_prefixes(spark, parts):
    rng = random.Random(2)
    # Made-up chats; a third are copies of one chat, some have no turns.
    made = {}
    for conv_id in rng.sample(range(10_000), 150):
        size = rng.choice([0, 1, 1, 2, 3, 5, 30])
        made[conv_id] = [("user", "hi you")] * 4 if rng.random() < 0.3 else [(rng.choice("ua"), rng.choice(["", "a b", " c\n"])) for _ in range(size)]
    rows = [(c, t if t else None, role, text or None) for c, turns in made.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, TURNS).withColumn("path", conversation_trie.F.lit(1)).repartition(5)
    everyone = spark.createDataFrame([(c,) for c in made], "conv_id long")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        assert found_rows(conversation_trie.report_prefixes(turns, everyone)) == plain_trie(made)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_repeated_turns_missing_ids_and_no_rows(spark):
    turns = spark.createDataFrame([(1, 0, "u", "a"), (1, 0, "u", "a"), (None, 0, "u", "a"), (2, None, None, None), (2, 0, "u", "a")], TURNS)
    same = ("u", "a")
    assert found_rows(conversation_trie.report_prefixes(turns)) == plain_trie({1: [same, same], 2: [("", ""), same]})
    assert conversation_trie.report_prefixes(turns.where("false")).count() == 0
