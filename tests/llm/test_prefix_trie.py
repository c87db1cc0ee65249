"""The prefix trie against a plain dictionary of all prefixes."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from sensorline.llm import prefix_trie
from sensorline.llm.prefix_trie import Node, insert

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def all_prefixes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for prefix in sorted(members, key=len, reverse=True):
        leaves[prefix] = leaves[prefix] or 1
        saved[prefix] += (len(members[prefix]) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        if prefix:
            children[prefix[:-1]] += 1
            leaves[prefix[:-1]] += leaves[prefix]
            saved[prefix[:-1]] += saved[prefix]
    rows = []
    for prefix, found in members.items():
        ends = ",".join(str(c) for c in found if len(conversations[c]) == len(prefix))
        rows.append((found[0], len(prefix), members[prefix[:-1]][0] if prefix else -1, len(found), children[prefix], leaves[prefix],
                     saved[prefix], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows)


def trie_of(spark, rows: list[tuple]) -> list[tuple]:
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, depth string").repartition(3)
    return sorted(map(tuple, prefix_trie.prefix_trie(prefix_trie.turn_lists(table)).select(*COLUMNS).fillna(-1).collect()))


@pytest.mark.parametrize("answers", [2, 300])
def test_equals_all_prefixes(spark, answers):
    """Random chat turns made up for this test; half of the conversations begin with one turn, and many are equal."""
    rng, conversations = random.Random(answers), {}
    for conv_id in range(600):
        first = [("user", "hello")] if conv_id % 2 else []
        conversations[conv_id] = first + [("user", f"say é {rng.randrange(answers)}") for _ in range(rng.randrange(1, 5))]
    conversations[1000] = conversations[1] * 40
    rows = [(conv_id, i, *turn, "x") for conv_id, turns in conversations.items() for i, turn in enumerate(turns)]
    assert trie_of(spark, rows) == all_prefixes(conversations)


def test_odd_turns(spark):
    """Nulls count as empty, a turn without a number comes first, and repeated rows are turns of their own."""
    rows = [(1, 1, "user", "b", None), (1, None, "user", "a", None), (2, 0, "user", "a", None), (2, 1, "user", None, None),
            (3, 0, None, "a", None), (4, 5, "user", "a", None), (4, 5, "user", "a", None)]
    want = {1: [("user", "a"), ("user", "b")], 2: [("user", "a"), ("user", "")], 3: [("", "a")], 4: [("user", "a"), ("user", "a")]}
    assert trie_of(spark, rows) == all_prefixes(want)


def test_no_conversations(spark):
    assert trie_of(spark, []) == []


@pytest.mark.parametrize("edges", [3, 16, 17, 48, 49, 256])
def test_node_layouts(edges):
    """Keys stay reachable while a node grows through its layouts; later values replace earlier ones."""
    order = random.Random(edges).sample(range(256), edges)
    root = Node(b"")
    for value in (1, 2):
        for edge in order:
            insert(root, b"common" + bytes([edge]) + b"end", value * 1000 + edge)
    branch = root.child(ord("c"))
    assert branch.path == b"common" and len(branch.children()) == edges
    assert [branch.child(edge).ends for edge in order] == [2000 + edge for edge in order]
    assert all(branch.child(edge) is None for edge in set(range(256)) - set(order))
