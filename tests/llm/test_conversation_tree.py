"""The prefix tree of conversations equals one that keeps every beginning in a dictionary."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from relgraph.llm.conversation_tree import Tree, conversation_tree, median_order

TURN = "conv_id long, turn long, role string, text string, number string"


def tree_of(conversations: dict[int, list[tuple[str, str]]]) -> Counter:
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
            if depth:
                children[tuple(turns[:depth - 1])].add(turns[depth - 1])
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        words = len(node[-1][1].split()) if node else 0
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(own) - 1) * words
    ends = {node: ",".join(map(str, sorted(c for c in own if len(conversations[c]) == len(node)))) for node, own in members.items()}
    return Counter((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children.get(node, ())), leaves[node],
                    saved[node], hashlib.sha256(ends[node].encode()).hexdigest()) for node, own in members.items())


@pytest.mark.parametrize("turns_per_shard", [3, 40, 10_000])
def test_tree_equals_brute_force(spark, turns_per_shard):
    # Chat turns made up for the test, few enough that conversations share them.
    rng = random.Random(turns_per_shard)
    said = [("user", "hello there"), ("assistant", "hello"), ("user", ""), ("", "one two  three"), ("user", "hello there ")]
    conversations = {c: rng.choices(said, [8, 4, 2, 1, 1], k=rng.choice([0, 1, 2, 2, 3, 5])) for c in range(1200)}
    rows = [(c, place, role or None, text or None, "own") for c, turns in conversations.items() for place, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, TURN).repartition(4)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = Counter(tuple(r) for r in conversation_tree(turns, ids, turns_per_shard).collect())
    assert got == tree_of(conversations)


def test_odd_rows(spark):
    # Made-up turns: a null place comes first, a repeated row is said twice, and a row without conversation is left out.
    long = "word " * 20_000
    rows = [(1, 0, "user", long, ""), (1, None, None, None, ""), (1, 0, "user", long, ""), (None, 0, "user", "lost", "")]
    got = Counter(tuple(r) for r in conversation_tree(spark.createDataFrame(rows, TURN)).collect())
    assert got == tree_of({1: [("", ""), ("user", long), ("user", long)]})
    assert conversation_tree(spark.createDataFrame([], TURN)).collect() == []


def test_rows_in_median_order_give_a_balanced_tree():
    assert sorted(median_order(1000)) == list(range(1000))
    tree = Tree()
    for turn in median_order(1000):
        tree.add([turn], [1])

    def steps(turn: int) -> int:
        at, count = tree.down[0], 1
        while tree.turn[at] != turn:
            at, count = (tree.left if turn < tree.turn[at] else tree.right)[at], count + 1
        return count

    assert max(map(steps, range(1000))) <= 10
