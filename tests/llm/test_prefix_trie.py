"""The tree of conversation beginnings against plain Python, on turns made up for the test."""

import hashlib
import random
from collections import defaultdict

import pytest

from postlens.llm.prefix_trie import prefix_nodes

SCHEMA = "conv_id long, turn long, role string, text string, depth int, path string"


def plain_nodes(conversations):
    members, ends, children, leaves, saved = defaultdict(list), defaultdict(list), defaultdict(int), defaultdict(int), defaultdict(int)
    for conv, turns in conversations.items():
        ends[turns].append(conv)
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]] += 1
    for node, own in members.items():
        for depth in range(len(node) + 1):
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
            leaves[node[:depth]] += node not in children
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return {
        (min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children.get(node, 0), leaves[node], saved[node], digest(ends[node]))
        for node, own in members.items()
    }


def table(spark, conversations):
    rows = [(conv, k or None, role or None, text or None, 1, "x") for conv, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA).repartition(3), spark.createDataFrame([(c,) for c in conversations], "conv_id long")


def made_up_conversations():
    rng = random.Random(5)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "hi", "où", "yes", "no"]))
    out = {}
    for conv in rng.sample(range(1000), 120):
        start = rng.choice(list(out.values())) if out and rng.random() < 0.6 else ()
        out[conv] = start[: rng.randrange(12)] + tuple(turn() for _ in range(rng.randrange(5)))
    # Copies, a long conversation that is stored after each of its turns, and one turn that ends the text of another.
    out |= {2000 + k: (("user", "again"),) * 3 for k in range(200)}
    out |= {3000 + k: tuple(("user", f"turn {i}") for i in range(k)) for k in range(30)}
    return out | {4000: (("user", "a:b"),), 4001: (("user:a", "b"),), 4002: ()}


@pytest.mark.parametrize("capacity", [1, 60, 50_000])
def test_nodes_match_plain_tree(spark, capacity):
    conversations = made_up_conversations()
    turns, ids = table(spark, conversations)
    got = [tuple(r) for r in prefix_nodes(turns, ids, capacity).collect()]
    assert len(got) == len(set(got))
    assert set(got) == plain_nodes(conversations)


@pytest.mark.parametrize("conversations", [{7: ()}, {7: (("user", "x"),) * 3, 9: (("user", "x"),) * 3}])
def test_one_path_only(spark, conversations):
    turns, ids = table(spark, conversations)
    assert {tuple(r) for r in prefix_nodes(turns, ids).collect()} == plain_nodes(conversations)


def test_no_conversations(spark):
    turns = spark.createDataFrame([(None, 1, "user", "lost", 1, "x")], SCHEMA)
    assert prefix_nodes(turns).collect() == []
