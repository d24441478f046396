"""The trie of conversation beginnings equals one built by hand, however it is split."""

import hashlib
import random
from collections import defaultdict

import pytest

from roomscope.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def brute_trie(conversations):
    """Rows of the trie over {id: [(role, text), ...]}."""
    members, children, totals = defaultdict(list), defaultdict(list), {}
    for conv in sorted(conversations):
        for depth in range(len(conversations[conv]) + 1):
            members[tuple(conversations[conv][:depth])].append(conv)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        below = [totals[x] for x in children[node]]
        totals[node] = (sum(x[0] for x in below) or 1, own + sum(x[1] for x in below))
    return {(found[0], len(node), members[node[:-1]][0] if node else None, len(found), len(children[node]), *totals[node],
             hashlib.sha256(",".join(str(c) for c in found if len(conversations[c]) == len(node)).encode()).hexdigest())
            for node, found in members.items()}


def made_up():
    """Made-up turns: shared beginnings, copies, one inside another, long ones, none at all."""
    rng = random.Random(1)
    found = {c: [("u", rng.choice("abc") * rng.choice([1, 1, 2])) for _ in range(rng.choice([0, 1, 3, 9, 30]))] for c in range(60)}
    found[7], found[3] = [("u", "a")] * 40, [("u", "a")] * 33
    found[50] = found[7][:20] + [("x", "y")] * 22
    found.update({1000 + c: [("u", "a"), ("v", "é🙂")] for c in range(700)})
    return found


@pytest.mark.parametrize("band, shard_nodes", [(4, 5), (3, 40), (1_000_000, 7), (1_000_000, 500_000)])
def test_trie_equals_brute_force(spark, band, shard_nodes):
    conversations = made_up()
    turns = spark.createDataFrame([(c, t, *x, "z") for c, said in conversations.items() for t, x in enumerate(said)], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = [tuple(r) for r in prefix_trie(turns, ids=ids, band=band, shard_nodes=shard_nodes).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_trie(conversations)


def test_odd_turns(spark):
    rows = [(1, None, None, None, ""), (1, -5, "u", "b", ""), (2, 0, "", "", ""), (2, 9, "u", "b", ""), (2, 9, "u", "b", ""), (None, 1, "u", "c", "")]
    found = {tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == brute_trie({1: [("", ""), ("u", "b")], 2: [("", ""), ("u", "b"), ("u", "b")]})
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []
