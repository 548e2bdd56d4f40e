"""The trie of conversation beginnings against a plain dictionary; all turns are made up."""

import hashlib
import random
from collections import defaultdict

import pytest

from paddock.llm import prefix_trie


def brute(turns, ids=()):
    talks = {c: [] for c in ids if c is not None}
    for c, turn, role, text in turns:
        if c is not None:
            talks.setdefault(c, []).append(((turn is not None, turn), role or "", text or ""))
    nodes = defaultdict(set)
    for c, said in talks.items():
        way = tuple(t[1:] for t in sorted(said))
        for d in range(len(way) + 1):
            nodes[way[:d]].add(c)
        talks[c] = way
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(nodes, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        saved[node] += (len(nodes[node]) - 1) * len(node[-1][1].encode()) if node else 0
        if node:
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    rows = []
    for node, members in nodes.items():
        ends = ",".join(str(c) for c in sorted(members) if talks[c] == node)
        up = min(nodes[node[:-1]]) if node else None
        rows.append((min(members), len(node), up, len(members), children[node], leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def talks(rng):
    rows = []
    for c in range(120):
        rows += [(c, t, rng.choice(["user", None]), rng.choice(["yes", "no", "é", None])) for t in range(rng.choice([1, 2, 3, 5]))]
    for c in range(200, 260):  # one conversation many times
        rows += [(c, t, "user", f"same {t}") for t in range(5)]
    rows += [(300, t, "user", f"long {t % 7}") for t in range(700)] + [(301, t, "user", f"long {t % 7}") for t in range(650)]
    rows += [(400, None, "user", "first"), (400, 1, "user", "then"), (None, 1, "user", "nobody's"), (-3, 9, "", "")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("shard", [3, 40, 100_000])
def test_matches_a_dictionary_of_beginnings(spark, shard):
    rows, ids = talks(random.Random(3)), [5, 900, 901, None]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id long, turn long, role string, text string, a string, depth int")
    found = prefix_trie.prefix_trie(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long"), shard_turns=shard)
    assert sorted(map(tuple, found.collect()), key=str) == brute(rows, ids)


def test_without_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(none).count() == 0
    root = prefix_trie.prefix_trie(none, spark.createDataFrame([(7,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in root] == [(7, 0, None, 1, 0, 1, 0)]


def test_queue_returns_items_in_order_after_spilling():
    queue, rng = prefix_trie.SpillingQueue(10), random.Random(1)
    items = [(rng.randrange(40), i) for i in range(300)]
    for item in items:
        queue.push(item)
    assert [sorted(queue.pop_equal((k,))) for k in range(40)] == [sorted(i for i in items if i[0] == k) for k in range(40)]
