"""The trie of conversations against one built in a dictionary; all turns are made up for the test."""

import hashlib
import random
from collections import defaultdict

from tidemark.llm.common import ScratchTables
from tidemark.llm.prefix_trie import prefix_trie
from tidemark.llm.tree import subtree_totals

TURNS = "conv_id long, turn long, role string, text string, key string, node long"


def _expected(convs):
    """Nodes of the trie of ``{conv_id: [(role, text), ...]}``."""
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(convs):
        for d in range(len(convs[conv]) + 1):
            members[tuple(convs[conv][:d])].append(conv)
        ends[tuple(convs[conv])].append(conv)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    totals = {}
    for node in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[node]]
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        totals[node] = (sum(b[0] for b in below) or 1, saved + sum(b[1] for b in below))
    return {(members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]), *totals[n],
             hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n in members}


def _rows(spark, convs, rng):
    rows = [(c, i if i else None, role, text, "x", 1) for c, turns in convs.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    return spark.createDataFrame(rows, TURNS)


def test_trie_equals_dictionary(spark):
    rng = random.Random(4)
    convs = {}
    for c in range(-3, 60):
        start = list(convs[rng.choice(list(convs))][:rng.randrange(6)]) if convs and rng.random() < 0.7 else []
        convs[c] = start + [(rng.choice(["user", "assistant", ""]), rng.choice(["", "ja", "née", "so " * 9])) for _ in range(rng.randrange(5))]
    convs[90] = convs[91] = [("user", "again")] * 40  # one long chain
    empty = spark.createDataFrame([(c,) for c, turns in convs.items() if not turns] + [(None,)], "conv_id long")
    trie = prefix_trie(_rows(spark, convs, rng), empty)
    assert {tuple(r) for r in trie.collect()} == _expected(convs)


def test_odd_turns(spark):
    rows = [(1, None, None, "a", None, None), (1, 5, "user", None, None, None), (1, 5, "user", "", None, None),
            (2, 1, "", "a", None, None), (2, 2, "user", "", None, None), (None, 1, "user", "lost", None, None)]
    trie = {(r.conv_id, r.depth): r for r in prefix_trie(spark.createDataFrame(rows, TURNS)).collect()}
    assert set(trie) == {(1, 0), (1, 1), (1, 2), (1, 3)}
    assert [trie[1, d].n_convs for d in range(4)] == [2, 2, 2, 1] and trie[1, 0].saved_tokens == 1
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0


def test_totals_of_any_shape(spark):
    rng = random.Random(8)
    parent = {0: None, 500: None} | {i: i - 1 for i in range(1, 120)} | {i: rng.randrange(i) for i in range(120, 300)}
    parent |= {i: 500 for i in range(501, 560)}
    value = {i: rng.randrange(-5, 50) for i in parent}
    total = dict(value)
    for i in sorted(parent, reverse=True):
        if parent[i] is not None:
            total[parent[i]] += total[i]
    tree = spark.createDataFrame([(i, p, value[i]) for i, p in parent.items()], "node long, parent long, v long")
    assert dict(map(tuple, subtree_totals(tree, ["v"], ScratchTables(spark, "tree")).collect())) == total
