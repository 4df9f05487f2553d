"""Shared openings against a plain walk through all prefixes."""

import random
from hashlib import sha256

from carveout.llm import prefix_trie as trie
from carveout.sources.scratch import Scratch

SCHEMA = "conv_id long, turn long, role string, text string, one string"


def brute(talks):
    """``talks``: conversation id to its (role, text) turns."""
    members = {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = []
    for node, convs in members.items():
        subtree = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        out.append((
            min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(n[:-1] == node for n in members if n),
            sum(not any(m[:-1] == n for m in members if m) for n in subtree),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in subtree if n), sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out)


def test_nodes_equal_those_of_a_plain_walk(spark):
    rng = random.Random(8)  # Talks made up for the test.
    talks = {c: [(rng.choice("ua"), rng.choice(["hi", "", "é" * 9])) for _ in range(rng.choice([0, 1, 1, 2, 3, 5]))] for c in rng.sample(range(-900, 900), 300)}
    talks |= {c: [("u", "same"), ("a", "start")] for c in range(2000, 2600)} | {5000: [("u", "x")] * 400}
    rows = [(c, t * 2 if t else None, role or None, text or None, "clash") for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    talks_df = spark.createDataFrame([*rows, (None, 1, "u", "no id", "")], SCHEMA)
    ids = spark.createDataFrame([(c,) for c in talks] * 2, "conv_id long")
    got = trie.prefix_trie(trie.turn_hashes(talks_df), Scratch(spark), ids)
    assert sorted(tuple(r) for r in got.collect()) == brute(talks)


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert trie.prefix_trie(trie.turn_hashes(none), Scratch(spark)).collect() == []


def test_repeated_rows_are_turns_of_their_own(spark):
    rows = [(1, 0, "u", "a", ""), (1, 0, "u", "a", ""), (2, 0, "u", "a", "")]
    got = trie.prefix_trie(trie.turn_hashes(spark.createDataFrame(rows, SCHEMA)), Scratch(spark)).collect()
    assert {(r.conv_id, r.depth, r.n_convs) for r in got} == {(1, 0, 2), (1, 1, 2), (1, 2, 1)}
