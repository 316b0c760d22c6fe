"""All conversations here are made up for the tests."""

from __future__ import annotations

import hashlib
import random

from meterworks.llm.prefix_trie import conversation_nodes

KIND = "conv_id long, turn long, role string, text string"


def expected(conversations):
    """The trie as a dictionary from each beginning to its members."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = []
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        rows.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
                     sum(len(p) == len(path) + 1 for p in below),
                     sum(not any(q[:len(p)] == p and len(q) > len(p) for q in below) for p in below),
                     sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(map(repr, rows))


def check(spark, conversations, extra=True):
    rows = [(c, i, *t) for c, turns in conversations.items() for i, t in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows, KIND).selectExpr("*", "1 as node", "2 as marks", "3 as tip")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long") if extra else None
    assert sorted(repr(tuple(r)) for r in conversation_nodes(turns, ids).collect()) == expected(conversations)


def test_nodes_equal_those_of_a_plain_trie(spark):
    rng = random.Random(3)
    conversations = {c: [(rng.choice("ua"), rng.choice(["é", "yes", ""])) for _ in range(rng.choice([0, 1, 3, 5, 9]))] for c in range(150)}
    long = [("u", str(i % 7)) for i in range(130)]
    conversations |= {200 + i: long[:i] + [("a", "end")] * (i % 3) for i in range(0, 130, 4)}  # leave a long one everywhere
    conversations |= {1000 + i: [("u", "copied"), ("a", "answer")] for i in range(700)}
    check(spark, conversations)


def test_nulls_ties_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 5, "u", "b"), (1, None, None, None), (2, 0, "", ""), (2, 1, "u", "b"), (None, 1, "u", "x"),
                                   (3, 1, "u", "s"), (3, 1, "u", "s"), (4, 1, "u", "s"), (4, 2, "u", "s")], KIND)
    got = sorted(repr(tuple(r)) for r in conversation_nodes(turns).collect())
    assert got == expected({1: [("", ""), ("u", "b")], 2: [("", ""), ("u", "b")], 3: [("u", "s")] * 2, 4: [("u", "s")] * 2})
    assert conversation_nodes(turns.limit(0)).collect() == []


def test_conversations_without_turns_end_at_the_root(spark):
    check(spark, {7: [], 3: []})
