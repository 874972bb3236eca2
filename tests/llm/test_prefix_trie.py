"""The prefix trie against one built turn by turn."""

import collections
import hashlib
import random

from roamlens.llm.prefix_trie import build_trie, node_report

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(turns, extra=()):
    """Every prefix of every conversation in dictionaries."""
    rows = collections.defaultdict(list, {c: [] for c in extra})
    for conv, turn, role, text, _ in turns:
        if conv is not None:
            rows[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = collections.defaultdict(list)
    own = {c: [x[2:] for x in sorted(v)] for c, v in rows.items()}
    for conv, said in own.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv)
    children = collections.Counter(x[:-1] for x in members if x)
    leaves, saved = collections.Counter(), collections.Counter()
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += not children[path]
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1].encode()) if path else 0
    nodes = []
    for path, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(own[c]) == len(path))
        parent = min(members[path[:-1]]) if path else None
        nodes.append((min(convs), len(path), parent, len(convs), children[path], leaves[path], saved[path],
                      hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(nodes, key=lambda x: x[:2])


def report(spark, turns, extra=None):
    ids = None if extra is None else spark.createDataFrame([(x,) for x in extra], "conv_id long")
    found = node_report(build_trie(spark.createDataFrame(turns, SCHEMA), ids)).collect()
    return sorted(map(tuple, found), key=lambda x: x[:2])


def test_random_conversations_with_many_shared_prefixes(spark):
    draw = random.Random(7)
    turns = [(c, t, draw.choice(["user", "bot"]), draw.choice("aä"), "x") for c in range(60) for t in range(draw.randint(1, 7))]
    assert report(spark, turns) == plain_trie(turns)


def test_odd_rows(spark):
    # Made up for the test: missing roles, texts, numbers and ids, repeated rows, gaps, long texts.
    turns = [
        (1, None, None, None, "x"), (1, 5, "user", "", "x"), (1, 5, "user", "", "x"), (2, None, "", "", "x"),
        (2, 9_000_000, "user", "", "x"), (3, -4, None, "long " * 20_000, "x"), (None, 1, "user", "lost", "x"), (4, 2, "a:", "b", "x"),
        (5, 2, "a", ":b", "x"), (-7, 1, "user", "below zero", "x"),
    ]
    assert report(spark, turns, [1, 90, 91]) == plain_trie(turns, [90, 91])


def test_a_deep_conversation_and_many_copies(spark):
    deep = [(c, t, "user", f"turn {t}" if t != stop else "end", "x") for c, stop in ((700, 90), (800, 131), (900, -1)) for t in range(131 + (c == 900))]
    copies = [(c, t, "user", "the same", "x") for c in range(1, 600) for t in range(2)]
    assert report(spark, deep + copies) == plain_trie(deep + copies)


def test_no_conversations(spark):
    assert report(spark, []) == []
