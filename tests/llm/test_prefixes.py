"""The tree of shared beginnings against one built turn by turn."""

import hashlib
import random
from collections import defaultdict

from wordtally.llm.prefixes import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth int, node string, top string"


def plain(conversations):
    """The nodes of {conv_id: [(role, text), ...]}."""
    members, children = defaultdict(list), defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        leaves[path] = sum(leaves[k] for k in children[path]) or 1
        saved[path] = sum(saved[k] for k in children[path]) + (len(path[-1][1]) * (len(members[path]) - 1) if path else 0)
    ended = lambda path: ",".join(str(c) for c in sorted(members[path]) if len(conversations[c]) == len(path))
    return {
        (min(m), len(path), min(members[path[:-1]]) if path else None, len(m), len(children[path]), leaves[path], saved[path],
         hashlib.sha256(ended(path).encode()).hexdigest())
        for path, m in members.items()}


def tree(spark, rows, ids=None):
    found = prefix_tree(spark.createDataFrame([(*r, 1, "clash", "clash") for r in rows], SCHEMA), ids).collect()
    assert len(found) == len(set(found))
    return set(map(tuple, found))


def test_the_tree_equals_a_plain_one(spark):
    rng = random.Random(7)
    # Made-up chat turns; many conversations share long beginnings, over several blocks of columns.
    long = [(rng.choice(["user", "assistant"]), rng.choice(["", "hi", "数据 é", "why?\n"])) for _ in range(40)]
    conversations = {c: long[: rng.randrange(41)] + [("user", rng.choice("ab"))] * rng.randrange(3) for c in range(60)}
    conversations |= {100 + c: [("system", "same")] * 3 for c in range(50)} | {900: [("user", "alone")] * 30, 901: long[:16], 902: long[:16]}
    conversations |= {950: [], 951: []}
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    assert tree(spark, rows, spark.createDataFrame([(950,), (951,), (900,), (None,)], "conv_id long")) == plain(conversations)


def test_odd_rows(spark):
    rows = [(1, 5, "user", "b"), (1, None, None, "a"), (1, 5, "user", "b"), (2, 1, "", "a"), (2, 2, "user", None), (None, 1, "user", "x"),
            (3, 1, "use", "rb"), (4, 1, "user", "b")]
    assert tree(spark, rows) == plain({1: [("", "a"), ("user", "b"), ("user", "b")], 2: [("", "a"), ("user", "")], 3: [("use", "rb")], 4: [("user", "b")]})
    assert tree(spark, []) == set()
