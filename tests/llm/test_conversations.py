"""The tree of shared beginnings against one built in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pitwatch.llm.conversation_tree import build_tree

SCHEMA = "conv_id long, turn int, role string, text string, depth int, lang string"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for conv, said in sorted(conversations.items()):
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv)
        ends[tuple(said)].append(conv)
    rows = []
    for node, convs in members.items():
        below = [other for other in members if other[:len(node)] == node]
        parents = {other[:-1] for other in members if other}
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        rows.append((convs[0], len(node), members[node[:-1]][0] if node else -1, len(convs), sum(len(o) == len(node) + 1 for o in below),
                     sum(o not in parents for o in below), saved, hashlib.sha256(",".join(map(str, ends[node])).encode()).hexdigest()))
    return sorted(rows)


def test_tree(spark):
    # Made-up turns; few different ones, so that conversations share beginnings.
    draw, said = random.Random(2), {}
    for conv in [*range(40), 1_000_000_007]:
        said[conv] = [(draw.choice(["user", "assistant"]), draw.choice(["hi", "", "é" * 40])) for _ in range(draw.randint(1, 6))]
    for conv in range(100, 220):
        said[conv] = said[0]  # most conversations are equal
    said[300] = [("user", "x" * 200_000)] * 300
    rows = [(conv, turn, role or None, text or None, 7, "en") for conv, turns in said.items() for turn, (role, text) in enumerate(turns)]
    said[400], said[401] = [], []
    tree = build_tree(spark.createDataFrame([*rows, (None, 0, "user", "of no conversation", 7, "en")], SCHEMA).repartition(5),
                      spark.createDataFrame([(conv,) for conv in [*said, None]], "conv_id long"))
    assert sorted(tuple(-1 if v is None else v for v in row) for row in tree.collect()) == plain_tree(said)


def test_missing_and_equal_turn_numbers(spark):
    """Missing numbers come first; the order of equal ones does not depend on that of the rows."""
    rows = [(1, 5, "user", "c"), (1, None, "user", "a"), (2, 5, "user", "c"), (2, None, "user", "a"), (2, 5, "user", "b"), (3, 5, "user", "b"),
            (3, 5, "user", "c"), (3, None, "user", "a")]
    tree = build_tree(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").coalesce(1)).collect()
    assert {(r.conv_id, r.depth) for r in tree if r.n_convs > 1} >= {(1, 0), (1, 1), (2, 3)}
    assert build_tree(spark.createDataFrame([], SCHEMA)).count() == 0
