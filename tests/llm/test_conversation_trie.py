"""The tree of beginnings against a plain one in memory; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

from farelens.llm import ranks
from farelens.llm.conversation_trie import conversation_trie, turn_contents

SCHEMA = "conv_id long, turn long, role string, text string, place string, key string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _plain(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """All nodes of the tree, from each conversation's turns in order."""
    members: dict = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    leaves, saved, children = dict.fromkeys(members, 0), dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        if node:
            saved[node] += (len(members[node]) - 1) * len(WORD.findall(node[-1][1]))
            children[node[:-1]] += 1
            leaves[node[:-1]] += leaves[node]
            saved[node[:-1]] += saved[node]
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
    return [(min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), children[node], leaves[node], saved[node],
             hashlib.sha256(ends(node).encode()).hexdigest()) for node, convs in members.items()]


def _conversations() -> dict[int, list[tuple[str, str]]]:
    """Common beginnings of any length, copies, a long conversation and one without turns."""
    rnd = random.Random(11)
    turn = lambda: (rnd.choice(["user", "assistant", ""]), " ".join(rnd.choices(["yes", "no", "é", "fare"], k=rnd.randint(0, 4))))
    stems = [[turn() for _ in range(n)] for n in (1, 3, 4, 9, 60)]
    found = {i: rnd.choice(stems)[:rnd.randint(0, 60)] + [turn() for _ in range(rnd.randint(0, 3))] for i in range(1, 150)}
    found |= {5000 + 3000 * i: stems[3] for i in range(40)}
    return found | {-7: stems[4] * 2, 200: []}


def _rows(conversations: dict) -> list[tuple]:
    return [(conv, None if i == 0 else 10 * i, role or None, text or None, "own", None) for conv, turns in conversations.items() for i, (role, text) in enumerate(turns)]


def _found(spark, conversations: dict) -> list[tuple]:
    rows = _rows(conversations) + [(None, 1, "user", "no conversation", None, None)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations] + [(None,)], "conv_id long")
    return [tuple(r) for r in conversation_trie(turn_contents(spark.createDataFrame(rows, SCHEMA).repartition(4)), ids).collect()]


def test_tree_equals_a_plain_one(spark):
    assert sorted(_found(spark, _conversations()), key=str) == sorted(_plain(_conversations()), key=str)


def test_totals_over_many_spans(spark, monkeypatch):
    monkeypatch.setattr(ranks, "SPAN", 3)
    few = {c: turns for c, turns in _conversations().items() if c < 40}
    assert sorted(_found(spark, few), key=str) == sorted(_plain(few), key=str)


def test_equal_turn_numbers_have_a_fixed_order(spark):
    rows = [(c, 1, "user", t, None, None) for c, texts in ((1, "ab"), (2, "ba"), (3, "ab")) for t in texts]
    found = conversation_trie(turn_contents(spark.createDataFrame(rows, SCHEMA))).collect()
    assert sorted((r.depth, r.n_convs) for r in found) == [(0, 3), (1, 3), (2, 3)]


def test_no_conversations(spark):
    assert conversation_trie(turn_contents(spark.createDataFrame([], SCHEMA))).count() == 0
