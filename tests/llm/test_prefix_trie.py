"""The trie against one that a loop over all prefixes builds, on conversations made up here."""

from __future__ import annotations

import hashlib
import random

import pytest

from kipimo.llm import prefix_trie as module
from kipimo.llm.prefix_trie import prefix_trie


def _expected(rows, ids):
    talks = {i: [] for i in ids}
    for conv, turn, role, text in rows:
        if conv is not None:
            talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: [(r, t) for _, _, r, t in sorted(turns)] for c, turns in talks.items()}
    members, ends = {}, {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
        ends.setdefault(tuple(turns), []).append(conv)
    children = {}
    for node in members:
        if node:
            children.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        below = children.get(node, [])
        leaves[node] = sum(leaves[c] for c in below) or 1
        words = len(node[-1][1].split()) if node else 0
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in below)
    return sorted((min(m), len(n), min(members[n[:-1]]) if n else -1, len(m), len(children.get(n, [])), leaves[n], saved[n],
                   hashlib.sha256(",".join(map(str, sorted(ends.get(n, [])))).encode()).hexdigest()) for n, m in members.items())


def _found(spark, rows, ids):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    nodes = prefix_trie(turns, spark.createDataFrame([(i,) for i in ids], "conv_id long")).collect()
    return sorted((r[0], r[1], -1 if r[2] is None else r[2], *r[3:]) for r in nodes)


def test_random_conversations(spark, monkeypatch):
    monkeypatch.setattr(module, "IDS_PER_ROW", 3)
    monkeypatch.setattr(module, "STRETCH", 4)
    monkeypatch.setattr(module, "BAND", 2)
    some = random.Random(5)
    rows = [(c, t, some.choice("ua"), some.choice(["a b", "a", ""])) for c in range(40) for t in range(some.randrange(9))]
    rows += [(100 + c, t, "u", f"deep {t}") for c in range(12) for t in range(11 if c else 5)]  # copies that share every turn
    assert _found(spark, rows, range(45)) == _expected(rows, range(45))


@pytest.mark.parametrize("rows, ids", [
    ([], []),
    ([], [3, 3, None]),
    ([(1, None, None, None), (1, 0, "u", "x"), (1, 0, "u", "x"), (1, 0, "a", "y"), (2, None, "", ""), (None, 0, "u", "lost"),
      (3, 1, "u", "é " * 50_000)], [7]),
])
def test_odd_rows(spark, rows, ids):
    assert _found(spark, rows, ids) == _expected(rows, [i for i in ids if i is not None])
