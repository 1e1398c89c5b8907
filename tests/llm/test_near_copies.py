"""Near-copy groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from kipimo.llm import near_copies as nc
from kipimo.llm.words import mix


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_by_brute_force(docs):
    sets = {i: shingles(t) for i, t in docs}
    root = {i: i for i in sets}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((top(i), top(j)))
                root[b] = a
    return {(i, len(s), top(i)) for i, s in sets.items()}


def test_linked_sets_share_an_index_key():
    rng = random.Random(5)
    frequent = np.zeros(nc.SLOTS, np.uint8)
    frequent[:nc.SLOTS // 3] = 5
    fresh = iter(mix(np.arange(1, 400_000, dtype=np.uint64)))
    for _ in range(3000):
        n = rng.choice([rng.randint(1, 12), rng.randint(5, 40), rng.randint(20, 200)])
        base = [next(fresh) for _ in range(n)]
        other = base[rng.randint(0, n // 4):] + [next(fresh) for _ in range(rng.randint(0, n // 4))]
        a, b = set(base), set(other)
        if 100 * len(a & b) >= 75 * len(a | b):
            keys = [set(nc.index_keys(np.array(sorted(s), np.uint64), frequent).tolist()) for s in (a, b)]
            assert keys[0] & keys[1], (len(a), len(b), len(a & b))


def test_profiles_lose_no_link_and_rule_out_unlike_sets():
    rng = np.random.default_rng(4)
    for n in (3, 30, 60, 250, 520, 3000):
        for changed in (0, n // 8, n // 7, n // 2):
            base = mix(rng.integers(1, 1 << 62, n, np.uint64))
            other = np.concatenate([base[changed:], mix(rng.integers(1, 1 << 62, changed // 2, np.uint64))])
            sizes = np.array([len(base), len(other)])
            near = nc.Profiles([nc.profile(base), nc.profile(other)]).near(np.array([0]), np.array([1]), sizes)[0]
            if nc.linked(base, other):
                assert near
            elif n >= 250:
                assert not near


def test_shingles_of_all_texts_are_counted(spark):
    # Made-up texts: one in 500 holds a passage, the others have words of their own.
    texts = spark.range(0, 15_000, 1, 4).selectExpr("id", "concat_ws(' ', if(id % 500 = 0, 'a b c d e', 'x'), id, id + 1, id * 3) text")
    passage = next(nc.shingle_sets(next(nc.blocks(pa.array(["a b c d e"])))))
    assert nc._frequent(texts)[int(passage[0]) % nc.SLOTS] == int(np.log2(30)) + 1


def test_groups_match_brute_force(spark):
    # Made-up texts: edited copies in chains, copies, short and empty ones, and a shared passage.
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    passage = " ".join(word() for _ in range(20))
    docs = []
    for _ in range(25):
        words = [word() for _ in range(rng.choice([2, 5, 7, 9, 12, 30, 60, 120]))]
        for _ in range(rng.randint(1, 8)):
            docs.append(" ".join(words))
            for _ in range(rng.randint(0, max(1, len(words) // 25))):
                words[rng.randrange(len(words))] = word()
    docs += [f"{passage} {' '.join(word() for _ in range(rng.randint(3, 25)))}" for _ in range(30)]
    docs += [None, "", " \n", "One two", "one TWO", "one", "a b c d e", "A b c d e", "a b c d e f"]
    rows = list(enumerate(docs))
    table = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, root string, `set` int").repartition(5)
    assert {tuple(r) for r in nc.near_copy_groups(table).collect()} == groups_by_brute_force(rows)


@pytest.mark.parametrize("block", [nc.BLOCK, 150])
def test_a_passage_in_very_many_texts(spark, monkeypatch, block):
    # Made-up texts that are mostly one passage: only copies with few changes are linked.
    monkeypatch.setattr(nc, "BLOCK", block)
    monkeypatch.setattr(nc, "TASK_ROWS", 20 * block)
    rng = random.Random(8)
    passage = " ".join(f"p{i}" for i in range(60))
    docs = [f"{passage} {' '.join(f'w{rng.randrange(10**6)}' for _ in range(rng.choice([8, 14, 18, 22])))}" for _ in range(900)]
    docs += [d.replace("p30", f"q{i}") for i, d in enumerate(docs[:200])]
    rows = list(enumerate(docs))
    found = nc.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string").repartition(6))
    assert {tuple(r) for r in found.collect()} == groups_by_brute_force(rows)


def test_empty_table_and_missing_ids(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert nc.near_copy_groups(none).count() == 0
    rows = spark.createDataFrame([(None, "some words of a text here"), (4, "some words of a text here"), (None, None)], "doc_id long, text string")
    assert sorted(nc.near_copy_groups(rows).collect(), key=str) == sorted([(None, 2, 4), (4, 2, 4), (None, 0, None)], key=str)
