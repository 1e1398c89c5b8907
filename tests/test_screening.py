"""Misspelt counties, contradicting figures and unusual returns, against plain versions of each."""

from __future__ import annotations

import random

import pytest

from kipimo.operators.matching import edit_distance, nearest_names
from kipimo.plans import clean


def _one_edit_away(name: str, letters: str) -> set[str]:
    cuts = [(name[:i], name[i:]) for i in range(len(name) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
            | {a + c + b[1:] for a, b in cuts if b for c in letters} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1})


def test_edit_distance():
    assert edit_distance("mkaolo", "makolo") == edit_distance("makolo", "makollo") == 1
    assert edit_distance("ca", "abc") == 3  # swapped characters stay neighbours
    assert edit_distance("", "ab") == edit_distance("ab", "") == 2
    assert all(edit_distance("makolo", near) == 1 for near in _one_edit_away("makolo", "x") - {"makolo"})


def test_nearest_names_against_all_pairs(spark):
    rng = random.Random(5)  # names made up for the test
    known = ["Makolo", "makola", "Oé", "", "Nairobi West"] + ["".join(rng.choices("abc", k=rng.randint(1, 7))) for _ in range(60)]
    unknown = ["Mkaolo", "MAKOLO", "eO", "Nairobbi Wset", "zzzzzzz"] + ["".join(rng.choices("abcd", k=rng.randint(1, 8))) for _ in range(60)]
    frame = lambda names: spark.createDataFrame([(n,) for n in [*names, names[0], None]], "name string")
    expected = {}
    for name in set(unknown):
        edits = {k: edit_distance(name.lower(), k.lower()) for k in set(known)}
        least = min(edits.values())
        near = sorted(k for k, d in edits.items() if d == least)
        expected[name] = (near[0], least, len(near)) if least <= 2 else (None, None, 0)
    assert {r[0]: tuple(r[1:]) for r in nearest_names(frame(unknown), frame(known), "name").collect()} == expected


def test_misspelt_counties_are_recognised(spark, sf001):
    """One random edit in each county name; nearly all must come back."""
    names = sorted(r[0] for r in clean.cleaned_county(spark, sf001).select("county_name").distinct().collect())
    rng = random.Random(7)
    typed = {}
    for name in names:
        wrong = rng.choice(sorted(_one_edit_away(name, "aeiou")))
        if wrong not in names:
            typed[wrong] = name
    wrong = spark.createDataFrame([(w,) for w in typed], "county_name string")
    found = nearest_names(wrong, clean.cleaned_county(spark, sf001), "county_name").collect()
    assert len(found) == len(typed)
    assert sum(r.likely_name == typed[r.county_name] for r in found) >= 0.95 * len(typed)


def _screened(returns):
    """Every month against the sorted sizes of the twelve before it, with the ranks that quartiles may take."""
    sizes = {}
    for r in clean.latest_returns(returns).where("avg_txn_size_kes is not null").collect():
        sizes.setdefault(r.year * 12 + r.month - 1, []).append(r.avg_txn_size_kes)
    return {m: (own, sorted(v for n in range(m - 12, m) for v in sizes.get(n, []))) for m, own in sizes.items()}


def _check_screened(rows, returns):
    expected = _screened(returns)
    assert sorted(r.year * 12 + r.month - 1 for r in rows) == sorted(expected)
    for r in rows:
        own, before = expected[r.year * 12 + r.month - 1]
        assert (r.returns, r.compared) == (len(own), len(before))
        if not before:
            assert r.q25_kes is r.median_kes is r.q75_kes is r.unusual is None
            continue
        for share, value in ((0.25, r.q25_kes), (0.5, r.median_kes), (0.75, r.q75_kes)):
            places = [i for i, v in enumerate(before, 1) if v == value]
            slack = 0.01 * len(before) + 1
            assert places and places[0] - slack <= share * len(before) <= places[-1] + slack
        spread = 1.5 * (r.q75_kes - r.q25_kes)
        assert r.unusual == sum(v < r.q25_kes - spread or v > r.q75_kes + spread for v in own)
