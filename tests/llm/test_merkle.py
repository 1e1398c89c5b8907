"""The manifest against hash trees built one node at a time, on rows made up here."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from kipimo.llm import merkle


def _sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _record(values) -> str:
    return _sha(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(leaves: list[str]) -> tuple[str, list[str]]:
    """The root, and for each leaf its siblings' joined digests from level to level."""
    proofs, nodes = [""] * len(leaves), [(d, [i]) for i, d in enumerate(leaves)]
    while len(nodes) > 1:
        above = []
        for k in range(0, len(nodes), 3):
            run = nodes[k:k + 3]
            for digest, below in run:
                for i in below:
                    proofs[i] += "".join(d for d, b in run if b is not below)
            above.append((_sha(*[d for d, _ in run]), [i for _, below in run for i in below]))
        nodes = above
    return nodes[0][0], proofs


def _expected(rows):
    groups = {}
    for key, source, text in rows:
        groups.setdefault(source, []).append((key, _record([key, source, text])))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    found, tops = [], []
    for source in order:
        leaves = [d for _, d in sorted(groups[source], key=lambda r: (r[0] is not None, r[0] or 0, r[1]))]
        subroot, proofs = _tree(leaves)
        tops.append(subroot)
        found.append(list(zip(leaves, proofs)))
    root, upper = _tree(tops)
    return sorted((leaf, top, root, _sha(proof + last)) for leaves, top, last in zip(found, tops, upper) for leaf, proof in leaves)


def _manifest(docs):
    leaves = docs.withColumn("leaf", merkle.record_digest([F.col(c) for c in docs.columns[:3]]))
    return merkle.manifest(leaves, "id", "source")


ODD = [(5, "a", "x\ny"), (5, "a", "x\ny"), (5, "a", None), (None, None, ""), (None, "a", "é" * 50_000), (7, "", "z"), (8, "é", "-"), (9, "z", "1:a")]


@pytest.mark.parametrize("rows", [ODD, ODD[:1], [(i, "big" if i % 3 else f"s{i % 30}", str(i)) for i in range(7000)]])
def test_same_trees_as_one_by_one(spark, rows):
    docs = spark.createDataFrame(rows, "id long, source string, text string").withColumn("Root", F.lit("mine"))
    found = _manifest(docs).select("leaf", "subroot", "root", merkle.proof_digest(F.col("siblings")).alias("proof"),
                                   merkle.folded_root(F.col("leaf"), F.col("siblings")).alias("folded")).collect()
    assert sorted(tuple(r)[:4] for r in found) == _expected(rows)
    assert all(r.folded == r.root for r in found)


def test_no_records(spark):
    assert _manifest(spark.createDataFrame([], "id long, source string, text string")).count() == 0


def test_a_changed_record_leads_elsewhere(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")).select("doc_id", "source", "text")
    fields = [F.col("doc_id"), F.col("source")]
    changed = docs.withColumns({"leaf": merkle.record_digest([*fields, F.col("text")]),
                                "now": merkle.record_digest([*fields, F.concat("text", F.lit(" "))])})
    found = merkle.manifest(changed).select("text", (merkle.folded_root(F.col("now"), F.col("siblings")) == F.col("root")).alias("same"))
    assert found.count() == docs.count()
    assert found.where("same <> (text is null)").count() == 0
