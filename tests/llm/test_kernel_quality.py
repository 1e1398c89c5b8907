"""The quality classifier on texts made up here, and its parts against plain versions."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kipimo.llm import kernel_quality


def test_statistics_of_a_text():
    text = "Ab ab ab cd\ncd, 12 é!"
    values = kernel_quality.text_statistics(pa.array([text, None, "x"]))
    kinds = (values[0, :10] * len(text.encode())).round().astype(int)
    assert kinds.tolist() == [0, 5, 1, 2, 1, 9, 1, 1, 0, 2]
    assert np.allclose(values[0, 13:16], [5 / 7, 5 / 6, 2 / 6])  # distinct words, distinct pairs, repeated at once
    assert not values[1].any() and np.isfinite(values).all()


@pytest.mark.parametrize("n, positive, expected", [
    ([1, 1, 0, 2], [1, 0, 0, 2], [0.5, 0.5, 0.75, 1]),
    ([0, 0], [0, 0], [0, 0]),
    ([2, 1, 1], [0, 1, 0], [0, 0.5, 0.5]),
])
def test_isotonic(n, positive, expected):
    assert np.allclose(kernel_quality.isotonic(np.array(n), np.array(positive)), expected)


def test_sums_over_tasks_solve_the_whole_problem(spark, monkeypatch):
    monkeypatch.setattr(kernel_quality, "ROWS_PER_SUM", 30)
    rows = [(i, "plain words here " * (i % 7 + 1) if i % 3 else f"#{i}# " * (i % 5 + 1)) for i in range(150)]
    described = kernel_quality.describe(spark.createDataFrame(rows, "doc_id long, text string"))
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(150)], "doc_id long, quality int")
    model = kernel_quality.train(described, labels)
    known = {r.doc_id: r.statistics for r in described.collect()}
    x = model.features(pa.array([known[i] for i in range(150)]))
    ridge = np.eye(x.shape[1]) * kernel_quality.RIDGE * 150
    ridge[-1, -1] = 1e-9
    assert np.allclose(x @ model.weights[-1], x @ np.linalg.solve(x.T @ x + ridge, x.T @ (np.arange(150) % 3 > 0)), atol=1e-6)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (2, "", 5), (None, "é" * 3_000_000, 5)], "doc_id long, text string, Score int")
    described = kernel_quality.describe(docs)
    none = spark.createDataFrame([(1, None), (None, 1)], "doc_id long, quality int")
    found = kernel_quality.score(described, kernel_quality.train(described, none))
    assert found.columns == ["doc_id", "score", "predicted"]
    assert [(r.score, r.predicted) for r in found.collect()] == [(0.0, 0)] * 4
    assert kernel_quality.score(described.limit(0), kernel_quality.train(described.limit(0), none)).count() == 0


def test_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    described = kernel_quality.describe(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").join(labels.select("doc_id"), "doc_id"))
    known = F.col("doc_id") % 4 > 0
    model = kernel_quality.train(described.where(known), labels)
    found = kernel_quality.score(described.where(~known), model).join(labels, "doc_id").groupBy("quality").agg(F.avg("predicted").alias("share")).collect()
    share = {r.quality: r.share for r in found}
    assert share[1] > 0.98 and share[0] < 0.06
