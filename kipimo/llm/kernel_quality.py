"""A quality classifier: kernel ridge regression on statistics of texts.

Each text is described by a few statistics of its characters and words. Random
Fourier features turn them into coordinates in which inner products approximate a
Gaussian kernel, so ridge regression on these coordinates is kernel ridge
regression. Its normal equations are sums over rows: tasks sum their own, and
Spark adds these up. Every fold's sums are kept apart, which also gives the model
without a fold. Labelled texts scored by the model without their own fold show how
often a score is right, and isotonic regression turns scores into that frequency.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kipimo.llm.storage import stored
from kipimo.llm.words import blocks, mix
from kipimo.session import ship_package

FEATURES = 384
WIDTH = 2.5  # standard deviation of the Gaussian kernel, in standard deviations of the statistics
RIDGE = 1e-3  # per labelled text
FOLDS = 5
ROWS_PER_SUM = 1_000_000  # labelled texts whose normal equations one task sums
STEPS = 1000  # scores are counted in steps of a thousandth for the calibration

# Kinds of bytes: other control characters, white space, line feeds, digits, capitals, small letters, sentence marks,
# exclamation and question marks, other ASCII marks, and bytes of characters beyond ASCII.
_KINDS = 10
_KIND = np.full(256, 0)
_KIND[33:127] = 8
for _chars, _kind in ((b" \t\r\x0b\x0c", 1), (b"\n", 2), (b"0123456789", 3), (bytes(range(65, 91)), 4), (bytes(range(97, 123)), 5),
                      (b".,;:'\"-()", 6), (b"!?", 7), (bytes(range(128, 256)), 9)):
    _KIND[list(_chars)] = _kind
STATISTICS = _KINDS + 7


def text_statistics(column: pa.Array) -> np.ndarray:
    """A row for each text: shares of the kinds of bytes, lengths, and how often words are repeated."""
    found = []
    for block in blocks(column):
        n = len(block.first) - 1
        size, words = np.diff(block.text_at), np.diff(block.first)
        kinds = np.bincount(np.repeat(np.arange(n) * _KINDS, size) + _KIND[block.data], minlength=n * _KINDS).reshape(n, _KINDS)
        owner = block.text_of_word()
        distinct = lambda values, of: np.bincount(of[np.unique(mix(values + of.astype(np.uint64)), return_index=True)[1]], minlength=n)
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs = mix(block.hashes[inner]) + block.hashes[inner + 1]
        same = np.bincount(owner[inner], block.hashes[inner] == block.hashes[inner + 1], minlength=n)
        some, several = np.maximum(words, 1), np.maximum(words - 1, 1)
        found.append(np.column_stack([
            kinds / np.maximum(size, 1)[:, None], np.log1p(size), np.log1p(words), np.log1p((size - kinds[:, 1] - kinds[:, 2]) / some),
            distinct(block.hashes, owner) / some, distinct(pairs, owner[inner]) / several, same / several,
            np.log1p(words / (kinds[:, 2] + 1))]))
    return np.concatenate(found) if found else np.zeros((0, STATISTICS))


def describe(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Replace the text by its ``statistics``, of a fixed size; a null text is an empty one."""
    ship_package(docs.sparkSession)
    given = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in (text_col.lower(), "statistics")], F.col(f"`{text_col}`"))
    others = given.drop(text_col)
    names = [*others.columns, "statistics"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = text_statistics(batch.column(batch.num_columns - 1))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(0, values.size + 1, STATISTICS), pa.int32()), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], lists], names)

    return stored(given.mapInArrow(run, others.withColumn("statistics", F.array().cast("array<double>")).schema), "text-statistics")


@dataclass
class Model:
    """Random features, their weights, and the calibrated value of each score."""

    mean: np.ndarray
    spread: np.ndarray
    directions: np.ndarray
    shifts: np.ndarray
    weights: np.ndarray
    calibrated: np.ndarray

    def features(self, column: pa.Array) -> np.ndarray:
        values = np.asarray(column.flatten()).reshape(-1, STATISTICS)
        angles = ((values - self.mean) / self.spread) @ self.directions + self.shifts
        return np.column_stack([np.cos(angles) * np.sqrt(2 / FEATURES), np.ones(len(values))])


def _step(scores: np.ndarray) -> np.ndarray:
    return np.rint(np.clip(scores, 0, 1) * STEPS).astype(np.int64)


def isotonic(n: np.ndarray, positive: np.ndarray) -> np.ndarray:
    """The rising sequence closest to ``positive / n``, with weights ``n``; steps without rows are interpolated."""
    pools: list[list[float]] = []  # rows, positive rows, first and last step
    for step in np.flatnonzero(n).tolist():
        pools.append([n[step], positive[step], step, step])
        while len(pools) > 1 and pools[-2][1] * pools[-1][0] >= pools[-1][1] * pools[-2][0]:
            rows, hits, _, last = pools.pop()
            pools[-1] = [pools[-1][0] + rows, pools[-1][1] + hits, pools[-1][2], last]
    if not pools:
        return np.zeros(len(n))
    ends = np.array([(step, hits / rows) for rows, hits, first, last in pools for step in (first, last)])
    return np.interp(np.arange(len(n)), ends[:, 0], ends[:, 1])


def train(described: DataFrame, labels: DataFrame, id_col: str = "doc_id", label_col: str = "quality") -> Model:
    """Learn from all described texts that have a label of 0 or 1.

    Texts and labels meet by id; each pair counts, and a null id or label has no
    part. The driver gets sums of a fixed size. Without labels all scores are 0.
    """
    spark = described.sparkSession
    of = [F.get("statistics", F.lit(i)) for i in range(STATISTICS)]
    summary = described.agg(*[F.avg(c) for c in of], *[F.stddev_pop(c) for c in of]).first()
    summary = np.array([v or 0.0 for v in summary])
    chance = np.random.default_rng(7)
    model = Model(summary[:STATISTICS], np.maximum(summary[STATISTICS:], 1e-9), chance.normal(0, 1 / WIDTH, (STATISTICS, FEATURES)),
                  chance.uniform(0, 2 * np.pi, FEATURES), np.zeros((FOLDS + 1, FEATURES + 1)), np.zeros(STEPS + 1))
    known = labels.where(F.col(label_col).isNotNull()).select(F.col(id_col).alias("l_id"), F.col(label_col).cast("double").alias("label"))
    fold = F.pmod(F.xxhash64("statistics"), F.lit(FOLDS)).cast("int").alias("fold")  # copies of a text share a fold
    rows = stored(described.join(known, F.col(id_col) == F.col("l_id")).select(fold, "label", "statistics"), "labelled-texts")
    total = rows.count()
    if not total:
        return model
    sent = spark.sparkContext.broadcast(model)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        equations = np.zeros((FOLDS, FEATURES + 2, FEATURES + 2))
        for batch in batches:
            folds, label = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            both = np.column_stack([sent.value.features(batch.column(2)), label])
            for k in range(FOLDS):
                equations[k] += both[folds == k].T @ both[folds == k]
        n = FOLDS * (FEATURES + 2)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(n, dtype=np.int32)), pa.array(
            [r.tobytes() for r in equations.reshape(n, -1)], pa.binary())], ["line", "sums"])

    def add(group: pa.Table) -> pa.Table:
        lines = sum(np.frombuffer(line.as_py()) for line in group["sums"])
        return pa.table({"line": group["line"][:1], "sums": pa.array([lines.tobytes()], pa.binary())})

    schema = "line int, sums binary"
    partial = rows.repartition(-(-total // ROWS_PER_SUM)).mapInArrow(sums, schema)
    lines = {r.line: np.frombuffer(r.sums) for r in partial.groupBy("line").applyInArrow(add, schema).toLocalIterator()}
    folds = np.array([lines[i] for i in range(len(lines))]).reshape(FOLDS, FEATURES + 2, FEATURES + 2)
    for k in range(FOLDS + 1):  # without fold k; the last one learns from all
        used = folds.sum(0) - (folds[k] if k < FOLDS else 0)
        ridge = np.eye(FEATURES + 1) * RIDGE * max(used[-2, -2], 1)
        ridge[-1, -1] = 1e-9
        model.weights[k] = np.linalg.solve(used[:-1, :-1] + ridge, used[:-1, -1])
    sent = spark.sparkContext.broadcast(model)

    def held_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = (sent.value.features(batch.column(2)) * sent.value.weights[batch.column(0).to_numpy()]).sum(1)
            yield pa.RecordBatch.from_arrays([pa.array(_step(scores)), batch.column(1)], ["step", "label"])

    counts = np.zeros((2, STEPS + 1))
    for r in rows.mapInArrow(held_out, "step long, label double").groupBy("step").agg(F.count("*").alias("n"), F.sum("label").alias("positive")).collect():
        counts[:, r.step] = r.n, r.positive
    model.calibrated = isotonic(*counts)
    return model


def score(described: DataFrame, model: Model, threshold: float = 0.7) -> DataFrame:
    """Replace ``statistics`` by ``score``, from 0 to 1, and ``predicted``, 1 from the threshold on.

    Equal texts have equal scores.
    """
    kept = [f"`{c}`" for c in described.columns if c.lower() not in ("statistics", "score", "predicted")]
    others = described.select(*kept)
    names = [*others.columns, "score", "predicted"]
    sent = described.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = sent.value.calibrated[_step(sent.value.features(batch.column(batch.num_columns - 1)) @ sent.value.weights[-1])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores), pa.array((scores >= threshold).astype(np.int32))], names)

    schema = others.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema
    return described.select(*kept, "statistics").mapInArrow(run, schema)
