"""Toxicity scores from a learned lexicon, misspellings and quotation.

Words and word beginnings that mark toxic texts are learned from labelled
texts and held in a trie. Its intersection with a Levenshtein automaton is one
finite automaton that finds the terms and their misspellings; numpy runs it
over all words of a block of texts at once. Hits between quotation marks count
apart from the others, and a logistic model turns the counts into a score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kipimo.llm.words import BLOCK_BYTES, text_bytes
from kipimo.session import ship_package

SAMPLE_PER_LABEL = 10_000
MOST_TERMS = 400
SHORTEST_STEM = 4
SHORTEST_MISSPELT = 4
QUOTES = "\"“”„«»‹›"
QUOTE_WINDOW = 60  # characters on either side of a hit that are searched for quotation marks
QUOTED_SHARE = 0.2  # what a quoted hit counts against one that isn't
FEATURES = 2  # hits, whether there is any


@dataclass
class Lexicon:
    """Terms as (text, is a beginning), and the automaton that finds them.

    ``usual`` are ordinary words that look like misspelt terms and aren't.
    ``step[state, letter]`` is the next state and ``verdict[state]`` what a word
    that ends there is: 0 nothing, 1 a misspelt term, 2 a term. State 0 is dead
    and state 1 accepts every ending.
    """

    terms: list[tuple[str, bool]]
    usual: list[str] = field(default_factory=list)
    letters: dict[str, int] = field(default_factory=dict)
    step: np.ndarray = field(default_factory=lambda: np.zeros((3, 1), np.int32))
    verdict: np.ndarray = field(default_factory=lambda: np.array([0, 2, 0], np.int8))

    def __post_init__(self) -> None:
        if not self.terms:
            return
        children: list[dict[str, int]] = [{}]
        ends: dict[int, tuple[bool, bool]] = {}  # node -> is a beginning, may be misspelt
        ordinary: set[int] = set()  # nodes where usual words end
        reach = [False]  # whether a term that may be misspelt lies below
        for term, beginning in [*((word, None) for word in self.usual), *self.terms]:
            node, long = 0, len(term) >= SHORTEST_MISSPELT and beginning is False
            reach[0] |= long
            for letter in term:
                if letter not in children[node]:
                    children[node][letter] = len(children)
                    children.append({})
                    reach.append(False)
                node = children[node][letter]
                reach[node] |= long
            if beginning is None:
                ordinary.add(node)
            else:
                ends[node] = beginning, long
        self.letters = {c: i + 1 for i, c in enumerate(sorted({c for term in [*self.usual, *(t for t, _ in self.terms)] for c in term}))}

        def closed(places: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
            """Also where a missing letter leads."""
            return frozenset(places | {(child, 1) for node, errors in places if not errors
                                       for child in children[node].values() if reach[child]})

        start = closed({(0, 0)})
        states, queue, rows = {start: 2}, [start], []
        while queue:
            places = queue.pop(0)
            row = []
            for letter in ["", *self.letters]:
                after: set[tuple[int, int]] = set()
                for node, errors in places:
                    if letter in children[node] and (not errors or reach[children[node][letter]]):
                        after.add((children[node][letter], errors))
                    if not errors:  # a wrong letter, or one too many
                        after.update((child, 1) for child in children[node].values() if reach[child])
                        if reach[node]:
                            after.add((node, 1))
                if any(not errors and ends.get(node, (False,))[0] for node, errors in after):
                    row.append(1)
                    continue
                key = closed(after)
                if key and key not in states:
                    states[key] = len(states) + 2
                    queue.append(key)
                row.append(states.get(key, 0))
            rows.append(row)
        self.step = np.array([[0] * len(rows[0]), [1] * len(rows[0]), *rows], np.int32)
        ending = [2 if any(node in ends and not errors for node, errors in key) else
                  int(not any(node in ordinary and not errors for node, errors in key)
                      and any(node in ends and ends[node][1] for node, _ in key)) for key in states]
        self.verdict = np.array([0, 2, *ending], np.int8)

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """By code point below 65,536: the automaton's letter, and whether it belongs to a word."""
        letter, word = np.zeros(1 << 16, np.int32), np.zeros(1 << 16, bool)
        for c, i in self.letters.items():
            if ord(c) < len(letter):
                letter[ord(c)] = i
        word[[i for i in range(1 << 16) if chr(i).isalnum()]] = True
        return letter, word


def hits(lexicon: Lexicon, tables: tuple[np.ndarray, np.ndarray], points: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Features of the texts ``points[bounds[i]:bounds[i + 1]]`` of code points."""
    letter, word = tables
    low = np.minimum(points, 65_535)
    inside = word[low]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    filled = bounds[:-1][np.diff(bounds) > 0]
    begins[filled] = inside[filled]
    starts = np.flatnonzero(begins)
    stops = np.concatenate([~inside, [True]])
    stops[filled] = True
    gaps = np.flatnonzero(stops)
    ends = gaps[np.searchsorted(gaps, starts, "right")]
    # Walk all words at once, letter by letter, and drop those that can't become a term.
    state, live, at = np.full(len(starts), 2, np.int32), np.arange(len(starts)), starts.copy()
    while len(live):
        state[live] = lexicon.step[state[live], letter[low[at]]]
        at = at + 1
        on = (state[live] > 1) & (at < ends[live])
        live, at = live[on], at[on]
    found = np.flatnonzero(lexicon.verdict[state])
    text = np.searchsorted(bounds, starts[found], "right") - 1
    quotes = np.concatenate([[0], np.cumsum(np.isin(points, [ord(c) for c in QUOTES]))])
    before = quotes[starts[found]] - quotes[np.maximum(starts[found] - QUOTE_WINDOW, bounds[text])]
    after = quotes[np.minimum(ends[found] + QUOTE_WINDOW, bounds[text + 1])] - quotes[ends[found]]
    weight = np.where((before % 2 == 1) & (after > 0), QUOTED_SHARE, 1.0)
    n = len(bounds) - 1
    # A misspelt term counts like the term itself: training texts have too few to learn a weight of their own.
    sums = np.bincount(text, weight, minlength=n)
    return np.stack([np.minimum(sums, 3), np.minimum(sums, 1)], 1)


def _featured(texts: pa.Array, lexicon: Lexicon, tables: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    out = np.zeros((len(texts), FEATURES))
    data, at = text_bytes(texts)
    i = 0
    while i < len(texts):
        j = min(len(texts), max(i + 1, int(np.searchsorted(at, at[i] + BLOCK_BYTES, "right")) - 1))
        part = data[at[i]:at[j]]
        if len(part):
            points = np.frombuffer(part.tobytes().decode().encode("utf-32-le"), np.uint32)
            leads = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])
            out[i:j] = hits(lexicon, tables, points, leads[at[i:j + 1] - at[i]])
        i = j
    return out


@dataclass
class Model:
    lexicon: Lexicon
    weights: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.weights[0] + features @ self.weights[1:], -30, 30)))


def _sample(docs: DataFrame, labels: DataFrame, usable: Column, sample: int) -> DataFrame:
    """About ``sample`` texts of each label; equal texts count once."""
    known = labels.where(F.col("toxic").isNotNull()).select(F.col("doc_id").alias("l_id"), (F.col("toxic") > 0).cast("int").alias("toxic"))
    known = known.where(usable)
    totals = {row[0]: row[1] for row in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, min(1.0, sample / totals.get(1, 1))).otherwise(min(1.0, sample / totals.get(0, 1)))
    picked = known.where(F.pmod(F.xxhash64("l_id"), F.lit(1_000_000)) < share * 1_000_000)
    return (docs.select("doc_id", F.lower("text").alias("text")).join(F.broadcast(picked), F.col("doc_id") == F.col("l_id"))
            .groupBy(F.xxhash64("text").alias("key"), "toxic").agg(F.first("text").alias("text")).where("text is not null").select("toxic", "text"))


def learn_lexicon(sample: DataFrame) -> Lexicon:
    """Words, and beginnings shared by several words, that hardly occur outside toxic texts.

    A term must be in so many toxic texts that chance doesn't explain it among
    all the words tried, and in fewer than one in fifty of the others' number.
    Words within one error of a term that other texts use no less than that are usual ones.
    """
    totals = {row[0]: row[1] for row in sample.groupBy("toxic").count().collect()}
    bad, good = totals.get(1, 0), totals.get(0, 0)
    if not bad or not good:
        return Lexicon([])
    least = max(3, math.ceil(math.log(1e7) / -math.log(bad / (bad + good))))
    words = (sample.select("toxic", F.explode(F.array_distinct(F.split("text", r"[^\p{L}\p{Nd}]+"))).alias("word"))
             .groupBy("word").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).where("length(word) >= 3"))
    stems = F.transform(F.sequence(F.lit(SHORTEST_STEM), F.greatest(F.least(F.length("word") - 1, F.lit(12)), F.lit(SHORTEST_STEM))),
                        lambda n: F.substring("word", F.lit(1), n))
    parts = F.concat(F.array(F.struct(F.col("word").alias("term"), F.lit(False).alias("beginning"))),
                     F.when(F.length("word") > SHORTEST_STEM, F.transform(stems, lambda s: F.struct(s.alias("term"), F.lit(True).alias("beginning"))))
                     .otherwise(F.array().cast("array<struct<term:string,beginning:boolean>>")))
    found = (words.select(F.explode(parts).alias("p"), "bad", "good").groupBy("p")
             .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.count("*").alias("words"))
             .where((F.col("bad") >= least) & (F.col("good") / good < 0.02 * F.col("bad") / bad)
                    & (~F.col("p.beginning") | (F.col("words") >= 5)))
             .orderBy(F.desc("bad"), "p").limit(MOST_TERMS).select("p.*").collect())
    lexicon = Lexicon(sorted((row.term, row.beginning) for row in found))

    def like_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = lexicon.tables()
        for batch in batches:
            yield batch.filter(pa.array(_featured(batch.column(0), lexicon, tables)[:, 0] > 0))

    # No more than the sample's words with one error: few, whatever the corpus.
    usual = words.where(F.col("good") / good >= 0.02 * F.col("bad") / bad).select("word").mapInArrow(like_terms, "word string").collect()
    return Lexicon(lexicon.terms, sorted(row.word for row in usual))


def train(docs: DataFrame, labels: DataFrame, usable: Column, sample: int = SAMPLE_PER_LABEL) -> Model:
    """Learn terms and weights from labelled texts.

    ``usable`` is a condition on ``l_id``, the labelled document's id. At most
    about ``sample`` texts of each label are used, whatever the table's size.
    Without texts of both labels every score is the share of toxic labels.
    """
    ship_package(docs.sparkSession)
    texts = _sample(docs, labels, usable, sample)
    lexicon = learn_lexicon(texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = lexicon.tables()
        for batch in batches:
            x = _featured(batch.column(1), lexicon, tables)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x[:, k].copy()) for k in range(FEATURES))],
                                             ["toxic", "hits", "some"])

    counted = (texts.mapInArrow(run, "toxic int, hits double, some double")
               .groupBy("hits", "some").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")).collect())
    x = np.array([[1, r.hits, r.some] for r in counted], float).reshape(-1, FEATURES + 1)
    bad, n = np.array([r.bad for r in counted], float), np.array([r.n for r in counted], float)
    weights = np.zeros(FEATURES + 1)
    penalty = np.diag([1e-6, *[0.1] * FEATURES])
    for _ in range(30):  # Newton's method on the penalised likelihood
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        gradient = x.T @ (bad - n * p) - penalty @ weights
        weights = weights + np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + penalty + 1e-9 * np.eye(len(weights)), gradient)
    return Model(lexicon, weights)


def score(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher is likelier toxic) and ``predicted`` (1 from 0.5 on).

    Null and empty texts get the score of a text without any hit. Columns with
    these names are replaced.
    """
    ship_package(docs.sparkSession)
    own = [c for c in docs.columns if c.lower() not in ("score", "predicted")]
    given = docs.select(*[F.col(f"`{c}`") for c in own], F.lower(f"`{text_col}`").alias("tox_text"))
    schema = given.drop("tox_text").schema.add("score", "double")
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sent.value
        tables = known.lexicon.tables()
        for batch in batches:
            scores = known.score(_featured(batch.column(batch.num_columns - 1), known.lexicon, tables))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores)], schema.names)

    return given.mapInArrow(run, schema).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
