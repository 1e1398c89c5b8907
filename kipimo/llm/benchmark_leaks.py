"""Documents that contain benchmark items, also reworded ones, by latent semantic retrieval.

Passages are TF-IDF vectors over the benchmark's words, with document
frequencies from the whole corpus. A randomised singular value decomposition,
whose sums run over all passages of corpus and benchmark, gives a latent space.
Windows of each document close to an item there are candidates; the longest
common subsequence of words, and for weaker matches the item's answer, decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kipimo.llm.storage import stored
from kipimo.llm.words import Block, Places, blocks
from kipimo.session import ship_package

WINDOW, STRIDE = 40, 20  # words
PASSAGES_TO_FIND = 20_000  # a larger benchmark is searched for in parts of about this size
RANK = 256
PASSAGES_AT_ONCE = 256
BROADCAST_TEXTS = 2_000_000  # hashes of repeated texts


@dataclass(frozen=True)
class Limits:
    """When a passage counts as an item's: shares are of the item's words."""

    cosine: float = 0.35
    weight: float = 0.3  # of the lightest passage's weight, which a window must hold; a copy fills half of one or more
    surely: float = 0.7
    perhaps: float = 0.5
    answer_words: int = 5
    answer: float = 0.6


@dataclass
class Items:
    ids: list
    words: list[np.ndarray]
    terms: np.ndarray  # distinct words of all items, as hashes

    def passages(self) -> tuple[np.ndarray, np.ndarray]:
        """The passage of each word, and the item of each passage: items are cut evenly into up to ``WINDOW`` words."""
        parts = [-(-len(w) // WINDOW) for w in self.words]
        before = np.cumsum([0, *parts])
        return (np.concatenate([first + np.arange(len(w)) * n // len(w) for w, n, first in zip(self.words, parts, before)]),
                np.repeat(np.arange(len(self.words)), parts))


def read_items(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[Items]:
    """The benchmark in parts of bounded size; items without words are left out."""
    passages = F.ceil(F.size(F.split(text_col, r"\s+")) / WINDOW)
    parts = -(-(benchmark.agg(F.sum(F.greatest(passages, F.lit(1)))).first()[0] or 0) // PASSAGES_TO_FIND)
    for part in range(parts):
        rows = benchmark.where(F.pmod(F.xxhash64(text_col), F.lit(parts)) == part).select(id_col, text_col).distinct().collect()
        texts = pa.array([r[1] or "" for r in rows], pa.large_string())
        words = [b.hashes[i:j] for b in blocks(texts) for i, j in zip(b.first[:-1], b.first[1:], strict=True)]
        kept = [(r[0], w) for r, w in zip(rows, words, strict=True) if len(w)]
        if kept:
            yield Items([k[0] for k in kept], [k[1] for k in kept], np.unique(np.concatenate([k[1] for k in kept])))


def different(texts: DataFrame) -> DataFrame:
    """Each text once. Only texts that occur again are sent to be compared, the others are told apart by their hashes."""
    keyed = texts.select("text", F.xxhash64("text", F.length("text")).alias("key"))
    repeated = stored(keyed.groupBy("key").count().where("count > 1").select("key"), "repeated-texts")
    if repeated.count() > BROADCAST_TEXTS:
        return texts.distinct()
    once = keyed.join(F.broadcast(repeated), "key", "left_anti").select("text")
    return once.union(keyed.join(F.broadcast(repeated), "key", "left_semi").select("text").distinct())


def _weights(texts: DataFrame, items: Items) -> np.ndarray:
    """Inverse document frequency of each term over all different texts.

    Every word has some weight however common it is, so that an item copied
    into many documents is still found.
    """
    terms = items.terms

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places, count, total = Places(terms), np.zeros(len(terms) + 1, np.int64), 0
        for batch in batches:
            for block in blocks(batch.column(0)):
                place = places.of(block.hashes)
                hit = place >= 0
                pairs = np.unique(block.text_of_word()[hit] * len(terms) + place[hit])
                count[:-1] += np.bincount(pairs % len(terms), minlength=len(terms))
            total += batch.num_rows
        count[-1] = total
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(count))), pa.array(count)], ["term", "n"])

    rows = different(texts).mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    count = np.zeros(len(terms) + 1)
    count[rows["term"].to_numpy()] = rows["n"].to_numpy()
    total = max(count[-1], 1)
    return np.log((total + 1) / (count[:-1] + 0.5))


def _counts(passage: np.ndarray, term: np.ndarray, passages: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct terms of some passages, and how often each passage (row) has each of them (column)."""
    distinct, column = np.unique(term, return_inverse=True)
    n = np.bincount(passage * len(distinct) + column, minlength=passages * len(distinct))
    return distinct, n.reshape(passages, len(distinct)).astype(np.float32)


def _sketch(group: np.ndarray, term: np.ndarray, weight: np.ndarray, basis: np.ndarray, into: np.ndarray) -> None:
    """Add A'A * basis for some passages, given by sorted passage numbers and their terms; ``basis`` is weighted already."""
    number = np.cumsum(np.concatenate([[False], group[1:] != group[:-1]]))
    cuts = np.searchsorted(number, np.arange(0, number[-1] + 1 + PASSAGES_AT_ONCE, PASSAGES_AT_ONCE))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        terms, counts = _counts(number[a:b] - number[a], term[a:b], number[b - 1] - number[a] + 1)
        into[terms] += weight[terms, None] * (counts.T @ (counts @ basis[terms]))


def _latent_space(texts: DataFrame, items: Items, weight: np.ndarray) -> np.ndarray:
    """Term vectors of the leading singular directions of all passages.

    One pass: with a random matrix R and Y = A'A R, Q spans Y, and the small
    matrix (Q'Y)(Q'R)^-1 stands for A'A in it. Items count as often as the
    corpus has passages for each of them, so that none is lost among the rest.
    """
    size = len(items.terms)
    random = np.random.default_rng(7).standard_normal((size, min(RANK + 16, size))).astype(np.float32)
    context = texts.sparkSession.sparkContext.broadcast((items.terms, weight.astype(np.float32)))
    seed_shape = random.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weight = context.value
        places, basis = Places(terms), np.random.default_rng(7).standard_normal(seed_shape).astype(np.float32) * weight[:, None]
        total = np.zeros(seed_shape, np.float32)
        for batch in batches:
            for block in blocks(batch.column(0)):
                place = places.of(block.hashes)
                hit = np.flatnonzero((place >= 0) & (np.append(weight, 0)[place] > 0))
                inside = hit - block.first[block.text_of_word()[hit]]
                passage = block.text_of_word()[hit] << 32 | inside // WINDOW
                if len(hit):
                    _sketch(passage, place[hit], weight, basis, total)
        for k in range(0, len(total), 256):
            yield pa.RecordBatch.from_arrays([pa.array([k]), pa.array([total[k:k + 256].tobytes()], pa.binary())], ["part", "sums"])

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(s.as_py(), np.float32).astype(np.float64) for s in group["sums"])
        return pa.table({"part": group["part"][:1], "sums": pa.array([total.tobytes()], pa.binary())})

    y = np.zeros(random.shape)
    for row in texts.mapInArrow(run, "part long, sums binary").groupBy("part").applyInArrow(add, "part long, sums binary").collect():
        values = np.frombuffer(row.sums, np.float64).reshape(-1, random.shape[1])
        y[row.part:row.part + len(values)] = values
    own = np.zeros(random.shape)
    group, _ = items.passages()
    place = np.searchsorted(items.terms, np.concatenate(items.words))
    _sketch(group, place, weight, random * weight[:, None], own)
    y += own * max(1.0, np.linalg.norm(y) / max(np.linalg.norm(own), 1e-9))
    q, _ = np.linalg.qr(y)
    small = (q.T @ y) @ np.linalg.pinv(q.T @ random)
    values, vectors = np.linalg.eigh((small + small.T) / 2)
    return (q @ vectors[:, np.argsort(-values)[:RANK]]).astype(np.float32)


def common_subsequence(item: np.ndarray, words: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit for each word of the item."""
    where: dict[int, int] = {}
    for i, w in enumerate(item.tolist()):
        where[w] = where.get(w, 0) | 1 << i
    full = (1 << len(item)) - 1
    row = full
    for w in words.tolist():
        if match := where.get(w):
            both = row & match
            row = (row + both | row - both) & full
    return len(item) - row.bit_count()


class _Search:
    """Finds items in blocks of texts."""

    def __init__(self, items: Items, weight: np.ndarray, space: np.ndarray, limits: Limits):
        self.items, self.limits, self.places = items, limits, Places(items.terms)
        self.weight, self.space = np.append(weight, 0).astype(np.float32), space * weight[:, None].astype(np.float32)
        group, self.owner = items.passages()
        place = np.searchsorted(items.terms, np.concatenate(items.words))
        self.terms = np.split(place, np.cumsum([len(w) for w in items.words])[:-1])
        self.seen = np.zeros(len(items.terms) + 1, bool)
        starts = np.flatnonzero(np.diff(group, prepend=-1))
        vectors = np.add.reduceat(self.space[place], starts, axis=0)
        self.vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
        self.least = limits.weight * np.bincount(group, self.weight[place] ** 2).min()

    def leaks(self, block: Block) -> dict[int, dict[int, float]]:
        """By text of the block: the items found in it and the share of each."""
        place = self.places.of(block.hashes)
        hit = np.flatnonzero(self.weight[place] > 0)
        if not len(hit):
            return {}
        text = block.text_of_word()[hit]
        half = text << 32 | (hit - block.first[text]) // STRIDE
        halves, begins = np.unique(half, return_index=True)
        mass = np.add.reduceat(self.weight[place[hit]] ** 2, begins)
        # A window is two neighbouring halves; those of too little weight can't be close to an item.
        near = np.flatnonzero(np.append(np.where(np.diff(halves) == 1, mass[1:], 0), 0) + mass >= self.least)
        out: dict[int, dict[int, float]] = {}
        ends = np.append(begins[1:], len(hit))
        for k in range(0, len(near), PASSAGES_AT_ONCE):
            part = near[k:k + PASSAGES_AT_ONCE]
            stop = ends[np.where(np.append(np.diff(halves) == 1, False)[part], np.minimum(part + 1, len(halves) - 1), part)]
            sizes = stop - begins[part]
            at = np.repeat(begins[part] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            terms, counts = _counts(np.repeat(np.arange(len(part)), sizes), place[hit[at]], len(part))
            vectors = counts @ self.space[terms]
            cosine = vectors @ self.vectors.T / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
            window, passage = np.nonzero(cosine >= self.limits.cosine)
            for w, item in np.unique(np.stack([window, self.owner[passage]], 1), axis=0).tolist():
                owner, middle = int(halves[part[w]] >> 32), int(halves[part[w]] & 0xFFFFFFFF) * STRIDE + STRIDE
                if out.get(owner, {}).get(item, 0) == 1:
                    continue
                words = slice(block.first[owner], block.first[owner + 1])
                share = self._share(block.hashes[words], place[words], middle, item)
                if share > out.get(owner, {}).get(item, 0):
                    out.setdefault(owner, {})[item] = share
        return out

    def _share(self, words: np.ndarray, place: np.ndarray, middle: int, number: int) -> float:
        """Share of the item's words found in order around a window; 0 if that isn't enough."""
        item = self.items.words[number]
        reach = len(item) + STRIDE
        around = slice(max(0, middle - reach), middle + reach)
        # Words found in order are no more than those found at all, which is quicker to count.
        self.seen[place[around]] = True
        found = np.count_nonzero(self.seen[self.terms[number]])
        self.seen[place[around]] = False
        if found < min(self.limits.perhaps, self.limits.surely) * len(item):
            return 0.0
        region = words[around]
        share = common_subsequence(item, region) / len(item)
        answer = item[-self.limits.answer_words:]
        if share >= self.limits.surely or share >= self.limits.perhaps and (
                common_subsequence(answer, region) >= self.limits.answer * len(answer)):
            return share
        return 0.0


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
               item_text_col: str = "text", limits: Limits = Limits()) -> DataFrame:
    """Add ``leaks``: an array of (item_id, share) of the benchmark items found in each text.

    A null or empty text, and any text for an empty benchmark, has none. Equal
    rows get equal arrays. An existing column ``leaks`` is replaced.
    """
    ship_package(docs.sparkSession)
    own = [c for c in docs.columns if c.lower() != "leaks"]
    kind = "array<struct<item_id:bigint,share:double>>"
    found = docs.select(*[F.col(f"`{c}`") for c in own], F.array().cast(kind).alias("leaks"))
    texts = docs.select(F.col(f"`{text_col}`").alias("text"))
    for items in read_items(benchmark.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).alias("item_text")),
                            "item_id", "item_text"):
        weight = _weights(texts, items)
        if weight.any():
            found = _search(found, text_col, items, weight, _latent_space(texts, items, weight), limits)
    return found


def _search(docs: DataFrame, text_col: str, items: Items, weight: np.ndarray, space: np.ndarray, limits: Limits) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast((items, weight, space, limits))
    at, schema = docs.columns.index(text_col), docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = _Search(*sent.value)
        for batch in batches:
            found = batch.column(batch.num_columns - 1).to_pylist()
            for block in blocks(batch.column(at)):
                for text, leaks in search.leaks(block).items():
                    found[block.rows.start + text] = found[block.rows.start + text] + [
                        {"item_id": items.ids[i], "share": s} for i, s in sorted(leaks.items())]
            leaks = pa.array(found, pa.list_(pa.struct([("item_id", pa.int64()), ("share", pa.float64())])))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], leaks], batch.schema.names)

    return docs.mapInArrow(run, schema)
