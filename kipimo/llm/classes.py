"""A class-based bigram language model.

Every word above a small count has a class of its own choice; rarer and unseen
words share the class of their ending. The exchange algorithm sorts the most
frequent words and the endings into classes, so that the class of a word tells
as much as possible about the next one's. From there all words move to their
best class in a few rounds, by counts of the classes on either side of them.
A text's probability is the product of class transitions and of each word's
share in its class.

Word counts cover the whole training corpus and stay distributed: only those of
words with a class are sent to the executors, the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from kipimo.llm.storage import stored
from kipimo.llm.words import Block, Places, SortedPlaces, blocks, mix, text_bytes
from kipimo.session import ship_package

LEAST_COUNT = 5  # from which on a word has a class of its own choice
TYPED_WORDS = 400  # words that the exchange algorithm starts with
TYPED_ENDINGS = 200
CLASSES = 40
ROUNDS = 8
LEAST_GAIN = 0.01  # nats a word that two rounds must bring for others to follow
ITEMS_AT_ONCE = 1024
TOKENS_AT_ONCE = 4_000_000
END = mix(np.array([0xE0D], np.uint64))  # closes each text and counts as a token
_SIGNED = END.view(np.int64)[0].item()


@dataclass
class Model:
    """What every executor needs; the counts of rarer words stay in ``counts``.

    Items are the words with a class of their own, in the order of their
    hashes, then the endings of other words, then all other endings.
    """

    counts: DataFrame
    tokens: int
    distinct: int
    hashes: np.ndarray
    numbers: np.ndarray  # training counts of these words
    endings: np.ndarray
    owner: np.ndarray  # class of each item
    log_steps: np.ndarray  # log10 probability of a class after a class
    log_sizes: np.ndarray  # log10 of each class's smoothed count


def _count_words(docs: DataFrame) -> DataFrame:
    """Training count of each distinct word: hash, ending and n."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, endings, size, texts = [], [], 0, 0

        def flush() -> pa.RecordBatch:
            words, at, n = np.unique(np.concatenate([END, *hashes]), return_index=True, return_counts=True)
            n[words == END[0]] += texts - 1
            tails = np.concatenate([[0], *endings])[at]
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(tails), pa.array(n)], ["word", "ending", "n"])

        for batch in batches:
            for block in blocks(batch.column(0)):
                hashes.append(block.hashes)
                endings.append(block.endings())
                size, texts = size + len(block.hashes), texts + len(block.first) - 1
                if size > TOKENS_AT_ONCE:
                    yield flush()
                    hashes, endings, size, texts = [], [], 0, 0
        if texts:
            yield flush()

    counted = docs.mapInArrow(run, "word long, ending long, n long")
    return counted.groupBy("word").agg(F.first("ending").alias("ending"), F.sum("n").alias("n"))


def _items(block: Block, known: SortedPlaces, endings: Places) -> tuple[np.ndarray, np.ndarray]:
    """The item of each word, with an end token after each text, and the text of each."""
    words, texts = len(block.hashes), len(block.first) - 1
    text = block.text_of_word()
    at, ends = np.arange(words) + text, block.first[1:] + np.arange(texts)
    item, owner = np.zeros(words + texts, np.int64), np.zeros(words + texts, np.int64)
    own, tail = known.of(block.hashes), endings.of(mix(block.endings().astype(np.uint64)))
    item[at] = np.where(own >= 0, own, len(known.keys) - 1 + np.where(tail >= 0, tail, len(endings.keys) - 1))
    item[ends] = known.of(END)[0]
    owner[at], owner[ends] = text, np.arange(texts)
    return item, owner


def _encode(docs: DataFrame, hashes: np.ndarray, endings: np.ndarray) -> DataFrame:
    """Each text as the 32-bit numbers of its items."""
    sent = docs.sparkSession.sparkContext.broadcast((hashes, endings))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, tails = SortedPlaces(sent.value[0]), Places(sent.value[1])
        for batch in batches:
            for block in blocks(batch.column(0)):
                item, _ = _items(block, known, tails)
                at = 4 * (block.first + np.arange(len(block.first)))
                yield pa.RecordBatch.from_arrays([pa.Array.from_buffers(pa.binary(), len(at) - 1, [
                    None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(item.astype(np.int32))])], ["items"])

    return stored(docs.mapInArrow(run, "items binary"), "text-items")


def _read_items(batch: pa.RecordBatch) -> np.ndarray:
    data, at = text_bytes(batch.column(0))
    return np.frombuffer(data[at[0]:at[-1]].tobytes(), np.int32)


def _bigrams(encoded: DataFrame, kind: np.ndarray, size: int, end: int) -> np.ndarray:
    """How often each kind of item follows each other one, over all training texts."""
    sent = encoded.sparkSession.sparkContext.broadcast(kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, np.int64)
        for batch in batches:
            kinds = sent.value[np.append(end, _read_items(batch))].astype(np.int64)
            total += np.bincount(kinds[:-1] * size + kinds[1:], minlength=size * size)
        rows = total.reshape(size, size)
        used = np.flatnonzero(rows.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([rows[i].tobytes() for i in used], pa.binary())], ["type", "n"])

    def add(group: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(n.as_py(), np.int64) for n in group["n"])
        return pa.table({"type": group["type"][:1], "n": pa.array([total.tobytes()], pa.binary())})

    matrix = np.zeros((size, size))
    for row in encoded.mapInArrow(run, "type long, n binary").groupBy("type").applyInArrow(add, "type long, n binary").collect():
        matrix[row.type] = np.frombuffer(row.n, np.int64)
    return matrix


def best_classes(before: np.ndarray, after: np.ndarray, owner: np.ndarray, between: np.ndarray) -> np.ndarray:
    """The class that suits each item best, by how often each class comes before and after it.

    The item's present class is judged as it would be without the item.
    """
    def bits(cells: np.ndarray, totals: np.ndarray) -> np.ndarray:
        return np.log(np.maximum(cells, 0) + 0.5) - np.log(np.maximum(totals, 0) + 0.5 * len(between))

    out, into = between.sum(1), between.sum(0)
    gain = after @ bits(between, out[:, None]).T + before @ bits(between, into)
    rows = np.arange(len(owner))
    gain[rows, owner] = ((after * bits(between[owner] - after, (out[owner] - after.sum(1))[:, None])).sum(1)
                         + (before * bits(between.T[owner] - before, (into[owner] - before.sum(1))[:, None])).sum(1))
    best = gain.argmax(1)
    return np.where(gain[rows, best] > gain[rows, owner] + 1e-9, best, owner)


def _move(encoded: DataFrame, owner: np.ndarray, between: np.ndarray, end: int, turn: int) -> np.ndarray:
    """Classes after every second item has moved to its best one; the other half keeps still meanwhile."""
    size = len(between)
    width = 2 * size
    sent = encoded.sparkSession.sparkContext.broadcast(owner)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(waiting), return_counts=True)
            part = keys // (width * ITEMS_AT_ONCE)
            cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1))
            keys = (keys - part * width * ITEMS_AT_ONCE).astype(np.int32)
            sides = [pa.array([x[i:j].tobytes() for i, j in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary()) for x in (keys, n.astype(np.int32))]
            return pa.RecordBatch.from_arrays([pa.array(part[cuts[:-1]]), *sides], ["part", "keys", "n"])

        waiting, held = [], 0
        for batch in batches:
            items = np.append(end, _read_items(batch)).astype(np.int64)
            classes = sent.value[items].astype(np.int64)
            pairs = np.concatenate([items[1:] * width + classes[:-1], items[:-1] * width + size + classes[1:]])
            waiting.append(pairs[pairs // width % 2 == turn % 2])
            held += len(waiting[-1])
            if held > TOKENS_AT_ONCE:
                yield flush()
                waiting, held = [], 0
        if held:
            yield flush()

    def choose(group: pa.Table) -> pa.Table:
        part = group["part"][0].as_py()
        own = sent.value[part * ITEMS_AT_ONCE:(part + 1) * ITEMS_AT_ONCE].astype(np.int64)
        seen = np.zeros(ITEMS_AT_ONCE * width)
        for keys, n in zip(group["keys"], group["n"], strict=True):
            seen[np.frombuffer(keys.as_py(), np.int32)] += np.frombuffer(n.as_py(), np.int32)
        seen = seen.reshape(-1, 2, size)[:len(own)]
        best = best_classes(seen[:, 0], seen[:, 1], own, between)
        return pa.table({"part": group["part"][:1], "owner": pa.array([best.astype(np.int16).tobytes()], pa.binary())})

    moved = owner.copy()
    for row in (encoded.mapInArrow(run, "part long, keys binary, n binary").groupBy("part")
                .applyInArrow(choose, "part long, owner binary").collect()):
        best = np.frombuffer(row.owner, np.int16)
        moved[row.part * ITEMS_AT_ONCE:row.part * ITEMS_AT_ONCE + len(best)] = best
    return moved


def _likelihood(between: np.ndarray) -> float:
    """What classes tell about the next word: the part of the log likelihood that depends on them."""
    f = lambda x: (x * np.log(np.maximum(x, 1e-300))).sum()
    return f(between) - f(between.sum(0)) - f(between.sum(1))


def exchange(pairs: np.ndarray, classes: int = CLASSES, sweeps: int = 8) -> np.ndarray:
    """Classes of types by the exchange algorithm.

    Types move one by one, the most frequent first, to the class that gives the
    class bigram model the highest likelihood, until no type moves.
    """
    size = len(pairs)
    order = np.argsort(-pairs.sum(1), kind="stable")
    owner = np.zeros(size, np.int64)
    owner[order] = np.arange(size) % classes
    member = np.eye(classes)[owner]
    between = member.T @ pairs @ member
    f = lambda x: x * np.log(np.maximum(x, 1e-300))
    for _ in range(sweeps):
        moved = False
        for t in order:
            old = owner[t]
            after, before, own = pairs[t] @ member, pairs[:, t] @ member, pairs[t, t]
            after[old] -= own
            before[old] -= own
            between[old] -= after
            between[:, old] -= before
            between[old, old] -= own
            # Gain of each class: its row, its column and the cell in both change, and so do its totals.
            row = (f(between + after) - f(between)).sum(1)
            column = (f(between + before[:, None]) - f(between)).sum(0)
            inner = np.diag(between)
            cross = f(inner + after + before + own) - f(inner + after) - f(inner + before) + f(inner)
            out, into = between.sum(1), between.sum(0)
            totals = f(out + after.sum() + own) - f(out) + f(into + before.sum() + own) - f(into)
            # Totals of other classes don't depend on the choice.
            gain = row + column + cross - totals
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-9 else old
            owner[t], moved = new, moved or new != old
            member[t] = 0
            member[t, new] = 1
            between[new] += after
            between[:, new] += before
            between[new, new] += own
        if not moved:
            break
    return owner


def train(docs: DataFrame, text_col: str = "text", classes: int = CLASSES) -> Model:
    """Count all words of the texts, sort types into classes and estimate the model."""
    ship_package(docs.sparkSession)
    texts = docs.select(text_col)
    counts = stored(_count_words(texts), "word-counts")
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.where((F.col("n") >= LEAST_COUNT) & (F.col("word") != _SIGNED)).toArrow()
    hashes = np.append(top["word"].to_numpy().view(np.uint64), END)
    order = np.argsort(hashes)
    hashes, numbers = hashes[order], np.append(top["n"].to_numpy(), docs.count())[order]
    end = int(np.searchsorted(hashes, END[0]))

    first = np.lexsort((hashes, -numbers, hashes != END[0]))[:TYPED_WORDS]
    rare = F.col("n") < LEAST_COUNT
    others = counts.where(~F.col("word").isin(hashes[first].view(np.int64).tolist())).groupBy("ending").agg(
        F.sum("n").alias("n"), F.sum(F.when(rare, F.col("n")).otherwise(0)).alias("rare"), F.sum(rare.cast("long")).alias("words"))
    best = others.orderBy(F.desc("n"), "ending").limit(TYPED_ENDINGS).collect()
    rest = others.agg(F.coalesce(F.sum("rare"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    endings = mix(np.array([r.ending for r in best], np.uint64))
    item_tokens = np.array([*numbers, *(r.rare for r in best), rest[0] - sum(r.rare for r in best)], float)
    item_distinct = np.array([*[1] * len(hashes), *(r.words for r in best), rest[1] - sum(r.words for r in best)], float)

    # At first, words that are not among the most frequent ones go with their ending.
    tail = Places(endings).of(mix(np.append(top["ending"].to_numpy(), 0)[order].astype(np.uint64)))
    kind = len(first) + np.concatenate([np.where(tail >= 0, tail, len(endings)), np.arange(len(endings) + 1)])
    kind[first] = np.arange(len(first))
    encoded = _encode(texts, hashes, endings)
    owner = exchange(_bigrams(encoded, kind, len(first) + len(endings) + 1, end), classes)[kind].astype(np.int16)
    between = _bigrams(encoded, owner, classes, end)
    last = 0.0
    for turn in range(ROUNDS):
        moved = _move(encoded, owner, between, end, turn)
        after = _bigrams(encoded, moved, classes, end)
        gain = (_likelihood(after) - _likelihood(between)) / max(between.sum(), 1)
        if gain > 0:
            owner, between = moved, after
        if turn % 2 and last + gain < LEAST_GAIN:
            break
        last = gain

    in_class = np.bincount(owner, item_tokens, minlength=classes)
    steps = between + 10 * (in_class + 0.5) / (in_class + 0.5).sum()  # ten tokens' worth of the classes' overall shares
    log_sizes = np.log10(in_class + 0.5 * (np.bincount(owner, item_distinct, minlength=classes) + 1))
    return Model(counts, tokens, distinct, hashes, numbers, endings, owner, np.log10(steps / steps.sum(1, keepdims=True)), log_sizes)


def score(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Score each text under the model and under plain word frequencies.

    Returns the columns of ``docs`` without the text, and n_tokens (words and
    one end), n_known (tokens met in training), train_tokens, base_score (log10
    probability by smoothed word frequencies) and score (by the class model).
    A null text is an empty one. Equal rows get equal scores. Columns that have
    the name of a new one are replaced.
    """
    ship_package(docs.sparkSession)
    new = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    own = [c for c in docs.columns if c != text_col and c.lower() not in new]
    given = docs.select(*[F.col(f"`{c}`") for c in own], text_col)
    schema = given.drop(text_col).schema
    for name, kind in (("lm_row", "long"), ("n_tokens", "long"), ("lm_known", "long"), ("lm_base", "double"), ("lm_score", "double"),
                       ("lm_rare", ArrayType(LongType()))):
        schema = schema.add(name, kind)
    base_total = np.log10(model.tokens + 0.5 * (model.distinct + 1))
    sent = docs.sparkSession.sparkContext.broadcast((model.hashes, model.numbers, model.endings, model.owner, model.log_steps, model.log_sizes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, numbers, tails, owner, log_steps, log_sizes = sent.value
        known_words, endings, row = SortedPlaces(hashes), Places(tails), TaskContext.get().partitionId() << 40
        end = owner[np.searchsorted(hashes, END[0])]
        for batch in batches:
            for block in blocks(batch.column(batch.num_columns - 1)):
                item, text = _items(block, known_words, endings)
                n, common, own_class = len(block.first) - 1, item < len(hashes), owner[item]
                count = numbers[item[common]]
                known = np.bincount(text[common], count > 0, minlength=n)
                count_log = np.zeros(len(item))
                count_log[common] = np.log10(count + 0.5)
                base = np.bincount(text, count_log - base_total, minlength=n)
                step = log_steps[np.append(end, own_class[:-1]), own_class] + count_log - log_sizes[own_class]
                rare = block.hashes[~common[np.arange(len(block.hashes)) + block.text_of_word()]].view(np.int64)
                at = np.concatenate([[0], np.cumsum(np.bincount(text[~common], minlength=n))])
                part = batch.slice(block.rows.start, n)
                yield pa.RecordBatch.from_arrays([
                    *part.columns[:-1], pa.array(np.arange(row, row + n)), pa.array(np.bincount(text, minlength=n)), pa.array(known.astype(np.int64)),
                    pa.array(base), pa.array(np.bincount(text, step, minlength=n)),
                    pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(rare))], schema.names)
                row += n

    scanned = stored(given.mapInArrow(run, schema), "scored-texts")
    # Each rare word adds the logarithm of its count to both scores.
    counts = model.counts.select("word", "n")
    found = (scanned.select("lm_row", F.explode("lm_rare").alias("word")).join(counts, "word", "left")
             .groupBy("lm_row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("lm_logs"), F.count("n").alias("lm_met")))
    logs, met = F.coalesce("lm_logs", F.lit(0.0)), F.coalesce("lm_met", F.lit(0))
    return scanned.drop("lm_rare").join(found, "lm_row", "left").select(
        *[F.col(f"`{c}`") for c in own], "n_tokens", (F.col("lm_known") + met).alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("lm_base") + logs).alias("base_score"), (F.col("lm_score") + logs).alias("score"))
