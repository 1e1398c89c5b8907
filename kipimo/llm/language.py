"""Language identification by prediction by partial matching.

For each language, frozen counts of byte contexts of up to three bytes give the
code length of a text: a byte seen after its longest known context costs the
bits of its share there; one not seen costs an escape and is looked up after
the next shorter context. The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kipimo.llm.words import BLOCK_BYTES, text_bytes
from kipimo.session import ship_package

UNKNOWN = "und"
PAD = "\n\n\n"  # the context in front of a text
LANGUAGES_AT_ONCE = 32  # share their tables, which hold a number for each of them


def _slices(column: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Blocks of whole texts: rows, bytes and offsets."""
    data, at = text_bytes(column)
    i = 0
    while i < len(column):
        j = min(len(column), max(i + 1, int(np.searchsorted(at, at[i] + BLOCK_BYTES, "right")) - 1))
        yield slice(i, j), data[at[i]:at[j]], at[i:j + 1] - at[i]
        i = j


def train(docs: DataFrame, usable: Column, text_col: str = "text", lang_col: str = "lang", sample: int = 2000) -> dict[str, np.ndarray]:
    """Count four-byte sequences for each language.

    Learns from about ``sample`` different texts of each language among the
    ``usable`` rows. The result is bounded by that sample for each language,
    whatever the size of the table.
    """
    ship_package(docs.sparkSession)
    rows = docs.where(usable & F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    totals = rows.groupBy(lang_col).count().collect()
    if not totals:
        return {"langs": np.array([], object), "lang": np.zeros(0, np.int64), "gram": np.zeros(0, np.int64), "n": np.zeros(0)}
    langs = sorted(row[0] for row in totals)
    share = F.create_map(*[F.lit(x) for row in totals for x in (row[0], min(1.0, sample / row[1]))])[F.col(lang_col)]
    key = F.xxhash64(text_col)
    picked = (rows.where(F.pmod(key, F.lit(1_000_000)) < share * 1_000_000).groupBy(F.col(lang_col).alias("lang"), key.alias("key"))
              .agg(F.first(F.concat(F.lit(PAD), F.lower(text_col))).alias("text")).select("lang", "text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = np.array([langs.index(x) for x in batch.column(0).to_pylist()], np.int64)
            for rows, data, at in _slices(batch.column(1)):
                d = data.astype(np.int64)
                grams = (d[:-3] << 24 | d[1:-2] << 16 | d[2:-1] << 8 | d[3:]) | np.repeat(number[rows], np.diff(at))[:-3] << 32
                last = (at[1:-1, None] - np.arange(1, 4)).ravel()  # sequences that run into the next text
                grams = np.delete(grams, last[(last >= 0) & (last < len(grams))])
                grams, n = np.unique(grams, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n)], ["gram", "n"])

    found = picked.mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    gram, n = found["gram"].to_numpy(), found["n"].to_numpy()
    order = np.argsort(gram)
    return {"langs": np.array(langs, object), "lang": gram[order] >> 32, "gram": gram[order] & 0xFFFFFFFF, "n": n[order].astype(float)}


class CodeLengths:
    """Bits of each byte after the three before it, in every language at once."""

    def __init__(self, counts: dict[str, np.ndarray]):
        lang, gram, n = counts["lang"], counts["gram"], counts["n"]
        size = len(counts["langs"])
        if not len(gram):  # texts of these languages were all shorter than a sequence
            gram, lang, n = np.zeros(1, np.int64), np.zeros(1, np.int64), np.full(1, 1e-9)
        parts = [gram >> 24, gram >> 16 & 255, gram >> 8 & 255, gram & 255]
        used = np.unique(np.concatenate(parts))
        self.symbol = np.zeros(256, np.int32)  # 0 stands for every byte not met in training
        self.symbol[used] = np.arange(1, len(used) + 1)
        a = self.width = len(used) + 1
        w, x, y, z = (self.symbol[p].astype(np.int64) for p in parts)

        shorter = np.full((1, size), 8.0)  # without any context: one of 256 bytes
        for index, shape in ((z, (a,)), (y * a + z, (a, a))):
            seen = np.bincount(index * size + lang, n, minlength=int(np.prod(shape)) * size).reshape(*shape, size)
            shorter = self._after(seen, shorter)
        self.one = shorter.reshape(-1, size).astype(np.float32)
        # Of the longer contexts only those that were seen have a row; row 0 stands for all others.
        triple, which = np.unique((x * a + y) * a + z, return_inverse=True)
        self.triple = np.zeros(a ** 3, np.int32)
        self.triple[triple] = np.arange(1, len(triple) + 1)
        seen = np.bincount(which * size + lang, n, minlength=len(triple) * size).reshape(-1, size)
        pair, starts = np.unique(triple // a, return_index=True)
        total, kinds = np.add.reduceat(seen, starts), np.add.reduceat((seen > 0).astype(float), starts)
        self.escape_two = np.zeros((a * a, size), np.float32)
        with np.errstate(divide="ignore", invalid="ignore"):
            self.escape_two[pair] = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0.0)
            of = np.searchsorted(pair, triple // a)
            known = -np.log2(seen / (total + kinds)[of])
        unseen = self.escape_two[triple // a] + self.one[triple % (a * a)]
        self.two = np.vstack([np.zeros((1, size)), np.where(seen > 0, known, unseen)]).astype(np.float32)

        context, which = np.unique((w * a + x) * a + y, return_inverse=True)
        self.context = np.zeros(a ** 3, np.int32)
        self.context[context] = np.arange(1, len(context) + 1)
        total = np.bincount(which * size + lang, n, minlength=len(context) * size).reshape(-1, size)
        kinds = np.bincount(which * size + lang, minlength=len(context) * size).reshape(-1, size)
        with np.errstate(divide="ignore", invalid="ignore"):
            escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0.0)
        self.escape = np.vstack([np.zeros((1, size)), escape]).astype(np.float32)
        full, place = np.unique((which + 1) * a + z, return_inverse=True)
        self.full = np.zeros((len(context) + 1) * a, np.int32)
        self.full[full] = np.arange(1, len(full) + 1)
        last_two = np.zeros(len(full), np.int64)
        last_two[place] = (x * a + y) * a + z
        self.three = np.vstack([np.zeros((1, size), np.float32), self.escape[full // a] + self._two(last_two)])
        self.three[place + 1, lang] = -np.log2(n / (total + kinds)[which, lang])

    @staticmethod
    def _after(seen: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        total, kinds = seen.sum(-2, keepdims=True), (seen > 0).sum(-2, keepdims=True)
        with np.errstate(divide="ignore", invalid="ignore"):
            known, escape = -np.log2(seen / (total + kinds)), -np.log2(kinds / (total + kinds))
            return np.where(seen > 0, known, np.where(total > 0, escape, 0.0) + shorter)

    def _two(self, triple: np.ndarray) -> np.ndarray:
        """Bits of the last byte of each triple after the two before it."""
        place = self.triple[triple]
        bits, new = self.two[place], np.flatnonzero(place == 0)
        bits[new] = self.escape_two[triple[new] // self.width] + self.one[triple[new] % self.width ** 2]
        return bits

    def of(self, data: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Total bits of each text in each language; the first three bytes are context only."""
        a, s = self.width, self.symbol[data]
        three = (s[:-2] * a + s[1:-1]) * a + s[2:]  # ends at byte i + 2
        place = self.full[self.context[three[:-1]] * a + s[3:]]
        bits = self.three[place]
        new = np.flatnonzero(place == 0)
        bits[new] = self.escape[self.context[three[new]]] + self._two(three[new + 1])
        bits = np.vstack([bits, np.zeros((4, bits.shape[1]), np.float32)])
        for k in range(3):  # bytes of the next text's context, where they follow this text
            bits[np.maximum(at[1:-1] - 3 + k, 0)] = 0
        return np.add.reduceat(bits.astype(np.float64), at[:-1], axis=0)


def code_lengths(counts: dict[str, np.ndarray]) -> list[CodeLengths]:
    """Tables for all languages in their order, some languages at a time."""
    parts = []
    for k in range(0, len(counts["langs"]), LANGUAGES_AT_ONCE):
        own = (counts["lang"] >= k) & (counts["lang"] < k + LANGUAGES_AT_ONCE)
        parts.append(CodeLengths({"langs": counts["langs"][k:k + LANGUAGES_AT_ONCE], "lang": counts["lang"][own] - k,
                                  "gram": counts["gram"][own], "n": counts["n"][own]}))
    return parts


def identify(docs: DataFrame, counts: dict[str, np.ndarray], text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the language's probability if all are equally likely beforehand.

    A null text and one without letters, or any text if nothing could be
    learned, is ``und`` with score 0. Equal code lengths go to the language
    first in the alphabet. Columns with these names are replaced.
    """
    ship_package(docs.sparkSession)
    own = [c for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    text = F.when(F.col(f"`{text_col}`").rlike(r"\p{L}"), F.concat(F.lit(PAD), F.lower(f"`{text_col}`")))
    rest = [c for c in own if c != text_col]
    model = docs.sparkSession.sparkContext.broadcast(counts)
    given = docs.select(*[F.col(f"`{c}`") for c in rest], *([F.col(f"`{text_col}`")]), text.alias("lang_text"))
    schema = given.drop("lang_text").schema.add("lang_pred", "string").add("score", "double")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs = model.value["langs"]
        lengths = code_lengths(model.value)
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
            told = np.flatnonzero(texts.is_valid().to_numpy(zero_copy_only=False))
            if lengths and len(told):
                for rows, data, at in _slices(texts.take(pa.array(told))):
                    bits = np.hstack([part.of(data, at) for part in lengths])
                    best = bits.argmin(1)
                    names[told[rows]] = langs[best]
                    scores[told[rows]] = 1 / np.exp2(-np.minimum(bits - bits.min(1, keepdims=True), 1000)).sum(1)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(names, pa.string()), pa.array(scores)], schema.names)

    return given.mapInArrow(run, schema).select(*[F.col(f"`{c}`") for c in own], "lang_pred", "score")
