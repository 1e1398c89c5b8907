"""Byte-level byte-pair encoding and decoding with a given vocabulary.

A text is split by a pattern into pieces; each piece starts as single bytes,
and the adjacent pair whose joined bytes have the lowest rank is merged, the
leftmost first among equals, until no pair has a rank. A segment tree over the
byte positions of a piece holds the pair ranks, so its root names the next
merge and each merge updates only the paths above the neighbours it touches.

numpy works on the trees of many short pieces at once; long ones are merged alone.

No piece spans a single space between two other characters, apart from taking
the space in front of it. Texts are therefore cut there into chunks, and each
worker remembers the tokens of the chunks it has met.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kipimo.llm.words import text_bytes
from kipimo.session import ship_package

# The split pattern that belongs to the public 50k byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_BYTES = 48 << 20  # what a worker remembers of encoded chunks, roughly
CHUNK_BYTES = 200  # what remembering a chunk takes beside its letters
TEXTS_AT_ONCE = 512
SHORT = 32  # bytes

_NONE = np.iinfo(np.int64).max


class Vocabulary:
    """Token bytes by rank, and the rank of every pair of tokens that can merge."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
        self.ranks, self.split = ranks, regex.compile(pattern).findall
        size = max(ranks.values()) + 1
        tokens = [b""] * size
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(self.lengths)])
        self.flat = np.frombuffer(b"".join(tokens), np.uint8)
        self.byte_ids = [ranks[bytes([b])] for b in range(256)]
        self.size = size
        self.pairs = {ranks[token[:cut]] * size + ranks[token[cut:]]: rank for token, rank in ranks.items()
                      for cut in range(1, len(token)) if token[:cut] in ranks and token[cut:] in ranks}
        self.pair_keys = np.array(sorted(self.pairs), np.int64)
        self.pair_ranks = np.array([self.pairs[p] for p in self.pair_keys.tolist()], np.int64)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str | tuple[str], int] = {}  # chunk -> its place in the store, -1 if it can't stand alone
        self.pieces: dict[str, array] = {}
        self.stored, self.stored_at = array("i"), array("q", [0, 0])  # entry 0 is empty
        self.held = 0

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece.

        A leaf of the tree holds rank * width + position of the pair that
        starts there, so the least leaf is the leftmost pair of lowest rank.
        """
        if piece in self.ranks:
            return [self.ranks[piece]]
        size, pairs = self.size, self.pairs
        ids = [self.byte_ids[b] for b in piece]
        n = len(ids)
        width = 1 << (n - 1).bit_length()
        tree = [_NONE] * (2 * width)
        for i in range(n - 1):
            rank = pairs.get(ids[i] * size + ids[i + 1])
            if rank is not None:
                tree[width + i] = rank * width + i
        for node in range(width - 1, 0, -1):
            a, b = tree[2 * node], tree[2 * node + 1]
            tree[node] = a if a < b else b
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while tree[1] != _NONE:
            rank, at = divmod(tree[1], width)
            gone = after[at]
            right, left = after[gone], before[at]
            ids[at], ids[gone] = rank, -1
            after[at] = right
            changed = [(gone, _NONE)]
            if right < n:
                before[right] = at
                joined = pairs.get(rank * size + ids[right])
                changed.append((at, _NONE if joined is None else joined * width + at))
            else:
                changed.append((at, _NONE))
            if left >= 0:
                joined = pairs.get(ids[left] * size + rank)
                changed.append((left, _NONE if joined is None else joined * width + left))
            for place, value in changed:
                node = width + place
                tree[node] = value
                while node > 1:
                    other = tree[node ^ 1]
                    if other < value:
                        value = other
                    node >>= 1
                    if tree[node] == value:
                        break
                    tree[node] = value
        return [i for i in ids if i >= 0]

    def _pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, wanted), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == wanted, self.pair_ranks[at], _NONE)

    def merge_short(self, pieces: list[bytes], width: int) -> list[list[int]]:
        """``merge`` for many pieces of up to ``width`` bytes, a power of two from 2 on.

        Each row of the arrays is a piece; position ``width`` stands for "no neighbour".
        """
        n, place = len(pieces), np.arange(width)
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        length = np.array([len(p) for p in pieces])[:, None]
        ids = np.full((n, width + 1), -1, np.int64)
        ids[:, :width] = np.where(place < length, np.array(self.byte_ids)[raw], -1)
        after = np.full((n, width + 1), width)
        after[:, :width] = np.where(place + 1 < length, place + 1, width)
        before = np.broadcast_to(np.arange(-1, width), (n, width + 1)).copy()
        before[:, 0] = width
        tree = np.full((n, 2 * width), _NONE, np.int64)
        ranks = self._pair_rank(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(n, width)
        paired = (ranks != _NONE) & (place + 1 < length)
        tree[:, width:][paired] = (np.where(paired, ranks, 0) * width + place)[paired]
        level = width
        while level > 1:
            level //= 2
            tree[:, level:2 * level] = np.minimum(tree[:, 2 * level:4 * level:2], tree[:, 2 * level + 1:4 * level:2])
        row = np.flatnonzero(tree[:, 1] != _NONE)
        while len(row):
            rank, at = np.divmod(tree[row, 1], width)
            gone = after[row, at]
            right, left = after[row, gone], before[row, at]
            ids[row, at], ids[row, gone] = rank, -1
            after[row, at], before[row, right] = right, at
            for here, one, two in ((gone, None, None), (at, at, right), (left, left, at)):
                value = np.full(len(row), _NONE)
                if one is not None:
                    joined = self._pair_rank(ids[row, one], ids[row, two])
                    found = (joined != _NONE) & (one < width) & (two < width)
                    value[found] = joined[found] * width + here[found]
                real = here < width
                rows, node = row[real], here[real] + width
                tree[rows, node] = value[real]
                for _ in range(width.bit_length() - 1):
                    node >>= 1
                    tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
            row = row[tree[row, 1] != _NONE]
        kept = ids >= 0
        flat, ends = ids[kept].tolist(), np.cumsum(kept.sum(1)).tolist()
        return [flat[i:j] for i, j in zip([0, *ends], ends, strict=False)]

    def _merge_all(self, pieces: list[str]) -> None:
        """Remember the tokens of new pieces."""
        by_width: dict[int, list[str]] = {}
        for piece in pieces:
            raw = piece.encode()
            if len(raw) > SHORT or raw in self.ranks:
                self.pieces[piece] = array("i", self.merge(raw))
            else:
                by_width.setdefault(1 << (len(raw) - 1).bit_length(), []).append(piece)
        for width, members in by_width.items():
            for piece, ids in zip(members, self.merge_short([p.encode() for p in members], width), strict=True):
                self.pieces[piece] = array("i", ids)

    def _learn(self, chunks: list[str | tuple[str]]) -> None:
        split = {}
        for chunk in chunks:
            text = chunk[0] if isinstance(chunk, tuple) else f" {chunk}"
            self.held += CHUNK_BYTES + 3 * len(text)
            if len(text) > 1 and (text[-1].isspace() or text[1].isspace() and text[0] == " ") or text == " ":
                self.known[chunk] = -1
            else:
                split[chunk] = self.split(text)
        self._merge_all(list(set(chain.from_iterable(split.values())).difference(self.pieces)))
        for chunk, pieces in split.items():
            for piece in pieces:
                self.stored.extend(self.pieces[piece])
            self.known[chunk] = len(self.stored_at) - 1
            self.stored_at.append(len(self.stored))

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of texts, one after another, and the n + 1 offsets of the texts in them."""
        if self.held > KNOWN_BYTES:
            self._forget()
        cut = [(t or "").split(" ") for t in texts]
        for chunks in cut:
            chunks[0] = (chunks[0],)  # the only one without a space in front
        self._learn(list(set(chain.from_iterable(cut)).difference(self.known)))
        sizes = np.array([len(c) for c in cut])
        place = np.fromiter(map(self.known.__getitem__, chain.from_iterable(cut)), np.int64, int(sizes.sum()))
        ends = np.cumsum(sizes)
        whole = np.unique(np.searchsorted(ends, np.flatnonzero(place < 0), "right"))
        for i in whole.tolist():  # spaces beside other white space: the text is split as one
            place[ends[i] - sizes[i]:ends[i]] = 0
        flat, lengths = gather(np.frombuffer(self.stored, np.int32) if self.stored else np.zeros(0, np.int32),
                               np.frombuffer(self.stored_at, np.int64), place)
        parts = np.split(flat, np.concatenate([[0], np.cumsum(lengths)])[ends[:-1]])
        for i in whole.tolist():
            parts[i] = np.array([t for p in self.split(texts[i]) for t in self.merge(p.encode())], np.int32)
        return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])])

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of tokens, one after another, and the number of bytes of each."""
        return gather(self.flat, self.offsets, ids.astype(np.int64))


def gather(flat: np.ndarray, offsets: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join the variable-length entries ``which`` of a flat store; also their lengths."""
    begin, lengths = offsets[which], offsets[which + 1] - offsets[which]
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.arange(total) + np.repeat(begin - (ends - lengths), lengths)], lengths


_loaded: dict[tuple[int, str], Vocabulary] = {}


def _vocabulary(rank_file: bytes, pattern: str) -> Vocabulary:
    """One vocabulary for each Python worker, kept between tasks."""
    key = (hash(rank_file), pattern)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = Vocabulary(rank_file, pattern)
    return _loaded[key]


def _mapped(docs: DataFrame, source: Column, results: dict[str, T.DataType], work, dropped: str = "") -> DataFrame:
    """Add columns: what ``work`` makes of the Arrow column ``source``; without the column ``dropped``."""
    ship_package(docs.sparkSession)
    names = list(results)
    kept = [c for c in docs.columns if c.lower() not in {dropped.lower(), *[n.lower() for n in names]}]
    given = docs.select(*[F.col(f"`{c}`") for c in kept], source.alias(names[0]))
    schema = T.StructType([*given.schema.fields[:-1], *[T.StructField(n, t) for n, t in results.items()]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(k, TEXTS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *work(part.column(part.num_columns - 1))], [*kept, *names])

    return given.mapInArrow(run, schema)


def _encoded(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
    ids, at = vocabulary.encode(texts.to_pylist())
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32()))


def _decoded(vocabulary: Vocabulary, ids: pa.Array) -> pa.Array:
    flat, lengths = vocabulary.decode(ids.flatten().to_numpy(zero_copy_only=False))
    counts = np.array(ids.value_lengths().fill_null(0), np.int64)
    ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(flat))])


def _shared_ranks(docs: DataFrame, rank_path: str):
    """The ranks file, of a fixed size, for all executors."""
    with open(rank_path, "rb") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, rank_path: str, text_col: str = "text", pattern: str = SPLIT_PATTERN,
           out_col: str = "token_ids") -> DataFrame:
    """Add the token ids of each text as ``array<int>``.

    ``rank_path`` names a ranks file (base64 token and rank on each line) that
    this process can read; its content, of a fixed size, goes to the executors.
    A null or empty text has no tokens, and equal texts have equal ones. A column
    that has the name of the new one is replaced.
    """
    ranks = _shared_ranks(docs, rank_path)
    return _mapped(docs, F.col(f"`{text_col}`"), {out_col: T.ArrayType(T.IntegerType())},
                   lambda texts: [_encoded(_vocabulary(ranks.value, pattern), texts)])


def decode(encoded: DataFrame, rank_path: str, ids_col: str = "token_ids", out_col: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids stand for, as ``binary``; null ids give no bytes."""
    ranks = _shared_ranks(encoded, rank_path)
    ids = F.coalesce(F.col(f"`{ids_col}`"), F.array().cast("array<int>"))
    return _mapped(encoded, ids, {out_col: T.BinaryType()}, lambda ids: [_decoded(_vocabulary(ranks.value, SPLIT_PATTERN), ids)])


def encode_and_decode(docs: DataFrame, rank_path: str, text_col: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Replace the text by ``token_ids`` and ``decoded``, what ``encode`` and then ``decode`` give.

    Both take one pass with one vocabulary.
    """
    ranks = _shared_ranks(docs, rank_path)

    def work(texts: pa.Array) -> list[pa.Array]:
        vocabulary = _vocabulary(ranks.value, pattern)
        ids = _encoded(vocabulary, texts)
        return [ids, _decoded(vocabulary, ids)]

    return _mapped(docs, F.col(f"`{text_col}`"), {"token_ids": T.ArrayType(T.IntegerType()), "decoded": T.BinaryType()}, work, text_col)
