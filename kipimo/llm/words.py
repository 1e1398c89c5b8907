"""Vectorised words of Arrow text columns.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Words are compared by a 64-bit hash of their bytes,
which numpy computes for a block of texts at once: a polynomial in a fixed odd
base over random byte codes, followed by a mixing step. Two different words
share a hash with a chance of about 2**-60.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20  # texts are worked on in blocks of about this size, which bounds memory

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> _U(30))
    x = x * _U(0xBF58476D1CE4E5B9)
    x = x ^ (x >> _U(27))
    x = x * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


_CODES = mix(np.arange(1, 257, dtype=_U) * _U(_BASE)) | _U(1)
_CODES[_SPACE] = 0
_FOLDED = _CODES.copy()
_FOLDED[65:91] = _CODES[97:123]  # A-Z counts as a-z

_LOWER = np.arange(256)
_LOWER[65:91] += 32

_powers = {"up": np.ones(1, _U), "down": np.ones(1, _U)}


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for key, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, _U)
            steps[0] = 1
            _powers[key] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


@dataclass
class Block:
    """Some texts of one batch: their bytes, and the words in them.

    ``rows`` is the slice of the batch; text i of the block has bytes
    ``data[text_at[i]:text_at[i + 1]]`` and words ``first[i]:first[i + 1]``.
    """

    rows: slice
    data: np.ndarray
    text_at: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def endings(self) -> np.ndarray:
        """The last three bytes of each word as a number, A-Z as a-z; shorter words are filled with zeros."""
        inside = ~_SPACE[self.data]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        cuts = self.text_at[1:][(self.text_at[1:] > 0)] - 1
        last[cuts] = inside[cuts]
        at, value = np.flatnonzero(last), np.zeros(len(self.starts), np.int64)
        for k in range(3):
            value |= np.where(at - k >= self.starts, _LOWER[self.data[np.maximum(at - k, 0)]], 0) << 8 * k
        return value


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string or binary column and its n + 1 offsets; a null text is empty."""
    kind = pa.large_binary()
    column = column.cast(pa.large_string()).view(kind) if pa.types.is_string(column.type) or pa.types.is_large_string(
        column.type) else column.cast(kind)
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    return (np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)), at


def blocks(column: pa.Array, fold_case: bool = True, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Split a text column into blocks of whole texts and find and hash their words."""
    if not len(column):
        return
    data, at = text_bytes(column)
    i, n = 0, len(column)
    while i < n:
        j = max(i + 1, int(np.searchsorted(at, at[i] + block_bytes, "right")) - 1)
        j = min(j, n)
        yield _block(slice(i, j), data[at[i]:at[j]], at[i:j + 1] - at[i], fold_case)
        i = j


def _block(rows: slice, data: np.ndarray, text_at: np.ndarray, fold_case: bool) -> Block:
    if not len(data):
        none = np.zeros(0, np.int64)
        return Block(rows, data, text_at, none.astype(_U), none, np.zeros(len(text_at), np.int64))
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    bounds = text_at[:-1][np.diff(text_at) > 0]
    begins[bounds] = inside[bounds]
    starts = np.flatnonzero(begins)
    first = np.searchsorted(starts, text_at)
    if not len(starts):
        return Block(rows, data, text_at, np.zeros(0, _U), starts, first)
    up, down = _power_table(len(data))
    codes = (_FOLDED if fold_case else _CODES)[data]
    codes *= up[:len(data)]
    return Block(rows, data, text_at, mix(np.add.reduceat(codes, starts) * down[starts]), starts, first)


def hash_words(words: list[str]) -> np.ndarray:
    """Hashes of single words, as ``blocks`` would give them (folded case)."""
    found = [b.hashes for b in blocks(pa.array(words, pa.large_string()))]
    return np.concatenate(found) if found else np.zeros(0, _U)


class Places:
    """Looks up where hashes lie in a list of distinct ones.

    Small tables indexed by some of the hash's bits; keys that clash in one
    table go to the next.
    """

    def __init__(self, keys: np.ndarray):
        self.keys = np.append(keys.astype(_U), _U(0))
        self.bits = max(8, (8 * len(keys)).bit_length())
        self.levels: list[np.ndarray] = []
        left = np.arange(len(keys))
        while len(left):
            slots = np.full(1 << self.bits, len(keys), np.int32)
            at = self._slot(self.keys[left], len(self.levels))
            slots[at] = left
            left = left[slots[at] != left]
            self.levels.append(slots)

    def _slot(self, hashes: np.ndarray, level: int) -> np.ndarray:
        return ((hashes * _U(2 * level + 1)) >> _U(64 - self.bits)).astype(np.int64)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash, or -1."""
        out = np.full(len(hashes), -1, np.int64)
        for level, slots in enumerate(self.levels):
            place = slots[self._slot(hashes, level)]
            out = np.where((self.keys[place] == hashes) & (place < len(self.keys) - 1), place, out)
        return out


class SortedPlaces:
    """Looks up where hashes lie in a sorted list of distinct ones, with at most 8 bytes a key besides the list.

    The leading bits of a hash tell where to start; hashes are spread evenly, so
    that few steps remain.
    """

    def __init__(self, keys: np.ndarray):
        bits = max(8, len(keys).bit_length())
        self.keys, self.shift = np.append(keys, ~_U(0)), _U(64 - bits)
        self.first = np.searchsorted(keys >> self.shift, np.arange(1 << bits, dtype=_U)).astype(np.int32)

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash, or -1."""
        at = self.first[hashes >> self.shift].astype(np.int64)
        left = np.flatnonzero(self.keys[at] < hashes)
        while len(left):
            at[left] += 1
            left = left[self.keys[at[left]] < hashes[left]]
        return np.where((self.keys[at] == hashes) & (at < len(self.keys) - 1), at, -1)
