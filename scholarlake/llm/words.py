"""Whole-batch text work on Arrow buffers: words, their hashes and per-text sums.

Texts reach Python as Arrow record batches.  The functions here look at a
batch as one UTF-8 byte array with text boundaries, so a pass over a batch is
a handful of numpy calls instead of a Python loop over words.  Memory stays
bounded because `slices` hands out about a megabyte of text at a time (a
longer single text comes alone).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20_101).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32
_LOWER_CODES = _BYTE_CODES[LOWER_ASCII]


class Texts(NamedTuple):
    """Some consecutive texts of a batch: their bytes, and where each one starts and ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def count(self) -> int:
        return len(self.bounds) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.bounds[i]:self.bounds[i + 1]].tobytes()


class Words(NamedTuple):
    """Words in text order: byte start and end, and the hash of the word's bytes."""

    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    bounds: np.ndarray  # index of each text's first word, with the total at the end


def as_strings(column: pa.Array) -> pa.Array:
    """The column as UTF-8 strings with 64-bit offsets, null texts as empty ones."""
    return pc.fill_null(column.cast(pa.large_string()), "")


def slices(column: pa.Array, most: int = SLICE_BYTES) -> Iterator[Texts]:
    """Views of the column's texts in pieces of about `most` bytes, each text whole."""
    column = as_strings(column)
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < len(column):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + most, "right")) - 1)
        yield Texts(i, data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
        i = j


class _Powers:
    """Powers of the hash base and of its inverse, as far as a slice has needed them."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, SLICE_BYTES + 1)
            up, down = np.full(size, _BASE, np.uint64), np.full(size, pow(_BASE, -1, 2**64), np.uint64)
            up[0] = down[0] = 1
            powers = np.cumprod(up), np.cumprod(down)
            if size > 8 * SLICE_BYTES:  # one very long text: don't keep its tables
                return powers
            cls.up, cls.down = powers
        return cls.up, cls.down


def span_keys(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of each byte span; with `lower`, A-Z count as a-z."""
    up, down = _Powers.get(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_CODES if lower else _BYTE_CODES)[data] * up[:len(data)], out=total[1:])
    return mixed((total[end] - total[start]) * down[start])


def mixed(key: np.ndarray) -> np.ndarray:
    """Spread a 64-bit value over all its bits."""
    key = (key ^ (key >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return key ^ (key >> np.uint64(29))


def spans(texts: Texts, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Maximal runs of bytes where `inside` holds, never across two texts."""
    n = len(texts.data)
    flag = np.zeros(n + 1, bool)
    flag[:n] = inside
    edge = np.flatnonzero(flag[1:] != flag[:-1]) + 1
    if n and flag[0]:
        edge = np.concatenate(([0], edge))
    start, end = edge[0::2], edge[1::2]
    cut = texts.bounds[1:-1]
    cut = np.unique(cut[(cut > 0) & (cut < n)])
    cut = cut[flag[cut] & flag[cut - 1]]
    if len(cut):
        start, end = np.sort(np.concatenate((start, cut))), np.sort(np.concatenate((end, cut)))
    return start, end


def words(texts: Texts, lower: bool = False) -> Words:
    start, end = spans(texts, ~IS_SPACE[texts.data])
    return Words(start, end, span_keys(texts.data, start, end, lower), np.searchsorted(start, texts.bounds))


def windows(w: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of `size` words inside one text: its first word, its text and its hash."""
    text = np.repeat(np.arange(len(w.bounds) - 1), np.diff(w.bounds))
    n = len(w.key) - size + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(0, np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(size):
        key = key * np.uint64(_BASE) + w.key[i:i + n]
    first = np.flatnonzero(text[:n] == text[size - 1:])
    return first, text[first], mixed(key[first])


def per_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of `values` between consecutive bounds."""
    total = np.zeros(len(values) + 1, np.int64 if values.dtype.kind in "bui" else np.float64)
    np.cumsum(values, out=total[1:])
    return np.diff(total[bounds])


def code_point_starts(data: np.ndarray) -> np.ndarray:
    """True at the first byte of each UTF-8 code point."""
    return (data & 0xC0) != 0x80
