"""Finds benchmark items inside documents, also with a few words changed.

Items and texts are compared as sequences of words (letters and digits, without
case), and an item is found wherever the edit distance is at most a fifth of its
length; one of under five words must occur unchanged.  In scripts written without
blanks, such as Chinese or Thai, each character counts as a word.

1. Long items are cut into segments of up to `SEGMENT` words.  Where an item occurs
   within its limit, at least one segment does so within its own.
2. A random walk (CGK) turns a segment into a sequence whose Hamming distance follows
   the edit distance: at each step it writes down the current word, and a random bit
   of that word and step decides whether to move on.  The same walk starts at every
   word of a text that has enough of the benchmark's word pairs after it.  Agreeing in a
   few sampled steps makes a candidate.  Walks are repeated until `RECALL` of the
   segments with all allowed edits are found; unchanged ones always are.
3. Places with too few of the benchmark's word pairs, or of the item's words, to
   be within the limit are left out, and the exact edit distance decides.

The benchmark is a query set: it is taken in blocks of bounded size, each one
compared with all documents.  Null texts hold nothing, and items without a word
are in no text.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import words as W
from .worker_memory import small_batches

EDIT_SHARE = 0.2
RECALL = 0.99
SEGMENT = 16
SAMPLES = 3  # steps compared by walk
MOST_WALKS = 64
BLOCK_WORDS = 2_000_000
SLICE_BYTES = 1 << 20  # each slice costs some hundred numpy calls, and some 20 times its size in memory
HITS = 1 << 20  # segments found that are looked at together
CELLS = 1 << 18  # words compared together

_IN_WORD = np.zeros(256, bool)
_IN_WORD[list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ")] = True
_IN_WORD[0x80:] = True

# By code point: characters that are words of their own, and the punctuation and blanks among them.
_ALONE, _GAP = 1, 2
_KIND = np.zeros(0x110000, np.uint8)
for _first, _last in ((0x0E00, 0x109F),  # Thai, Lao, Tibetan, Burmese
                      (0x1780, 0x17FF), (0x1950, 0x1AAF),  # Khmer, Tai scripts
                      (0x2E80, 0x312F), (0x31A0, 0x9FFF), (0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x3FFFF)):  # Chinese, Japanese
    _KIND[_first:_last + 1] = _ALONE
for _code in (*np.flatnonzero(_KIND[:0x3130]).tolist(), *range(0xFF00, 0xFFF0)):
    if unicodedata.category(chr(_code))[0] in "PSZ":
        _KIND[_code] = _GAP


class Match(NamedTuple):
    text: int
    item: int
    first_word: int
    n_words: int
    edits: int


def matching_words(texts: W.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and each text's bounds in them."""
    data, inside, cuts = texts.data, _IN_WORD[texts.data], texts.bounds
    for lead, size in ((0xE0, 3), (0xF0, 4)):
        at = np.flatnonzero((data >= lead) & (data < lead + (16 >> size - 3)))
        at = at[at + size <= len(data)]
        code = data[at].astype(np.int64) - lead
        for i in range(1, size):
            code = code << 6 | data[at + i] & 63
        kind = _KIND[np.minimum(code, len(_KIND) - 1)]
        inside[at[kind == _GAP, None] + np.arange(size)] = False
        alone = at[kind == _ALONE]
        if len(alone):
            cuts = np.unique(np.concatenate((cuts, alone, alone + size)))
    start, end = W.spans(texts._replace(bounds=cuts), inside)
    return W.span_keys(texts.data, start, end, lower=True), np.searchsorted(start, texts.bounds)


def _runs(key: np.ndarray, start: np.ndarray, length: int) -> np.ndarray:
    """A hash of the `length` words from each start."""
    out = key[start]
    for i in range(1, length):
        out = W.mixed(out * np.uint64(0x9E3779B97F4A7C15) + key[start + i])
    return out


def _held(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Whether each value is in the sorted table."""
    at = np.searchsorted(table, values)
    return table[np.minimum(at, len(table) - 1)] == values


def _count_up(many: np.ndarray) -> np.ndarray:
    """0, 1, ... up to each count."""
    return np.arange(int(many.sum())) - np.repeat(np.cumsum(many) - many, many)


class Segments(NamedTuple):
    """Item segments of equal length: by walk, their sorted signatures, the item of each and where in it the segment starts."""

    length: int
    edits: int
    steps: np.ndarray
    key: list[np.ndarray]
    item: list[np.ndarray]
    offset: list[np.ndarray]


def walk_signatures(key: np.ndarray, start: np.ndarray, end: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """By walk and start: a hash of the words that the walk meets at its sampled steps; zeros follow the end."""
    at, out = np.tile(start, (len(steps), 1)), np.zeros((len(steps), len(start)), np.uint64)
    walk = np.arange(len(steps), dtype=np.uint64)[:, None] * np.uint64(1000) + np.uint64(1)
    for step in range(int(steps.max()) + 1):
        word = np.where(at < end, key[np.minimum(at, len(key) - 1)], np.uint64(0))
        sampled = np.flatnonzero((steps == step).any(1))
        out[sampled] = W.mixed(out[sampled] * np.uint64(0x9E3779B97F4A7C15) + word[sampled] + np.uint64(1))
        at += (W.mixed(word + walk + np.uint64(step)) >> np.uint64(63)).astype(np.int64)
    return out


@lru_cache
def sampled_steps(length: int, edits: int, trials: int = 1000) -> np.ndarray:
    """The steps to compare in each walk, for as many walks as reach the recall on random segments with `edits` edits.

    A walk of as many steps as the segment has words never leaves it."""
    rng = np.random.default_rng(length)
    steps = np.stack([rng.choice(length, min(SAMPLES, length), replace=False) for _ in range(MOST_WALKS)])
    plain = rng.integers(1, 1 << 63, (trials, length), np.uint64)
    edited = []
    for row in plain:
        words = row.tolist()
        for kind in rng.integers(0, 3, edits):  # one word replaced, put in or left out
            at = int(rng.integers(len(words)))
            words[at:at + (kind != 1)] = [int(rng.integers(1, 1 << 63))] * int(kind != 2)
        edited.append(np.array((words + [0] * 2 * length)[:2 * length], np.uint64))
    first, second = (walk_signatures(rows.ravel(), np.arange(trials) * rows.shape[1], (np.arange(trials) + 1) * rows.shape[1], steps)
                     for rows in (plain, np.stack(edited)))
    found = np.logical_or.accumulate(first == second).mean(1)
    return steps[:int(np.searchsorted(found, RECALL)) + 1]


class ItemBlock:
    """Benchmark items prepared for the search."""

    def __init__(self, ids: list[int | None], texts: list[str | None]):
        found: list[np.ndarray] = []
        for part in W.slices(pa.array(texts, pa.string())):
            key, bounds = matching_words(part)
            found += [key[s:e] for s, e in zip(bounds[:-1], bounds[1:])]
        held = [i for i, key in enumerate(found) if len(key)]
        self.ids = [ids[i] for i in held]
        self.size = np.array([len(found[i]) for i in held], np.int64)
        self.edits = (EDIT_SHARE * self.size).astype(np.int64)
        self.words = np.concatenate([found[i] for i in held] or [np.zeros(0, np.uint64)])
        self.start = np.cumsum(self.size) - self.size
        owner = np.repeat(np.arange(len(held)), self.size)
        self.own_words = np.unique(self.own(self.words, owner))
        self.pairs = np.unique(np.append(_runs(self.words, np.flatnonzero(owner[1:] == owner[:-1]), 2), np.uint64(0)))
        self.segments = self._segments()

    @staticmethod
    def own(word: np.ndarray, item: np.ndarray) -> np.ndarray:
        """A hash of the word together with the item."""
        return W.mixed(word + W.mixed(item.astype(np.uint64) + np.uint64(1)))

    def _segments(self) -> list[Segments]:
        many = -(-self.size // SEGMENT)
        item, nth = np.repeat(np.arange(len(many)), many), _count_up(many)
        offset, end = (n * self.size[item] // many[item] for n in (nth, nth + 1))
        out = []
        for length in np.unique(end - offset).tolist():
            mine = np.flatnonzero(end - offset == length)
            edits = int(EDIT_SHARE * length)
            steps = sampled_steps(length, edits)
            start = self.start[item[mine]] + offset[mine]
            keys = walk_signatures(self.words, start, start + length, steps)
            order = np.argsort(keys, axis=1, kind="stable")
            out.append(Segments(length, edits, steps, *([x[o] for x, o in zip(y, order)] for y in (
                keys, [item[mine]] * len(steps), [offset[mine]] * len(steps)))))
        return out


def places(key: np.ndarray, bounds: np.ndarray, block: ItemBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Items, and the first and last bounds of the words among which each may lie."""
    text_end = np.repeat(bounds[1:], np.diff(bounds))
    text_start = np.repeat(bounds[:-1], np.diff(bounds))
    known = np.concatenate(([0], np.cumsum(_held(_runs(key, np.arange(len(key) - 1), 2), block.pairs))))
    found = [np.zeros((2, 0), np.int64)]
    for segment in block.segments:
        start = np.arange(len(key))
        start = start[start + segment.length - segment.edits <= text_end]
        # Each edit breaks two of the segment's pairs at most.
        last = np.minimum(start + segment.length + segment.edits, text_end[start])
        start = start[known[last - 1] - known[start] >= segment.length - 1 - 2 * segment.edits]
        for here in np.array_split(start, -(-len(start) * len(segment.steps) // CELLS) or 1):
            for walk, mine in enumerate(walk_signatures(key, here, text_end[here], segment.steps) if len(here) else []):
                found += _candidates(here, mine, segment, walk, block, known, text_start, text_end)
    item, first = np.unique(np.concatenate(found, axis=1), axis=1)
    return item, first, np.minimum(first + block.size[item] + 3 * block.edits[item], text_end[first])


def _candidates(here: np.ndarray, mine: np.ndarray, segment: Segments, walk: int, block: ItemBlock, known: np.ndarray,
                text_start: np.ndarray, text_end: np.ndarray) -> Iterator[np.ndarray]:
    """Items and first words of the places where a walk's signatures agree with a segment's."""
    keys = segment.key[walk]
    low = np.searchsorted(keys, mine)
    hit = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == mine)
    many = np.searchsorted(keys, mine[hit], "right") - low[hit]
    total = np.cumsum(many)
    for part in np.split(np.arange(len(hit)), np.searchsorted(total, np.arange(HITS, total[-1], HITS))) if len(hit) else []:
        at = np.repeat(low[hit[part]], many[part]) + _count_up(many[part])
        word, item = np.repeat(here[hit[part]], many[part]), segment.item[walk][at]
        size, edits = block.size[item], block.edits[item]
        # Edits before the segment move the item's start by as many words at most; neighbouring starts are searched together.
        first = (word - segment.offset[walk][at]) // (edits + 1) * (edits + 1) - edits
        first = np.maximum(first, text_start[word])
        last = np.minimum(first + size + 3 * edits, text_end[word])
        good = known[last - 1] - known[first] >= size - 1 - 2 * edits
        yield np.unique(np.stack((item[good], first[good])), axis=1)


def edit_distances(windows: np.ndarray, items: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row: the least edit distance between the item and a part of the window, and that part's start and end."""
    rows, width = windows.shape
    edit = width + 1  # costs count edits in this unit and carry the start below it, so the first of equal parts wins
    column = np.arange(width + 1)
    cost = np.tile(column, (rows, 1))
    for i in range(items.shape[1]):
        new = cost + edit
        new[:, 1:] = np.minimum(new[:, 1:], cost[:, :-1] + edit * (windows != items[:, i:i + 1]))
        new = np.minimum.accumulate(new - edit * column, axis=1) + edit * column
        cost = np.where((i < size)[:, None], new, cost)
    end = cost.argmin(1)
    return *np.divmod(cost[np.arange(rows), end], edit), end


def _rows(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """values[first:last] of each row, filled up with zeros."""
    at = first[:, None] + np.arange(int((last - first).max()))
    return np.where(at < last[:, None], values[np.minimum(at, len(values) - 1)], np.uint64(0))


def _parts(width: np.ndarray) -> Iterator[np.ndarray]:
    """Rows of similar width, so many at a time that they have about CELLS words."""
    order, i = np.argsort(-width, kind="stable"), 0
    while i < len(order):
        j = i + max(1, CELLS // int(width[order[i]]))
        yield order[i:j]
        i = j


def find_items(texts: W.Texts, block: ItemBlock) -> list[Match]:
    """The best place of every item in every text that holds it."""
    key, bounds = matching_words(texts)
    if not len(key) or not block.ids:
        return []
    item, first, last = places(key, bounds, block)
    enough = np.zeros(len(item), bool)
    for part in _parts(last - first):
        own = _held(block.own(_rows(key, first[part], last[part]), item[part, None]), block.own_words)
        enough[part] = own.sum(1) >= (block.size - block.edits)[item[part]]
    item, first, last = item[enough], first[enough], last[enough]
    found = [np.zeros((5, 0), np.int64)]
    for part in _parts(last - first):
        i, begin = item[part], first[part]
        edits, start, end = edit_distances(_rows(key, begin, last[part]), _rows(block.words, block.start[i], block.start[i] + block.size[i]), block.size[i])
        text = np.searchsorted(bounds, begin, "right") - 1
        found.append(np.stack((text, i, begin + start - bounds[text], end - start, edits))[:, edits <= block.edits[i]])
    found = np.concatenate(found, axis=1)
    found = found[:, np.lexsort((found[2], found[4], found[1], found[0]))]
    best = np.any(np.diff(found[:2], prepend=-1), axis=0)
    return [Match(*m) for m in found[:, best].T.tolist()]


def item_blocks(benchmark: DataFrame, words: int = BLOCK_WORDS) -> Iterator[ItemBlock]:
    """The benchmark (item_id, text) in blocks of about `words` words at most."""
    ids, texts, size = [], [], 0
    for row in benchmark.where("text is not null").select(F.col("item_id").cast("long"), F.lower("text")).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1]) // 4 + 1
        if size >= words:
            yield ItemBlock(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield ItemBlock(ids, texts)


_MATCHES = "doc_id long, item_id long, first_word long, n_words long, edits long"


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item it holds: doc_id, item_id, first_word, n_words, edits.

    first_word counts the text's words from 0.  Repeated items and documents
    each give their own rows."""

    def search(block: ItemBlock) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                for texts in W.slices(batch.column("text"), SLICE_BYTES):
                    found = find_items(texts, block)
                    text, item, *rest = (list(x) for x in zip(*found)) if found else [[]] * 5
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array([texts.first + i for i in text], pa.int64())),
                         pa.array([block.ids[i] for i in item], pa.int64()), *(pa.array(r, pa.int64()) for r in rest)],
                        names=["doc_id", "item_id", "first_word", "n_words", "edits"])

        return docs.select(F.col("doc_id").cast("long"), F.lower("text").alias("text")).mapInArrow(run, _MATCHES)

    parts = [search(block) for block in item_blocks(benchmark)]
    return reduce(DataFrame.union, parts) if parts else docs.sparkSession.createDataFrame([], _MATCHES)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    lower = "_lower"
    while lower in docs.columns:
        lower += "_"
    for block in item_blocks(benchmark):
        def clean(batches: Iterator[pa.RecordBatch], block: ItemBlock = block) -> Iterator[pa.RecordBatch]:
            for batch in small_batches(batches):
                keep = np.ones(batch.num_rows, bool)
                for texts in W.slices(batch.column(lower), SLICE_BYTES):
                    keep[[texts.first + m.text for m in find_items(texts, block)]] = False
                yield batch.drop_columns(lower).filter(pa.array(keep))

        docs = docs.withColumn(lower, F.lower("text")).mapInArrow(clean, docs.schema)
    return docs
