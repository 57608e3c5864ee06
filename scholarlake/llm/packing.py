"""Packing of tokenized documents into sequences of fixed capacity.

Which lengths go together is a configuration linear program over the
histogram of piece lengths: a configuration is a set of lengths that fits one
sequence, and as few sequences as possible must cover the histogram.  The
program is solved by multiplicative weights; its pricing step, the most
valuable filling of a sequence, is a knapsack solved by dynamic programming.
Rounded counts of configurations place most pieces; best fit by decreasing
length, on the histogram too, places the rest.

Only the histogram (one count per possible length) reaches the driver, so the
plan's cost does not depend on the number of documents.  Pieces then find
their place by their rank among the pieces of equal length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import words as W
from .tokens import WordEncoder
from .worker_memory import return_memory

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"
_PLACED = "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def cut_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenize documents (doc_id, text) and cut those over `capacity` tokens.

    Null texts count as empty: one piece that holds only the end id.  `part`
    and `nth` number the pieces of equal length within each task."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = WordEncoder.shared(tokenizer), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for texts in W.slices(batch.column("text")):
                ids, bounds = encoder.encode(texts, end_id)
                total = np.diff(bounds)
                pieces = -(-total // capacity)
                row = np.repeat(np.arange(texts.count), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                start = piece * capacity
                length = np.minimum(capacity, total[row] - start)
                at = bounds[row] + start
                crc = [zlib.crc32(ids[s:s + n]) for s, n in zip(at.tolist(), length.tolist())]
                order = np.argsort(length, kind="stable")
                level, first, many = np.unique(length[order], return_index=True, return_counts=True)
                nth = np.empty(len(row), np.int64)
                nth[order] = np.arange(len(row)) + np.repeat(seen[level] - first, many)
                seen[level] += many
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(texts.first, texts.count).take(pa.array(row)),
                    pa.array(piece.astype(np.int32)), pa.array(start), pa.array(length), pa.array(crc, pa.int64()),
                    pa.array(np.full(len(row), part, np.int32)), pa.array(nth),
                ], names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "nth"])
        return_memory()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, _PIECES)


class Plan(NamedTuple):
    """Configurations: `lengths[i]` (descending) fill each of `times[i]` sequences."""

    lengths: list[tuple[int, ...]]
    times: list[int]


def _fillings(value: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each free space up to `capacity`: the most valuable filling's worth, and the index of the longest length that can start it."""
    best, pick = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    upto = np.searchsorted(sizes, np.arange(capacity + 1), "right")
    for c in range(int(sizes[0]), capacity + 1):
        worth = best[c - sizes[:upto[c]]] + value[:upto[c]]
        pick[c] = upto[c] - 1 - worth[::-1].argmax()
        best[c] = worth[pick[c]]
    return best, pick


def configurations(counts: np.ndarray, capacity: int, steps: int = 24, rate: float = 2.0) -> tuple[Plan, np.ndarray]:
    """Solve the linear program approximately and round it down; also returns the counts left over.

    Each step prices lengths by their weight, takes for every length still
    waiting the best configuration that holds it and that the pieces left can
    fill, and uses the full ones for a growing share of what is left.  Lengths
    that fall behind gain weight."""
    left = counts.astype(np.int64).copy()
    plan = Plan([], [])
    weight = np.ones(capacity + 1)
    for step in range(steps):
        sizes = np.flatnonzero(left)
        if not len(sizes):
            break
        value = weight[sizes] * sizes
        best, pick = _fillings(value, sizes, capacity)
        share = 1 / (steps - step)
        for size in sizes[::-1].tolist():
            if not left[size]:
                continue
            config, free, have = [size], capacity - size, left[sizes]
            have[np.searchsorted(sizes, size)] -= 1
            while free >= sizes[0]:
                k = pick[free]
                if not have[k]:
                    fit = np.flatnonzero(have[:np.searchsorted(sizes, free, "right")])[::-1]
                    if not len(fit):
                        break
                    k = fit[(value[fit] + best[free - sizes[fit]]).argmax()]
                have[k] -= 1
                config.append(int(sizes[k]))
                free -= int(sizes[k])
            if free > capacity // 1000:
                continue
            kinds, many = np.unique(config, return_counts=True)
            fits = int((left[kinds] // many).min())
            times = min(fits, -int(-left[size] * share // 1))
            if times > 0:
                left[kinds] -= many * times
                plan.lengths.append(tuple(sorted(config, reverse=True)))
                plan.times.append(times)
        behind = left[sizes] / counts[sizes]
        weight[sizes] *= np.exp(rate / steps * (behind - behind.mean()))
    return plan, left


def best_fit(counts: np.ndarray, capacity: int) -> Plan:
    """Best fit by decreasing length, for all pieces of a length at once."""
    groups: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    spaces: list[int] = []

    def keep(free: int, config: tuple[int, ...], times: int) -> None:
        if times:
            if free not in groups:
                groups[free] = []
                insort(spaces, free)
            groups[free].append((config, times))

    for size in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[size])
        while left:
            at = bisect_left(spaces, size)
            if at == len(spaces):
                free, config, times = capacity, (), left
            else:
                free = spaces[at]
                config, times = groups[free].pop()
                if not groups[free]:
                    del groups[free], spaces[at]
            each = free // size
            full = min(times, left // each)
            keep(free - each * size, config + (size,) * each, full)
            left -= full * each
            rest = times - full
            if rest and left:
                keep(free - left * size, config + (size,) * left, 1)
                left, rest = 0, rest - 1
            if config:
                keep(free, config, rest)
    return Plan([c for g in groups.values() for c, _ in g], [t for g in groups.values() for _, t in g])


def plan_sequences(counts: np.ndarray, capacity: int) -> Plan:
    """Configurations that hold exactly the given number of pieces of each length.

    Rounding can cost a few sequences where hardly any length occurs twice;
    the result never has more of them than best fit alone would need."""
    program, left = configurations(counts, capacity)
    rest = best_fit(left, capacity)
    whole = Plan(program.lengths + rest.lengths, program.times + rest.times)
    return min(whole, best_fit(counts, capacity), key=lambda plan: sum(plan.times))


class Places:
    """Where the n-th piece of each length goes."""

    def __init__(self, plan: Plan):
        sequence, slots = 0, []
        for config, times in zip(plan.lengths, plan.times):
            offset = 0
            for size in config:
                slots.append((size, times, sequence, offset))
                offset += size
            sequence += times
        slots = np.array(sorted(slots), np.int64).reshape(-1, 4)
        self.sizes, times, self.sequence, self.offset = slots.T
        self.until = np.cumsum(times)  # pieces of this slot and all before it
        self.times = times

    def find(self, length: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        first = np.searchsorted(self.sizes, length)
        rank = self.until[first] - self.times[first] + nth
        slot = np.searchsorted(self.until, rank, "right")
        return self.sequence[slot] + rank - (self.until[slot] - self.times[slot]), self.offset[slot]


def place_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece of a stored table from `cut_pieces` its sequence and offset."""
    by_task = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in by_task.groupBy("length").agg(F.sum("n")).collect():  # at most `capacity` rows
        counts[length] = n
    if not counts.any():
        return pieces.select("doc_id", "piece", "start", "length", "ids_crc32",
                             F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    places = Places(plan_sequences(counts, capacity))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = by_task.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranked = pieces.join(earlier, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("nth"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequence, offset = places.find(batch.column("length").to_numpy(), batch.column("nth").to_numpy())
            yield pa.RecordBatch.from_arrays(
                batch.columns[:5] + [pa.array(sequence), pa.array(offset)],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return ranked.mapInArrow(place, _PLACED)


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str, tokenizer: str, end_id: int = 1,
                   capacity: int = 4096) -> DataFrame:
    """Pack documents into as few sequences as the plan finds.

    Returns one row per piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset, without gaps inside a sequence.  The tokenized
    pieces' measures are written to `folder` once, because both the histogram
    and the placement read them.  An empty table gives no rows; repeated
    documents are packed as often as they occur."""
    cut_pieces(docs, tokenizer, end_id, capacity).write.parquet(folder)
    return place_pieces(spark.read.schema(_PIECES).parquet(folder), capacity)
