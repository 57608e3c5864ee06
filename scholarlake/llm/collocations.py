"""Phrases whose words attract each other, from exact counts of all word n-grams that matter.

Words get 64-bit ids, which the counted vocabulary shows to be free of clashes
(another seed is taken if there is one).  N-grams of ids are counted length by
length in counting quotient filters: an invertible permutation spreads the
packed ids, its leading bits (the quotient) name a run, and the run holds all
remaining bits (the remainder) beside a counter, in order.  So nothing is lost,
equal n-grams of two shards meet in the same run, and filters merge like sorted
lists.  Shards pass their filters on whenever they are full.

An n-gram can only be frequent if both n-grams of one word less inside it are.
A bitmap of fixed size marks those; when it fills up, more n-grams are counted
than needed, but none is missed.

Null and empty texts have no words; a null language counts as `und`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import words as W
from .worker_memory import small_batches

LONGEST = 5
FULL = 1 << 20  # n-grams that a shard's filter holds before it is passed on
MAP_BITS = 1 << 26

_PIECE_END = np.zeros(256, bool)
_PIECE_END[list(b".,;:!?\n\v\f\r")] = True
_INSIDE = ~_PIECE_END
_INSIDE[list(b" \t")] = False

_SPREAD, _UNSPREAD = np.uint64(0x9FB21C651E98DF25), np.uint64(pow(0x9FB21C651E98DF25, -1, 2**64))


class Grams:
    """Distinct n-grams in filter order: permuted first ids, the other ids, and counts."""

    def __init__(self, first: np.ndarray, others: np.ndarray, count: np.ndarray):
        self.first, self.others, self.count = first, others, count

    @staticmethod
    def _blend(others: np.ndarray) -> np.ndarray:
        total = np.zeros(others.shape[1], np.uint64)
        for lane in others:
            total = W.mixed(total + lane)
        return total

    @classmethod
    def of(cls, ids: np.ndarray, count: np.ndarray) -> "Grams":
        """From ids (one row for each place in the n-gram); equal n-grams are added up."""
        x = (ids[0] ^ cls._blend(ids[1:])) * _SPREAD
        return cls.merged([cls(x ^ (x >> np.uint64(32)), ids[1:], count)])

    @classmethod
    def merged(cls, parts: list["Grams"]) -> "Grams":
        first, count = (np.concatenate([getattr(p, n) for p in parts]) for n in ("first", "count"))
        others = np.concatenate([p.others for p in parts], axis=1)
        order = np.argsort(first, kind="stable")
        new = np.ones(len(first), bool)
        new[1:] = first[order[1:]] != first[order[:-1]]
        apart = (others[:, order[1:]] != others[:, order[:-1]]).any(0)
        if (apart & ~new[1:]).any():  # different n-grams with the same leading part
            order = np.lexsort((*others, first))
            new[1:] = (first[order[1:]] != first[order[:-1]]) | (others[:, order[1:]] != others[:, order[:-1]]).any(0)
        start = np.flatnonzero(new)
        keep = order[start]
        return cls(first[keep], others[:, keep], np.add.reduceat(count[order], start) if len(start) else count)

    def ids(self) -> np.ndarray:
        x = (self.first ^ (self.first >> np.uint64(32))) * _UNSPREAD
        return np.concatenate(((x ^ self._blend(self.others))[None], self.others))

    def picked(self, which: np.ndarray) -> "Grams":
        return Grams(self.first[which], self.others[:, which], self.count[which])

    def runs(self, bits: int) -> pa.RecordBatch:
        """One row for each quotient of `bits` bits: its remainders and counters, as bytes."""
        quotient = self.first >> np.uint64(64 - bits)
        start = np.flatnonzero(np.diff(quotient.view(np.int64), prepend=-1))
        width = next(w for w in (1, 2, 4, 8) if int(self.count.max(initial=0)) < 1 << 8 * w)
        entry = np.concatenate([
            self.first[:, None].view(np.uint8)[:, :-(-(64 - bits) // 8)], self.others.T.copy().view(np.uint8),
            self.count.astype(f"<u{width}")[:, None].view(np.uint8)], axis=1)
        offsets = np.append(start, len(entry)).astype(np.int32) * np.int32(entry.shape[1])
        return pa.RecordBatch.from_arrays(
            [pa.array(quotient[start].view(np.int64)), pa.array(np.full(len(start), width, np.int32)),
             pa.Array.from_buffers(pa.binary(), len(start), [None, pa.py_buffer(offsets), pa.py_buffer(entry.tobytes())])],
            names=["quotient", "width", "entries"])

    @classmethod
    def from_runs(cls, batch: pa.RecordBatch, size: int, bits: int) -> "Grams":
        rest = -(-(64 - bits) // 8)
        parts = []
        for width in np.unique(batch.column("width").to_numpy()).tolist():
            rows = batch.filter(pa.array(batch.column("width").to_numpy() == width))
            runs = rows.column("entries").to_pylist()
            step = rest + 8 * (size - 1) + width
            entry = np.frombuffer(b"".join(runs), np.uint8).reshape(-1, step)
            quotient = np.repeat(rows.column("quotient").to_numpy().view(np.uint64), np.array(list(map(len, runs))) // step)
            low = np.zeros((len(entry), 8), np.uint8)
            low[:, :rest] = entry[:, :rest]
            first = (low.view(np.uint64)[:, 0] & np.uint64((1 << 64 - bits) - 1)) | quotient << np.uint64(64 - bits)
            others = entry[:, rest:-width].copy().view(np.uint64).reshape(len(entry), size - 1).T
            parts.append(cls(first, others, entry[:, -width:].copy().view(f"<u{width}")[:, 0].astype(np.int64)))
        return cls.merged(parts)


def gram_keys(ids: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of `size` ids, for the bitmap."""
    n = max(0, len(ids) - size + 1)
    key = np.zeros(n, np.uint64)
    for i in range(size):
        key = W.mixed(key * np.uint64(3) + ids[i:i + n])
    return key


def _places(keys: np.ndarray) -> np.ndarray:
    return (keys >> np.uint64(64 - MAP_BITS.bit_length() + 1)).astype(np.int64)


def _letters(seed: int) -> np.ndarray:
    """Lower-cases A-Z and shuffles byte values, so that every seed gives other word hashes."""
    return np.random.default_rng(seed).permutation(256).astype(np.uint8)[W.LOWER_ASCII]


def _words(batch: pa.RecordBatch, letters: np.ndarray) -> Iterator[tuple[W.Texts, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Start, end, id and piece of every word, for some texts at a time.  Ids tell languages apart too."""
    language = batch.column("lang").dictionary_encode()
    salt = np.array([int.from_bytes(hashlib.blake2b(x.encode(), digest_size=8).digest(), "little")
                     for x in language.dictionary.to_pylist()], np.uint64)[language.indices.to_numpy()]
    for texts in W.slices(batch.column("text")):
        start, end = W.spans(texts, _INSIDE[texts.data])
        text = np.searchsorted(texts.bounds, start, "right") - 1
        ids = W.mixed(W.span_keys(letters[texts.data], start, end) + salt[texts.first + text])
        piece = np.concatenate(([0], np.cumsum(_PIECE_END[texts.data])))[start] + text
        yield texts, start, end, ids, piece


def _vocabulary(docs: DataFrame, seed: int) -> DataFrame:
    """lang, word, id and n (occurrences) of every word."""
    letters = _letters(seed)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for texts, start, end, ids, _ in _words(batch, letters):
                ids, first, n = np.unique(ids, return_index=True, return_counts=True)
                lower = W.LOWER_ASCII[texts.data].tobytes()
                text = np.searchsorted(texts.bounds, start[first], "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").take(pa.array(texts.first + text)),
                     pa.array([lower[s:e] for s, e in zip(start[first].tolist(), end[first].tolist())], pa.binary()).cast(pa.string()),
                     pa.array(ids.view(np.int64)), pa.array(n)], names=["lang", "word", "id", "n"])

    return docs.mapInArrow(count, "lang string, word string, id long, n long").groupBy("lang", "word", "id").agg(F.sum("n").alias("n"))


def _frequent_grams(docs: DataFrame, size: int, frequent: np.ndarray, letters: np.ndarray, least: int, bits: int) -> DataFrame:
    """phrase (ids), n and place of all n-grams of `size` words found `least` times or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[Grams] = []
        for batch in small_batches(batches):
            for *_, ids, piece in _words(batch, letters):
                place = _places(gram_keys(ids, size - 1))
                known = (frequent[place >> 3] >> (place & 7) & 1).astype(bool)
                n = max(0, len(ids) - size + 1)
                at = np.flatnonzero(known[:n] & known[1:n + 1] & (piece[:n] == piece[size - 1:]))
                kept.append(Grams.of(np.stack([ids[at + i] for i in range(size)]), np.ones(len(at), np.int64)))
                if sum(len(g.first) for g in kept[1:]) > max(FULL // 4, len(kept[0].first)):
                    kept = [Grams.merged(kept)]
                    if len(kept[0].first) > FULL:
                        yield kept.pop().runs(bits)
        if kept:
            yield Grams.merged(kept).runs(bits)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_run: list[Grams] = []  # the last quotient, which may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            grams = Grams.merged([*open_run, Grams.from_runs(batch, size, bits)])
            last = grams.first >> np.uint64(64 - bits) == np.uint64(batch.column("quotient")[-1].as_py())
            open_run = [grams.picked(last)]
            yield frequent_ones(grams.picked(~last))
        yield from map(frequent_ones, open_run)

    def frequent_ones(grams: Grams) -> pa.RecordBatch:
        grams = grams.picked(grams.count >= least)
        ids = grams.ids()
        key = np.zeros(ids.shape[1], np.uint64)
        for lane in ids:
            key = W.mixed(key * np.uint64(3) + lane)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(ids.shape[1] + 1, dtype=np.int32) * np.int32(size)),
                                         pa.array(ids.T.ravel().view(np.int64)))
        return pa.RecordBatch.from_arrays([lists, pa.array(grams.count), pa.array(_places(key))], names=["phrase", "n", "place"])

    runs = docs.mapInArrow(count, "quotient long, width int, entries binary")
    return (runs.repartition("quotient").sortWithinPartitions("quotient")
            .mapInArrow(merge, "phrase array<long>, n long, place long"))


def _bitmap(places: DataFrame) -> np.ndarray:
    """The set of places as MAP_BITS bits; this is all that reaches the driver, however many places there are."""
    rows = (places.groupBy(F.floor(F.col("place") / 32768).alias("block"))
            .agg(F.bitmap_construct_agg(F.col("place") % 32768).alias("bits")).collect())
    out = np.zeros((MAP_BITS // 32768, 4096), np.uint8)
    for block, bits in rows:
        out[block] = np.frombuffer(bits, np.uint8)
    return out.ravel()


def _single_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(_places(gram_keys(batch.column("id").to_numpy().view(np.uint64), 1)))], names=["place"])


def _top(found: DataFrame, group: str, order: list[Column], most: int) -> DataFrame:
    """The first `most` rows of each group with their rank; shares of a group are cut first, so none is sorted whole."""
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    near = found.withColumn("rank", F.row_number().over(Window.partitionBy(group, share).orderBy(*order))).where(F.col("rank") <= most)
    return near.withColumn("rank", F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("long")).where(F.col("rank") <= most)


def mine_collocations(spark: SparkSession, docs: DataFrame, folder: str, least: int = 100, most: int = 2000) -> DataFrame:
    """The first `most` phrases of each language by score: lang, rank, phrase, a, l, r, n, score.

    Phrases have 2 to 5 words, lie within a piece of text without punctuation
    and line ends, and occur `a` >= `least` times.  With `n` words in the
    language, a phrase cut into parts that occur `l` and `r` times scores
    1000 * a * n / (l * r), rounded down; its worst cut counts.  Phrases that
    only occur inside a longer one are left out.  Tables are written below
    `folder`."""

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    seed = 0
    vocabulary = store(_vocabulary(docs, seed), "vocabulary-0")
    while not vocabulary.groupBy("id").count().where("count > 1").isEmpty():
        seed += 1
        vocabulary = store(_vocabulary(docs, seed), f"vocabulary-{seed}")
    totals = store(vocabulary.groupBy("lang").agg(F.sum("n").alias("n")), "totals")
    n_words = totals.agg(F.sum("n")).first()[0] or 0
    bits = max(12, n_words.bit_length() - 20)  # runs stay short at any size
    words = vocabulary.where(F.col("n") >= least)
    counted = [words.select(F.array("id").alias("phrase"), "n")]
    places = words.select("id").mapInArrow(_single_places, "place long")
    for size in range(2, LONGEST + 1):
        grams = store(_frequent_grams(docs, size, _bitmap(places), _letters(seed), least, bits), f"grams-{size}")
        counted.append(grams.select("phrase", "n"))
        places = grams.select("place")

    counts, phrases = counted[0], counted[1]
    for more in counted[1:]:
        counts = counts.union(more)
    for more in counted[2:]:
        phrases = phrases.union(more)
    size = F.size("phrase")
    inside = (phrases.where(size > 2)
              .select(F.explode(F.array(F.slice("phrase", 1, size - 1), F.slice("phrase", 2, size - 1))).alias("phrase"), "n")
              .groupBy("phrase").agg(F.max("n").alias("longer")))
    phrases = phrases.join(inside, "phrase", "left").where("longer is null or longer < n").select("phrase", F.col("n").alias("a"))
    named = (phrases.select("phrase", "a", F.posexplode("phrase").alias("at", "id")).join(words.select("id", "lang", "word"), "id")
             .groupBy("phrase", "a", "lang").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"))
             .select("phrase", "a", "lang", F.array_join(F.transform("words", lambda w: w["word"]), " ").alias("text")))
    cuts = (named.join(totals, "lang").withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
            .withColumns({"left": F.slice("phrase", 1, F.col("k")), "right": F.slice("phrase", F.col("k") + 1, size)})
            .join(counts.toDF("left", "l"), "left").join(counts.toDF("right", "r"), "right"))
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alrn"}
    scored = (cuts.withColumns({"above": F.lit(1000) * exact["a"] * exact["n"], "below": exact["l"] * exact["r"]})
              .withColumn("score", F.expr("above div below"))
              .groupBy("phrase", "text", "lang", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", F.col("text").alias("phrase"), "a", "cut.l", "cut.r", "n", "cut.score"))
    return _top(scored, "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")], most).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
