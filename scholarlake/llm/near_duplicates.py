"""Similarity join of documents on their sets of word n-grams, exact for every pair of different texts.

Two documents link when the Jaccard similarity of their sets reaches a bound,
which limits how many elements two sets of given sizes can differ in.  The
search is a PartEnum join: within a band of set sizes the n-gram domain is cut
into more parts than sets of the band may differ in, so two linked sets agree
in whole parts, and each part's content is a signature.

1. Documents with equal sets form one class; only classes are compared.
2. Signatures that several classes share make buckets, one for each set of
   members.  Large buckets are dealt out in blocks by a hash of the id, so no
   task gets an unbounded group.
3. Inside a bucket parity sketches, longer for larger sets, bound the
   difference of two sets from below and drop most pairs that only share a
   passage.  Each class is first checked, on the full sets, against the closest
   one before it in its block.  Then follow all other pairs of classes that are
   not connected yet, in the buckets that still hold several components.
4. Components follow from the links that the full sets confirm.

A document without words has an empty set and links with nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from . import words as W
from .components import connected_components
from .worker_memory import return_memory, small_batches

LEAST_SKETCH_BITS = 1024
BLOCK = 1000
MOST_PAIRS = 1 << 18  # held in memory before they are passed on
BAND_RATIO = 1.8  # wider bands need fewer signatures, of smaller parts
FILTER_BITS = 1 << 23

_SHAPES = "doc_id long, n_shingles long, set_key long, sketch binary, signatures array<long>"


def shingle_sets(texts: W.Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct n-gram hashes of every text, and the bounds of each text's set.

    ASCII letters count in lower case.  A text of fewer than `size` words has
    one n-gram, the whole sequence."""
    w = W.words(texts, lower=True)
    _, text, key = W.windows(w, size)
    count = np.diff(w.bounds)
    short = np.flatnonzero((count > 0) & (count < size))
    whole = np.zeros(len(short), np.uint64)
    for i in range(size - 1):
        use = count[short] > i
        whole[use] = W.mixed(whole[use] * np.uint64(31) + w.key[w.bounds[short[use]] + i] + np.uint64(size))
    text, key = np.concatenate((text, short)), np.concatenate((key, whole))
    order = np.lexsort((key, text))
    text, key = text[order], key[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    text, key = text[new], key[new]
    return key, np.searchsorted(text, np.arange(texts.count + 1))


def most_different(sizes: np.ndarray, percent: int) -> np.ndarray:
    """How many elements two linked sets may differ in, by the sum of their sizes."""
    return (100 - percent) * sizes // (100 + percent)


def band_edges(percent: int) -> np.ndarray:
    """Least set size of each band.  Neighbouring sizes that can link lie in the same band or in adjacent ones."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(max(edges[-1] + 1, -(-edges[-1] * 100 // percent), int(edges[-1] * BAND_RATIO)))
    return np.array(edges)


def part_signatures(key: np.ndarray, bounds: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Signatures of all sets in turn, and each one's set number.

    A set takes part in its own size band, and in the next one if a linked set
    can be that large.  All sets of a band share one partition of the domain,
    and each signs as many of its first parts as it can differ in from a linked
    set of the band, and `spare` + 1 more: at least `spare` + 1 of the parts that
    two linked sets both sign agree.  Empty parts say nothing and are left out,
    unless a set has more than `spare` of them, which is rare."""
    edges, n = band_edges(percent), np.diff(bounds)
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    for ahead in (0, 1):
        band = np.searchsorted(edges, n, "right") - 1 + ahead
        largest = n * 100 // percent
        use = np.flatnonzero((n > 0) & (most_different(n + largest, percent) > 0) & ((largest >= edges[band]) | (ahead == 0)))
        if not len(use):
            continue
        band, size = band[use], n[use]
        top = edges[band + 1] - 1
        differ = most_different(2 * top, percent)
        spare = 4 + differ // 5
        parts = differ + 1 + spare
        signed = most_different(size + np.minimum(top, largest[use]), percent) + 1 + spare
        first = np.cumsum(parts) - parts
        row = np.repeat(np.arange(len(use)), size)
        element = key[np.repeat(bounds[use] - (np.cumsum(size) - size), size) + np.arange(len(row))]
        place = first[row] + (((element >> np.uint64(32)) * parts[row].astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        # Elements are sorted, so their places are too.
        start = np.flatnonzero(np.diff(place, prepend=-1))
        content = np.zeros(int(parts.sum()), np.uint64)
        content[place[start]] = np.add.reduceat(W.mixed(element), start)
        full = np.zeros(len(content), bool)
        full[place[start]] = True
        owner = np.repeat(np.arange(len(use)), parts)
        part = np.arange(len(content)) - first[owner]
        among = part < signed[owner]
        empty = np.add.reduceat(among & ~full, first, dtype=np.int64)
        keep = among & (full | (empty > spare)[owner])
        sign = W.mixed(content + W.mixed((part * 64 + band[owner]).astype(np.uint64)))
        found.append((sign[keep], use[owner[keep]]))
    sign, owner = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(owner, kind="stable")
    return sign[order] >> np.uint64(20), owner[order]


def sketch_bits(n: np.ndarray) -> np.ndarray:
    """Sketch lengths that tell unrelated sets apart: at least half the set's size, a power of two."""
    return 1 << np.ceil(np.log2(np.maximum(n / 2, LEAST_SKETCH_BITS))).astype(np.int64)


def parity_sketches(key: np.ndarray, bounds: np.ndarray, bits: np.ndarray) -> list[bytes]:
    """For each set, the parity of its elements in each of `bits` cells (a power of two, at least 64).

    Two sets differ in at least as many elements as their sketches do in cells.
    Sketches of different lengths are compared after `folded`."""
    start = np.concatenate(([0], np.cumsum(bits)))
    text = np.repeat(np.arange(len(bits)), np.diff(bounds))
    cell = start[text] + (W.mixed(key) & (bits[text] - 1).astype(np.uint64)).astype(np.int64)
    odd = np.packbits((np.bincount(cell, minlength=int(start[-1])) & 1).astype(bool))
    return [odd[s:e].tobytes() for s, e in zip((start[:-1] // 8).tolist(), (start[1:] // 8).tolist())]


class Sketches:
    """Sketches of different lengths; a longer one is folded to the other's length before they are compared."""

    def __init__(self, sketches: list[bytes]):
        self.length = np.array(list(map(len, sketches)), np.int64)
        self.levels = {}
        for level in np.unique(self.length).tolist():
            rows = np.flatnonzero(self.length >= level)
            place = np.zeros(len(sketches), np.int64)
            place[rows] = np.arange(len(rows))
            self.levels[level] = place, np.stack([
                np.bitwise_xor.reduce(np.frombuffer(sketches[i], np.uint64).reshape(-1, level // 8), axis=0) for i in rows])

    def differences(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of rows, a lower bound of the number of elements in one set alone."""
        out, common = np.zeros(len(a), np.int64), np.minimum(self.length[a], self.length[b])
        for level, (place, bits) in self.levels.items():
            use = np.flatnonzero(common == level)
            for part in np.array_split(use, -(-len(use) * level // (1 << 24))) if len(use) else []:
                out[part] = np.bitwise_count(bits[place[a[part]]] ^ bits[place[b[part]]]).sum(1, dtype=np.int64)
        return out


def _shapes(docs: DataFrame, size: int, percent: int) -> DataFrame:
    def shape(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            for texts in W.slices(batch.column("text")):
                key, bounds = shingle_sets(texts, size)
                n = np.diff(bounds)
                total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(W.mixed(key), dtype=np.uint64)))
                whole = W.mixed(total[bounds[1:]] - total[bounds[:-1]] + n.astype(np.uint64)).view(np.int64)
                sign, owner = part_signatures(key, bounds, percent)
                lists = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(owner, np.arange(texts.count + 1)).astype(np.int32)), pa.array(sign.astype(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first, texts.count), pa.array(n), pa.array(whole, mask=n == 0),
                     pa.array(parity_sketches(key, bounds, sketch_bits(n)), pa.binary()), lists],
                    names=["doc_id", "n_shingles", "set_key", "sketch", "signatures"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(shape, _SHAPES)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in tables that never cut a group (columns signature and blocks) in two."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("signature", "blocks")]
        starts = np.flatnonzero((key[0] != key[0][-1]) | (key[1] != key[1][-1]))
        last = int(starts[-1]) + 1 if len(starts) else 0
        if last or rest and any(rest[-1].column(c)[-1] != batch.column(c)[0] for c in ("signature", "blocks")):
            yield pa.Table.from_batches([*rest, batch.slice(0, last)])
            rest = []
        rest.append(batch.slice(last))
    if rest:
        yield pa.Table.from_batches(rest)


def close_pairs(table: pa.Table, percent: int, nearest: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one group that may link and belong to different components, in parts of bounded size.

    With `nearest`, each row meets only the closest of the rows before it, so
    that a group of n copies gives n - 1 pairs at most."""
    group = np.cumsum(np.diff(table["signature"].to_numpy(), prepend=-1).astype(bool)
                      | np.diff(table["blocks"].to_numpy(), prepend=-1).astype(bool))
    component, n = table["component"].to_numpy(), table["n"].to_numpy()
    sketches = Sketches(table["sketch"].to_pylist())
    closest, partner = np.full(len(n), np.iinfo(np.int64).max), np.full(len(n), -1)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    gap = 1
    while gap < len(n):
        a = np.flatnonzero(group[gap:] == group[:-gap])
        if not len(a):
            break
        a = a[component[a] != component[a + gap]]
        b = a + gap
        most = most_different(n[a] + n[b], percent)
        near = abs(n[a] - n[b]) <= most
        a, b, most = a[near], b[near], most[near]
        distance = sketches.differences(a, b)
        near = distance <= (np.minimum(most, closest[b] - 1) if nearest else most)
        a, b = a[near], b[near]
        if nearest:
            closest[b], partner[b] = distance[near], a
        elif len(a):
            found.append((a, b))
            if sum(len(x) for x, _ in found) > MOST_PAIRS:
                yield tuple(np.concatenate(x) for x in zip(*found))
                found = []
        gap += 1
    if nearest:
        found = [(partner[partner >= 0], np.flatnonzero(partner >= 0))]
    if found:
        yield tuple(np.concatenate(x) for x in zip(*found))


def _candidates(members: DataFrame, percent: int, nearest: bool) -> DataFrame:
    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches):
            doc = table["doc"].to_numpy()
            for a, b in close_pairs(table, percent, nearest):
                pairs = np.minimum(doc[a], doc[b]), np.maximum(doc[a], doc[b])
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in pairs], names=["a", "b"])
        return_memory()

    return (members.repartition("signature", "blocks").sortWithinPartitions("signature", "blocks", "doc")
            .mapInArrow(pair, "a long, b long").distinct())


def _confirmed(docs: DataFrame, pairs: DataFrame, size: int, percent: int, store: Callable) -> DataFrame:
    """The pairs (a stored table) whose full sets reach the similarity.

    Sets are built again from the texts of the pairs' documents only; a bitmap
    of fixed size over hashed ids tells which texts those are."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc"))
    place = F.pmod(F.xxhash64("doc"), F.lit(FILTER_BITS))
    rows = (ids.select(place.alias("p")).groupBy(F.floor(F.col("p") / 32768).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.col("p") % 32768).alias("bits")).collect())  # FILTER_BITS bits at most
    bitmap = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for bucket, bits in rows:
        bitmap[bucket] = np.frombuffer(bits, np.uint8)
    bitmap = bitmap.ravel()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            p = batch.column("p").to_numpy()
            batch = batch.filter(pa.array((bitmap[p >> 3] >> (p & 7) & 1).astype(bool)))
            for texts in W.slices(batch.column("text")):
                key, bounds = shingle_sets(texts, size)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").slice(texts.first, texts.count),
                     pa.array([key[s:e].tobytes() for s, e in zip(bounds[:-1].tolist(), bounds[1:].tolist())], pa.binary())],
                    names=["doc", "elements"])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("x"), batch.column("y")):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.sort(np.concatenate((x, y)), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
        return_memory()

    sets = store(docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc"), "text")
                 .withColumn("p", place).mapInArrow(build, "doc long, elements binary"))
    return (pairs.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b").select("a", "b", "x", "y")
            .mapInArrow(check, "a long, b long"))


def link_documents(spark: SparkSession, docs: DataFrame, folder: str, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reachable by links) of every document.

    Documents (doc_id, text) link when 100 * intersection >= percent * union of
    their sets of `words`-word n-grams.  Null ids never link.  Intermediate
    tables are written below `folder`."""

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    def confirmed(pairs: DataFrame, turn: str) -> DataFrame:
        return store(_confirmed(docs, pairs, words, percent, lambda sets: store(sets, f"{turn}-sets")), f"{turn}-links")

    shapes = store(_shapes(docs, words, percent), "shapes")
    classes = (shapes.where("set_key is not null and doc_id is not null").groupBy("set_key")
               .agg(F.min("doc_id").alias("doc")))
    classes = store(classes, "classes")
    distinct = shapes.join(classes.select("set_key", F.col("doc").alias("doc_id")), ["set_key", "doc_id"], "left_semi")
    signed = distinct.select(F.explode("signatures").alias("signature"), F.col("doc_id").alias("doc")).repartition("signature")
    sketches = distinct.select(F.col("doc_id").alias("doc"), F.col("n_shingles").alias("n"), "sketch")

    # Signatures with the same members would give the same pairs; one of them is enough.
    shared = (signed.groupBy("signature")
              .agg(F.count("*").alias("size"), F.min("doc").alias("least"), F.bit_xor(F.xxhash64("doc")).alias("who"))
              .where("size > 1").groupBy("size", "least", "who").agg(F.min("signature").alias("signature"))
              .select("signature", F.ceil(F.col("size") / BLOCK).cast("int").alias("n_blocks")))
    buckets = store(signed.join(shared, "signature"), "buckets")

    # Each member of a large bucket meets two random blocks of it, which connects them all through the blocks they share.
    def block(seed: int) -> Column:
        return F.pmod(F.xxhash64("doc", F.lit(seed)), F.col("n_blocks")).cast("long")

    near = F.when(F.col("n_blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(F.array(block(0), F.col("n_blocks") + block(1)))
    members = buckets.select("signature", "doc", F.explode(near).alias("blocks")).join(sketches, "doc")
    first = store(_candidates(members.withColumn("component", F.col("doc")), percent, nearest=True), "first-pairs")
    links = confirmed(first, "first")
    found = store(connected_components(spark, links, f"{folder}/first-components"), "first-found").toDF("doc", "component")

    # What is left are buckets of several components; there all blocks meet in pairs.
    named = buckets.join(found, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    apart = named.groupBy("signature").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks").cast("long") - 1))
    members = (named.join(apart.select("signature"), "signature", "left_semi").withColumns({"own": block(0), "other": other})
               .select("signature", "doc", "component",
                       (F.greatest("own", "other") * F.col("n_blocks") + F.least("own", "other")).alias("blocks"))
               .join(sketches, "doc"))
    rest = store(_candidates(members, percent, nearest=False).join(first, ["a", "b"], "left_anti"), "rest-pairs")
    found = connected_components(spark, links.union(confirmed(rest, "rest")), f"{folder}/components").toDF("doc", "component")
    named = (classes.join(found, "doc", "left")
             .select("set_key", F.coalesce("component", "doc").alias("component_id")))
    return (shapes.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))
