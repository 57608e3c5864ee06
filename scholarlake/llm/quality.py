"""Quality scores from random-indexing word vectors and a two-layer network.

Random indexing gives every word a sparse random vector and adds to it the
vectors of its neighbours all over the corpus, so words used alike get alike
vectors.  The neighbour sums are whole numbers added up by Spark over all
documents.  A document is the mean of its words' vectors, the mean product of
neighbouring ones (which shows repetition) and its length.  A network trained
in numpy on labelled documents turns that into a probability, and a
temperature fitted on rows kept aside makes the probability match frequencies.

Null texts count as empty and are scored too: all their inputs are zero.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import words as W
from .networks import Adam, sigmoid
from .samples import labelled_sample

DIMS = 32
BUCKETS = 1 << 14


def _index_vectors() -> list[np.ndarray]:
    """Sparse random vectors for a word's hash, its ending, and its first character with its length."""
    rng = np.random.default_rng(42)
    return [rng.choice([-1, 0, 0, 1], (n, DIMS)).astype(np.int8) for n in (BUCKETS, 1 << 10, 1 << 9)]


_INDEX = _index_vectors()


def _parts(texts: W.Texts, w: W.Words) -> list[np.ndarray]:
    data = texts.data
    last = data[w.end - 1].astype(np.int64)
    before = np.where(w.end - w.start > 1, data[np.maximum(w.end - 2, 0)], 0).astype(np.int64)
    head = data[w.start].astype(np.int64) // 16 * 32 + np.minimum(w.end - w.start, 31)
    return [(w.key >> np.uint64(50)).astype(np.int64), (last * 31 + before) % len(_INDEX[1]), head]


def neighbour_sums(docs: DataFrame) -> np.ndarray:
    """For each word bucket, the summed random vectors of the words beside it, over all documents."""
    columns = [f"d{i}" for i in range(DIMS)]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BUCKETS, DIMS), np.int64)
        for batch in batches:
            for texts in W.slices(batch.column("text")):
                w = W.words(texts)
                bucket = _parts(texts, w)[0].astype(np.uint16)
                if not len(bucket):
                    continue
                own = _INDEX[0][bucket]
                starts = w.bounds[:-1][np.diff(w.bounds) > 0]
                before = np.roll(own, 1, axis=0)
                before[starts] = 0
                after = np.roll(own, -1, axis=0)
                after[starts - 1] = 0  # the word before a text's first one ends its own text
                order = np.argsort(bucket, kind="stable")
                word = bucket[order]
                first = np.flatnonzero(np.diff(word.astype(np.int32), prepend=-1))
                total[word[first]] += np.add.reduceat((before + after)[order], first, axis=0, dtype=np.int32)
        used = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(used)] + [pa.array(c) for c in total[used].T],
                                         names=["bucket", *columns])

    rows = (docs.select("text").mapInArrow(add, "bucket long, " + ", ".join(f"{c} long" for c in columns))
            .groupBy("bucket").agg(*[F.sum(c).alias(c) for c in columns]).toArrow())  # at most BUCKETS rows
    out = np.zeros((BUCKETS, DIMS), np.int64)
    out[rows["bucket"].to_numpy()] = np.stack([rows[c].to_numpy() for c in columns], axis=1)
    return out


class WordVectors:
    """Index vector plus neighbour direction for each word bucket."""

    def __init__(self, sums: np.ndarray):
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        self.tables = [t.astype(np.float32) for t in _INDEX]
        self.tables[0] = self.tables[0] + (4 * sums / np.maximum(size, 1)).astype(np.float32)

    def pooled(self, texts: W.Texts) -> np.ndarray:
        """One row per text: mean vector, mean product of neighbours, logarithm of the word count."""
        w = W.words(texts)
        count = np.diff(w.bounds)
        out = np.zeros((texts.count, 2 * DIMS + 1), np.float32)
        out[:, -1] = np.log1p(count)
        full = np.flatnonzero(count)
        if len(full):
            parts = _parts(texts, w)
            vectors = self.tables[0][parts[0]]
            first, n = w.bounds[:-1][full], count[full, None]
            ends = (first + count[full]).tolist()
            mean = np.stack([vectors[s:e].sum(0) for s, e in zip(first.tolist(), ends)])
            text = np.repeat(np.arange(len(full)), count[full])
            for table, part in zip(self.tables[1:], parts[1:]):
                many = np.bincount(text * len(table) + part, minlength=len(full) * len(table))
                mean += many.reshape(len(full), -1).astype(np.float32) @ table
            vectors[1:] *= vectors[:-1].copy()
            vectors[first] = 0
            out[full, :DIMS] = mean / n
            out[full, DIMS:-1] = np.stack([vectors[s:e].sum(0) for s, e in zip(first.tolist(), ends)]) / n
        return out


class QualityNetwork:
    """Standardised inputs, one hidden layer, logistic output with a fitted temperature."""

    def __init__(self, rows: np.ndarray, labels: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 9):
        rng = np.random.default_rng(seed)
        rows = rows.astype(np.float64)
        self.mean, self.scale = rows.mean(0), rows.std(0) + 1e-3
        self.weights = [rng.normal(0, 1 / np.sqrt(rows.shape[1]), (rows.shape[1], hidden)), np.zeros(hidden),
                        rng.normal(0, 1 / np.sqrt(hidden), hidden), np.zeros(1)]
        self.temperature = 1.0
        aside = rng.random(len(rows)) < 0.2
        x, y = (rows[~aside] - self.mean) / self.scale, labels[~aside]
        adam = Adam(self.weights, 0.003)
        for _ in range(epochs):
            for batch in np.array_split(rng.permutation(len(x)), max(1, len(x) // 64)):
                if len(batch):
                    adam.update(self._gradients(x[batch], y[batch]))
        self.temperature = self._fitted_temperature(self._logits(rows[aside]), labels[aside])

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        w1, b1, w2, b2 = self.weights
        h = np.tanh(x @ w1 + b1)
        error = (sigmoid(h @ w2 + b2) - y) / len(y)
        back = error[:, None] * w2 * (1 - h * h)
        return [x.T @ back + 1e-4 * w1, back.sum(0), h.T @ error + 1e-4 * w2, error.sum(keepdims=True)]

    def _logits(self, rows: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.weights
        return np.tanh((rows - self.mean) / self.scale @ w1 + b1) @ w2 + b2

    @staticmethod
    def _fitted_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
        """The temperature with the least log loss; 1 without rows of both kinds."""
        if not len(labels) or labels.min() == labels.max():
            return 1.0
        options = np.geomspace(0.25, 8, 41)
        loss = [np.logaddexp(0, np.where(labels > 0, -logits, logits) / t).mean() for t in options]
        return float(options[int(np.argmin(loss))])

    def score(self, rows: np.ndarray) -> np.ndarray:
        return sigmoid(self._logits(rows.astype(np.float64)) / self.temperature)


def score_quality(docs: DataFrame, labels: DataFrame, sample: int = 12_000, threshold: float = 0.3) -> DataFrame:
    """doc_id, score (probability of label 1) and predicted (1 from `threshold` on) of every document.

    `labels` has doc_id and quality; the network is fitted on at most `sample`
    of its rows, so leave out those meant for testing.  The word vectors come
    from all texts.  Without labelled rows every score is 0.5."""
    vectors = WordVectors(neighbour_sums(docs))

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in W.slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label").slice(texts.first, texts.count),
                     pa.array([r.tobytes() for r in vectors.pooled(texts)], pa.binary())], names=["label", "inputs"])

    known = (labelled_sample(docs, labels, "quality", sample).select("text", F.col("label").cast("int"))
             .mapInArrow(pool, "label int, inputs binary").toArrow()
             .sort_by([("inputs", "ascending"), ("label", "ascending")]))  # the same network for any order of the rows
    network = None
    if known.num_rows:
        rows = np.frombuffer(b"".join(known["inputs"].to_pylist()), np.float32).reshape(known.num_rows, -1)
        network = QualityNetwork(rows, known["label"].to_numpy().astype(np.float64))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in W.slices(batch.column("text")):
                p = network.score(vectors.pooled(texts)) if network else np.full(texts.count, 0.5)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first, texts.count), pa.array(p),
                     pa.array((p >= threshold).astype(np.int32))], names=["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double, predicted int")
