"""Rule statistics of documents and an isolation forest over them.

Plain rules reject documents that are very short or mostly repeat themselves.
The forest rejects what the fixed rules do not name: it cuts the space of rule
statistics by random splits, and a document that few splits separate from the
rest is an anomaly.  The splits come from all documents, and how short a path
must be is calibrated on all labelled ones.

Null texts count as empty.  Words are runs of bytes other than ASCII white
space; statistics always cover the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarlake.session import stored

from . import words as W

WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_upper", "n_marks", "n_digits",
          "n_distinct", "n_chars"]
FEATURES = 8
PLACES = 4  # of anomaly scores
_COUNTED = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS)


def _table(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_SYMBOL = _table(b"#*$%&|<>")
_UPPER = _table(bytes(range(65, 91)))
_MARK = _table(b"!?;:()[]{}=_~^/\\\"'`@+")
_DIGIT = _table(b"0123456789")


def _distinct(text: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each (text, key) row: the number of its distinct pair, and how often each pair occurs."""
    _, back, many = np.unique(key ^ W.mixed(text.astype(np.uint64) + np.uint64(1)), return_inverse=True,
                              return_counts=True)
    return back, many


def statistics(texts: W.Texts) -> np.ndarray:
    """The counts named by COUNTS, one row per text."""
    data, bounds, n = texts.data, texts.bounds, texts.count
    w = W.words(texts)
    of_word = np.repeat(np.arange(n), np.diff(w.bounds))
    starts = W.code_point_starts(data)

    # Lines: spans between line feeds; a line counts if a word starts in it.
    start, end = W.spans(texts, data != 0x0A)
    key = W.span_keys(data, start, end)
    full = np.searchsorted(w.start, end) > np.searchsorted(w.start, start)
    line_text = np.searchsorted(bounds, start[full], "right") - 1
    back, many = _distinct(line_text, key[full])
    first = np.zeros(len(many), np.int64)
    first[back[::-1]] = line_text[::-1]
    dup_lines = np.bincount(first, many - 1, minlength=n).astype(np.int64) if len(many) else np.zeros(n, np.int64)

    at, text, key = W.windows(w, WINDOW)
    back, many = _distinct(text, key)
    again = at[many[back] > 1] if len(many) else at
    cover = np.zeros(len(w.key) + 1, np.int64)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + WINDOW, -1)
    repeated = np.cumsum(cover)[:-1] > 0

    back, many = _distinct(of_word, w.key)
    owner = np.zeros(len(many), np.int64)
    owner[back] = of_word
    return np.stack([
        np.diff(w.bounds),
        W.per_text(starts & ~W.IS_SPACE[data], bounds),
        W.per_text(_SYMBOL[data], bounds),
        dup_lines,
        W.per_text(repeated, w.bounds),
        W.per_text(_UPPER[data], bounds),
        W.per_text(_MARK[data], bounds),
        W.per_text(_DIGIT[data], bounds),
        np.bincount(owner, minlength=n),
        W.per_text(starts, bounds),
    ], axis=1)


def features(counts: np.ndarray) -> np.ndarray:
    """Shares that do not grow with the text's length."""
    c = dict(zip(COUNTS, counts.T.astype(np.float64)))
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    return np.stack([
        c["word_chars"] / words, c["n_symbols"] / chars, c["n_repeat_words"] / words, c["n_dup_lines"] / words,
        c["n_upper"] / chars, c["n_marks"] / chars, c["n_digits"] / chars,
        c["n_distinct"] / words * np.log1p(c["n_words"]),
    ], axis=1)


def _expected_path(n: np.ndarray) -> np.ndarray:
    """Mean path length of an unsuccessful search among n rows."""
    n = np.maximum(n, 1).astype(np.float64)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, n - 1)


class Ranges(NamedTuple):
    """What a forest has to know of its newest nodes: how many rows each holds, and where they lie."""

    node: np.ndarray  # tree * width + number in the tree
    count: np.ndarray
    low: np.ndarray
    high: np.ndarray


class IsolationForest:
    """Random splits between the least and greatest value of a node's rows; short paths mean anomalies.

    Trees are heaps in flat arrays and grow by a level at a time, from the
    ranges of their newest nodes, so the rows may lie anywhere.  Every row goes
    to at least one tree, and to more if trees would have under `least` rows.
    The rows of larger trees weigh less, so that every tree weighs as much as
    `least` rows: anomalies of one kind then don't hide each other by their number."""

    def __init__(self, rows: np.ndarray | None = None, count: int = 0, trees: int = 128, least: int = 128, seed: int = 7):
        count = count if rows is None else len(rows)
        self.each = int(min(trees, max(1, -(-trees * least // max(1, count)))))
        size = max(1, self.each * count // trees)
        self.weight = min(1.0, least / size)
        self.depth = max(1, int(np.ceil(np.log2(max(2, min(size, least))))))
        self.trees, self.width, self.level, self.seed = trees, 2 ** (self.depth + 1), 0, seed
        self.feature = np.zeros((trees, self.width), np.int64)
        self.cut = np.full(self.feature.shape, np.inf)
        self.path = np.zeros(self.feature.shape)
        self.done = np.zeros(self.feature.shape, bool)
        self.scale = float(_expected_path(np.array([min(size, least)]))[0]) or 1.0
        if rows is not None:
            while self.level <= self.depth:
                self.grow(self.ranges(rows, np.arange(count).astype(np.uint64)))

    def ranges(self, rows: np.ndarray, keys: np.ndarray) -> Ranges:
        """Ranges of the newest nodes over these rows; a row's key decides on its trees."""
        start, step = W.mixed(keys + np.uint64(1)), W.mixed(keys + np.uint64(2)) | np.uint64(1)
        tree = (start[:, None] + step[:, None] * np.arange(self.each, dtype=np.uint64)) >> np.uint64(20)
        tree = (tree % np.uint64(self.trees)).astype(np.int64).ravel()
        rows = np.repeat(rows, self.each, axis=0)
        at, node = np.arange(len(rows)), np.ones(len(rows), np.int64)
        for _ in range(self.level):
            node = 2 * node + (rows[at, self.feature[tree, node]] > self.cut[tree, node])
        open_ = ~self.done[tree, node]
        node, rows = (tree * self.width + node)[open_], rows[open_]
        order = np.argsort(node, kind="stable")
        node, rows = node[order], rows[order]
        first = np.flatnonzero(np.diff(node, prepend=-1))
        if not len(first):
            return Ranges(node, node, rows, rows)
        return Ranges(node[first], np.diff(first, append=len(node)), np.minimum.reduceat(rows, first), np.maximum.reduceat(rows, first))

    def grow(self, r: Ranges) -> None:
        """Split the newest nodes, or end them as leaves."""
        rng = np.random.default_rng((self.seed, self.level))
        pick, share = rng.random((2, self.trees * self.width))
        for at, count, low, high in zip(r.node.tolist(), (r.count * self.weight).tolist(), r.low, r.high):
            t, node = divmod(at, self.width)
            wide = np.flatnonzero(high > low)
            if self.level < self.depth and count > 1 and len(wide):
                k = wide[int(pick[at] * len(wide))]
                self.feature[t, node], self.cut[t, node] = k, low[k] + share[at] * (high[k] - low[k])
                continue
            # Rows pass on through the left children of a leaf, which all carry its path length.
            length = self.level + _expected_path(np.array([count]))[0]
            while node < self.width:
                self.path[t, node], self.done[t, node] = length, True
                node *= 2
        self.level += 1

    def score(self, rows: np.ndarray) -> np.ndarray:
        """0 to 1; the more anomalous, the higher."""
        total, at = np.zeros(len(rows)), np.arange(len(rows))
        for feature, cut, path in zip(self.feature, self.cut, self.path):
            node = np.ones(len(rows), np.int64)
            for _ in range(self.depth):
                node = 2 * node + (rows[at, feature[node]] > cut[node])
            total += path[node]
        return np.round(2 ** (-total / len(self.feature) / self.scale), PLACES)


def calibrated_threshold(score: np.ndarray, good: np.ndarray, keep: float, count: np.ndarray | None = None) -> float:
    """The score above which documents go.

    It parts good from bad rows best (true minus false positive rate) among
    the thresholds that keep at least the share `keep` of the good rows.
    Without rows of both kinds nothing is rejected.  `count` says how many
    rows each entry stands for."""
    if good.all() or not good.any():
        return float("inf")
    count = np.ones(len(score), np.int64) if count is None else count
    options, place = np.unique(score, return_inverse=True)
    kept_good, kept_bad = (np.cumsum(np.bincount(place, count * kind, len(options))) for kind in (good, ~good))
    gain = kept_good / kept_good[-1] - kept_bad / kept_bad[-1]
    return float(options[int(np.argmax(np.where(kept_good >= keep * kept_good[-1], gain, -np.inf)))])


def _counted(docs: DataFrame) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in W.slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first, texts.count)] + [pa.array(c) for c in statistics(texts).T],
                    names=["doc_id", *COUNTS])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, _COUNTED)


def _counts(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([batch.column(c).to_numpy() for c in COUNTS], axis=1)


def fit_forest(counted: DataFrame) -> IsolationForest:
    """A forest over all rows of `counted`; each level of its trees is a pass over them."""
    forest = IsolationForest(count=counted.count())
    low, high = ([f"{side}{i}" for i in range(FEATURES)] for side in ("low", "high"))
    schema = "node long, count long, " + ", ".join(f"{c} double" for c in low + high)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = forest.trees * forest.width
        count, least, most = np.zeros(size, np.int64), np.full((size, FEATURES), np.inf), np.full((size, FEATURES), -np.inf)
        for batch in batches:
            counts = _counts(batch)
            key = batch.column("doc_id").fill_null(-1).to_numpy().astype(np.uint64)
            for c in counts.T:
                key = W.mixed(key ^ c.astype(np.uint64))
            r = forest.ranges(features(counts), key)
            count[r.node] += r.count
            least[r.node], most[r.node] = np.minimum(least[r.node], r.low), np.maximum(most[r.node], r.high)
        node = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(node), pa.array(count[node]), *map(pa.array, least[node].T),
                                          *map(pa.array, most[node].T)], names=["node", "count", *low, *high])

    while forest.level <= forest.depth:
        rows = (counted.mapInArrow(measure, schema).groupBy("node")
                .agg(F.sum("count").alias("count"), *[F.min(c).alias(c) for c in low], *[F.max(c).alias(c) for c in high])
                .toArrow())  # at most one row for each node of the level
        forest.grow(Ranges(rows["node"].to_numpy(), rows["count"].to_numpy(),
                           *(np.stack([rows[c].to_numpy() for c in side], axis=1) for side in (low, high))))
    return forest


def apply_quality_rules(docs: DataFrame, labels: DataFrame, keep: float = 0.99, least_words: int = 20,
                        most_repeated: int = 30) -> DataFrame:
    """Statistics and verdicts for every document.

    `docs` has doc_id and text, `labels` doc_id and quality (1 good, 0 bad).
    The forest comes from all documents and its threshold from all labelled
    ones; of several labels for one id the smallest counts.  base_failed: under
    `least_words` words, or over `most_repeated` per cent of the words lie in
    windows of eight words that the text holds twice.  kept: false if
    base_failed or if the forest finds an anomaly.  Without labelled rows the
    plain rules decide alone."""
    counted = stored(_counted(docs), "rule-statistics")
    forest = fit_forest(counted)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(batch.column(c) for c in COUNTS[:5]), pa.array(forest.score(features(_counts(batch))))],
                names=["doc_id", *COUNTS[:5], "anomaly_score"])

    judged = stored(counted.mapInArrow(judge, "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS[:5])
                                       + ", anomaly_score double"), "anomaly-scores")
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg(F.min("quality").alias("label"))
    table = judged.join(known, "doc_id").groupBy("anomaly_score", "label").count().toArrow()  # scores have few places
    threshold = calibrated_threshold(table["anomaly_score"].to_numpy(), table["label"].to_numpy() == 1, keep,
                                     table["count"].to_numpy())

    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return (judged.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("anomaly_score") <= threshold)))
