"""Language identification with a bidirectional recurrent network over bytes.

Two gated recurrent units read every word from both ends and give each byte a
probability for each language; a document's probabilities are the mean over
all its bytes.  The network starts afresh at each word, so a word always gets
the same labels, and workers keep the sums of words they have met: the network
runs once for a repeated word, not once for each place it stands in.

Training is backpropagation through time in numpy on words of a bounded sample
of documents with a known language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import words as W
from .networks import Adam, sigmoid
from .word_table import WordTable

UNKNOWN = "und"
STEPS = 24  # longer words are read in pieces of so many bytes
SLOTS = 1 << 20


def byte_rows(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of at most STEPS bytes as rows of bytes, with ASCII letters in lower case, and their lengths."""
    size = end - start
    at = np.minimum(start[:, None] + np.arange(STEPS), max(0, len(data) - 1))
    return np.where(np.arange(STEPS) < size[:, None], W.LOWER_ASCII[data[at]], 0), size


class ByteTagger:
    """A gated recurrent unit for each direction and a softmax over languages at every byte."""

    def __init__(self, languages: list[str], units: int = 16, seed: int = 4):
        rng = np.random.default_rng(seed)
        self.languages, self.units = languages, units
        self.weights = []
        for _ in range(2):  # forwards, backwards: input by byte, recurrent gates, recurrent candidate
            self.weights += [rng.normal(0, 0.3, (256, 3 * units)), rng.normal(0, 0.25, (units, 2 * units)),
                             rng.normal(0, 0.25, (units, units))]
        self.weights += [rng.normal(0, 0.25, (2 * units, len(languages))), np.zeros(len(languages))]
        self.weights = [w.astype(np.float32) for w in self.weights]

    def _run(self, x: np.ndarray, direction: int) -> tuple[np.ndarray, list[tuple[np.ndarray, ...]]]:
        """States after each byte, [step, word, unit], and what the way back needs."""
        table, gates, candidate = self.weights[3 * direction:3 * direction + 3]
        n = self.units
        h, states, kept = np.zeros((x.shape[0], n), np.float32), [], []
        for step in range(x.shape[1]):
            a = table[x[:, step]]
            zr = sigmoid(a[:, :2 * n] + h @ gates)
            z, r = zr[:, :n], zr[:, n:]
            c = np.tanh(a[:, 2 * n:] + (r * h) @ candidate)
            kept.append((h, z, r, c))
            h = h + z * (c - h)
            states.append(h)
        return np.stack(states), kept

    @staticmethod
    def _turned(size: np.ndarray, steps: int) -> np.ndarray:
        """For each word, the byte order that reads it backwards; padding stays behind it."""
        step = np.arange(steps)
        return np.where(step < size[:, None], size[:, None] - 1 - step, step)

    def _forward(self, x: np.ndarray, size: np.ndarray) -> tuple:
        turn = self._turned(size, x.shape[1])
        ahead, kept_a = self._run(x, 0)
        back, kept_b = self._run(np.take_along_axis(x, turn, 1), 1)
        back = np.take_along_axis(back, turn.T[:, :, None], 0)
        both = np.concatenate((ahead, back), axis=2)
        logits = both @ self.weights[6] + self.weights[7]
        p = np.exp(logits - logits.max(2, keepdims=True))
        return p / p.sum(2, keepdims=True), both, turn, kept_a, kept_b

    def word_sums(self, x: np.ndarray, size: np.ndarray) -> np.ndarray:
        """For each word, the language probabilities summed over its bytes."""
        out = np.zeros((len(x), len(self.languages)), np.float32)
        order = np.argsort(size, kind="stable")
        for rows in np.array_split(order, -(-len(order) // 2048)) if len(order) else []:
            steps = int(size[rows[-1]])
            p = self._forward(x[rows, :steps], size[rows])[0]
            out[rows] = (p * (np.arange(steps)[:, None] < size[rows])[:, :, None]).sum(0)
        return out

    def _run_back(self, x: np.ndarray, direction: int, kept: list, grad: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time: gradients of one direction's weights."""
        table, gates, candidate = self.weights[3 * direction:3 * direction + 3]
        n = self.units
        d_table, d_gates, d_candidate = (np.zeros_like(w) for w in (table, gates, candidate))
        later = np.zeros_like(grad[0])
        for step in range(x.shape[1] - 1, -1, -1):
            h, z, r, c = kept[step]
            d = grad[step] + later
            d_c = d * z * (1 - c * c)
            d_rh = d_c @ candidate.T
            d_zr = np.concatenate((d * (c - h) * z * (1 - z), d_rh * h * r * (1 - r)), axis=1)
            later = d * (1 - z) + d_rh * r + d_zr @ gates.T
            d_gates += h.T @ d_zr
            d_candidate += (r * h).T @ d_c
            np.add.at(d_table, x[:, step], np.concatenate((d_zr, d_c), axis=1))
        return [d_table, d_gates, d_candidate]

    def fit(self, x: np.ndarray, size: np.ndarray, labels: np.ndarray, batches: int = 500, batch: int = 256,
            rate: float = 0.01, seed: int = 6) -> None:
        rng = np.random.default_rng(seed)
        adam = Adam(self.weights, rate)
        for k in range(batches):
            adam.rate = rate * (1 - k / batches)
            rows = rng.integers(0, len(x), batch)
            steps = int(size[rows].max())
            xs, n = x[rows, :steps], size[rows]
            p, both, turn, kept_a, kept_b = self._forward(xs, n)
            error = p.copy()
            error[:, np.arange(batch), labels[rows]] -= 1
            error *= (np.arange(steps)[:, None] < n)[:, :, None] / n.sum()
            grad = error @ self.weights[6].T
            turned = np.take_along_axis(grad[:, :, self.units:], turn.T[:, :, None], 0)
            adam.update([
                *self._run_back(xs, 0, kept_a, grad[:, :, :self.units]),
                *self._run_back(np.take_along_axis(xs, turn, 1), 1, kept_b, turned),
                np.einsum("sbi,sbo->io", both, error), error.sum((0, 1))])


def _cut(start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words as pieces of at most STEPS bytes: start, end and the number of the word."""
    pieces = -(-(end - start) // STEPS)
    word = np.repeat(np.arange(len(start)), pieces)
    start = start[word] + STEPS * (np.arange(len(word)) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    return start, np.minimum(start + STEPS, end[word]), word


class DocumentTagger:
    """Language probabilities of documents, with a table of the words met so far."""

    def __init__(self, network: ByteTagger, slots: int = SLOTS):
        self.network, self.table = network, WordTable(slots)
        self.sums = np.zeros((slots, len(network.languages)), np.float32)

    def probabilities(self, texts: W.Texts) -> np.ndarray:
        """One row per text; texts without words get zeros."""
        w = W.words(texts)
        slot, miss = self.table.find(w.key)
        sums = self.sums[slot]
        if len(miss):
            new, first, back = np.unique(w.key[miss], return_index=True, return_inverse=True)
            first = miss[first]
            start, end, word = _cut(w.start[first], w.end[first])
            found = np.zeros((len(new), sums.shape[1]), np.float32)
            np.add.at(found, word, self.network.word_sums(*byte_rows(texts.data, start, end)))
            sums[miss] = found[back]
            slot, which = self.table.add(new)
            self.sums[slot] = found[which]
        total = np.stack([W.per_text(c, w.bounds) for c in sums.T.astype(np.float64)], axis=1)
        return total / np.maximum(total.sum(1, keepdims=True), 1e-9)


def train_tagger(docs: DataFrame, sample: int = 4000, words: int = 200) -> ByteTagger | None:
    """Fit the network on documents (doc_id, text, lang) with a known language; None if there are none.

    At most `sample` documents are used, in the order of a hash of the id, and
    about `words` evenly spaced words of each."""
    known = docs.where("lang is not null and doc_id is not null")
    chosen = known.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in W.slices(batch.column("text")):
                w = W.words(texts)
                count = np.diff(w.bounds)
                text = np.repeat(np.arange(texts.count), count)
                step = np.maximum(1, count // words)[text]
                use = (np.arange(len(text)) - w.bounds[:-1][text]) % step == 0
                start, end, word = _cut(w.start[use], w.end[use])
                x, size = byte_rows(texts.data, start, end)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang").take(pa.array(texts.first + text[use][word])),
                     pa.array([r.tobytes() for r in x.astype(np.uint8)], pa.binary()), pa.array(size.astype(np.int32))],
                    names=["lang", "bytes", "size"])

    rows = (known.select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
            .join(F.broadcast(chosen), "doc_id").select("text", "lang")
            .mapInArrow(pick, "lang string, bytes binary, size int").toArrow())
    if not rows.num_rows:
        return None
    languages = sorted(pc.unique(rows["lang"]).to_pylist())
    labels = pc.index_in(rows["lang"], pa.array(languages)).to_numpy()
    x = np.frombuffer(b"".join(rows["bytes"].to_pylist()), np.uint8).reshape(-1, STEPS)
    # Spark returns rows in no fixed order; training on sorted ones gives the same network each time.
    order = np.lexsort((*x.T, labels))
    network = ByteTagger(languages)
    network.fit(x[order], rows["size"].to_numpy()[order].astype(np.int64), labels[order])
    return network


_taggers: dict[bytes, DocumentTagger] = {}


def _shared_tagger(network: ByteTagger) -> DocumentTagger:
    """One table per worker process; a new network replaces the old one's."""
    key = network.weights[0].tobytes()
    if key not in _taggers:
        _taggers.clear()
        _taggers[key] = DocumentTagger(network)
    return _taggers[key]


def identify_language(docs: DataFrame, network: ByteTagger | None) -> DataFrame:
    """All columns of `docs` with lang_pred and lang_score, the probability of that language.

    lang_pred is `und`, with score 0, for texts that are null or without a letter,
    and for all texts if there is no network.  Columns of these two names are
    replaced."""
    docs = docs.drop("lang_pred", "lang_score")
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    schema = docs.withColumns({"lang_pred": F.lit(""), "lang_score": F.lit(0.0)}).schema
    names = docs.columns

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = _shared_tagger(network)
        languages = pa.array(network.languages)
        for batch in batches:
            p = np.concatenate([tagger.probabilities(t) for t in W.slices(batch.column("text"))] or [np.zeros((0, 1))])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), languages.take(pa.array(p.argmax(1))), pa.array(p.max(1, initial=0))],
                names=[*names, "lang_pred", "lang_score"])

    tagged = docs.mapInArrow(tag, schema) if network else docs.withColumns(
        {"lang_pred": F.lit(UNKNOWN), "lang_score": F.lit(0.0)})
    return tagged.withColumns({"lang_pred": F.when(has_letter, F.col("lang_pred")).otherwise(UNKNOWN),
                               "lang_score": F.when(has_letter, F.col("lang_score")).otherwise(0.0)})
