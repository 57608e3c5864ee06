"""Secrets in texts: fixed patterns, and a character convolutional network for what they miss.

Patterns find named assignments, cloud access keys and long hexadecimal
strings.  The network looks at every other candidate together with the text
around it: unbroken runs of key characters, and what a pattern finding leaves of
one, if they are not just words (letters in one case or capitalised, also joined
by hyphens and the like).  It is
trained in numpy on labelled findings: the pattern findings and plain candidates
of all documents, a part of them in each task, and generated keys and harmless
codes, so that a small corpus will do.  Its threshold is the highest one that
still finds the demanded share of the secrets kept aside for calibration.

Null texts count as empty.  Positions are code points, ends exclusive.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from copy import deepcopy

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarlake.session import stored

from . import words as W
from .networks import Adam, sigmoid
from .worker_memory import return_memory

KINDS = ["assign", "access", "hex", "model"]
_ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", re.I)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_KEYWORDS = [b"password", b"passwd", b"secret", b"token", b"apikey", b"api_key"]
LEAST_CANDIDATE = 8
_WORDS = re.compile(rb"[+/_=-]*(?:(?:[A-Z]?[a-z]+|[A-Z]+)(?:[+/_=-]+|$))*")

_KEY_CHARS = np.zeros(256, bool)
_KEY_CHARS[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-")] = True
_HEX = np.zeros(256, bool)
_HEX[list(b"0123456789abcdef")] = True
# Bytes around a candidate as the network sees them: apart from the candidate's own, which are all ASCII.
_AROUND = bytes(0x80 | min(c, 0x7F) for c in range(256))

_VALUE = re.compile(rb"[A-Za-z0-9+/_.=-]+$")

BEFORE, INSIDE, AFTER = 24, 64, 8
WIDTH = BEFORE + INSIDE + AFTER
STEPS = 200  # updates that a part of the findings gives the network in one turn

Span = tuple[int, int, int]  # byte start, byte end, index into KINDS


def base_spans(texts: W.Texts) -> dict[int, list[Span]]:
    """Findings of the patterns by text, ordered by start and kind; positions are bytes of the text."""
    found: dict[int, list[Span]] = {}
    start, end = W.spans(texts, _HEX[texts.data])
    for s, e in zip(*(x[end - start >= 32].tolist() for x in (start, end))):
        i = int(np.searchsorted(texts.bounds, s, "right")) - 1
        found.setdefault(i, []).append((s - int(texts.bounds[i]), e - int(texts.bounds[i]), 2))
    for pattern, kind, group, least, marks, data in (
            (_ASSIGN, 0, 2, 8, _KEYWORDS, W.LOWER_ASCII[texts.data].tobytes()),
            (_ACCESS, 1, 0, 16, [b"AKIA"], texts.data.tobytes())):
        for i in _texts_with(marks, data, texts.bounds):
            for m in pattern.finditer(texts.text(i)):
                if len(m[group]) >= least:
                    found.setdefault(i, []).append((m.start(), m.end(), kind))
    return {i: sorted(x, key=lambda y: (y[0], y[2])) for i, x in found.items()}


def _texts_with(marks: list[bytes], data: bytes, bounds: np.ndarray) -> list[int]:
    """Numbers of the texts that hold one of the marks."""
    found = set()
    for mark in marks:
        at = data.find(mark)
        while at >= 0:
            i = int(np.searchsorted(bounds, at, "right")) - 1
            if at + len(mark) <= bounds[i + 1]:
                found.add(i)
                at = data.find(mark, int(bounds[i + 1]))
            else:
                at = data.find(mark, at + 1)
    return sorted(found)


def candidates(texts: W.Texts, found: dict[int, list[Span]]) -> dict[int, list[tuple[int, int]]]:
    """What the network has to judge in each text, in bytes: runs of key characters without the findings in them."""
    start, end = W.spans(texts, _KEY_CHARS[texts.data])
    long = end - start >= LEAST_CANDIDATE
    start, end = start[long], end[long]
    owner = np.searchsorted(texts.bounds, start, "right") - 1
    data = texts.data.tobytes()
    out: dict[int, list[tuple[int, int]]] = {}
    for i, s, e in zip(owner.tolist(), start.tolist(), end.tolist()):
        if _WORDS.fullmatch(data, s, e):
            continue
        shift = int(texts.bounds[i])
        for a, b in _left_over(s - shift, e - shift, found.get(i, [])):
            if b - a >= LEAST_CANDIDATE and not _WORDS.fullmatch(data, a + shift, b + shift):
                out.setdefault(i, []).append((a, b))
    return out


def _left_over(start: int, end: int, found: list[Span]) -> Iterator[tuple[int, int]]:
    """The parts of a run outside the findings, which are ordered by start."""
    for s, e, _ in found:
        if e > start and s < end:
            if s > start:
                yield start, s
            start = max(start, e)
    if start < end:
        yield start, end


def views(text: bytes, start: int, end: int) -> list[bytes]:
    """The candidate with its surroundings, in windows of fixed width; long candidates have several."""
    near = max(0, start - BEFORE)
    seen = text[near:start].translate(_AROUND) + text[start:end] + text[end:end + AFTER].translate(_AROUND)
    seen = seen.rjust(len(seen) + BEFORE - (start - near), b"\x80")
    return [seen[i:i + WIDTH].ljust(WIDTH, b"\x80") for i in range(0, end - start, INSIDE)]


class CharNetwork:
    """Byte embedding, one convolution with rectified filters, maximum over the window, logistic output."""

    def __init__(self, filters: int = 24, size: int = 5, dims: int = 8, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.size = size
        self.weights = [rng.normal(0, 0.3, (256, dims)), rng.normal(0, 0.2, (size * dims, filters)), np.zeros(filters),
                        rng.normal(0, 0.2, filters), np.zeros(1)]
        self.threshold = 0.5

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, ...]:
        embed, conv, bias, out, shift = self.weights
        e = embed[x]
        near = np.lib.stride_tricks.sliding_window_view(e, self.size, axis=1).transpose(0, 1, 3, 2)
        near = near.reshape(len(x), -1, conv.shape[0])
        act = near @ conv + bias
        at = act.argmax(1)
        top = np.maximum(np.take_along_axis(act, at[:, None], 1)[:, 0], 0)
        return near, at, top, sigmoid(top @ out + shift)

    def score(self, windows: list[bytes]) -> np.ndarray:
        x = np.frombuffer(b"".join(windows), np.uint8).reshape(-1, WIDTH)
        return np.concatenate([self._forward(x[i:i + 512])[3] for i in range(0, len(x), 512)] or [np.zeros(0)])

    def fit(self, windows: list[bytes], labels: np.ndarray, epochs: int = 12, rate: float = 0.01, seed: int = 5,
            weight: np.ndarray | None = None) -> None:
        weight = np.ones(len(windows)) if weight is None else weight
        x = np.frombuffer(b"".join(windows), np.uint8).reshape(-1, WIDTH)
        rng = np.random.default_rng(seed)
        adam = Adam(self.weights, rate)
        for _ in range(epochs):
            order = rng.permutation(len(x))
            for batch in np.array_split(order, max(1, len(x) // 64)):
                near, at, top, p = self._forward(x[batch])
                error = weight[batch] * (p - labels[batch]) / len(batch)
                back = error[:, None] * self.weights[3] * (top > 0)
                rows = np.arange(len(batch))[:, None]
                picked = near[rows, at]  # row, filter, inputs of the filter's strongest place
                inputs = (back[:, :, None] * self.weights[1].T).reshape(len(batch), -1, self.size, self.weights[0].shape[1])
                embed = np.zeros_like(self.weights[0])
                np.add.at(embed, x[batch][rows[:, :, None], at[:, :, None] + np.arange(self.size)], inputs)
                grads = [embed, np.einsum("nf,nfi->if", back, picked), back.sum(0), top.T @ error, error.sum(keepdims=True)]
                adam.update(grads)


_SYLLABLES = ("al an ar ble by com con de ed el ele en er es form get id in ing ion is it list ment name ness on or out pre "
              "re script se set str ter th time tion un ver").split()


def generated_findings(count: int, seed: int = 11) -> tuple[list[bytes], list[int]]:
    """Made-up labelled windows: random keys as they stand in settings, and harmless codes as they stand in prose."""
    rng = np.random.default_rng(seed)
    pick = lambda chars, n: "".join(rng.choice(list(chars), n))
    lower, upper, digit = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789"

    def spoken(n: int) -> str:
        """The first letters of syllables in a row, which look like words."""
        return "".join(rng.choice(_SYLLABLES, n))[:n]

    out, labels = [], []
    for i in range(count):
        n = int(rng.integers(12, 60))
        prose = " ".join(spoken(int(rng.integers(2, 9))) for _ in range(8))
        if i % 2:
            key = pick([digit + "abcdef", digit + "ABCDEF", digit + lower + upper, digit + lower + upper + "+/",
                        lower + upper][i // 2 % 5], n)
            lead = ['key = "', "Bearer ", "auth: ", "", "secret=", "credential '", "AKIA" + pick(upper + digit, 16) + "/",
                    "AKIA" + pick(upper + digit, 16)][int(rng.integers(8))]
        else:
            word = spoken(7)
            key = [pick(digit, int(rng.integers(8, 20))), f"{word}-{word}-{pick(digit, 4)}",
                   f"20{pick(digit, 2)}-{pick(digit, 2)}-{pick(digit, 2)}", f"/{word}/{spoken(5)}/{pick(digit, 3)}",
                   f"{word}_{spoken(8)}{pick(digit, 1)}", "=" * 12 + pick(digit, 4), word + spoken(6).capitalize(),
                   f"{word.capitalize()}{pick(digit, 2)}", f"{pick(digit, 3)}-{pick(digit, 3)}-{pick(digit, 4)}",
                   word + spoken(5).capitalize() + spoken(4).capitalize()][i // 2 % 10]
            lead = ["no. ", "see ", "", "https:/", "id "][int(rng.integers(5))]
        before = f"{prose} {lead}".encode()
        text = before + key.encode() + f"{['', chr(34), ',', '.'][int(rng.integers(4))]} {prose}".encode()
        out.append(views(text, len(before), len(before) + len(key))[0])
        labels.append(i % 2)
    return out, labels


def labelled_windows(docs: DataFrame, each: int = 20) -> DataFrame:
    """view, label and weight of every pattern finding (1) and every plain candidate (0) in the documents.

    Equal windows count once.  Those of a document with over `each` of a label
    weigh as much as `each` together, so that none dominates."""

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in W.slices(batch.column("text")):
                rows = []
                base = base_spans(texts)
                plain = candidates(texts, base)
                for i in base.keys() | plain.keys():
                    text = texts.text(i)
                    # An assigned value starts after its name, so the network sees the key and not the pattern.
                    keys = [(max(s, e - len(_VALUE.search(text[s:e])[0])), e) for s, e, _ in base.get(i, [])]
                    edges = {x for s, e, _ in base.get(i, []) for x in (s, e)}  # the rest of a broken key is no plain candidate
                    codes = [(s, e) for s, e in plain.get(i, []) if s not in edges and e not in edges]
                    for spans, kind in ((keys, 1), (codes, 0)):
                        seen = [v for s, e in spans for v in views(text, s, e)]
                        rows += [{"view": v, "label": kind, "weight": min(1.0, each / len(seen))} for v in seen]
                yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(
                    [("view", pa.binary()), ("label", pa.int32()), ("weight", pa.float64())]))

    return (docs.select("text").mapInArrow(label, "view binary, label int, weight double")
            .groupBy("view", "label").agg(F.max("weight").alias("weight")))


def fit_on_all(network: CharNetwork, rows: DataFrame, made: tuple[list[bytes], np.ndarray], turns: int, part: int) -> CharNetwork:
    """The network fitted further on all `rows` of labelled windows.

    In each turn every part of about `part` rows fits a copy, with the generated
    findings `made` among its rows, and the mean of the copies is the next network."""
    parts = -(-rows.count() // part)
    shapes = [w.shape for w in network.weights]
    ends = np.cumsum([w.size for w in network.weights])[:-1]

    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by([("view", "ascending"), ("label", "ascending")])
        windows = table["view"].to_pylist() + made[0]
        labels = np.concatenate((table["label"].to_numpy(), made[1])).astype(np.float64)
        weight = np.concatenate((table["weight"].to_numpy(), np.ones(len(made[0]))))
        copy = deepcopy(network)
        copy.fit(windows, labels, epochs=max(1, STEPS * 64 // len(windows)), weight=weight)
        # Multiples of a power of two add up exactly, in whatever order the copies come.
        flat = np.rint(np.concatenate([w.ravel() for w in copy.weights]) * 2.0**30) / 2.0**30
        return pa.table({"place": np.arange(len(flat)), "value": flat})

    for _ in range(turns if parts else 0):
        mean = (rows.groupBy(F.pmod(F.xxhash64("view"), F.lit(parts)).alias("part")).applyInArrow(fit, "place long, value double")
                .groupBy("place").agg(F.avg("value").alias("value")).toArrow().sort_by("place"))
        network = CharNetwork()
        network.weights = [w.reshape(s).copy() for w, s in zip(np.split(mean["value"].to_numpy(), ends), shapes)]
    return network


def scored(rows: DataFrame, network: CharNetwork) -> DataFrame:
    """Labelled windows with the network's score."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("score", pa.array(network.score(batch.column("view").to_pylist())))

    return rows.mapInArrow(score, "view binary, label int, weight double, score double")


def train_network(docs: DataFrame, made: int = 3000, recall: float = 0.95, part: int = 20_000) -> CharNetwork:
    """Fit the network on the findings in all documents and `made` generated ones.

    No pattern vouches for a plain candidate, so those that a first network,
    fitted on the certain labels, takes for secrets are left out.  A fifth of
    the findings is kept aside to set the threshold."""
    rows = stored(labelled_windows(docs), "secret-labels")
    aside = F.pmod(F.xxhash64("view", F.lit("aside")), F.lit(5)) == 0
    secrets, plain = (rows.where(F.col("label") == kind) for kind in (1, 0))
    windows, labels = generated_findings(made)
    labels, kept = np.array(labels, np.float64), np.random.default_rng(1).random(made) < 0.2
    known = [w for w, k in zip(windows, kept) if not k], labels[~kept]
    network = CharNetwork()
    network.fit(*known, epochs=6)
    network = fit_on_all(network, secrets.where(~aside), known, 1, part)
    sure = stored(scored(plain.where(~aside), network).where("score < 0.9").drop("score").union(secrets.where(~aside)), "sure-labels")
    network = fit_on_all(network, sure, known, 3, part)

    # Scores have few places, so there are few rows however many findings.
    found = (scored(secrets.where(aside), network).groupBy((F.floor(F.col("score") * 10_000) / 10_000).alias("score"))
             .agg(F.sum("weight").alias("weight")).toArrow())
    score = np.concatenate((found["score"].to_numpy(), network.score([w for w, k, y in zip(windows, kept, labels) if k and y])))
    weight = np.concatenate((found["weight"].to_numpy(), np.ones(len(score) - found.num_rows)))
    order = np.argsort(score)
    missed = np.cumsum(weight[order]) - weight[order]
    network.threshold = float(score[order][missed <= (1 - recall) * weight.sum()][-1])
    return network


def find_spans(texts: W.Texts, network: CharNetwork) -> dict[int, list[Span]]:
    """All findings by text: those of the patterns, and the candidates that the network accepts."""
    found = base_spans(texts)
    owners, windows = [], []
    for i, spans in candidates(texts, found).items():
        text = texts.text(i)
        for s, e in spans:
            more = views(text, s, e)
            owners += [(i, s, e)] * len(more)
            windows += more
    if windows:
        accepted = network.score(windows) >= network.threshold
        for i, s, e in dict.fromkeys(o for o, a in zip(owners, accepted) if a):
            found.setdefault(i, []).append((s, e, 3))
    return {i: sorted(x, key=lambda y: (y[0], y[2])) for i, x in found.items()}


def _code_points(text: bytes, spans: list[Span]) -> list[Span]:
    count = np.concatenate(([0], np.cumsum(W.code_point_starts(np.frombuffer(text, np.uint8)))))
    return [(int(count[s]), int(count[e]), kind) for s, e, kind in spans]


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{s}:{e}" for s, e, kind in spans)


def scan_secrets(docs: DataFrame, network: CharNetwork) -> DataFrame:
    """Findings of every document: counts by pattern, a digest of the pattern findings, and all spans."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in W.slices(batch.column("text")):
                counts, base, spans = np.zeros((4, texts.count), np.int64), [""] * texts.count, [""] * texts.count
                for i, found in find_spans(texts, network).items():
                    found = _code_points(texts.text(i), found)
                    np.add.at(counts[:, i], [kind for *_, kind in found], 1)
                    base[i], spans[i] = _listed([x for x in found if x[2] < 3]), _listed(found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(texts.first, texts.count), *map(pa.array, counts),
                     pa.array([hashlib.sha256(x.encode()).hexdigest() for x in base]), pa.array(spans)],
                    names=["doc_id", "n_assign", "n_access", "n_hex", "n_model", "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, n_model long, base_sha256 string, spans string")


def mask_secrets(docs: DataFrame, network: CharNetwork, mask: str = "[secret]") -> DataFrame:
    """The documents with every finding in `text` replaced by `mask`; other columns stay as they are."""
    at = docs.columns.index("text")

    def hide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts_out = batch.column("text").to_pylist()
            for texts in W.slices(batch.column("text")):
                for i, found in find_spans(texts, network).items():
                    text, parts, done = texts.text(i), [], 0
                    for s, e, _ in found:
                        if s >= done:
                            parts += [text[done:s], mask.encode()]
                        done = max(done, e)
                    texts_out[texts.first + i] = b"".join([*parts, text[done:]]).decode()
            columns = list(batch.columns)
            columns[at] = pa.array(texts_out, batch.schema.field("text").type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)
        return_memory()

    return docs.mapInArrow(hide, docs.schema)
