"""Collocations against plain counting; all texts are made up for the tests."""

import random
import re
from collections import Counter

import numpy as np

from scholarlake.llm import collocations as C


def plain_collocations(rows, least, most):
    n, f = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = {}
    for (lang, p), a in f.items():
        if len(p) < 2 or a < least:
            continue
        cuts = [(1000 * a * n[lang] // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p))]
        score, k = min(cuts)
        found[lang, p] = score, a, f[lang, p[:k]], f[lang, p[k:]]
    out = []
    for lang in n:
        kept = [(-s, -a, " ".join(p).encode(), l, r) for (g, p), (s, a, l, r) in found.items() if g == lang and not any(
            h == lang and len(q) > len(p) and f[h, q] >= a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
            for h, q in found)]
        out += [(lang, i, p.decode(), -a, l, r, n[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(kept)[:most], 1)]
    return sorted(out)


def test_equals_plain_counting(spark, folder):
    rng = random.Random(8)
    fixed = ["New York City hall", "to be or not to be", "a a a a a a", "café au lait, s'il vous", "b\tb\x0bb b"]
    rows = [(None, "en"), ("", None), (" .,\n", "x")]
    for i in range(400):
        text = " ".join(rng.choice([rng.choice(fixed), rng.choice("abcdeF") + rng.choice(["", ".", "!"])]) for _ in range(rng.randint(1, 30)))
        rows.append((text, rng.choice(["en", "de", None])))
    docs = spark.createDataFrame([(t, g, 1) for t, g in rows], "text string, lang string, n int").repartition(5)
    for least, most in ((5, 2000), (20, 7)):
        got = C.mine_collocations(spark, docs, f"{folder}-{least}", least, most)
        assert sorted(map(tuple, got.collect())) == plain_collocations(rows, least, most)


def test_no_documents(spark, folder):
    assert C.mine_collocations(spark, spark.createDataFrame([], "text string, lang string"), folder).count() == 0


def test_filters_lose_nothing():
    rng = np.random.default_rng(2)
    for size, bits in ((2, 12), (3, 15), (5, 24)):
        ids = rng.integers(0, 40, (size, 5000)).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        expected = Counter(map(tuple, ids.T.tolist()))
        parts = [C.Grams.of(x, np.ones(x.shape[1], np.int64)) for x in np.array_split(ids, 7, axis=1)]
        back = C.Grams.merged([C.Grams.from_runs(p.runs(bits), size, bits) for p in parts])
        assert dict(zip(map(tuple, back.ids().T.tolist()), back.count.tolist())) == expected
        assert (np.diff(back.first.astype(object)) >= 0).all()


def test_equal_leading_parts_stay_apart():
    same = C.Grams(np.full(4, 7, np.uint64), np.array([[1, 2, 1, 2]], np.uint64), np.array([1, 10, 100, 1000]))
    assert C.Grams.merged([same]).count.tolist() == [101, 1010]
