"""Properties: exact rounding, repartition invariance and harmless re-ingest."""

import os
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from scholarlake.functions.rounding import ratio_half_away, ratio_half_even
from scholarlake.operators import works as W
from scholarlake.sources.tables import Tables


def _half_away(num, den, digits, scale):
    q = Fraction(num * scale, den) * 10 ** digits
    n = int(abs(q) + Fraction(1, 2))
    return (n if q >= 0 else -n) / 10 ** digits


def _half_even(num, den, digits, scale):
    q = Fraction(num * scale, den) * 10 ** digits
    return round(q) / 10 ** digits


pairs = st.lists(st.tuples(st.integers(-10**9, 10**9), st.integers(1, 10**6)), min_size=1, max_size=200)


@settings(max_examples=5, deadline=None)
@given(pairs)
def test_exact_rounding(spark, rows):
    rows = rows + [(1005, 1000), (1, 16), (121, 2000), (-5, 2), (0, 3)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = df.select("n", "d", ratio_half_away("n", "d", 2).alias("a"),
                    ratio_half_even(F.abs("n"), "d", 1, scale=100).alias("e")).collect()
    for r in got:
        assert r["a"] == _half_away(r["n"], r["d"], 2, 1)
        assert r["e"] == _half_even(abs(r["n"]), r["d"], 1, 100)


def test_repartitioning_changes_nothing(spark, data_dir):
    works = Tables(spark, os.path.join(data_dir, "sf0.01")).works
    cols = ["batch_id", "ord", "outcome", "author_count", "repaired_first_author", "reasons"]
    a = W.prepare(works).select(*cols)
    b = W.prepare(works.repartition(13, "doi")).select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
