import random
from itertools import groupby

from scholarlake.operators import affiliations


def test_runs_continue_across_parts(spark):
    """One author holds most rows, so that its history covers several parts."""
    rng = random.Random(1)
    rows = [("hot" if i % 4 else f"A{i % 40}", i, rng.choice("xxxxy")) for i in range(2000)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "author string, at long, place string").repartition(5)
    for parts in (1, 7, 64):
        got = affiliations.runs_in_order(df, "author", ["at"], "place", parts).collect()
        want = []
        for author, own in groupby(sorted(rows), key=lambda r: r[0]):
            for run, (_, group) in enumerate(groupby(own, key=lambda r: r[2]), 1):
                want += [(*r, run) for r in group]
        assert sorted((r["author"], r["at"], r["place"], r["run"]) for r in got) == want
