import numpy as np

from scholarlake.operators import collaboration
from scholarlake.plans import jobs
from scholarlake.session import run_folder


def direct_solution(rows):
    """Scores by solving the linear equations over all pairs at once."""
    papers = {}
    for paper, author in rows:
        papers.setdefault(paper, set()).add(author)
    names = sorted({a for _, a in rows})
    at = {a: i for i, a in enumerate(names)}
    shared = np.zeros((len(names), len(names)))
    for authors in papers.values():
        i = [at[a] for a in authors]
        shared[np.ix_(i, i)] += 1
    np.fill_diagonal(shared, 0)
    given = shared / np.maximum(shared.sum(0), 1)
    score = np.linalg.solve(np.eye(len(names)) - 0.85 * given, np.full(len(names), 0.15))
    return {a: (int((shared[at[a]] > 0).sum()), score[at[a]]) for a in names}


def check(got, rows):
    want = direct_solution(rows)
    assert len(got) == len(want)
    for r in got:
        coauthors, score = want[r["author_id"]]
        assert r["coauthors"] == coauthors and abs(r["score"] / score - 1) < 1e-3


def test_scores_are_close_to_the_direct_solution(spark):
    rng = np.random.default_rng(4)
    rows = [(f"W{p}", f"A{a}") for p in range(300) for a in set((rng.pareto(1, rng.integers(1, 6)) * 5).astype(int) % 400)]
    rows += [(f"W{p}", "A7") for p in range(0, 300, 2)]  # one author on half of all papers
    rows += [("W1000", f"A{a}") for a in range(60)]  # one paper with many authors
    rows += rows[:50] + [("W2000", "lonely")]
    links = spark.createDataFrame(rows, "paper_id string, author_id string")
    check(collaboration.collaboration_scores(spark, links, run_folder(spark, "test")).collect(), rows)


def test_authors_without_coauthors(spark):
    for rows in ([("W1", "A1"), ("W2", "A1"), ("W3", "A2")], []):
        links = spark.createDataFrame(rows, "paper_id string, author_id string")
        got = collaboration.collaboration_scores(spark, links, run_folder(spark, "test")).collect()
        assert {(r["author_id"], r["coauthors"], round(r["score"], 9)) for r in got} == {(a, 0, 0.15) for _, a in rows}


def test_stored_links(spark, sf001):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf001}/paper_authors.parquet").select("paper_id", "author_id").collect()]
    got = jobs.collaboration_scores(spark, sf001).collect()
    check(got, rows)
    linked = [r["score"] for r in got if r["coauthors"]]
    assert abs(np.mean(linked) - 1) < 1e-3
