"""Merges, metrics, analytics rounding and checks on small hand-built tables."""

import datetime as dt
import itertools
import random
from collections import Counter
from pyspark.sql import functions as F

from scholarlake.functions.text import stem
from scholarlake.operators import analytics as AN
from scholarlake.operators import documented as D
from scholarlake.operators import graph as G
from scholarlake.operators import quality as Q
from scholarlake.operators import search as S

from .rows import authors, links, papers

T0 = dt.datetime(2026, 1, 1)
T1 = dt.datetime(2026, 1, 2)


def test_mean_of_cited_papers_versus_all(spark):
    p = papers(spark, [{"paper_id": f"P{i}", "journal_name": "J", "cited_by_count": c} for i, c in enumerate([0, 0, 3])])
    a = authors(spark, [{"author_id": "A", "display_name": "x"}])
    assert AN.overview_metrics(p, a).first()["avg_citations"] == 3.0
    assert AN.top_journals(p).first()["avg_citations"] == 1.0


def test_percentage_rounding_rules(spark):
    rows = [{"paper_id": f"P{i}", "journal_name": "J", "is_open_access": i == 0,
             "publication_date": dt.date(2025, 12, 1), "cited_by_count": 1} for i in range(16)]
    p = papers(spark, rows)
    assert AN.publication_trends(p).first()["oa_percentage"] == 6.2
    assert AN.top_journals(p).first()["oa_percentage"] == 6.3


def test_empty_tables_give_zeros(spark):
    got = AN.overview_metrics(papers(spark, []), authors(spark, [])).first()
    assert tuple(got) == (0, 0, 0, 0.0, 0.0, 0)


def test_search_matches_by_stem(spark):
    p = papers(spark, [{"paper_id": "P1", "title": "Neural network pruning"},
                       {"paper_id": "P2", "title": "Graph pruning"},
                       {"paper_id": "P3", "title": "The and of"}])
    assert [r["paper_id"] for r in S.search_papers(p, "networks").collect()] == ["P1"]
    assert S.search_papers(p, "the").count() == 1  # substring arm only
    idx = S.build_title_index(p)
    assert sorted(r["paper_id"] for r in S.search_with_index(p, idx, "networks").collect()) == ["P1"]


def test_open_access_conflicts(spark):
    p = papers(spark, [{"paper_id": "P1", "is_open_access": True, "oa_status": None},
                       {"paper_id": "P2", "is_open_access": False, "oa_status": "diamond"},
                       {"paper_id": "P3", "is_open_access": True, "oa_status": "closed"},
                       {"paper_id": "P4", "is_open_access": False, "oa_status": "gold"}])
    assert sorted(r["paper_id"] for r in Q.dq_open_access_conflict(p).collect()) == ["P3", "P4"]


def test_duplicate_doi_counts_groups(spark):
    p = papers(spark, [{"paper_id": f"P{i}", "doi": "10.1/x", "title": f"t{i}"} for i in range(3)]
               + [{"paper_id": "P9", "doi": "10.1/X"}])
    rows = Q.dq_duplicate_dois(p).collect()
    assert len(rows) == 1 and rows[0]["paper_ids"] == "P0, P1, P2" and rows[0]["titles"] == "t0 | t1 | t2"


def test_suite_reports_a_check_that_cannot_run(spark):
    p = papers(spark, [{"paper_id": "P1", "title": "t"}])
    pa = links(spark, [{"paper_id": "P1", "author_id": "A"}])

    def broken(papers_df, links_df, cfg):
        return papers_df.select("no_such_column")

    res = {r["check_name"]: r for r in Q.run_quality_suite(p, pa, extra_checks={"broken": ("Extra", broken)}).collect()}
    assert res["broken"]["passed"] is False and res["broken"]["failure_count"] is None
    assert res["dq_missing_title"]["passed"] is True and len(res) == 17
    report = {r["category"]: r for r in Q.quality_report(Q.run_quality_suite(p, pa)).collect()}
    assert report["ALL"]["checks"] == 16


def test_word_forms_share_a_stem(spark):
    forms = [("study", "studies"), ("run", "running"), ("image", "imaging"), ("technology", "technologies"),
             ("code", "coding"), ("use", "used"), ("network", "networks"), ("plan", "planned")]
    df = spark.createDataFrame(forms, "a string, b string")
    assert df.where(stem(F.col("a")) != stem(F.col("b"))).collect() == []
    p = papers(spark, [{"paper_id": "P1", "title": "Imaging studies"}])
    assert S.search_papers(p, "image study").count() == 1


def test_a_broken_check_leaves_the_others(spark):
    p = papers(spark, [{"paper_id": "P1", "title": "a", "publication_year": 1800}]).drop("oa_status")
    res = {r["check_name"]: r["failure_count"] for r in Q.run_quality_suite(p, links(spark, [])).collect()}
    assert len(res) == 16 and res["dq_open_access_conflict"] is None and res["dq_invalid_year"] == 1
    assert [n for n, c in res.items() if c is None] == ["dq_open_access_conflict"]


def test_failure_samples_show_the_telling_rows_first(spark):
    p = papers(spark, [{"paper_id": f"P{i:02}", "title": "a", "cited_by_count": 100_001 + i} for i in range(12)])
    got = Q.sample_quality_failures(p, links(spark, [])).where("check_name = 'dq_suspicious_citations'")
    assert [tuple(r)[1:] for r in got.orderBy("position").collect()] == [(i + 1, f"P{11 - i:02}") for i in range(10)]


def test_coauthor_blocks_equal_brute_force(spark):
    rnd = random.Random(3)
    rows = [("BIG", f"A{i}") for i in range(150)]
    for p in range(40):
        for a in rnd.sample(range(200), rnd.randint(1, 6)):
            rows.append((f"P{p}", f"A{a}"))
    rows = list(dict.fromkeys(rows))
    pa = links(spark, [{"paper_id": p, "author_id": a} for p, a in rows])
    got = {(r["author_a"], r["author_b"]): r["shared_papers"] for r in G.coauthor_pairs(pa, block_size=16).collect()}
    by_paper = {}
    for p, a in rows:
        by_paper.setdefault(p, []).append(a)
    want = Counter()
    for auths in by_paper.values():
        for x, y in itertools.combinations(sorted(set(auths)), 2):
            want[(x, y)] += 1
    assert got == dict(want)


def test_approximate_unique_authors_within_five_percent(spark):
    p = papers(spark, [{"paper_id": f"P{i}", "first_country": "US" if i % 3 else "DE"} for i in range(4000)])
    pa = links(spark, [{"paper_id": f"P{i}", "author_id": f"A{i % 2500}", "author_position": "first"}
                       for i in range(4000)])
    exact = {r["country"]: r["unique_authors"] for r in AN.geographic_distribution(p, pa, limit=None).collect()}
    approx = {r["country"]: r["approx_unique_authors"] for r in AN.approx_unique_authors_by_country(p, pa).collect()}
    assert set(exact) == set(approx)
    for c, n in exact.items():
        assert abs(approx[c] - n) <= 0.05 * n


def test_suite_can_stop_a_category_at_its_first_failure(spark):
    p = papers(spark, [{"paper_id": "P1", "title": None, "publication_year": 1800}])
    pa = links(spark, [{"paper_id": "P1", "author_id": "A"}])
    names = [r["check_name"] for r in Q.run_quality_suite(p, pa, continue_on_failure=False).collect()]
    assert "dq_missing_title" in names and "dq_missing_publication_info" not in names
    assert "dq_invalid_year" in names and "dq_negative_counts" not in names
    assert len(Q.run_quality_suite(p, pa).collect()) == 16


def test_first_corresponding_and_co_authors(spark):
    a = authors(spark, [{"author_id": "A1", "display_name": "Ada", "total_papers": 2},
                        {"author_id": "A2", "display_name": "Bo", "total_papers": 2},
                        {"author_id": "A3", "display_name": "Cy", "total_papers": 2}])
    p = papers(spark, [{"paper_id": "P1", "title": "x", "cited_by_count": 5}, {"paper_id": "P2", "title": "y"},
                       {"paper_id": "P3", "title": "z", "cited_by_count": 9}])
    pa = links(spark, [
        {"paper_id": "P1", "author_id": "A1", "author_position": "first", "is_corresponding": True},
        {"paper_id": "P1", "author_id": "A2", "author_position": "last", "is_corresponding": False},
        {"paper_id": "P2", "author_id": "A2", "author_position": "first"},
        {"paper_id": "P2", "author_id": "A1", "author_position": "middle", "is_corresponding": True},
        {"paper_id": "P2", "author_id": "A3", "author_position": "last"},
        {"paper_id": "P3", "author_id": "A3", "author_position": "first", "is_corresponding": True}])
    assert [tuple(r) for r in D.coauthors(pa, a, "A1").collect()] == [("Bo", 2), ("Cy", 1)]
    assert [(r["paper_id"], r["first_author"]) for r in D.first_author_papers(p, pa, a).collect()] == [
        ("P2", "Bo"), ("P3", "Cy"), ("P1", "Ada")]
    assert [(r["author_id"], r["corresponding_papers"]) for r in D.top_corresponding_authors(pa, a).collect()] == [
        ("A1", 2), ("A3", 1)]
