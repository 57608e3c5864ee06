"""Physical plans: no Python UDFs, no unbounded single-task windows, map-side combining."""

import os

from pyspark.sql import functions as F
from scholarlake.operators import works as W
from scholarlake.plans import  jobs

from .rows import authorship, works

PURE_JOBS = [
    "normalize_identifiers", "reconcile_dates", "cap_counts", "top_concepts", "summarize_authorships",
    "clean_authorships", "repair_authorships", "extract_authors", "extract_paper_authors", "enforce_constraints",
    "dedup_by_doi", "flatten_papers", "score_relevance", "flag_field", "filter_relevant", "flag_keywords",
    "resolve_concept", "select_recent_works", "relevance_summary", "import_stats", "modal_affiliation",
    "first_authors", "corresponding_authors", "author_productivity", "overview_metrics", "publication_trends",
    "top_journals", "top_authors", "research_topics", "geographic_distribution", "recent_papers", "search_papers",
    "build_title_index", "ai_focus_share", "top_institutions", "ai_focused_topics", "rank_topics",
    "open_access_by_country", "coauthor_pairs", "approx_unique_authors_by_country", "top_cited_in_year",
    "oa_status_by_year", "journal_volume", "high_impact_papers", "prolific_authors", "most_cited_authors",
    "papers_by_author", "coauthors", "first_author_papers", "international_authors", "top_corresponding_authors",
    "affiliation_lookup", "quality_report", "relevance_threshold_scan",
]

# Windows without a partition key run in one task; allowed only over a bounded list.
BOUNDED_SINGLE_WINDOW = {"rank_topics"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _unpartitioned_windows(plan: str) -> int:
    """Window operators printed with two bracket groups (expressions, order) have no partition key."""
    n = 0
    for line in plan.splitlines():
        i = line.find("Window [")
        if i < 0:
            continue
        depth, groups = 0, 0
        for ch in line[i + len("Window "):]:
            if ch == "[":
                depth += 1
                if depth == 1:
                    groups += 1
            elif ch == "]":
                depth -= 1
        n += groups == 2
    return n


def test_plans_stay_in_the_jvm_and_windows_are_partitioned(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for name in PURE_JOBS:
        plan = _plan(getattr(jobs, name)(spark, root))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name
        if _unpartitioned_windows(plan):
            assert name in BOUNDED_SINGLE_WINDOW, f"{name}: unpartitioned window"
    assert _unpartitioned_windows(_plan(jobs.rank_topics(spark, root))) == 1
    assert _unpartitioned_windows(_plan(jobs.filter_relevant(spark, root))) == 0


def test_duplicate_detection_combines_map_side_under_a_hot_doi(spark):
    a = [authorship("A1", "first")]
    hot = [{"id": f"W{i}", "title": "t", "doi": "10.1/HOT", "authorships": a} for i in range(400)]
    other = [{"id": f"V{i}", "title": "t", "doi": f"10.1/{i % 50}", "authorships": a} for i in range(300)]
    none = [{"id": f"U{i}", "title": "t", "doi": None, "authorships": a} for i in range(100)]
    w = works(spark, hot + other + none).repartition(7)
    df = W.with_doi_duplicates(W.with_identifiers(w))
    plan = _plan(df)
    assert "partial_min" in plan
    rows = df.select("ord", "doi_key", "duplicate").collect()
    first = {}
    for r in sorted(rows, key=lambda r: r["ord"]):
        if r["doi_key"] is not None:
            assert r["duplicate"] == (r["doi_key"] in first)
            first.setdefault(r["doi_key"], r["ord"])
        else:
            assert r["duplicate"] is False
    assert sum(r["duplicate"] for r in rows) == 399 + 250
    assert df.filter(F.col("doi_key").isNull()).count() == 100


def _shuffled_by_key(spark, df) -> str:
    """Columns of the rows that the plan shuffles by a key."""
    text = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    nodes = [n.strip().splitlines() for n in text.split("\n\n")]
    return "\n".join(n[1] for n in nodes if n and n[0].endswith(") Exchange") and "hashpartitioning" in n[2])
