"""Each query against independent reference SQL run by DuckDB on the same tables."""

import pytest

from scholarlake.operators import (abstracts, affiliations, institutions,
                                   search, works_sql)
from scholarlake.plans import  jobs
from scholarlake.streaming import citation_history

from .compare import duck, multiset_diff, rows_of_duck, rows_of_spark


RAW_CASES = {
    "normalize_identifiers": works_sql.NORMALIZE_IDENTIFIERS_SQL,
    "reconcile_dates": works_sql.RECONCILE_DATES_SQL,
    "cap_counts": works_sql.CAP_COUNTS_SQL,
    "top_concepts": works_sql.TOP_CONCEPTS_SQL,
    "summarize_authorships": works_sql.SUMMARIZE_AUTHORSHIPS_SQL,
    "clean_authorships": works_sql.CLEAN_AUTHORSHIPS_SQL,
    "repair_authorships": works_sql.REPAIR_AUTHORSHIPS_SQL,
    "extract_authors": works_sql.EXTRACT_AUTHORS_SQL,
    "extract_paper_authors": works_sql.EXTRACT_PAPER_AUTHORS_SQL,
    "enforce_constraints": works_sql.ENFORCE_CONSTRAINTS_SQL,
    "dedup_by_doi": works_sql.DEDUP_BY_DOI_SQL,
    "record_outcomes": works_sql.RECORD_OUTCOMES_SQL,
    "flatten_papers": works_sql.FLATTEN_PAPERS_SQL,
    "restore_abstracts": abstracts.RESTORE_ABSTRACTS_SQL,
    "build_institutions": institutions.BUILD_INSTITUTIONS_SQL,
    "affiliation_history": affiliations.AFFILIATION_HISTORY_SQL,
    "citation_history": citation_history.CITATION_HISTORY_SQL,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(RAW_CASES))
def test_raw_matches_reference(spark, data_dir, name, scale):
    root = f"{data_dir}/{scale}"
    got = rows_of_spark(getattr(jobs, name)(spark, root))
    want = rows_of_duck(duck(root), RAW_CASES[name])
    extra, missing = multiset_diff(got, want)
    assert not extra and not missing, f"{name}: {len(extra)} unexpected, {len(missing)} missing; e.g. {extra[:3]} vs {missing[:3]}"
