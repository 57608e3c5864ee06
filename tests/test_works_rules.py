"""Cleaning and relevance rules on small hand-built records."""

from pyspark.sql import functions as F

from scholarlake.functions import relevance as rel
from scholarlake.operators import works as W

from .rows import authorship, works


def _one(df, *cols):
    return [tuple(r) for r in df.orderBy("batch_id", "ord").select(*cols).collect()]


def test_computer_vision_counts_as_keyword_not_concept(spark):
    w = works(spark, [{"keywords": [{"display_name": "Computer vision", "score": 0.5}]},
                      {"concepts": [{"id": "C1", "display_name": "Computer vision", "score": 0.5}]},
                      {"concepts": [{"id": "C2", "display_name": "Artificial intelligence", "score": 0.8}]}])
    scores = [r[0] for r in _one(w.select("batch_id", "ord", rel.relevance_score().alias("s")), "s")]
    assert scores == [0.75, 0.0, 1.0]


def test_stored_flag_matches_inside_words(spark):
    w = works(spark, [{"title": "Training dogs"}, {"title": "Sea shells"}, {}])
    got = _one(W.with_stored_flag(w), "has_ai_field", "ai_relevance_score")
    assert [(a, float(b)) for a, b in got] == [(True, 0.5), (False, 0.0), (False, 0.0)]


def test_top_concepts_keep_array_order_on_ties(spark):
    w = works(spark, [{"concepts": [{"display_name": "a", "score": 0.5}, {"display_name": "b", "score": 0.9},
                                    {"display_name": "c", "score": 0.5}, {"display_name": "d", "score": None}]}])
    assert _one(W.with_top_concepts(w), "top_concept_1", "top_concept_2", "top_concept_3") == [("b", "a", "c")]


def test_date_wins_and_filling_is_not_a_fix(spark):
    w = works(spark, [{"publication_year": 2024, "publication_date": "2025-01-02"},
                      {"publication_date": "2025-01-02"},
                      {"publication_year": 0, "publication_date": "2025-02-30"},
                      {"publication_year": 2020, "publication_date": "2021/01/01"}])
    got = _one(W.with_dates(w), "pub_year", "year_fixed", "bad_date")
    assert got == [(2025, True, False), (2025, False, False), (None, False, True), (2020, False, True)]


def test_counts_cap_and_default(spark):
    w = works(spark, [{"cited_by_count": 150000, "referenced_works_count": 20000}, {},
                      {"cited_by_count": -3}])
    got = _one(W.with_counts(w), "citations", "references", "citations_capped", "references_capped")
    assert got == [(100000, 10000, True, True), (0, 0, False, False), (-3, 0, False, False)]


def test_doi_key_first_arrival_wins(spark):
    a = [authorship("A1", "first")]
    w = works(spark, [{"id": "https://example.org/W1", "title": "x", "doi": "https://doi.org/10.1/A", "authorships": a},
                      {"id": "https://example.org/W2", "title": "y", "doi": "doi:10.1/a", "authorships": a},
                      {"id": "https://example.org/W3", "title": "z", "doi": " HTTPS://DOI.ORG/10.1/A ", "authorships": a},
                      {"id": "https://example.org/W4", "title": "u", "doi": "https://dx.doi.org/10.1/A", "authorships": a}])
    got = _one(W.prepare(w), "doi_norm", "doi_key", "outcome")
    assert got == [("10.1/A", "10.1/a", "stored"), ("doi:10.1/a", "10.1/a", "duplicate_doi"),
                   (" HTTPS://DOI.ORG/10.1/A ", "10.1/a", "duplicate_doi"),
                   ("https://dx.doi.org/10.1/A", "https://dx.doi.org/10.1/a", "stored")]


def test_rejected_record_still_claims_its_doi(spark):
    w = works(spark, [{"id": "W1", "title": "x", "doi": "https://doi.org/10.1/A", "authorships": []},
                      {"id": "W2", "title": "y", "doi": "doi:10.1/a", "authorships": [authorship("A1", "first")]},
                      {"id": None, "title": "z", "doi": "10.1/b", "authorships": [authorship("A1")]},
                      {"id": "W4", "title": "z", "doi": "10.1/b", "authorships": [authorship("A1")]}])
    assert [r[0] for r in _one(W.prepare(w), "outcome")] == ["no_valid_authors", "duplicate_doi", "missing_id", "stored"]


def test_invalid_first_author_is_replaced_and_promoted(spark):
    w = works(spark, [{"id": "W1", "title": "t", "authorships": [
        authorship(None, "first", name="X", countries=["US"]),
        authorship("Y", "middle", name="Y", countries=["DE"])]}])
    p = W.prepare(w)
    assert _one(p, "author_count", "repaired_first_author", "promoted", "first_country", "country_count") == [
        (1, "Y", True, "US", 2)]
    links = W.link_rows(p).select("author_id", "author_position", "author_sequence").collect()
    assert [tuple(r) for r in links] == [("Y", "first", 1)]


def test_all_valid_none_first_is_left_alone(spark):
    w = works(spark, [{"id": "W1", "title": "t", "authorships": [authorship("A", "middle"), authorship("B", "last")]}])
    assert _one(W.prepare(w), "repaired_first_author", "promoted") == [(None, False)]


def test_repeated_author_counts_twice_and_links_once(spark):
    w = works(spark, [{"id": "W1", "title": "t", "authorships": [
        authorship("A1", "first", name="first A1", countries=["US"]), authorship("A1", "middle", name="second A1"),
        authorship("A2", "last")]}])
    p = W.prepare(w)
    assert _one(p, "author_count") == [(3,)]
    links = sorted(tuple(r) for r in W.link_rows(p).select("author_id", "author_sequence").collect())
    assert links == [("A1", 1), ("A2", 3)]
    names = {r["author_id"]: r["display_name"] for r in W.author_rows(p).collect()}
    assert names == {"A1": "second A1", "A2": "A2"}


def test_record_outcome_order(spark):
    a = [authorship("A1", "first")]
    w = works(spark, [
        {"id": "https://example.org/W1/", "title": "t", "authorships": a},
        {"id": "W2", "title": "", "display_name": None, "authorships": a},
        {"id": "W3", "title": "  ", "authorships": a},
        {"id": "W4", "title": "t", "authorships": [authorship(None)]},
        {"id": "W5", "title": "t", "authorships": a, "publication_year": 1850},
        {"id": "W6", "title": None, "display_name": "shown", "authorships": a, "language": "x" * 11},
    ])
    assert [r[0] for r in _one(W.prepare(w), "outcome")] == [
        "missing_id", "missing_title", "stored", "no_valid_authors", "constraint", "constraint"]
    reasons = _one(W.prepare(w).filter(F.col("ord") >= 4), "reasons")
    assert reasons == [(["year_range"],), (["too_long"],)]


def test_repeated_authors_of_a_very_large_paper(spark):
    # 5,000 authorships of 2,500 authors: each comes once in either half.
    people = [authorship(f"A{i % 2500}", name=f"{i}") for i in range(5000)]
    w = W.prepare(works(spark, [{"id": "W1", "title": "t", "authorships": people}]))
    links = {r["author_id"]: r["author_sequence"] for r in W.link_rows(w).collect()}
    names = {r["author_id"]: r["display_name"] for r in W.author_rows(w).collect()}
    assert links == {f"A{i}": i + 1 for i in range(2500)}
    assert names == {f"A{i}": str(i + 2500) for i in range(2500)}
