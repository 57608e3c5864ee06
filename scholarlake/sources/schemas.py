"""Declared schemas of the raw and stored tables.  Nothing is inferred."""

WORKS = """
batch_id bigint, ord bigint, id string, doi string, title string, display_name string,
type string, language string, publication_year int, publication_date string,
created_date string, updated_date string, cited_by_count bigint, referenced_works_count bigint,
is_retracted boolean, is_paratext boolean,
abstract_inverted_index map<string, array<int>>,
open_access struct<is_oa: boolean, oa_status: string, oa_url: string>,
primary_location struct<pdf_url: string, landing_page_url: string, license: string,
  source: struct<display_name: string, host_organization_name: string, issn_l: string, is_core: boolean>>,
keywords array<struct<display_name: string, score: double>>,
concepts array<struct<id: string, display_name: string, score: double>>,
primary_topic struct<id: string, display_name: string, score: double,
  subfield: struct<display_name: string>, field: struct<display_name: string>>,
topics array<struct<id: string, display_name: string, score: double,
  subfield: struct<display_name: string>, field: struct<display_name: string>>>,
authorships array<struct<author_position: string, is_corresponding: boolean,
  author: struct<id: string, display_name: string, orcid: string>,
  institutions: array<struct<id: string, display_name: string>>,
  countries: array<string>, raw_affiliation_strings: array<string>>>,
fwci double, citation_percentile double
"""

LANDINGS = """
batch_id bigint, file_name string, as_of timestamp_ntz, landed_at timestamp_ntz,
window_days int, concept_term string
"""

CONCEPTS = "id string, display_name string, level int, cited_by_count bigint"

PAPERS = """
paper_id string, doi string, title string, publication_year int, publication_date date,
paper_type string, language string, journal_name string, publisher string, journal_issn string,
is_core_journal boolean, is_open_access boolean, oa_status string, pdf_url string,
landing_page_url string, license string, author_count int, first_author_name string,
corresponding_author_name string, institution_count int, country_count int,
first_institution string, first_country string, cited_by_count int, referenced_works_count int,
fwci decimal(10,4), citation_percentile decimal(5,2), primary_topic string,
top_concept_1 string, top_concept_2 string, top_concept_3 string, keywords array<string>,
is_retracted boolean, is_paratext boolean, has_abstract boolean,
ai_relevance_score decimal(5,4), has_ai_field boolean,
created_date timestamp_ntz, updated_date timestamp_ntz, ingested_at timestamp_ntz
"""

AUTHORS = """
author_id string, display_name string, orcid string, total_papers bigint, total_citations bigint,
h_index int, primary_institution string, primary_country string,
first_seen_date date, last_seen_date date, created_at timestamp_ntz, updated_at timestamp_ntz
"""

PAPER_AUTHORS = """
paper_id string, author_id string, author_position string, author_sequence int,
is_corresponding boolean, institution_names array<string>, institution_ids array<string>,
countries array<string>, raw_affiliation_strings array<string>, created_at timestamp_ntz
"""

BY_NAME = {
    "works": WORKS,
    "landings": LANDINGS,
    "concepts": CONCEPTS,
    "papers": PAPERS,
    "authors": AUTHORS,
    "paper_authors": PAPER_AUTHORS,
}


def columns(ddl: str) -> list[str]:
    """Top-level column names of a DDL schema string (no session needed)."""
    names, depth, start = [], 0, 0
    text = " ".join(ddl.split())
    for i, ch in enumerate(text + ","):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            field = text[start:i].strip()
            if field:
                names.append(field.split()[0])
            start = i + 1
    return names
