"""Reference SQL (DuckDB dialect) for the raw-record cleaning queries.

Written independently of the DataFrame code: authorships, institutions,
countries and concepts are unnested into rows and first/last-wins rules
become window functions and ordered aggregates, instead of array folds.
`work_ctes(source, order)` defines the whole chain over any relation with
the raw columns, taking `order` as the arrival order within a batch."""

from __future__ import annotations

_BARE = "nullif(regexp_extract({x}, '[^/]*$'), '')"


def bare(x: str) -> str:
    return _BARE.format(x=x)


# Stored text columns and their limits, as SQL expressions over the chain's columns.
TEXT_CHECKS = (
    ("n_paper_id", 255), ("n_doi", 255), ("type", 50), ("language", 10),
    ("primary_location.source.display_name", 500), ("primary_location.source.host_organization_name", 500),
    ("primary_location.source.issn_l", 20), ("open_access.oa_status", 50), ("primary_location.license", 100),
    ("stored_first_author", 255), ("corresponding_author_name", 255), ("first_institution", 500),
    ("first_country", 5), ("topics[1].display_name", 500), ("top_concept_1", 255), ("top_concept_2", 255),
    ("top_concept_3", 255),
)


def work_ctes(source: str = "works", order: str = "ord") -> str:
    too_long = " OR ".join(f"coalesce(length({c}) > {n}, false)" for c, n in TEXT_CHECKS)
    return f"""
src AS (SELECT * FROM {source}),
n AS (
  SELECT *, {bare("id")} AS n_paper_id,
         nullif(CASE WHEN starts_with(doi, 'https://doi.org/') THEN substr(doi, 17) ELSE doi END, '') AS n_doi,
         nullif(regexp_replace(regexp_replace(regexp_replace(lower(doi), '^\\s+|\\s+$', '', 'g'),
                '^https://doi\\.org/', ''), '^doi:', ''), '') AS n_doi_key,
         CAST(try_strptime(substr(publication_date, 1, 10), '%Y-%m-%d') AS DATE) AS n_date
  FROM src),
d AS (
  SELECT *, CASE WHEN n_date IS NOT NULL THEN CAST(year(n_date) AS INT) ELSE nullif(publication_year, 0) END AS n_year,
         coalesce(n_date IS NOT NULL AND nullif(publication_year, 0) IS NOT NULL
                  AND year(n_date) <> publication_year, false) AS n_year_fixed,
         publication_date IS NOT NULL AND n_date IS NULL AS n_bad_date,
         CAST(least(coalesce(cited_by_count, 0), 100000) AS BIGINT) AS n_cit,
         CAST(least(coalesce(referenced_works_count, 0), 10000) AS BIGINT) AS n_ref,
         coalesce(cited_by_count > 100000, false) AS n_cit_capped,
         coalesce(referenced_works_count > 10000, false) AS n_ref_capped
  FROM n),
au AS (SELECT batch_id, ord, generate_subscripts(authorships, 1) AS pos, unnest(authorships) AS a FROM src),
auid AS (SELECT *, {bare("a.author.id")} AS author_id FROM au),
va AS (SELECT *, row_number() OVER (PARTITION BY batch_id, ord ORDER BY pos) AS seq FROM auid WHERE author_id IS NOT NULL),
inst AS (SELECT batch_id, ord, pos, generate_subscripts(a.institutions, 1) AS ipos, unnest(a.institutions) AS i FROM au),
ctry AS (SELECT batch_id, ord, pos, generate_subscripts(a.countries, 1) AS cpos, unnest(a.countries) AS c FROM au),
fa AS (
  SELECT batch_id, ord,
         first(a.author.display_name ORDER BY pos) FILTER (WHERE a.author_position = 'first') AS first_author_name,
         first(a.author.display_name ORDER BY pos) FILTER (WHERE a.is_corresponding) AS corresponding_author_name
  FROM au GROUP BY batch_id, ord),
ia AS (SELECT batch_id, ord, count(DISTINCT i.display_name) AS institution_count,
              first(i.display_name ORDER BY pos, ipos) AS first_institution
       FROM inst WHERE i.display_name <> '' GROUP BY batch_id, ord),
ca AS (SELECT batch_id, ord, count(DISTINCT c) AS country_count, first(c ORDER BY pos, cpos) AS first_country
       FROM ctry WHERE c <> '' GROUP BY batch_id, ord),
vs AS (SELECT batch_id, ord, count(*) AS n_valid, coalesce(bool_or(a.author_position = 'first'), false) AS has_first,
              first(a.author.display_name ORDER BY seq) FILTER (WHERE a.author_position = 'first') AS ff_name,
              first(a.author.display_name ORDER BY seq) AS fv_name
       FROM va GROUP BY batch_id, ord),
cu AS (SELECT batch_id, ord, generate_subscripts(concepts, 1) AS pos, unnest(concepts) AS c FROM src),
cr AS (SELECT batch_id, ord, c.display_name AS name,
              row_number() OVER (PARTITION BY batch_id, ord ORDER BY coalesce(c.score, 0) DESC, pos) AS rn FROM cu),
tc AS (SELECT batch_id, ord, first(name) FILTER (WHERE rn = 1) AS top_concept_1,
              first(name) FILTER (WHERE rn = 2) AS top_concept_2, first(name) FILTER (WHERE rn = 3) AS top_concept_3
       FROM cr GROUP BY batch_id, ord),
r AS (
  SELECT d.*, fa.first_author_name, fa.corresponding_author_name,
         CAST(coalesce(ia.institution_count, 0) AS INT) AS institution_count, ia.first_institution,
         CAST(coalesce(ca.country_count, 0) AS INT) AS country_count, ca.first_country,
         coalesce(vs.n_valid, 0) AS n_valid, coalesce(vs.has_first, false) AS has_first, vs.ff_name, vs.fv_name,
         coalesce(len(d.authorships), 0) AS declared,
         tc.top_concept_1, tc.top_concept_2, tc.top_concept_3
  FROM d LEFT JOIN fa USING (batch_id, ord) LEFT JOIN ia USING (batch_id, ord) LEFT JOIN ca USING (batch_id, ord)
       LEFT JOIN vs USING (batch_id, ord) LEFT JOIN tc USING (batch_id, ord)),
rp AS (
  SELECT *, n_valid = 0 AS rejected,
         CASE WHEN declared <> n_valid THEN CASE WHEN has_first THEN ff_name ELSE fv_name END
              ELSE first_author_name END AS rep_name
  FROM r),
rp2 AS (
  SELECT *, CASE WHEN NOT rejected THEN coalesce(rep_name <> '', false) AND NOT has_first END AS promoted,
         CASE WHEN rejected THEN first_author_name ELSE rep_name END AS stored_first_author
  FROM rp),
cons AS (
  SELECT *, list_filter([
      CASE WHEN n_bad_date THEN 'bad_date' END,
      CASE WHEN n_cit < 0 OR n_ref < 0 THEN 'negative_count' END,
      CASE WHEN {too_long} THEN 'too_long' END,
      CASE WHEN n_year < 1900 OR n_year > 2100 THEN 'year_range' END], lambda x: x IS NOT NULL) AS reasons
  FROM rp2),
dp AS (
  SELECT *, n_paper_id IS NOT NULL AND n_doi_key IS NOT NULL
            AND {order} > min(CASE WHEN n_paper_id IS NOT NULL THEN {order} END)
                          OVER (PARTITION BY batch_id, n_doi_key) AS dup
  FROM cons),
oc AS (
  SELECT *, CASE WHEN n_paper_id IS NULL THEN 'missing_id'
                 WHEN dup THEN 'duplicate_doi'
                 WHEN (title IS NULL OR title = '') AND (display_name IS NULL OR display_name = '') THEN 'missing_title'
                 WHEN rejected THEN 'no_valid_authors'
                 WHEN len(reasons) > 0 THEN 'constraint'
                 ELSE 'stored' END AS outcome
  FROM dp)
"""


def _q(select: str, source: str = "works", order: str = "ord") -> str:
    return "WITH " + work_ctes(source, order) + select


NORMALIZE_IDENTIFIERS_SQL = _q(f"""
SELECT batch_id, ord, n_paper_id AS paper_id, n_doi AS doi, n_doi_key AS doi_key,
       list_transform(authorships, lambda a: {bare("a.author.id")}) AS author_ids,
       list_transform(authorships, lambda a: nullif(string_split(a.author.orcid, 'orcid.org/')[-1], '')) AS orcids
FROM n""")

RECONCILE_DATES_SQL = _q("SELECT batch_id, ord, n_date AS publication_date, n_year AS publication_year, "
                         "n_year_fixed AS year_fixed FROM d")

CAP_COUNTS_SQL = _q("SELECT batch_id, ord, n_cit AS cited_by_count, n_ref AS referenced_works_count, "
                    "n_cit_capped AS citations_capped, n_ref_capped AS references_capped FROM d")

TOP_CONCEPTS_SQL = _q("SELECT batch_id, ord, top_concept_1, top_concept_2, top_concept_3 FROM r")

SUMMARIZE_AUTHORSHIPS_SQL = _q("SELECT batch_id, ord, first_author_name, corresponding_author_name, institution_count, "
                               "country_count, first_institution, first_country FROM r")

CLEAN_AUTHORSHIPS_SQL = _q("SELECT batch_id, ord, CAST(seq AS INT) AS author_sequence, author_id, "
                           "a.author_position AS author_position FROM va")

REPAIR_AUTHORSHIPS_SQL = _q("""
SELECT batch_id, ord, rejected, CASE WHEN NOT rejected THEN CAST(n_valid AS INT) END AS author_count,
       CASE WHEN NOT rejected THEN rep_name END AS first_author_name, promoted
FROM rp2""")

# Author rows (last occurrence per record and author) and link rows (first occurrence), with
# the record's outcome, as SELECTs over the chain.
AUTHOR_ROWS = """
SELECT v.batch_id, v.ord, v.author_id,
       CASE WHEN v.a.author.display_name IS NULL OR v.a.author.display_name = '' THEN 'Unknown Author'
            ELSE v.a.author.display_name END AS display_name,
       nullif(string_split(v.a.author.orcid, 'orcid.org/')[-1], '') AS orcid,
       v.a.institutions[1].display_name AS primary_institution, v.a.countries[1] AS primary_country,
       o.outcome
FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, ord, author_id ORDER BY pos DESC) AS k FROM va) v
JOIN oc o ON o.batch_id = v.batch_id AND o.ord = v.ord
WHERE v.k = 1"""

LINK_ROWS = """
SELECT v.batch_id, v.ord, p.n_paper_id AS paper_id, v.author_id,
       CASE WHEN p.promoted AND v.seq = 1 THEN 'first' ELSE v.a.author_position END AS author_position,
       CAST(v.seq AS INT) AS author_sequence, coalesce(v.a.is_corresponding, false) AS is_corresponding,
       CASE WHEN len(list_filter(list_transform(v.a.institutions, lambda i: i.display_name), lambda x: x <> '')) > 0
            THEN list_filter(list_transform(v.a.institutions, lambda i: i.display_name), lambda x: x <> '') END
            AS institution_names,
       CASE WHEN len(list_filter(v.a.institutions, lambda i: i.id <> '')) > 0
            THEN list_transform(list_filter(v.a.institutions, lambda i: i.id <> ''),
                                lambda i: regexp_extract(i.id, '[^/]*$')) END AS institution_ids,
       CASE WHEN len(v.a.countries) > 0 THEN v.a.countries END AS countries,
       CASE WHEN len(v.a.raw_affiliation_strings) > 0 THEN v.a.raw_affiliation_strings END AS raw_affiliation_strings,
       p.outcome
FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, ord, author_id ORDER BY pos) AS k FROM va) v
JOIN oc p ON p.batch_id = v.batch_id AND p.ord = v.ord
WHERE v.k = 1 AND p.n_paper_id IS NOT NULL AND NOT p.rejected"""

EXTRACT_AUTHORS_SQL = _q(
    "SELECT batch_id, ord, author_id, display_name, orcid, primary_institution, primary_country FROM ("
    + AUTHOR_ROWS + ")")

EXTRACT_PAPER_AUTHORS_SQL = _q(
    "SELECT batch_id, ord, paper_id, author_id, author_position, author_sequence, is_corresponding, "
    "institution_names, institution_ids, countries, raw_affiliation_strings FROM (" + LINK_ROWS + ")")

ENFORCE_CONSTRAINTS_SQL = _q("SELECT batch_id, ord, reasons FROM cons WHERE len(reasons) > 0")

DEDUP_BY_DOI_SQL = _q("SELECT batch_id, ord, n_paper_id AS paper_id, n_doi_key AS doi_key, dup AS duplicate "
                      "FROM dp WHERE n_paper_id IS NOT NULL")

RECORD_OUTCOMES_SQL = _q("SELECT batch_id, ord, n_paper_id AS paper_id, outcome FROM oc")


# The stored paper row of every record, stamped with its batch's clock.
FLATTEN_PAPERS_SQL = _q("""
SELECT o.n_paper_id AS paper_id, o.n_doi AS doi,
       CASE WHEN o.title IS NOT NULL AND o.title <> '' THEN o.title ELSE o.display_name END AS title,
       o.n_year AS publication_year, o.n_date AS publication_date, o.type AS paper_type, o.language,
       o.primary_location.source.display_name AS journal_name,
       o.primary_location.source.host_organization_name AS publisher,
       o.primary_location.source.issn_l AS journal_issn, o.primary_location.source.is_core AS is_core_journal,
       o.open_access.is_oa AS is_open_access, o.open_access.oa_status AS oa_status,
       coalesce(nullif(o.primary_location.pdf_url, ''), o.open_access.oa_url) AS pdf_url,
       o.primary_location.landing_page_url AS landing_page_url, o.primary_location.license AS license,
       CASE WHEN NOT o.rejected THEN CAST(o.n_valid AS INT) END AS author_count,
       CASE WHEN NOT o.rejected THEN o.rep_name END AS first_author_name,
       o.corresponding_author_name, o.institution_count, o.country_count, o.first_institution, o.first_country,
       TRY_CAST(o.n_cit AS INT) AS cited_by_count, TRY_CAST(o.n_ref AS INT) AS referenced_works_count,
       TRY_CAST(o.fwci AS DECIMAL(10, 4)) AS fwci, TRY_CAST(o.citation_percentile AS DECIMAL(5, 2)) AS citation_percentile,
       o.topics[1].display_name AS primary_topic, o.top_concept_1, o.top_concept_2, o.top_concept_3,
       CASE WHEN len(o.keywords) > 0 THEN list_transform(o.keywords, lambda k: k.display_name) END AS keywords,
       coalesce(o.is_retracted, false) AS is_retracted, coalesce(o.is_paratext, false) AS is_paratext,
       coalesce(cardinality(o.abstract_inverted_index) > 0, false) AS has_abstract,
       CAST(CASE WHEN f.flag THEN 0.5 ELSE 0 END AS DECIMAL(5, 4)) AS ai_relevance_score, f.flag AS has_ai_field,
       TRY_CAST(o.created_date AS TIMESTAMP) AS created_date, TRY_CAST(o.updated_date AS TIMESTAMP) AS updated_date,
       c.as_of AS ingested_at, o.batch_id, o.ord, o.outcome
FROM oc o
LEFT JOIN (SELECT DISTINCT batch_id, as_of FROM landings) c ON c.batch_id = o.batch_id
JOIN (
  SELECT batch_id, ord, bool_or(regexp_matches(lower(x), 'artificial intelligence|machine learning|deep learning|neural network|ai|ml|dl')) AS flag
  FROM (SELECT batch_id, ord, coalesce(title, '') AS x FROM src
        UNION ALL SELECT batch_id, ord, coalesce(c.display_name, '') FROM (SELECT batch_id, ord, unnest(concepts) AS c FROM src)
        UNION ALL SELECT batch_id, ord, coalesce(k.display_name, '') FROM (SELECT batch_id, ord, unnest(keywords) AS k FROM src))
  GROUP BY batch_id, ord) f ON f.batch_id = o.batch_id AND f.ord = o.ord
""")
