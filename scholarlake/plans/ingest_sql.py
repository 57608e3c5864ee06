"""Reference SQL (DuckDB dialect) for merging the first landed batch and its counters.

Folds use window functions (last arrival per key) and filtered arg_max
(last non-NULL arrival), then a full outer join with the stored table."""

from __future__ import annotations

from ..operators.works_sql import AUTHOR_ROWS, LINK_ROWS, work_ctes

FIRST_BATCH = "(SELECT * FROM works WHERE batch_id = (SELECT min(batch_id) FROM works))"
CLOCK = "(SELECT max(as_of) FROM landings WHERE batch_id = (SELECT min(batch_id) FROM works))"

UPSERT_PAPERS_SQL = "WITH " + work_ctes(FIRST_BATCH) + f""",
inc AS (
  SELECT n_paper_id AS paper_id, ord,
         CASE WHEN title IS NOT NULL AND title <> '' THEN title ELSE display_name END AS title,
         primary_location.source.display_name AS journal_name, CAST(n_cit AS INT) AS cited_by_count,
         n_year AS publication_year, try_cast(updated_date AS TIMESTAMP) AS updated_date
  FROM oc WHERE outcome = 'stored'),
lst AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY paper_id ORDER BY ord DESC) AS k FROM inc) WHERE k = 1),
kp AS (SELECT paper_id, arg_max(journal_name, ord) FILTER (WHERE journal_name IS NOT NULL) AS journal_name,
              arg_max(publication_year, ord) FILTER (WHERE publication_year IS NOT NULL) AS publication_year
       FROM inc GROUP BY paper_id),
f AS (SELECT lst.paper_id, lst.title, kp.journal_name, lst.cited_by_count, kp.publication_year, lst.updated_date
      FROM lst JOIN kp ON kp.paper_id = lst.paper_id)
SELECT coalesce(p.paper_id, f.paper_id) AS paper_id,
       CASE WHEN f.paper_id IS NOT NULL THEN f.title ELSE p.title END AS title,
       CASE WHEN f.paper_id IS NOT NULL THEN coalesce(f.journal_name, p.journal_name) ELSE p.journal_name END AS journal_name,
       CASE WHEN f.paper_id IS NOT NULL THEN f.cited_by_count ELSE p.cited_by_count END AS cited_by_count,
       CASE WHEN f.paper_id IS NOT NULL THEN coalesce(f.publication_year, p.publication_year)
            ELSE p.publication_year END AS publication_year,
       CASE WHEN f.paper_id IS NOT NULL THEN f.updated_date ELSE p.updated_date END AS updated_date,
       CASE WHEN f.paper_id IS NOT NULL THEN {CLOCK} ELSE p.ingested_at END AS ingested_at,
       CASE WHEN p.paper_id IS NULL THEN 'inserted' WHEN f.paper_id IS NOT NULL THEN 'updated' ELSE 'unchanged' END AS change
FROM papers p FULL OUTER JOIN f ON p.paper_id = f.paper_id
"""

_KEEP_AUTHOR = ("display_name", "orcid", "primary_institution", "primary_country")

UPSERT_AUTHORS_SQL = "WITH " + work_ctes(FIRST_BATCH) + f""",
ar AS (SELECT * FROM ({AUTHOR_ROWS}) WHERE outcome = 'stored'),
f AS (SELECT author_id, {", ".join(f"arg_max({c}, ord) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _KEEP_AUTHOR)}
      FROM ar GROUP BY author_id)
SELECT coalesce(a.author_id, f.author_id) AS author_id,
       {", ".join(f"CASE WHEN f.author_id IS NOT NULL THEN coalesce(f.{c}, a.{c}) ELSE a.{c} END AS {c}" for c in _KEEP_AUTHOR)},
       CASE WHEN a.author_id IS NULL THEN CAST(0 AS BIGINT) ELSE a.total_papers END AS total_papers,
       CASE WHEN a.author_id IS NULL THEN {CLOCK} ELSE a.created_at END AS created_at,
       CASE WHEN f.author_id IS NOT NULL THEN {CLOCK} ELSE a.updated_at END AS updated_at,
       CASE WHEN a.author_id IS NULL THEN 'inserted' WHEN f.author_id IS NOT NULL THEN 'updated' ELSE 'unchanged' END AS change
FROM authors a FULL OUTER JOIN f ON a.author_id = f.author_id
"""

_LINK_OVERWRITE = ("author_position", "author_sequence", "is_corresponding")
_LINK_KEEP = ("institution_names", "countries")

UPSERT_PAPER_AUTHORS_SQL = "WITH " + work_ctes(FIRST_BATCH) + f""",
lr AS (SELECT * FROM ({LINK_ROWS}) WHERE outcome = 'stored'),
lst AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY paper_id, author_id ORDER BY ord DESC) AS k FROM lr)
        WHERE k = 1),
kp AS (SELECT paper_id, author_id,
              {", ".join(f"arg_max({c}, ord) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _LINK_KEEP)}
       FROM lr GROUP BY paper_id, author_id),
f AS (SELECT lst.paper_id, lst.author_id, {", ".join(f"lst.{c}" for c in _LINK_OVERWRITE)},
             {", ".join(f"kp.{c}" for c in _LINK_KEEP)}
      FROM lst JOIN kp ON kp.paper_id = lst.paper_id AND kp.author_id = lst.author_id)
SELECT coalesce(l.paper_id, f.paper_id) AS paper_id, coalesce(l.author_id, f.author_id) AS author_id,
       {", ".join(f"CASE WHEN f.paper_id IS NOT NULL THEN f.{c} ELSE l.{c} END AS {c}" for c in _LINK_OVERWRITE)},
       {", ".join(f"CASE WHEN f.paper_id IS NOT NULL THEN coalesce(f.{c}, l.{c}) ELSE l.{c} END AS {c}" for c in _LINK_KEEP)},
       CASE WHEN f.paper_id IS NOT NULL THEN {CLOCK} ELSE l.created_at END AS created_at,
       CASE WHEN l.paper_id IS NULL THEN 'inserted' WHEN f.paper_id IS NOT NULL THEN 'updated' ELSE 'unchanged' END AS change
FROM paper_authors l FULL OUTER JOIN f ON l.paper_id = f.paper_id AND l.author_id = f.author_id
"""

IMPORT_STATS_SQL = "WITH " + work_ctes(FIRST_BATCH) + f""",
st AS (SELECT * FROM oc WHERE outcome = 'stored'),
ar AS (SELECT * FROM ({AUTHOR_ROWS}) WHERE outcome = 'stored'),
lr AS (SELECT * FROM ({LINK_ROWS}) WHERE outcome = 'stored'),
np AS (SELECT count(DISTINCT n_paper_id) AS n FROM st WHERE n_paper_id NOT IN (SELECT paper_id FROM papers)),
na AS (SELECT count(DISTINCT author_id) AS n FROM ar WHERE author_id NOT IN (SELECT author_id FROM authors)),
nl AS (SELECT count(*) AS n FROM (SELECT DISTINCT paper_id, author_id FROM lr) x
       WHERE NOT EXISTS (SELECT 1 FROM paper_authors l WHERE l.paper_id = x.paper_id AND l.author_id = x.author_id))
SELECT CAST(count(*) AS BIGINT) AS processed,
       CAST((SELECT n FROM np) AS BIGINT) AS papers_inserted,
       CAST(count(*) FILTER (WHERE outcome = 'stored') - (SELECT n FROM np) AS BIGINT) AS papers_updated,
       CAST(count(*) FILTER (WHERE outcome IN ('missing_id', 'missing_title', 'no_valid_authors', 'constraint')) AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE outcome = 'missing_id') AS BIGINT) AS missing_id,
       CAST(count(*) FILTER (WHERE outcome = 'duplicate_doi') AS BIGINT) AS duplicate_doi,
       CAST(count(*) FILTER (WHERE outcome = 'missing_title') AS BIGINT) AS missing_title,
       CAST(count(*) FILTER (WHERE outcome = 'no_valid_authors') AS BIGINT) AS no_valid_authors,
       CAST(count(*) FILTER (WHERE outcome = 'constraint') AS BIGINT) AS constraint_failed,
       CAST((SELECT n FROM na) AS BIGINT) AS authors_inserted,
       CAST((SELECT count(*) FROM ar) - (SELECT n FROM na) AS BIGINT) AS authors_updated,
       CAST((SELECT n FROM nl) AS BIGINT) AS links_inserted,
       CAST((SELECT count(*) FROM lr) - (SELECT n FROM nl) AS BIGINT) AS links_updated,
       CAST(count(*) FILTER (WHERE outcome = 'stored' AND n_year_fixed) AS BIGINT) AS years_fixed,
       CAST(count(*) FILTER (WHERE outcome = 'stored' AND n_cit_capped) AS BIGINT) AS citations_capped,
       CAST(count(*) FILTER (WHERE outcome = 'stored' AND n_ref_capped) AS BIGINT) AS references_capped
FROM oc
"""
