"""Reference SQL (DuckDB dialect) for relevance scoring and the fetch stage.

Evidence of keywords, concepts and topics is unnested into rows and
reduced with max(), rather than mapped over arrays as in the DataFrame
code; ranks use a window per batch."""

from __future__ import annotations

from ..functions.rounding import sql_half_away as _ha
from ..operators.works_sql import work_ctes

_AI = "'artificial intelligence'"
_KW_ML = ("machine learning", "deep learning", "neural network", "computer vision", "natural language",
          "reinforcement learning")
_C_ML = ("machine learning", "deep learning", "neural network")
_FIELD = ("artificial intelligence", "ai")


def _any(x: str, terms) -> str:
    return "(" + " OR ".join(f"contains({x}, '{t}')" for t in terms) + ")"


def score_ctes(source: str) -> str:
    """ev (evidence rows), sc (relevance_score) and fl (in_field) over `source`."""
    return f"""
ev AS (
  SELECT batch_id, ord,
         CASE WHEN contains(lower(k.display_name), {_AI}) OR lower(k.display_name) = 'ai'
                   THEN coalesce(k.score, 0) * CAST(2.0 AS DOUBLE)
              WHEN {_any("lower(k.display_name)", _KW_ML)} THEN coalesce(k.score, 0) * CAST(1.5 AS DOUBLE) END AS e
  FROM (SELECT batch_id, ord, unnest(keywords) AS k FROM {source})
  UNION ALL
  SELECT batch_id, ord,
         CASE WHEN contains(lower(c.display_name), {_AI}) THEN coalesce(c.score, 0) * CAST(2.0 AS DOUBLE)
              WHEN {_any("lower(c.display_name)", _C_ML)} THEN coalesce(c.score, 0) * CAST(1.5 AS DOUBLE) END
  FROM (SELECT batch_id, ord, unnest(concepts) AS c FROM {source})
  UNION ALL
  SELECT batch_id, ord,
         CASE WHEN contains(lower(primary_topic.field.display_name), {_AI})
                   OR contains(lower(primary_topic.subfield.display_name), {_AI}) THEN CAST(0.9 AS DOUBLE)
              WHEN contains(lower(primary_topic.field.display_name), 'computer science') THEN CAST(0.5 AS DOUBLE) END
  FROM {source}
  UNION ALL
  SELECT batch_id, ord,
         CASE WHEN contains(lower(t.field.display_name), {_AI}) OR contains(lower(t.subfield.display_name), {_AI})
                   THEN coalesce(t.score, 0) * CAST(0.8 AS DOUBLE)
              WHEN contains(lower(t.field.display_name), 'computer science') THEN coalesce(t.score, 0) * CAST(0.4 AS DOUBLE) END
  FROM (SELECT batch_id, ord, unnest(topics) AS t FROM {source})),
sc AS (
  SELECT s.batch_id, s.ord,
         least(CAST(1 AS DOUBLE), greatest(CAST(0 AS DOUBLE), coalesce(max(ev.e), CAST(0 AS DOUBLE)))) AS relevance_score
  FROM {source} s LEFT JOIN ev ON ev.batch_id = s.batch_id AND ev.ord = s.ord GROUP BY s.batch_id, s.ord),
fx AS (
  SELECT batch_id, ord, {_any("lower(primary_topic.field.display_name)", _FIELD)}
                        OR {_any("lower(primary_topic.subfield.display_name)", _FIELD)} AS x FROM {source}
  UNION ALL
  SELECT batch_id, ord, {_any("lower(t.field.display_name)", _FIELD)} OR {_any("lower(t.subfield.display_name)", _FIELD)}
  FROM (SELECT batch_id, ord, unnest(topics) AS t FROM {source})),
fl AS (SELECT batch_id, ord, coalesce(bool_or(x), false) AS in_field FROM fx GROUP BY batch_id, ord)
"""


_FETCH = f"""
b AS (SELECT DISTINCT batch_id, as_of, window_days, concept_term FROM landings),
bc AS (
  SELECT b.*, (SELECT c.id FROM concepts c WHERE contains(lower(c.display_name), lower(b.concept_term))
               ORDER BY coalesce(c.cited_by_count, 0) DESC, c.id LIMIT 1) AS concept_id
  FROM b),
sel AS (
  SELECT w.*, bc.as_of, bc.window_days FROM works w JOIN bc ON bc.batch_id = w.batch_id
  WHERE coalesce(list_contains(list_transform(w.concepts, lambda c: c.id), bc.concept_id), false)
    AND CAST(try_strptime(substr(w.publication_date, 1, 10), '%Y-%m-%d') AS DATE)
        BETWEEN CAST(bc.as_of AS DATE) - bc.window_days AND CAST(bc.as_of AS DATE)),
{score_ctes("sel")},
kept AS (
  SELECT sel.*, sc.relevance_score, fl.in_field,
         CAST(row_number() OVER (PARTITION BY sel.batch_id ORDER BY sc.relevance_score DESC, sel.ord) AS INT) AS rank
  FROM sel JOIN sc ON sc.batch_id = sel.batch_id AND sc.ord = sel.ord
           JOIN fl ON fl.batch_id = sel.batch_id AND fl.ord = sel.ord
  WHERE sc.relevance_score >= 0.7 OR fl.in_field)
"""

SCORE_RELEVANCE_SQL = "WITH " + score_ctes("works") + " SELECT batch_id, ord, relevance_score FROM sc"

FLAG_FIELD_SQL = ("WITH " + score_ctes("works")
                  + " SELECT w.batch_id, w.ord, coalesce(fl.in_field, false) AS in_field FROM works w"
                    " LEFT JOIN fl ON fl.batch_id = w.batch_id AND fl.ord = w.ord")

FILTER_RELEVANT_SQL = "WITH " + score_ctes("works") + """
SELECT sc.batch_id, sc.ord, sc.relevance_score, fl.in_field,
       CAST(row_number() OVER (PARTITION BY sc.batch_id ORDER BY sc.relevance_score DESC, sc.ord) AS INT) AS rank
FROM sc JOIN fl ON fl.batch_id = sc.batch_id AND fl.ord = sc.ord
WHERE sc.relevance_score >= 0.7 OR fl.in_field"""

_FLAG_PATTERN = "artificial intelligence|machine learning|deep learning|neural network|ai|ml|dl"

FLAG_KEYWORDS_SQL = f"""
WITH t AS (
  SELECT batch_id, ord, coalesce(title, '') AS x FROM works
  UNION ALL SELECT batch_id, ord, coalesce(c.display_name, '') FROM (SELECT batch_id, ord, unnest(concepts) AS c FROM works)
  UNION ALL SELECT batch_id, ord, coalesce(k.display_name, '') FROM (SELECT batch_id, ord, unnest(keywords) AS k FROM works)),
f AS (SELECT batch_id, ord, bool_or(regexp_matches(lower(x), '{_FLAG_PATTERN}')) AS has_ai_field FROM t GROUP BY batch_id, ord)
SELECT batch_id, ord, has_ai_field, CAST(CASE WHEN has_ai_field THEN 0.5 ELSE 0 END AS DECIMAL(5, 4)) AS ai_relevance_score FROM f
"""

RESOLVE_CONCEPT_SQL = """
SELECT id, display_name, cited_by_count FROM concepts
WHERE contains(lower(display_name), 'artificial intelligence')
ORDER BY coalesce(cited_by_count, 0) DESC, id LIMIT 1
"""

SELECT_RECENT_WORKS_SQL = "WITH " + _FETCH + " SELECT batch_id, ord, id FROM sel"

FETCH_RECENT_AI_WORKS_SQL = "WITH " + _FETCH + " SELECT batch_id, ord, id, relevance_score, in_field, rank FROM kept"

RELEVANCE_SUMMARY_SQL = "WITH " + _FETCH + f""",
f AS (SELECT batch_id, count(*) AS fetched FROM sel GROUP BY batch_id),
k AS (SELECT batch_id, count(*) AS kept, min(relevance_score) AS min_score, max(relevance_score) AS max_score,
             avg(relevance_score) AS mean_score, count(*) FILTER (WHERE in_field) AS in_field_count,
             count(*) FILTER (WHERE relevance_score >= 0.7) AS high_score_count FROM kept GROUP BY batch_id),
j AS (SELECT l.batch_id, coalesce(f.fetched, 0) AS fetched, coalesce(k.kept, 0) AS kept, k.min_score, k.max_score,
             k.mean_score, coalesce(k.in_field_count, 0) AS in_field_count, coalesce(k.high_score_count, 0) AS high_score_count
      FROM (SELECT DISTINCT batch_id FROM landings) l LEFT JOIN f ON f.batch_id = l.batch_id LEFT JOIN k ON k.batch_id = l.batch_id)
SELECT batch_id, CAST(fetched AS BIGINT) AS fetched, CAST(kept AS BIGINT) AS kept, CAST(fetched - kept AS BIGINT) AS dropped,
       {_ha("kept", "fetched", 1, 100)} AS kept_pct, min_score, max_score, mean_score,
       CAST(in_field_count AS BIGINT) AS in_field_count, CAST(high_score_count AS BIGINT) AS high_score_count
FROM j"""

INGEST_DRY_RUN_SQL = ("WITH " + _FETCH + "," + work_ctes("kept", "rank")
                      + " SELECT batch_id, ord, n_paper_id AS paper_id, outcome FROM oc")


# Final papers after every landed batch, in batch order, merged the records the
# dry run marks stored (in rank order); each paper's last storing batch.
INGEST_STREAM_SQL = "WITH " + _FETCH + "," + work_ctes("kept", "rank") + """,
inc AS (
  SELECT n_paper_id AS paper_id, batch_id, rank, as_of,
         CASE WHEN title IS NOT NULL AND title <> '' THEN title ELSE display_name END AS title,
         primary_location.source.display_name AS journal_name, CAST(n_cit AS INT) AS cited_by_count,
         try_cast(updated_date AS TIMESTAMP) AS updated_date
  FROM oc WHERE outcome = 'stored'),
lst AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY paper_id ORDER BY batch_id DESC, rank DESC) AS k
                       FROM inc) WHERE k = 1),
kp AS (SELECT paper_id, arg_max(journal_name, (batch_id, rank)) FILTER (WHERE journal_name IS NOT NULL) AS journal_name
       FROM inc GROUP BY paper_id)
SELECT coalesce(p.paper_id, l.paper_id) AS paper_id,
       CASE WHEN l.paper_id IS NOT NULL THEN l.title ELSE p.title END AS title,
       CASE WHEN l.paper_id IS NOT NULL THEN coalesce(kp.journal_name, p.journal_name) ELSE p.journal_name END AS journal_name,
       CASE WHEN l.paper_id IS NOT NULL THEN l.cited_by_count ELSE p.cited_by_count END AS cited_by_count,
       CASE WHEN l.paper_id IS NOT NULL THEN l.updated_date ELSE p.updated_date END AS updated_date,
       CASE WHEN l.paper_id IS NOT NULL THEN l.as_of ELSE p.ingested_at END AS ingested_at,
       l.batch_id AS last_batch_id
FROM papers p FULL OUTER JOIN lst l ON p.paper_id = l.paper_id LEFT JOIN kp ON kp.paper_id = l.paper_id
"""
