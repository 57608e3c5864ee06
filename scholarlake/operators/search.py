"""Title search and its postings table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import title_stems

UNKNOWN = "Unknown"
UNKNOWN_JOURNAL = "Unknown Journal"
DEFAULT_TERM = "neural networks"


def build_title_index(papers: DataFrame) -> DataFrame:
    """stem, paper_id: one posting per distinct stem of a title's non-stop words."""
    return papers.select(F.explode(title_stems(F.col("title"))).alias("stem"), "paper_id").distinct()


def _present(hits: DataFrame, limit: int) -> DataFrame:
    return (hits.orderBy(F.col("cited_by_count").desc_nulls_first(), F.col("publication_date").desc_nulls_first(),
                         F.col("paper_id").asc())
            .limit(limit)
            .select("title", F.coalesce("journal_name", F.lit(UNKNOWN_JOURNAL)).alias("journal"),
                    F.col("publication_date").alias("date"), F.col("cited_by_count").alias("citations"),
                    F.col("is_open_access").alias("open_access"),
                    F.coalesce("primary_topic", F.lit(UNKNOWN)).alias("topic"), "paper_id"))


def search_papers(papers: DataFrame, term: str = DEFAULT_TERM, limit: int = 50) -> DataFrame:
    """Papers whose title holds every stem of the term, or contains the term ignoring case.

    '%' and '_' in the term act as wildcards.  A term made only of stop words
    matches nothing on the stem arm.  Most cited first, then newest."""
    wanted = title_stems(F.lit(term))
    stems = title_stems(F.col("title"))
    by_stem = (F.size(wanted) > 0) & F.forall(wanted, lambda s: F.array_contains(stems, s))
    by_text = F.coalesce(F.col("title").ilike(f"%{term}%"), F.lit(False))
    return _present(papers.filter(F.coalesce(by_stem, F.lit(False)) | by_text), limit)


def search_with_index(papers: DataFrame, index: DataFrame, term: str = DEFAULT_TERM, limit: int = 50) -> DataFrame:
    """The same search with the stem arm answered from the postings table:
    a paper holds all term stems when it has as many matching postings as
    the term has distinct stems."""
    spark = papers.sparkSession
    wanted = spark.range(1).select(F.explode(title_stems(F.lit(term))).alias("stem"))
    n_wanted = wanted.select(F.count(F.lit(1))).scalar()
    hits = (index.join(wanted, "stem").groupBy("paper_id").agg(F.count(F.lit(1)).alias("_k"))
            .filter((F.col("_k") == n_wanted) & (n_wanted > 0)).select("paper_id"))
    by_text = papers.filter(F.coalesce(F.col("title").ilike(f"%{term}%"), F.lit(False))).select("paper_id")
    ids = hits.unionByName(by_text).distinct()
    return _present(papers.join(ids, "paper_id", "left_semi"), limit)


# Reference SQL (DuckDB dialect): the same tokens, stop words and suffix rules.
def _sql_stems(text: str) -> str:
    from ..functions.text import STOP_WORDS, SUFFIX_RULES, TOKEN_PATTERN

    stop = "[" + ", ".join(f"'{w}'" for w in STOP_WORDS) + "]"
    word = "w"
    for pat, rep in SUFFIX_RULES:
        word = f"regexp_replace({word}, '{pat}', '{rep.replace('$1', chr(92) + '1')}')"
    tokens = f"regexp_extract_all(lower(coalesce({text}, '')), '{TOKEN_PATTERN}')"
    return (f"list_distinct(list_transform(list_filter({tokens}, lambda w: NOT list_contains({stop}, w)), "
            f"lambda w: {word}))")


BUILD_TITLE_INDEX_SQL = f"SELECT DISTINCT unnest({_sql_stems('title')}) AS stem, paper_id FROM papers"

_WANTED = _sql_stems("'" + DEFAULT_TERM + "'")

SEARCH_PAPERS_SQL = f"""
WITH p AS (SELECT papers.*, {_sql_stems('title')} AS stems FROM papers)
SELECT title, coalesce(journal_name, 'Unknown Journal') AS journal, publication_date AS date,
       cited_by_count AS citations, is_open_access AS open_access, coalesce(primary_topic, 'Unknown') AS topic, paper_id
FROM p
WHERE (len({_WANTED}) > 0 AND len(list_filter({_WANTED}, lambda s: NOT list_contains(p.stems, s))) = 0)
   OR coalesce(title ILIKE '%{DEFAULT_TERM}%', false)
ORDER BY cited_by_count DESC NULLS FIRST, publication_date DESC NULLS FIRST, paper_id ASC LIMIT 50
"""
