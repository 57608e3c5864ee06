"""Dashboard analytics over the stored tables: headline figures, trends,
leaderboards and geography.  Every top-k ends in orderBy(...).limit(k),
which Spark runs as a per-partition top-k followed by a final merge, and
every ordering ends with the table key so results are deterministic."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import as_of_literal
from ..functions.rounding import ratio_half_away, ratio_half_even
from ..functions.rounding import sql_half_away as _ha, sql_half_even as _he

DEFAULT_AS_OF = "2026-01-02 00:00:00"
TREND_PRESETS_DAYS = (30, 90, 180, 365, 730, 3650)
UNKNOWN = "Unknown"
UNKNOWN_JOURNAL = "Unknown Journal"


def _nonempty(c: str):
    return F.col(c).isNotNull() & (F.col(c) != "")


def overview_metrics(papers: DataFrame, authors: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Headline figures in one pass over papers; the author count is a scalar subquery."""
    as_of_date = F.to_date(as_of_literal(as_of))
    cited = F.col("cited_by_count")
    agg = papers.agg(
        F.count(F.lit(1)).alias("total_papers"),
        F.coalesce(F.sum(cited), F.lit(0)).cast("long").alias("total_citations"),
        F.coalesce(F.sum(F.when(cited > 0, cited)), F.lit(0)).cast("long").alias("_cited_sum"),
        F.count_if(cited > 0).alias("_cited_n"),
        F.count_if(F.col("is_open_access")).alias("_oa"),
        F.count_if(F.col("publication_date") >= F.date_sub(as_of_date, 30)).alias("recent_papers"),
    )
    total_authors = authors.select(F.count(F.lit(1))).scalar()
    return agg.select(
        F.col("total_papers").cast("long"),
        total_authors.cast("long").alias("total_authors"),
        "total_citations",
        F.coalesce(ratio_half_away("_cited_sum", "_cited_n", 2), F.lit(0.0)).alias("avg_citations"),
        F.coalesce(ratio_half_away("_oa", "total_papers", 1, scale=100), F.lit(0.0)).alias("open_access_ratio"),
        F.col("recent_papers").cast("long"),
    )


def publication_trends(papers: DataFrame, as_of=DEFAULT_AS_OF, days_back: int = 365, months: int = 24) -> DataFrame:
    """Monthly counts, mean citations and open-access share; newest `months` months, oldest first."""
    start = F.date_sub(F.to_date(as_of_literal(as_of)), days_back)
    g = (papers.filter(F.col("publication_date").isNotNull() & (F.col("publication_date") >= start))
         .groupBy(F.trunc("publication_date", "month").alias("month"))
         .agg(F.count(F.lit(1)).alias("paper_count"),
              F.sum("cited_by_count").alias("_sum"), F.count("cited_by_count").alias("_n"),
              F.count_if(F.col("is_open_access")).alias("oa_papers")))
    newest = g.orderBy(F.col("month").desc()).limit(months)
    return newest.select(
        "month", F.col("paper_count").cast("long"),
        ratio_half_away("_sum", "_n", 2).alias("avg_citations"),
        F.col("oa_papers").cast("long"),
        ratio_half_even("oa_papers", "paper_count", 1, scale=100).alias("oa_percentage"),
    ).orderBy("month")


def top_journals(papers: DataFrame, limit: int = 15, min_papers: int = 3) -> DataFrame:
    g = (papers.filter(_nonempty("journal_name")).groupBy(F.col("journal_name").alias("journal"))
         .agg(F.count(F.lit(1)).alias("paper_count"), F.sum("cited_by_count").alias("_sum"),
              F.count("cited_by_count").alias("_n"), F.count_if(F.col("is_open_access")).alias("oa_papers"))
         .filter(F.col("paper_count") >= min_papers))
    return g.select(
        "journal", F.col("paper_count").cast("long"),
        ratio_half_away("_sum", "_n", 2).alias("avg_citations"),
        F.col("oa_papers").cast("long"),
        ratio_half_away("oa_papers", "paper_count", 1, scale=100).alias("oa_percentage"),
    ).orderBy(F.col("paper_count").desc(), F.col("journal").asc()).limit(limit)


def top_authors(authors: DataFrame, limit: int = 20) -> DataFrame:
    return (authors.filter(F.col("total_papers") > 0)
            .orderBy(F.col("total_citations").desc(), F.col("total_papers").desc(), F.col("author_id").asc())
            .limit(limit)
            .select("author_id", F.col("display_name").alias("author"), F.col("total_papers").alias("papers"),
                    F.col("total_citations").alias("citations"), "h_index",
                    F.coalesce("primary_institution", F.lit(UNKNOWN)).alias("institution"),
                    F.coalesce("primary_country", F.lit(UNKNOWN)).alias("country"), "orcid"))


def research_topics(papers: DataFrame, limit: int | None = 20, min_papers: int = 2) -> DataFrame:
    g = (papers.filter(_nonempty("primary_topic")).groupBy(F.col("primary_topic").alias("topic"))
         .agg(F.count(F.lit(1)).alias("paper_count"), F.sum("cited_by_count").alias("_sum"),
              F.count("cited_by_count").alias("_n"), F.count_if(F.col("has_ai_field")).alias("ai_papers"))
         .filter(F.col("paper_count") >= min_papers))
    out = g.select(
        "topic", F.col("paper_count").cast("long"),
        ratio_half_away("_sum", "_n", 2).alias("avg_citations"),
        F.col("ai_papers").cast("long"),
        ratio_half_away("ai_papers", "paper_count", 1, scale=100).alias("ai_percentage"),
    ).orderBy(F.col("paper_count").desc(), F.col("topic").asc())
    return out.limit(limit) if limit is not None else out


def _first_author_matches(papers: DataFrame, paper_authors: DataFrame) -> DataFrame:
    """Papers with a first country, each left-joined to its 'first' links."""
    firsts = paper_authors.filter(F.col("author_position") == "first").select("paper_id", "author_id")
    return (papers.filter(_nonempty("first_country"))
            .select("paper_id", "first_country", "cited_by_count", "is_open_access")
            .join(firsts, "paper_id", "left"))


def geographic_distribution(papers: DataFrame, paper_authors: DataFrame, limit: int | None = 25,
                            min_papers: int = 3) -> DataFrame:
    g = (_first_author_matches(papers, paper_authors).groupBy(F.col("first_country").alias("country"))
         .agg(F.count(F.lit(1)).alias("paper_count"), F.count_distinct("author_id").alias("unique_authors"),
              F.sum("cited_by_count").alias("_sum"), F.count("cited_by_count").alias("_n"),
              F.count_if(F.col("is_open_access")).alias("oa_papers"))
         .filter(F.col("paper_count") >= min_papers))
    out = g.select(
        "country", F.col("paper_count").cast("long"), F.col("unique_authors").cast("long"),
        ratio_half_away("_sum", "_n", 2).alias("avg_citations"), F.col("oa_papers").cast("long"),
    ).orderBy(F.col("paper_count").desc(), F.col("country").asc())
    return out.limit(limit) if limit is not None else out


def approx_unique_authors_by_country(papers: DataFrame, paper_authors: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Every first-author country with an exact paper count and a HyperLogLog++
    estimate of distinct first authors: one partial-aggregated pass, no
    distinct shuffle per country."""
    g = _first_author_matches(papers, paper_authors).groupBy(F.col("first_country").alias("country")).agg(
        F.count(F.lit(1)).alias("paper_count"), F.approx_count_distinct("author_id", rsd).alias("_u"))
    return g.select("country", F.col("paper_count").cast("long"), F.col("_u").cast("double").alias("approx_unique_authors"))


def recent_papers(papers: DataFrame, limit: int = 10) -> DataFrame:
    return (papers.filter(F.col("publication_date").isNotNull())
            .orderBy(F.col("publication_date").desc(), F.col("cited_by_count").desc_nulls_first(),
                     F.col("paper_id").asc())
            .limit(limit)
            .select("title", F.coalesce("journal_name", F.lit(UNKNOWN_JOURNAL)).alias("journal"),
                    F.col("publication_date").alias("date"), F.col("cited_by_count").alias("citations"),
                    F.col("is_open_access").alias("open_access"),
                    F.coalesce("first_country", F.lit(UNKNOWN)).alias("country"), "paper_id"))


def ai_focus_share(topics: DataFrame) -> DataFrame:
    """AI-flagged share among the given topic rows (the eight leading topics by default)."""
    s = topics.agg(F.coalesce(F.sum("ai_papers"), F.lit(0)).cast("long").alias("ai_papers"),
                   F.coalesce(F.sum("paper_count"), F.lit(0)).cast("long").alias("topic_papers"))
    return s.select("ai_papers", "topic_papers",
                    F.coalesce(ratio_half_even("ai_papers", "topic_papers", 1, scale=100), F.lit(0.0)).alias("ai_percentage"))


def top_institutions(leaders: DataFrame, limit: int = 10) -> DataFrame:
    """Institutions of the leaderboard authors, by summed citations; 'Unknown' dropped."""
    return (leaders.filter(F.col("institution") != UNKNOWN).groupBy("institution")
            .agg(F.sum("papers").cast("long").alias("papers"), F.sum("citations").cast("long").alias("citations"))
            .orderBy(F.col("citations").desc(), F.col("institution").asc()).limit(limit))


def ai_focused_topics(topics: DataFrame, limit: int = 10, threshold: float = 50.0) -> DataFrame:
    return (topics.filter(F.col("ai_percentage") > threshold)
            .orderBy(F.col("paper_count").desc(), F.col("topic").asc()).limit(limit))


RANKABLE = {"paper_count": False, "avg_citations": False, "ai_percentage": False, "topic": True}


def rank_topics(topics: DataFrame, by: str = "avg_citations", limit: int | None = 10) -> DataFrame:
    """Re-rank topic rows by a column (descending, or ascending for the name).

    The input is a bounded topic list (25 rows), so a single ordered window is fine."""
    if by not in RANKABLE:
        raise ValueError(f"cannot rank topics by {by!r}; choose one of {sorted(RANKABLE)}")
    key = F.col(by).asc() if RANKABLE[by] else F.col(by).desc()
    w = Window.orderBy(key, F.col("topic").asc())
    out = topics.withColumn("rank", F.row_number().over(w).cast("int"))
    if limit is not None:
        out = out.filter(F.col("rank") <= limit)
    return out.select("rank", "topic", "paper_count", "avg_citations", "ai_papers", "ai_percentage").orderBy("rank")


def open_access_by_country(geo: DataFrame, limit: int = 15) -> DataFrame:
    return (geo.orderBy(F.col("paper_count").desc(), F.col("country").asc()).limit(limit)
            .withColumn("oa_percentage", ratio_half_even("oa_papers", "paper_count", 1, scale=100)))


# Reference SQL (DuckDB dialect) over tables named papers, authors and paper_authors.

_AS_OF_DATE = "DATE '2026-01-02'"

OVERVIEW_METRICS_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_papers,
       CAST((SELECT count(*) FROM authors) AS BIGINT) AS total_authors,
       CAST(coalesce(sum(cited_by_count), 0) AS BIGINT) AS total_citations,
       coalesce({_ha("sum(cited_by_count) FILTER (WHERE cited_by_count > 0)", "count(*) FILTER (WHERE cited_by_count > 0)", 2)}, 0.0) AS avg_citations,
       coalesce({_ha("count(*) FILTER (WHERE is_open_access)", "count(*)", 1, 100)}, 0.0) AS open_access_ratio,
       CAST(count(*) FILTER (WHERE publication_date >= {_AS_OF_DATE} - INTERVAL 30 DAY) AS BIGINT) AS recent_papers
FROM papers
"""

PUBLICATION_TRENDS_SQL = f"""
WITH g AS (
  SELECT CAST(date_trunc('month', publication_date) AS DATE) AS month, count(*) AS paper_count,
         sum(cited_by_count) AS s, count(cited_by_count) AS n, count(*) FILTER (WHERE is_open_access) AS oa
  FROM papers
  WHERE publication_date IS NOT NULL AND publication_date >= {_AS_OF_DATE} - INTERVAL 365 DAY
  GROUP BY 1 ORDER BY 1 DESC LIMIT 24)
SELECT month, CAST(paper_count AS BIGINT) AS paper_count, {_ha("s", "n", 2)} AS avg_citations,
       CAST(oa AS BIGINT) AS oa_papers, {_he("oa", "paper_count", 1, 100)} AS oa_percentage
FROM g ORDER BY month
"""

TOP_JOURNALS_SQL = f"""
WITH g AS (
  SELECT journal_name AS journal, count(*) AS paper_count, sum(cited_by_count) AS s, count(cited_by_count) AS n,
         count(*) FILTER (WHERE is_open_access) AS oa
  FROM papers WHERE journal_name IS NOT NULL AND journal_name <> ''
  GROUP BY journal_name HAVING count(*) >= 3)
SELECT journal, CAST(paper_count AS BIGINT) AS paper_count, {_ha("s", "n", 2)} AS avg_citations,
       CAST(oa AS BIGINT) AS oa_papers, {_ha("oa", "paper_count", 1, 100)} AS oa_percentage
FROM g ORDER BY paper_count DESC, journal ASC LIMIT 15
"""


def top_authors_sql(limit: int = 20) -> str:
    return f"""
SELECT author_id, display_name AS author, total_papers AS papers, total_citations AS citations, h_index,
       coalesce(primary_institution, 'Unknown') AS institution, coalesce(primary_country, 'Unknown') AS country, orcid
FROM authors WHERE total_papers > 0
ORDER BY total_citations DESC, total_papers DESC, author_id ASC LIMIT {limit}
"""


TOP_AUTHORS_SQL = top_authors_sql(20)


def research_topics_sql(limit: int = 20) -> str:
    return f"""
SELECT topic, paper_count, avg_citations, ai_papers, ai_percentage FROM (
  SELECT primary_topic AS topic, CAST(count(*) AS BIGINT) AS paper_count,
         {_ha("sum(cited_by_count)", "count(cited_by_count)", 2)} AS avg_citations,
         CAST(count(*) FILTER (WHERE has_ai_field) AS BIGINT) AS ai_papers,
         {_ha("count(*) FILTER (WHERE has_ai_field)", "count(*)", 1, 100)} AS ai_percentage
  FROM papers WHERE primary_topic IS NOT NULL AND primary_topic <> ''
  GROUP BY primary_topic HAVING count(*) >= 2)
ORDER BY paper_count DESC, topic ASC LIMIT {limit}
"""


RESEARCH_TOPICS_SQL = research_topics_sql(20)

_GEO_BASE = """
  SELECT p.first_country AS country, count(*) AS paper_count, count(DISTINCT l.author_id) AS unique_authors,
         sum(p.cited_by_count) AS s, count(p.cited_by_count) AS n,
         count(*) FILTER (WHERE p.is_open_access) AS oa
  FROM papers p LEFT JOIN paper_authors l ON l.paper_id = p.paper_id AND l.author_position = 'first'
  WHERE p.first_country IS NOT NULL AND p.first_country <> ''
  GROUP BY p.first_country HAVING count(*) >= 3
"""

GEOGRAPHIC_DISTRIBUTION_SQL = f"""
SELECT country, CAST(paper_count AS BIGINT) AS paper_count, CAST(unique_authors AS BIGINT) AS unique_authors,
       {_ha("s", "n", 2)} AS avg_citations, CAST(oa AS BIGINT) AS oa_papers
FROM ({_GEO_BASE}) ORDER BY paper_count DESC, country ASC LIMIT 25
"""

RECENT_PAPERS_SQL = """
SELECT title, coalesce(journal_name, 'Unknown Journal') AS journal, publication_date AS date,
       cited_by_count AS citations, is_open_access AS open_access, coalesce(first_country, 'Unknown') AS country, paper_id
FROM papers WHERE publication_date IS NOT NULL
ORDER BY publication_date DESC, cited_by_count DESC NULLS FIRST, paper_id ASC LIMIT 10
"""

AI_FOCUS_SHARE_SQL = f"""
WITH t AS ({research_topics_sql(8)}),
s AS (SELECT CAST(coalesce(sum(ai_papers), 0) AS BIGINT) AS ai_papers,
             CAST(coalesce(sum(paper_count), 0) AS BIGINT) AS topic_papers FROM t)
SELECT ai_papers, topic_papers, coalesce({_he("ai_papers", "topic_papers", 1, 100)}, 0.0) AS ai_percentage FROM s
"""

TOP_INSTITUTIONS_SQL = f"""
SELECT institution, CAST(sum(papers) AS BIGINT) AS papers, CAST(sum(citations) AS BIGINT) AS citations
FROM ({top_authors_sql(30)}) WHERE institution <> 'Unknown'
GROUP BY institution ORDER BY citations DESC, institution ASC LIMIT 10
"""

AI_FOCUSED_TOPICS_SQL = f"""
SELECT * FROM ({research_topics_sql(25)}) WHERE ai_percentage > 50
ORDER BY paper_count DESC, topic ASC LIMIT 10
"""

RANK_TOPICS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY avg_citations DESC, topic ASC) AS INT) AS rank,
         topic, paper_count, avg_citations, ai_papers, ai_percentage
  FROM ({research_topics_sql(25)}))
WHERE rank <= 10 ORDER BY rank
"""

OPEN_ACCESS_BY_COUNTRY_SQL = f"""
SELECT country, paper_count, unique_authors, avg_citations, oa_papers,
       {_he("oa_papers", "paper_count", 1, 100)} AS oa_percentage
FROM ({GEOGRAPHIC_DISTRIBUTION_SQL}) ORDER BY paper_count DESC, country ASC LIMIT 15
"""
