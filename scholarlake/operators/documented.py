"""Ad-hoc relational questions over the stored tables: per-year leaders,
journal volume, author rankings, one author's papers and co-authors,
first-author joins, international authors and affiliation lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import id_param
from ..functions.rounding import ratio_half_away
from ..functions.rounding import sql_half_away as _ha

DEFAULT_AUTHOR = "A5900000000"


def top_cited_in_year(papers: DataFrame, year: int = 2025, limit: int = 10) -> DataFrame:
    return (papers.filter(F.col("publication_year") == year)
            .orderBy(F.col("cited_by_count").desc_nulls_first(), F.col("paper_id").asc()).limit(limit)
            .select("paper_id", "title", "journal_name", "cited_by_count"))


def oa_status_by_year(papers: DataFrame) -> DataFrame:
    return (papers.groupBy("publication_year", "oa_status").agg(F.count(F.lit(1)).cast("long").alias("paper_count"))
            .orderBy(F.col("publication_year").desc_nulls_first(), F.col("oa_status").asc_nulls_first()))


def journal_volume(papers: DataFrame, limit: int = 20) -> DataFrame:
    return (papers.groupBy("journal_name")
            .agg(F.count(F.lit(1)).cast("long").alias("papers"), F.avg("cited_by_count").alias("avg_citations"))
            .orderBy(F.col("papers").desc(), F.col("journal_name").asc_nulls_first()).limit(limit))


def high_impact_papers(papers: DataFrame, min_fwci: float = 1.5, limit: int = 50) -> DataFrame:
    return (papers.filter(F.col("fwci") >= F.lit(min_fwci))
            .orderBy(F.col("fwci").desc(), F.col("paper_id").asc()).limit(limit)
            .select("paper_id", "title", "journal_name", "fwci", "cited_by_count"))


def prolific_authors(authors: DataFrame, limit: int = 20) -> DataFrame:
    return (authors.orderBy(F.col("total_papers").desc_nulls_first(), F.col("author_id").asc()).limit(limit)
            .select("author_id", "display_name", "total_papers", "total_citations", "primary_institution"))


def most_cited_authors(authors: DataFrame, limit: int = 20) -> DataFrame:
    return (authors.orderBy(F.col("total_citations").desc_nulls_first(), F.col("author_id").asc()).limit(limit)
            .select("author_id", "display_name", "total_citations", "total_papers",
                    ratio_half_away("total_citations", "total_papers", 2).alias("avg_citations")))


def papers_by_author(paper_authors: DataFrame, papers: DataFrame, author_id: str = DEFAULT_AUTHOR) -> DataFrame:
    """One author's links joined to their papers; the filtered link side is small."""
    aid = id_param(author_id)
    mine = paper_authors.filter(F.col("author_id") == aid).select("paper_id", "author_position", "is_corresponding")
    return (papers.select("paper_id", "title", "publication_year", "publication_date", "journal_name", "cited_by_count")
            .join(mine, "paper_id")
            .orderBy(F.col("publication_date").desc_nulls_first(), F.col("paper_id").asc())
            .select("paper_id", "title", "publication_year", "journal_name", "cited_by_count",
                    "author_position", "is_corresponding"))


def coauthors(paper_authors: DataFrame, authors: DataFrame, author_id: str = DEFAULT_AUTHOR, limit: int = 20) -> DataFrame:
    """Co-authors of one author by shared papers, grouped by name.

    The author's papers are selected first, so the pair join only touches
    those papers' links instead of self-joining the whole link table."""
    aid = id_param(author_id)
    mine = paper_authors.filter(F.col("author_id") == aid).select("paper_id")
    others = paper_authors.filter(F.col("author_id") != aid).select("paper_id", "author_id").join(mine, "paper_id")
    named = others.join(authors.select("author_id", "display_name"), "author_id")
    return (named.groupBy("display_name").agg(F.count(F.lit(1)).cast("long").alias("collaboration_count"))
            .orderBy(F.col("collaboration_count").desc(), F.col("display_name").asc()).limit(limit))


def first_author_papers(papers: DataFrame, paper_authors: DataFrame, authors: DataFrame, limit: int = 20) -> DataFrame:
    firsts = paper_authors.filter(F.col("author_position") == "first").select("paper_id", "author_id")
    rows = (papers.select("paper_id", "title", "journal_name", "publication_year", "cited_by_count")
            .join(firsts, "paper_id")
            .join(authors.select("author_id", F.col("display_name").alias("first_author")), "author_id"))
    return (rows.orderBy(F.col("cited_by_count").desc_nulls_first(), F.col("paper_id").asc(), F.col("author_id").asc())
            .limit(limit)
            .select("paper_id", "author_id", "title", "first_author", "journal_name", "publication_year", "cited_by_count"))


def international_authors(paper_authors: DataFrame, authors: DataFrame, limit: int = 20) -> DataFrame:
    """Authors whose links name more than one distinct country."""
    pairs = (paper_authors.select("author_id", F.explode("countries").alias("country"))
             .filter(F.col("country").isNotNull()).distinct())
    n = pairs.groupBy("author_id").agg(F.count(F.lit(1)).cast("long").alias("distinct_countries")).filter(
        F.col("distinct_countries") > 1)
    return (n.join(authors.select("author_id", "display_name", "total_papers"), "author_id")
            .orderBy(F.col("distinct_countries").desc(), F.col("author_id").asc()).limit(limit)
            .select("author_id", "display_name", "total_papers", "distinct_countries"))


def top_corresponding_authors(paper_authors: DataFrame, authors: DataFrame, limit: int = 20) -> DataFrame:
    n = (paper_authors.filter(F.col("is_corresponding") == F.lit(True)).groupBy("author_id")
         .agg(F.count(F.lit(1)).cast("long").alias("corresponding_papers")))
    return (n.join(authors.select("author_id", "display_name", "total_papers"), "author_id")
            .orderBy(F.col("corresponding_papers").desc(), F.col("author_id").asc()).limit(limit)
            .select("author_id", "display_name", "corresponding_papers", "total_papers"))


def affiliation_lookup(paper_authors: DataFrame, countries=("DE", "JP"), institution_ids=("I300013", "I300026")) -> DataFrame:
    """Links whose country or institution arrays hold any given value (whole elements)."""
    c = F.array(*[F.lit(x) for x in countries]) if countries else F.array().cast("array<string>")
    i = F.array(*[F.lit(x) for x in institution_ids]) if institution_ids else F.array().cast("array<string>")

    def any_of(arr, wanted):
        return F.coalesce(F.exists(arr, lambda x: F.array_contains(wanted, x)), F.lit(False))

    return (paper_authors.filter(any_of(F.col("countries"), c) | any_of(F.col("institution_ids"), i))
            .select("paper_id", "author_id", "countries", "institution_ids"))


# Reference SQL (DuckDB dialect) with the default parameters.

TOP_CITED_IN_YEAR_SQL = """
SELECT paper_id, title, journal_name, cited_by_count FROM papers WHERE publication_year = 2025
ORDER BY cited_by_count DESC NULLS FIRST, paper_id ASC LIMIT 10
"""

OA_STATUS_BY_YEAR_SQL = """
SELECT publication_year, oa_status, CAST(count(*) AS BIGINT) AS paper_count FROM papers
GROUP BY publication_year, oa_status
"""

JOURNAL_VOLUME_SQL = """
SELECT journal_name, CAST(count(*) AS BIGINT) AS papers, avg(cited_by_count) AS avg_citations FROM papers
GROUP BY journal_name ORDER BY papers DESC, journal_name ASC NULLS FIRST LIMIT 20
"""

HIGH_IMPACT_PAPERS_SQL = """
SELECT paper_id, title, journal_name, fwci, cited_by_count FROM papers WHERE fwci >= 1.5
ORDER BY fwci DESC, paper_id ASC LIMIT 50
"""

PROLIFIC_AUTHORS_SQL = """
SELECT author_id, display_name, total_papers, total_citations, primary_institution FROM authors
ORDER BY total_papers DESC NULLS FIRST, author_id ASC LIMIT 20
"""

MOST_CITED_AUTHORS_SQL = f"""
SELECT author_id, display_name, total_citations, total_papers,
       {_ha("total_citations", "total_papers", 2)} AS avg_citations
FROM authors ORDER BY total_citations DESC NULLS FIRST, author_id ASC LIMIT 20
"""

PAPERS_BY_AUTHOR_SQL = """
SELECT p.paper_id, p.title, p.publication_year, p.journal_name, p.cited_by_count, l.author_position, l.is_corresponding
FROM paper_authors l JOIN papers p ON p.paper_id = l.paper_id WHERE l.author_id = 'A5900000000'
"""

INTERNATIONAL_AUTHORS_SQL = """
WITH c AS (SELECT author_id, unnest(countries) AS country FROM paper_authors),
n AS (SELECT author_id, count(DISTINCT country) AS distinct_countries FROM c WHERE country IS NOT NULL GROUP BY author_id)
SELECT a.author_id, a.display_name, a.total_papers, CAST(n.distinct_countries AS BIGINT) AS distinct_countries
FROM n JOIN authors a ON a.author_id = n.author_id WHERE n.distinct_countries > 1
ORDER BY distinct_countries DESC, a.author_id ASC LIMIT 20
"""

AFFILIATION_LOOKUP_SQL = """
SELECT paper_id, author_id, countries, institution_ids FROM paper_authors
WHERE coalesce(list_has_any(countries, ['DE', 'JP']), false)
   OR coalesce(list_has_any(institution_ids, ['I300013', 'I300026']), false)
"""
