"""Stored papers that are one publication: merged into the most cited one, with the links of all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import ids


def merged_into(papers: DataFrame) -> DataFrame:
    """paper_id and survivor of every paper that shares its DOI with a better one.

    The most cited paper survives (no count is least), then the smallest id.
    Papers are folded into one row per DOI before the shuffle, so a DOI on very
    many papers costs one row per task."""
    keyed = papers.select("paper_id", ids.doi_key("doi").alias("doi_key"), F.col("cited_by_count").cast("long").alias("c")).where("doi_key is not null")
    best = F.min(F.struct(F.col("c").isNull().alias("unknown"), (-F.col("c")).alias("c"), "paper_id"))["paper_id"]
    groups = keyed.groupBy("doi_key").agg(best.alias("survivor"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return keyed.join(groups, "doi_key").where("paper_id <> survivor").select("paper_id", "survivor")


def without_merged(papers: DataFrame, merged: DataFrame) -> DataFrame:
    return papers.join(merged, "paper_id", "left_anti").select(papers.columns)


def moved_links(paper_authors: DataFrame, merged: DataFrame) -> DataFrame:
    """The links with merged papers replaced by their survivor, one for each paper and author.

    The survivor's own link goes before one that moved there, then the one of
    the smallest old id."""
    to = F.coalesce("survivor", "paper_id")
    links = paper_authors.join(merged, "paper_id", "left").select(
        to.alias("paper"), F.col("author_id").alias("author"),
        F.struct(F.col("survivor").isNotNull().alias("moved"), F.col("paper_id").alias("old")).alias("order"),
        F.struct(*(to.alias(c) if c == "paper_id" else F.col(c) for c in paper_authors.columns)).alias("link"))
    return links.groupBy("paper", "author").agg(F.min_by("link", "order").alias("link")).select("link.*")


def merge_summary(papers: DataFrame, paper_authors: DataFrame, merged: DataFrame) -> DataFrame:
    """merged_papers, cited_by_count and author_count of each paper left, from the tables after the merge."""
    gone = merged.groupBy(F.col("survivor").alias("paper_id")).agg(F.count(F.lit(1)).alias("merged_papers"))
    people = paper_authors.groupBy("paper_id").agg(F.count(F.lit(1)).alias("author_count"))
    return (papers.select("paper_id", "cited_by_count").join(gone, "paper_id", "left").join(people, "paper_id", "left")
            .select("paper_id", F.coalesce("merged_papers", F.lit(0)).alias("merged_papers"), "cited_by_count",
                    F.coalesce("author_count", F.lit(0)).alias("author_count")))


# Reference SQL (DuckDB dialect): publications first, then their authors.
MERGE_DUPLICATE_PAPERS_SQL = r"""
WITH k AS (SELECT paper_id, cited_by_count,
                  coalesce('k' || nullif(regexp_replace(regexp_replace(regexp_replace(lower(doi), '^\s+|\s+$', '', 'g'),
                                         '^https://doi\.org/', ''), '^doi:', ''), ''), 'p' || paper_id) AS pub FROM papers),
r AS (SELECT *, row_number() OVER (PARTITION BY pub ORDER BY cited_by_count DESC NULLS LAST, paper_id) AS place,
             count(*) OVER (PARTITION BY pub) AS n FROM k),
a AS (SELECT pub, count(DISTINCT author_id) AS authors FROM k JOIN paper_authors USING (paper_id) GROUP BY pub)
SELECT paper_id, n - 1 AS merged_papers, cited_by_count, coalesce(authors, 0) AS author_count
FROM r LEFT JOIN a USING (pub) WHERE place = 1
"""
