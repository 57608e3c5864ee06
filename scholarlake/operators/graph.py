"""The co-author graph as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def coauthor_pairs(paper_authors: DataFrame, block_size: int = 64) -> DataFrame:
    """author_a < author_b, shared_papers: every pair of authors sharing a paper.

    The output is the pair set itself, so pairs must be generated.  To keep
    a paper with thousands of authors from producing its n^2 pairs in one
    task, each paper's authors are split into blocks of about `block_size`
    (by a hash), and the self-join runs on (paper, block, block) cells:
    a large paper's pair work spreads over many tasks, a small paper stays one
    cell.  Pairs are then counted by a partially aggregated group-by."""
    links = paper_authors.select("paper_id", "author_id").distinct()
    sizes = links.groupBy("paper_id").agg(F.count(F.lit(1)).alias("_n"))
    blocked = links.join(sizes, "paper_id").withColumn(
        "_nb", F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block_size))).cast("int"))
    blocked = blocked.withColumn("_b", F.pmod(F.xxhash64("author_id"), F.col("_nb")).cast("int"))
    # Each link meets every block of its paper from its own block upward.
    left = blocked.select("paper_id", F.col("author_id").alias("a1"), F.col("_b").alias("b1"),
                          F.explode(F.sequence(F.col("_b"), F.col("_nb") - 1)).alias("b2"))
    right = blocked.select("paper_id", F.col("author_id").alias("a2"), F.col("_b").alias("b2"))
    pairs = left.join(right, ["paper_id", "b2"]).filter(F.col("a1") != F.col("a2"))
    # Within one block both orders appear; keep a1 < a2 there.  Across blocks each pair appears once.
    pairs = pairs.filter((F.col("b1") != F.col("b2")) | (F.col("a1") < F.col("a2")))
    edges = pairs.select(F.least("a1", "a2").alias("author_a"), F.greatest("a1", "a2").alias("author_b"), "paper_id")
    return edges.groupBy("author_a", "author_b").agg(F.count(F.lit(1)).cast("long").alias("shared_papers"))


# Reference SQL (DuckDB dialect): the plain self-join.
COAUTHOR_PAIRS_SQL = """
WITH l AS (SELECT DISTINCT paper_id, author_id FROM paper_authors)
SELECT a.author_id AS author_a, b.author_id AS author_b, CAST(count(DISTINCT a.paper_id) AS BIGINT) AS shared_papers
FROM l a JOIN l b ON a.paper_id = b.paper_id AND a.author_id < b.author_id
GROUP BY a.author_id, b.author_id
"""


def country_collaborations(papers: DataFrame, paper_authors: DataFrame) -> DataFrame:
    """country_a < country_b, paper_count, total_citations: every pair of countries on a stored paper together.

    A paper is folded into its set of countries, which is as long as the list of
    countries at most, and gives its pairs from there."""
    together = (paper_authors.select("paper_id", F.explode("countries").alias("country")).where("country <> ''")
                .groupBy("paper_id").agg(F.array_sort(F.collect_set("country")).alias("all")).where(F.size("all") > 1)
                .join(papers.select("paper_id", F.coalesce("cited_by_count", F.lit(0)).alias("citations")), "paper_id"))
    first = together.select("all", "citations", F.posexplode("all").alias("place", "country_a"))
    pairs = first.select("country_a", F.explode(F.slice("all", F.col("place") + 2, F.size("all"))).alias("country_b"), "citations")
    return pairs.groupBy("country_a", "country_b").agg(
        F.count(F.lit(1)).alias("paper_count"), F.sum("citations").alias("total_citations"))


# Reference SQL (DuckDB dialect): the plain self-join.
COUNTRY_COLLABORATIONS_SQL = """
WITH c AS (SELECT DISTINCT paper_id, country FROM (SELECT paper_id, unnest(countries) AS country FROM paper_authors)
           WHERE country <> '')
SELECT a.country AS country_a, b.country AS country_b, count(*) AS paper_count,
       CAST(sum(coalesce(cited_by_count, 0)) AS BIGINT) AS total_citations
FROM c a JOIN c b ON a.paper_id = b.paper_id AND a.country < b.country JOIN papers p ON p.paper_id = a.paper_id
GROUP BY a.country, b.country
"""
