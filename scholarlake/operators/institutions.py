"""Institutions as a table of their own, built from the authorships of all fetched records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import ids
from . import works as W
from .works_sql import bare


def build_institutions(works: DataFrame) -> DataFrame:
    """institution_id, name, papers, authors and citations, each paper and author counted once.

    An institution's papers, authors and names are first made distinct together,
    in one shuffle by institution and value, so an institution on a third of all
    records spreads over many tasks.  Citations are those of the paper's latest
    fetch, whether or not that fetch still names the institution."""
    records = W.with_counts(W.with_identifiers(works)).where("paper_id is not null")
    latest = (records.groupBy(F.lit("paper").alias("kind"), F.col("paper_id").alias("value"))
              .agg(F.max_by("citations", F.struct("batch_id", "ord")).alias("citations")))
    entries = (W.with_valid_authorships(records).select("paper_id", F.explode("valid").alias("a"))
               .select("paper_id", "a.author_id", F.explode("a.institutions").alias("i"))
               .select(ids.bare_id("i.id").alias("institution_id"), "paper_id", "author_id",
                       F.nullif("i.display_name", F.lit("")).alias("name"))
               .where("institution_id is not null"))
    facts = F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(column).alias("value"))
                      for kind, column in (("paper", "paper_id"), ("author", "author_id"), ("name", "name"))))
    distinct = (entries.select("institution_id", F.inline(facts))
                .groupBy("institution_id", "kind", "value").agg(F.count(F.lit(1)).alias("n")))
    kind = F.col("kind")
    most_used = F.when((kind == "name") & F.col("value").isNotNull(), F.struct((-F.col("n")).alias("n"), "value"))
    return (distinct.join(latest, ["kind", "value"], "left").groupBy("institution_id")
            .agg(F.min(most_used)["value"].alias("name"), F.count_if(kind == "paper").alias("papers"),
                 F.count_if(kind == "author").alias("authors"), F.coalesce(F.sum("citations"), F.lit(0)).alias("citations")))


# Reference SQL (DuckDB dialect): one query for each figure.
BUILD_INSTITUTIONS_SQL = f"""
WITH r AS (SELECT {bare('id')} AS paper_id, batch_id, ord, authorships,
                  CAST(least(coalesce(cited_by_count, 0), 100000) AS BIGINT) AS citations FROM works),
a AS (SELECT paper_id, unnest(authorships) AS a FROM r WHERE paper_id IS NOT NULL),
i AS (SELECT paper_id, {bare('a.author.id')} AS author_id, unnest(a.institutions) AS i FROM a),
e AS (SELECT paper_id, author_id, {bare('i.id')} AS institution_id, nullif(i.display_name, '') AS name
      FROM i WHERE author_id IS NOT NULL AND {bare('i.id')} IS NOT NULL),
latest AS (SELECT paper_id, arg_max(citations, (batch_id, ord)) AS citations FROM r WHERE paper_id IS NOT NULL GROUP BY paper_id),
names AS (SELECT institution_id, name, row_number() OVER (PARTITION BY institution_id ORDER BY count(*) DESC, name) AS place
          FROM e WHERE name IS NOT NULL GROUP BY institution_id, name),
cited AS (SELECT institution_id, CAST(sum(citations) AS BIGINT) AS citations
          FROM (SELECT DISTINCT institution_id, paper_id FROM e) JOIN latest USING (paper_id) GROUP BY institution_id)
SELECT institution_id, any_value(n.name) AS name, count(DISTINCT paper_id) AS papers, count(DISTINCT author_id) AS authors,
       any_value(citations) AS citations
FROM e LEFT JOIN (SELECT * FROM names WHERE place = 1) n USING (institution_id) JOIN cited USING (institution_id)
GROUP BY institution_id
"""
