"""Parameterised SQL over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Papers whose stored relevance score is above a bound passed as a named parameter.
RELEVANCE_THRESHOLD_SQL = """
SELECT paper_id, title, ai_relevance_score
FROM {papers}
WHERE ai_relevance_score > :threshold
"""

# The same query with the default bound inlined, over a table named papers.
RELEVANCE_THRESHOLD_SCAN_SQL = "SELECT paper_id, title, ai_relevance_score FROM papers WHERE ai_relevance_score > 0.4"


def run_sql(spark: SparkSession, sql: str, args: dict | None = None, **tables: DataFrame) -> DataFrame:
    """Run SQL with bound parameters; DataFrames are referenced as {name} in the text."""
    return spark.sql(sql, args=args or {}, **tables)


def relevance_threshold_scan(papers: DataFrame, threshold: float = 0.4) -> DataFrame:
    return run_sql(papers.sparkSession, RELEVANCE_THRESHOLD_SQL, {"threshold": threshold}, papers=papers)
