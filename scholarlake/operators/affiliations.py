"""Where authors worked over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import stored
from . import works as W
from .works_sql import EXTRACT_PAPER_AUTHORS_SQL, RECONCILE_DATES_SQL


def dated_affiliations(works: DataFrame) -> DataFrame:
    """author_id, paper_id, date and first institution of every authorship, as its latest usable fetch states them."""
    prepared = W.with_valid_authorships(W.with_dates(W.with_identifiers(works)))
    links = W.link_rows(W.with_repair(W.with_authorship_summary(prepared)), carry=("pub_date",))
    return (links.where("institution_names is not null and pub_date is not null")
            .groupBy("paper_id", "author_id")
            .agg(F.max_by(F.struct("pub_date", F.get("institution_names", 0).alias("institution")), F.struct("batch_id", "ord")).alias("x"))
            .select("author_id", "paper_id", F.col("x.pub_date").alias("date"), "x.institution"))


def runs_in_order(rows: DataFrame, group: str, order: list[str], value: str, partitions: int | None = None) -> DataFrame:
    """`rows` with `run`, the number of its unbroken run of equal `value`s within `group`, in the given order.

    A window over a whole group would put all of it in one task.  Here rows are
    dealt by range, so that a large group covers several parts; runs are found
    inside each part, and one row for each group and part carries the last value
    and the number of runs so far over to the next.  `value` must not be null."""
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = stored(rows.repartitionByRange(n, group, *order).withColumn("_part", F.spark_partition_id()), "ordered")
    inside = Window.partitionBy(group, "_part").orderBy(*order)
    before = F.lag(value).over(inside)
    marked = dealt.withColumn("_change", (before.isNotNull() & (before != F.col(value))).cast("long"))
    place = F.struct(*order)
    parts = marked.groupBy(group, "_part").agg(
        F.min_by(value, place).alias("_first"), F.max_by(value, place).alias("_last"), F.sum("_change").alias("_inner"))
    over_parts = Window.partitionBy(group).orderBy("_part")
    previous = F.lag("_last").over(over_parts)
    parts = parts.withColumn("_opens", F.when(previous == F.col("_first"), 0).otherwise(1))
    parts = parts.withColumn("_start", F.sum(F.col("_opens") + F.col("_inner")).over(over_parts) - F.col("_inner"))
    runs = F.sum("_change").over(inside) + F.col("_start")
    return (marked.join(parts.select(group, "_part", "_start"), [group, "_part"])
            .withColumn("run", runs.cast("int")).drop("_part", "_start", "_change"))


def affiliation_history(works: DataFrame) -> DataFrame:
    """author_id, period, institution, valid_from, valid_to and papers.

    A period is an unbroken run of papers from one institution, by date and
    paper; returning to an earlier institution starts a new one.  A period ends
    where the next begins, the last one is open."""
    runs = runs_in_order(dated_affiliations(works), "author_id", ["date", "paper_id"], "institution")
    periods = stored(runs.groupBy("author_id", F.col("run").alias("period"), "institution")
                     .agg(F.min("date").alias("valid_from"), F.count(F.lit(1)).alias("papers")), "periods")
    following = periods.select("author_id", (F.col("period") - 1).alias("period"), F.col("valid_from").alias("valid_to"))
    return periods.join(following, ["author_id", "period"], "left").select(
        "author_id", "period", "institution", "valid_from", "valid_to", "papers")


# Reference SQL (DuckDB dialect): windows over each author's whole history.
AFFILIATION_HISTORY_SQL = f"""
WITH l AS ({EXTRACT_PAPER_AUTHORS_SQL}), d AS ({RECONCILE_DATES_SQL}),
dated AS (SELECT l.*, d.publication_date AS date FROM l JOIN d USING (batch_id, ord)
          WHERE institution_names IS NOT NULL AND d.publication_date IS NOT NULL),
one AS (SELECT author_id, paper_id, date, institution_names[1] AS institution FROM dated
        QUALIFY row_number() OVER (PARTITION BY author_id, paper_id ORDER BY batch_id DESC, ord DESC) = 1),
marked AS (SELECT *, coalesce(institution <> lag(institution) OVER w, true) AS opens FROM one
           WINDOW w AS (PARTITION BY author_id ORDER BY date, paper_id)),
numbered AS (SELECT *, CAST(sum(CAST(opens AS INT)) OVER (PARTITION BY author_id ORDER BY date, paper_id) AS INT) AS period FROM marked)
SELECT author_id, period, any_value(institution) AS institution, min(date) AS valid_from,
       lead(min(date)) OVER (PARTITION BY author_id ORDER BY period) AS valid_to, count(*) AS papers
FROM numbered GROUP BY author_id, period
"""
