"""Citation histories of papers, kept from a stream of fetched records.

The state is one row for each paper with its count in every batch, stored in
key buckets.  A count belongs to a batch, and within it to the record with the
highest position, so records may arrive in any order: a late batch takes its
place among the others, and repeated records change nothing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import works as W
from ..operators.works_sql import bare
from ..sources.buckets import BucketStore
from .landed import works_stream

FETCHES = "array<struct<batch_id: bigint, ord: bigint, citations: bigint>>"


def history_store(spark: SparkSession, root: str) -> BucketStore:
    return BucketStore(spark, root, {"histories": (f"paper_id string, fetches {FETCHES}", "paper_id")})


def _one_per_batch(fetches: Column) -> Column:
    """Of each batch's entries the one with the highest position, by batch."""
    ordered = F.array(F.sort_array(fetches))
    return F.flatten(F.transform(ordered, lambda x: F.filter(
        x, lambda f, i: ~F.coalesce(F.get(x, i + 1)["batch_id"] == f["batch_id"], F.lit(False)))))


def add_fetches(store: BucketStore, works: DataFrame) -> None:
    """Merge the records' counts into the stored histories; only buckets with papers among them are rewritten."""
    counts = (W.with_counts(W.with_identifiers(works)).where("paper_id is not null")
              .groupBy("paper_id", "batch_id").agg(F.max(F.struct("batch_id", "ord", "citations")).alias("fetch")))
    new = counts.groupBy("paper_id").agg(F.collect_list("fetch").alias("new")).persist()
    touched = store.buckets_of("histories", new)
    if touched:
        base = store.version()
        none = F.array().cast(FETCHES)
        merged = store.read(base, "histories", touched).join(new, "paper_id", "full").select(
            "paper_id", _one_per_batch(F.concat(F.coalesce("fetches", none), F.coalesce("new", none))).alias("fetches"))
        store.commit(base, {"histories": store.write("histories", merged)})
    new.unpersist()


def read_history(store: BucketStore) -> DataFrame:
    """paper_id, batch_id, citations and gained: one row for each batch that changed a paper's count, and for its first."""
    fetches = F.col("fetches")
    steps = F.transform(fetches, lambda f, i: F.struct(
        f["batch_id"].alias("batch_id"), f["citations"].alias("citations"),
        (f["citations"] - F.get(fetches, i - 1)["citations"]).alias("gained")))
    return (store.read(store.version(), "histories").select("paper_id", F.inline(steps))
            .where("gained is null or gained <> 0"))


def start(spark: SparkSession, store: BucketStore, source: str, checkpoint: str, available_now: bool = True):
    """Follow the records landed at `source`; with available_now the stream stops after the backlog."""
    writer = (works_stream(spark, source).writeStream.foreachBatch(lambda batch, epoch: add_fetches(store, batch))
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


# Reference SQL (DuckDB dialect): a window over each paper's batches.
CITATION_HISTORY_SQL = f"""
WITH c AS (SELECT {bare('id')} AS paper_id, batch_id, arg_max(CAST(least(coalesce(cited_by_count, 0), 100000) AS BIGINT), ord) AS citations
           FROM works GROUP BY ALL),
g AS (SELECT *, citations - lag(citations) OVER (PARTITION BY paper_id ORDER BY batch_id) AS gained FROM c WHERE paper_id IS NOT NULL)
SELECT paper_id, batch_id, citations, gained FROM g WHERE gained IS NULL OR gained <> 0
"""
