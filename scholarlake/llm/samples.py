"""Bounded samples of labelled rows, for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, size: int) -> DataFrame:
    """At most `size` labelled documents as (doc_id, text, label), spread evenly by a hash of the id.

    The chosen ids are bounded by `size`, so they are broadcast and the
    documents are not shuffled.  Rows without a label or an id are not used; of several
    labels for one id the smallest counts.  Fit on the rows in an order of their
    own, as Spark may return them in any."""
    chosen = (labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.min(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(size))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
