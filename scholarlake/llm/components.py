"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def connected_components(spark: SparkSession, edges: DataFrame, folder: str) -> DataFrame:
    """Map every id in `edges` (a, b) to the smallest id of its component: (id, component).

    Alternates between linking each node's larger neighbours and its smaller
    ones to the least of them, which halves distances, so that the number of
    turns grows with the logarithm of a component's size.  Each turn is written
    below `folder`, so lost executors cost one turn at most."""

    def store(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema("a long, b long").parquet(f"{folder}/{name}")

    edges = store(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "edges")
    turn = 0
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        # Every node's larger neighbours go to the least one around it ...
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # ... and then its smaller ones do, and the node itself.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select("b", "m").union(least).toDF("a", "b").where("a <> b").distinct()
        new = store(small, f"turn-{turn}")
        turn += 1
        if new.exceptAll(edges).isEmpty() and edges.exceptAll(new).isEmpty():
            break
        edges = new
    return edges.toDF("id", "component").union(edges.select("b", "b").distinct().toDF("id", "component"))
