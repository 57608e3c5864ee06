"""Reading the tables of a data root.

A root is a folder that holds one Parquet dataset per table
(`<root>/<name>.parquet`, a file or a directory of files).  Reads declare
the schema, so Parquet column pruning and filter pushdown apply and a
drifting file fails loudly instead of changing types.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from . import schemas


# Tables whose rows carry heavy per-row array work (nested records).
SPREAD = ("works",)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    A nested-record table stored in few row groups would run its per-row
    array work on as many tasks as it has row groups; when it has fewer
    input partitions than the session's parallelism its rows are spread
    evenly first.  Large inputs already have many partitions and are read
    as they are."""
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.read
    ddl = schemas.BY_NAME.get(name)
    if ddl is not None:
        reader = reader.schema(ddl)
    df = reader.parquet(path)
    return spread(df) if name in SPREAD else df


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the session's parallelism when the input has fewer partitions.

    For per-row heavy work (array functions, regular expressions) on an input
    stored in few row groups; inputs with enough partitions are unchanged."""
    want = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df


class Tables:
    """Lazy access to the tables of one root: `Tables(spark, root).papers`."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def works(self) -> DataFrame:
        return self.read("works")

    @cached_property
    def landings(self) -> DataFrame:
        return self.read("landings")

    @cached_property
    def concepts(self) -> DataFrame:
        return self.read("concepts")

    @cached_property
    def papers(self) -> DataFrame:
        return self.read("papers")

    @cached_property
    def authors(self) -> DataFrame:
        return self.read("authors")

    @cached_property
    def paper_authors(self) -> DataFrame:
        return self.read("paper_authors")
