"""Publishing the stored tables as immutable snapshots.

Parquet has no transactions, so a publish writes all tables of a version
into a new folder and then appends one commit record.  Readers take the
newest committed version, so they never see a half-written table, and no
path that may be being read is ever overwritten."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import schemas

TABLES = ("papers", "authors", "paper_authors")
COMMITS = "_commits"

# Column defaults applied when publishing.
DEFAULTS = {
    "papers": {"cited_by_count": 0, "referenced_works_count": 0, "is_retracted": False,
               "is_paratext": False, "has_abstract": False},
    "authors": {"total_papers": 0, "total_citations": 0},
    "paper_authors": {"is_corresponding": False},
}
KEYS = {"papers": ["paper_id"], "authors": ["author_id"], "paper_authors": ["paper_id", "author_id"]}


def typed(name: str, df: DataFrame, fill_defaults: bool = False) -> DataFrame:
    """Cast to the stored schema (column order and types); optionally fill the column defaults."""
    from pyspark.sql.types import _parse_datatype_string

    st = _parse_datatype_string(schemas.BY_NAME[name])
    out = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in st.fields])
    return out.na.fill(DEFAULTS.get(name, {})) if fill_defaults else out


# Sort order inside each written file: row-group statistics on these columns let
# year and author filters skip data without any extra shuffle.
CLUSTER_BY = {
    "papers": ["publication_year", "paper_id"],
    "authors": ["author_id"],
    "paper_authors": ["author_id", "paper_id"],
}


def write_table(name: str, df: DataFrame, path: str, fill_defaults: bool = False) -> None:
    """Write one stored table: typed, clustered within files, never over an existing path."""
    out = typed(name, df, fill_defaults)
    if name in CLUSTER_BY:
        out = out.sortWithinPartitions(*CLUSTER_BY[name])
    out.write.mode("errorifexists").parquet(path)


def new_version() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def committed_versions(spark: SparkSession, root: str) -> DataFrame:
    """version, reset: one row per commit record (empty when nothing is published)."""
    try:
        return spark.read.schema("version string, reset boolean").json(f"{root}/{COMMITS}")
    except Exception as e:  # no commit folder yet
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], "version string, reset boolean")
        raise


def latest_version(spark: SparkSession, root: str) -> str | None:
    row = committed_versions(spark, root).agg(F.max("version").alias("v")).first()
    return row["v"] if row else None


def read_snapshot(spark: SparkSession, root: str, version: str | None = None) -> dict[str, DataFrame] | None:
    version = version or latest_version(spark, root)
    if version is None:
        return None
    return {t: spark.read.schema(schemas.BY_NAME[t]).parquet(f"{root}/v={version}/{t}") for t in TABLES}


def write_snapshot(tables: dict[str, DataFrame], root: str, reset: bool = False, fill_defaults: bool = False) -> str:
    """Write all tables of one version, then commit it.  Returns the version."""
    version = new_version()
    spark = next(iter(tables.values())).sparkSession
    for t in TABLES:
        write_table(t, tables[t], f"{root}/v={version}/{t}", fill_defaults)
    (spark.createDataFrame([(version, reset)], "version string, reset boolean")
     .coalesce(1).write.mode("append").json(f"{root}/{COMMITS}"))
    return version


def _upsert_all(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    return old.join(new.select(*keys), keys, "left_anti").unionByName(new)


def publish_tables(tables: dict[str, DataFrame], root: str, reset: bool = False) -> str:
    """Create or reset the three stored tables under `root`, filling column defaults.

    Without reset, rows of the input replace stored rows with the same key
    and other stored rows stay, so publishing the same input twice gives
    the same tables.  With reset, only the input is visible afterwards."""
    spark = next(iter(tables.values())).sparkSession
    current = None if reset else read_snapshot(spark, root)
    out = {}
    for t in TABLES:
        new = typed(t, tables[t], fill_defaults=True)
        out[t] = new if current is None else _upsert_all(current[t], new, KEYS[t])
    return write_snapshot(out, root, reset=reset, fill_defaults=True)


# Reference SQL (DuckDB dialect): the inventory of publishing the input tables into an empty folder.
PUBLISH_TABLES_SQL = """
SELECT 'papers' AS name, 'table' AS kind, CAST(count(*) AS BIGINT) AS row_count FROM papers
UNION ALL SELECT 'authors', 'table', count(*) FROM authors
UNION ALL SELECT 'paper_authors', 'table', count(*) FROM paper_authors
UNION ALL SELECT 'first_authors', 'view', count(*) FROM paper_authors l JOIN authors a ON a.author_id = l.author_id
          WHERE l.author_position = 'first'
UNION ALL SELECT 'corresponding_authors', 'view', count(*) FROM paper_authors l JOIN authors a ON a.author_id = l.author_id
          WHERE l.is_corresponding
UNION ALL SELECT 'author_productivity', 'view', count(*) FROM authors WHERE total_papers > 0
"""
