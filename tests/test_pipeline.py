"""Whole jobs: staging round trip, the quality gate, publishing, the database
exchange and the stream, on the smallest tables."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from scholarlake.operators import works as W
from scholarlake.plans import  jobs
from scholarlake.sources import publish
from scholarlake.sources.tables import Tables


def _root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_publish_twice_is_stable_and_reset_replaces(spark, data_dir, tmp_path):
    t = Tables(spark, _root(data_dir))
    tables = {"papers": t.papers, "authors": t.authors, "paper_authors": t.paper_authors}
    root = str(tmp_path / "pub")
    v1 = publish.publish_tables(tables, root)
    v2 = publish.publish_tables(tables, root)
    a, b = publish.read_snapshot(spark, root, v1), publish.read_snapshot(spark, root, v2)
    for name in publish.TABLES:
        assert a[name].exceptAll(b[name]).count() == 0 and b[name].exceptAll(a[name]).count() == 0
    small = {k: v.limit(3) for k, v in tables.items()}
    publish.publish_tables(small, root, reset=True)
    assert publish.read_snapshot(spark, root)["papers"].count() == 3
    defaults = publish.read_snapshot(spark, root, v2)["papers"]
    assert defaults.filter(F.col("cited_by_count").isNull() | F.col("is_retracted").isNull()).count() == 0


def test_every_registered_job_runs_on_the_odd_tables(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    for name in ("record_outcomes", "flatten_papers", "extract_paper_authors", "coauthor_pairs", "search_papers",
                 "build_title_index", "publish_tables"):
        assert getattr(jobs, name)(spark, root).count() >= 0
    assert W.prepare(Tables(spark, root).works).count() == Tables(spark, root).works.count()


def test_landed_file_is_imported_around_its_bad_elements(spark, data_dir, tmp_path):
    # A made-up file: one good record with a bare keyword, one without an id, and two elements that are no records.
    text = """[{"id": "https://example.org/W1", "title": "t", "keywords": ["Robots", {"display_name": "Maps", "score": 0.5}],
        "authorships": [{"author": {"id": "https://example.org/A1"}}]}, 42, {"title": "no id"}, null]"""
    source = Tables(spark, _root(data_dir))
    for name in ("works", "landings", "papers", "authors", "paper_authors"):
        source.read(name).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    files = [(1, "a.json", dt.datetime(2026, 1, 5), text), (2, "b.json", dt.datetime(2026, 1, 6), "[]")]
    spark.createDataFrame(files, "file_id long, file_name string, as_of timestamp_ntz, content string").write.parquet(
        str(tmp_path / "landed_files.parquet"))
    r = jobs.import_works_file(spark, str(tmp_path)).first()
    assert (r["processed"], r["papers_inserted"], r["failed"], r["malformed"], r["missing_id"], r["exit_code"]) == (
        4, 1, 3, 2, 1, 1)
