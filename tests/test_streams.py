"""Streams give the same rows however records land: late, in parts, repeatedly, or around a stop."""

import os

import pytest
from pyspark.sql import functions as F

from scholarlake.operators.quality import run_quality_suite
from scholarlake.sources.tables import Tables
from scholarlake.streaming import citation_history

from .compare import duck, rows_of_duck, rows_of_spark


@pytest.fixture
def tables(spark, data_dir):
    return Tables(spark, os.path.join(data_dir, "sf0.001"))


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_citation_history_in_any_order(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "odd")
    works = Tables(spark, root).works
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "checkpoint")
    store = citation_history.history_store(spark, str(tmp_path / "state"))
    part = F.pmod(F.xxhash64("batch_id", "ord"), F.lit(4))
    for number in (2, 0, 3, 1, 0):  # the last one lands a second time
        works.where(part == number).write.mode("append").parquet(landing)
        citation_history.start(spark, store, landing, checkpoint).awaitTermination()
    got = sorted(rows_of_spark(citation_history.read_history(store)), key=str)
    assert got == sorted(rows_of_duck(duck(root), citation_history.CITATION_HISTORY_SQL), key=str)
