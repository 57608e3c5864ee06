"""One job per corpus operator, each over the whole of its table.

Every function takes (spark, root), reads `<root>/<table>.parquet` and returns
a DataFrame.  Files that a job writes on its way go to a new folder below the
session's shared checkpoint folder.  Vocabulary files lie in the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.session import run_folder

from . import (centroids, collocations, decontaminate, language, near_duplicates, packing, page_text, personal_data, quality,
               rules, secret_scan, token_files, warc)

CAPTURED = "2026-01-01T00:00:00Z"


def _read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{table}.parquet")


def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _remainder(divisor: int) -> F.Column:
    """The document's fold: a checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item, its place and the number of word edits."""
    return decontaminate.find_contamination(_read(spark, root, "documents"), _read(spark, root, "benchmark"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Rule statistics of every document, and whether plain rules and the isolation forest keep it."""
    return rules.apply_quality_rules(_read(spark, root, "documents"), _read(spark, root, "labels"))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by pattern, a digest of the pattern findings, and all spans."""
    docs = _read(spark, root, "documents")
    return secret_scan.scan_secrets(docs, secret_scan.train_network(docs))


def token_archive(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of all documents written as ORC and read back: place, number and checksum for each document."""
    path = run_folder(spark, "token-files")
    token_files.write_token_files(_read(spark, root, "documents"), path, vocabulary(), end_id=2)
    return token_files.with_checksums(token_files.read_token_files(spark, path))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree to 85 per cent, directly or over others."""
    return near_duplicates.link_documents(spark, _read(spark, root, "documents"), run_folder(spark, "similar"),
                                          words=4, percent=85)


def web_archive(spark: SparkSession, root: str) -> DataFrame:
    """Pages written as web archives and read back: payload size and digest, and which page a copy refers to."""
    return warc.archive_round_trip(spark, _read(spark, root, "pages"), run_folder(spark, "warc"), CAPTURED).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract_main_text(_read(spark, root, "pages"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labels; `held_out` marks the rest."""
    held_out = _remainder(5) == 0
    labels = _read(spark, root, "labels").where(~held_out)
    return quality.score_quality(_read(spark, root, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them; `held_out` marks the rest."""
    docs, held_out = _read(spark, root, "documents"), _remainder(4) == 2
    network = language.train_tagger(docs.where(~held_out))
    return language.identify_language(docs.select("doc_id", "text"), network).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack_documents(spark, _read(spark, root, "documents"), run_folder(spark, "packing"), vocabulary())


def personal_findings(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts of certain findings by kind, a digest of them, and all spans."""
    return personal_data.summarize_findings(personal_data.find_personal_data(_read(spark, root, "documents")))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words attract each other most, among those found 100 times or more."""
    return collocations.mine_collocations(spark, _read(spark, root, "documents"), run_folder(spark, "collocations"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's cluster of 16, its distance to the centroid, and how tight clusters are."""
    return centroids.cluster_vectors(spark, _read(spark, root, "embeddings"), run_folder(spark, "centroids"))
