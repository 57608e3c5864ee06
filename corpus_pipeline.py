"""From raw documents to packed training sequences.

Each stage takes (spark, docs, root): the documents its predecessor kept, and
the folder with the other tables.  All but the last return the columns of
`documents`; `run` writes every stage's result and reads it again for the next
one, so a lost executor costs one stage at most.

Null and empty texts have no language and go in the first stage.  Rows that
repeat an id stay or go together.  Columns that a stage doesn't know pass
through it, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarlake.llm import decontaminate, language, near_duplicates, packing, secret_scan
from scholarlake.llm.queries import vocabulary
from scholarlake.session import run_folder

LEAST_LANGUAGE_SCORE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents written in one of the corpus's languages; texts without letters or of no clear language go."""
    network = language.train_tagger(docs)
    return (language.identify_language(docs, network)
            .where((F.col("lang_pred") != language.UNKNOWN) & (F.col("lang_score") >= LEAST_LANGUAGE_SCORE))
            .drop("lang_pred", "lang_score"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies (five-word shingles, 80 per cent)."""
    groups = near_duplicates.link_documents(spark, docs, run_folder(spark, "near-duplicates"))
    copies = groups.where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet"))


def masked_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets by a mask; every document stays."""
    masked = secret_scan.mask_secrets(docs, secret_scan.train_network(docs))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 4096 tokens."""
    return packing.pack_documents(spark, docs, run_folder(spark, "packing"), vocabulary())


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("secrets", masked_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over `documents`; returns the packed pieces."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
