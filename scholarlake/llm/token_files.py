"""Token ids of a corpus as ORC files.

ORC stores the integer lists in stripes with run-length and bit-packed
encoding, keeps row-group indexes, and adds Bloom filters on the document id:
readers split files by stripe, and a lookup by `doc_id` skips stripes and row
groups by their metadata.

Rows are written in ascending `doc_id` order over all files.  Null texts count
as empty, every document is closed by `end_id`, so an empty one has one token.
Null ids sort first; repeated ids are all kept.  Other columns of the input
are ignored.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import words as W
from .tokens import WordEncoder

_STORED = "doc_id long, block int, block_start long, n_tokens int, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int, compression: str = "zstd") -> None:
    """Encode `docs` (doc_id, text) with the vocabulary file `tokenizer` and write ORC files to `path`.

    The texts are range-partitioned by id once, before they are encoded; each
    task then streams its sorted rows into one file, noting the file's number
    (`block`) and each document's place in it."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, block, written = WordEncoder.shared(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            for texts in W.slices(batch.column("text")):
                ids, bounds = encoder.encode(texts, end_id)
                lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.view(np.int32)))
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(texts.first, texts.count),
                    pa.array(np.full(texts.count, block, np.int32)),
                    pa.array(written + bounds[:-1]),
                    pa.array(np.diff(bounds).astype(np.int32)),
                    lists,
                ], names=["doc_id", "block", "block_start", "n_tokens", "ids"])
                written += len(ids)

    (docs.select(F.col("doc_id").cast("long"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(encode, _STORED)
     .write.option("orc.bloom.filter.columns", "doc_id").option("compression", compression).orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: doc_id, start (tokens of all documents before it), n_tokens, ids."""
    stored = spark.read.schema(_STORED).orc(path)
    blocks = stored.groupBy("block").agg(F.sum("n_tokens").alias("n"))
    # One row per file, so one task can add them up.
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return (stored.join(blocks, "block")
            .select("doc_id", (F.col("before") + F.col("block_start")).alias("start"),
                    F.col("n_tokens").cast("long").alias("n_tokens"), "ids"))


def with_checksums(tokens: DataFrame) -> DataFrame:
    """Replace `ids` by `ids_crc32`: the unsigned CRC-32 of the ids as little-endian 32-bit integers."""

    def checksum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            at, values = ids.offsets.to_numpy(), ids.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)
            crc = [zlib.crc32(values[s:e]) for s, e in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("doc_id", "start", "n_tokens")] + [pa.array(crc, pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return tokens.mapInArrow(checksum, "doc_id long, start long, n_tokens long, ids_crc32 long")
