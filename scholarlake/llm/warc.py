"""Web archives (WARC 1.1): one gzip member per record, written and read in parallel.

Each task writes one archive and reports its name; a reader takes only reported
archives, so files of failed or repeated attempts are never read.  Pages with
equal payloads are stored once: the others are `revisit` records that name the
stored one.  A reader works through an archive in order and decompresses it
piece by piece; record lengths come from Content-Length, and digests are
verified.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK = 1 << 18
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANIFEST = "archive string, records long"
_RECORDS = ("page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
            "refers_to long")


class Record(NamedTuple):
    headers: dict[str, str]
    http: dict[str, str]
    payload: bytes


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _uri(url: str) -> str:
    """The URL with white space and control characters escaped, so that it stays on its header line."""
    return "".join(c if c > " " and c != "\x7f" else f"%{ord(c):02X}" for c in url)


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record with its HTTP header; a revisit carries the header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Date: {date}",
            f"WARC-Record-ID: <urn:{'uuid:' + str(uuid.uuid4()) if page_id is None else f'page:{page_id}'}>"]
    if url is not None:
        head.append(f"WARC-Target-URI: {_uri(url)}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {_PROFILE}"]
    head += [f"WARC-Payload-Digest: {_digest(payload)}", f"WARC-Block-Digest: {_digest(block)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode().split("\r\n")[1:])}


def _parse(member: bytes) -> Record:
    head, _, rest = member.partition(b"\r\n\r\n")
    if not head.startswith(b"WARC/"):
        raise ValueError("not a WARC record")
    headers = _fields(head)
    size = int(headers["content-length"])
    block = rest[:size]
    if len(block) != size or rest[size:] != b"\r\n\r\n":
        raise ValueError(f"record {headers.get('warc-record-id')} has another length than it states")
    if _digest(block) != headers["warc-block-digest"]:
        raise ValueError(f"record {headers.get('warc-record-id')} is damaged: its block digest differs")
    http, _, payload = block.partition(b"\r\n\r\n")
    if headers["warc-type"] == "response" and _digest(payload) != headers["warc-payload-digest"]:
        raise ValueError(f"record {headers.get('warc-record-id')} is damaged: its payload digest differs")
    return Record(headers, _fields(http), payload)


def read_records(stream: BinaryIO) -> Iterator[Record]:
    """The records of one archive in order; holds one record and one compressed piece at a time."""
    data = stream.read(CHUNK)
    while data:
        member, unzip = bytearray(), zlib.decompressobj(wbits=31)
        while not unzip.eof:
            if not data:
                raise EOFError("the archive ends inside a record")
            member += unzip.decompress(data)
            data = unzip.unused_data or stream.read(CHUNK)
        yield _parse(bytes(member))


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder) if ":/" in folder else (fs.LocalFileSystem(), folder)


def write_archives(pages: DataFrame, folder: str, date: str, least: int = 1000) -> DataFrame:
    """Write `pages` (page_id, url, html) as archives below `folder`; returns archive names and record counts.

    Null html is an empty payload.  Of pages with equal payloads of at least
    `least` bytes the one with the largest page_id is stored, the rest revisit
    it.  Rows that repeat a page_id are each stored.  Executors must reach
    `folder`, a path or URI that pyarrow can open."""
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"),
                         F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    originals = (pages.where(F.octet_length("html") >= least).groupBy("digest")
                 .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    marked = pages.join(originals, "digest", "left").select(
        "page_id", "url", "html", F.when(F.col("page_id") != F.col("original"), F.col("original")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        store.create_dir(path, recursive=True)
        name, count = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{path}/{name}", compression=None) as out:
            for batch in batches:
                for page_id, url, html, refers_to in zip(*batch.columns):
                    pack = zlib.compressobj(wbits=31)
                    out.write(pack.compress(record_bytes(page_id.as_py(), url.as_py(), html.as_py().encode(),
                                                         refers_to.as_py(), date)) + pack.flush())
                    count += 1
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([count])], names=["archive", "records"])

    return marked.mapInArrow(write, _MANIFEST)


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record of the named archives, with the size and SHA-1 of its full payload."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open(folder)
        for batch in batches:
            for name in batch.column("archive").to_pylist():
                rows = []
                with store.open_input_stream(f"{path}/{name}", compression=None) as stream:
                    for r in read_records(stream):
                        rows.append({
                            "page_id": _page(r.headers["warc-record-id"]), "url": r.headers.get("warc-target-uri"),
                            "payload_bytes": int(r.http["content-length"]),
                            "payload_digest": base64.b32decode(r.headers["warc-payload-digest"][5:]).hex(),
                            "record_type": r.headers["warc-type"], "refers_to": _page(r.headers.get("warc-refers-to")),
                        })
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)

    return archives.select("archive").mapInArrow(read, _RECORDS)


_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
                     ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])


def _page(record_id: str | None) -> int | None:
    return int(record_id[10:-1]) if record_id and record_id.startswith("<urn:page:") else None


def archive_round_trip(spark: SparkSession, pages: DataFrame, folder: str, date: str) -> DataFrame:
    """Write archives and their manifest below `folder`, then read every record back."""
    write_archives(pages, f"{folder}/archives", date).write.parquet(f"{folder}/manifest")
    manifest = spark.read.schema(_MANIFEST).parquet(f"{folder}/manifest")
    return read_archives(manifest.repartition(max(1, manifest.count())), f"{folder}/archives")
