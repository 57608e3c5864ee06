"""Keeps the Python workers of an executor small when one follows operators with large word tables."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterator

import pyarrow as pa

ROWS = 1000


def release_tables() -> None:
    """Drop the word tables that the language and token operators keep in this process for their next task."""
    language, tokens = (sys.modules.get(f"{__package__}.{name}") for name in ("language", "tokens"))
    if language:
        language._taggers.clear()
    if tokens:
        tokens.WordEncoder._shared.clear()


def return_memory() -> None:
    """Give freed memory back to the system, where its C library can; the worker process lives on between tasks."""
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most `rows`, so that copies made of a batch stay small."""
    release_tables()
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
    return_memory()
