"""Date and timestamp parsing of raw ISO text."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_date(c) -> Column:
    """The first ten characters read as a real yyyy-MM-dd calendar date, else NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")


def iso_timestamp(c) -> Column:
    """An ISO timestamp without zone; an offset is dropped; NULL when unreadable."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast("timestamp_ntz")


def as_of_literal(as_of) -> Column:
    """The job clock as a timestamp without zone; accepts a Column, text or a naive datetime.

    A datetime goes in as text, so the session time zone cannot shift it."""
    if isinstance(as_of, Column):
        return as_of.cast("timestamp_ntz")
    if isinstance(as_of, dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(as_of, dt.date):
        as_of = as_of.isoformat()
    return F.lit(as_of).cast("timestamp_ntz")
