"""Identifier normalisation: work, author and institution URLs, DOIs and ORCIDs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DOI_URL_PREFIX = "https://doi.org/"
DOI_SCHEME_PREFIX = "doi:"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bare_id(c) -> Column:
    """Text after the last '/' (all of it when there is none); NULL when empty."""
    return F.nullif(F.substring_index(_col(c), "/", -1), F.lit(""))


def _strip_prefix(c: Column, prefix: str) -> Column:
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)


def stored_doi(c) -> Column:
    """The DOI as stored: one exact leading https://doi.org/ removed, case kept."""
    return F.nullif(_strip_prefix(_col(c), DOI_URL_PREFIX), F.lit(""))


def doi_key(c) -> Column:
    """Match key for duplicate detection: lower-cased, trimmed, URL and doi: prefixes removed."""
    x = F.regexp_replace(F.lower(_col(c)), r"(?U)^\s+|\s+$", "")
    x = _strip_prefix(x, DOI_URL_PREFIX)
    x = _strip_prefix(x, DOI_SCHEME_PREFIX)
    return F.nullif(x, F.lit(""))


def orcid_id(c) -> Column:
    """Text after 'orcid.org/' (the whole value when absent); NULL when empty."""
    return F.nullif(F.substring_index(_col(c), "orcid.org/", -1), F.lit(""))


def id_param(value: str) -> str:
    """A bare id from a parameter that may be given in URL form."""
    return value.rstrip().rsplit("/", 1)[-1] if value else value
