"""Personal data in texts: patterns propose spans, checksums confirm them, and nearby words move their score.

Addresses of mail and machines, card numbers and international phone numbers
are always reported when their pattern and check hold.  Bank accounts, shorter
card numbers, identity numbers and local phone numbers look like many harmless
numbers, so they are reported only if checksum and context lift their score to
the threshold.

Null and empty texts have no findings.  Positions are code points, ends
exclusive.  Null and repeated ids are kept as they are, row by row.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NEAR = 40  # characters before and after a span in which context words count
THRESHOLD = 0.5
CHECKED, CONTEXT, AGAINST = 0.35, 0.3, -0.3


def digits(span: str) -> str:
    return "".join(c for c in span if "0" <= c <= "9")


def luhn(span: str) -> bool:
    """Whether the digits' check sum is right: every second one from the end counts double, by its digit sum."""
    d = [int(c) for c in digits(span)][::-1]
    return sum(d[::2]) % 10 == -sum(x * 2 - 9 * (x > 4) for x in d[1::2]) % 10


def mod_97(span: str) -> bool:
    """Whether a bank account number leaves 1 when divided by 97, its first four characters last and letters as numbers."""
    code = span.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _address_parts(span: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in span.split("."))


@dataclass(frozen=True)
class Pattern:
    """`needed` decides whether a match counts at all; `checked` raises its score.

    Findings of a `certain` pattern stay, whatever their context says."""

    kind: str
    find: Callable[[str], Iterator[tuple[int, int]]]
    score: float
    needed: Callable[[str], bool] = lambda span: True
    checked: Callable[[str], bool] = lambda span: False
    certain: bool = False
    context: tuple[str, ...] = ()


# The repeats are possessive and start only where a run does, so each search takes time in proportion to the text.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def _mail_addresses(text: str) -> Iterator[tuple[int, int]]:
    """The longest local part before each @ that a domain follows; a domain is never the next address's local part."""
    done = 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            done = m.end()
            yield start, done


def _spans(pattern: str) -> Callable[[str], Iterator[tuple[int, int]]]:
    compiled = re.compile(pattern)
    return lambda text: (m.span() for m in compiled.finditer(text))


PATTERNS = [
    Pattern("email", _mail_addresses, 0.9, certain=True),
    Pattern("ip", _spans(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), 0.6, _address_parts, certain=True,
            context=("server", "host", "address", "login", "client")),
    Pattern("card", _spans(r"[0-9](?:[\x20-]?[0-9])++"), 0.5,
            lambda s: 16 <= len(digits(s)) <= 19 and luhn(s), luhn, certain=True, context=("card", "visa", "credit", "payment")),
    Pattern("phone", _spans(r"\+[0-9][\x20().0-9-]+[0-9]"), 0.7, lambda s: 8 <= len(digits(s)) <= 15, certain=True,
            context=("tel", "phone", "call", "mobile", "fax")),
    Pattern("account", _spans(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?:\x20[A-Z0-9]{4}){2,7}(?:\x20[A-Z0-9]{1,3})?)"
                              r"(?![A-Za-z0-9])"), 0.3, mod_97, mod_97, context=("iban", "account", "bank", "konto", "compte")),
    Pattern("short_card", _spans(r"(?<![0-9][\x20-])(?<![0-9])[0-9]{4}[\x20-]?[0-9]{4,6}[\x20-]?[0-9]{4,5}(?![\x20-]?[0-9])"), 0.0,
            lambda s: 13 <= len(digits(s)) <= 15 and luhn(s), luhn, context=("card", "amex", "visa", "credit", "payment")),
    Pattern("identity", _spans(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"), 0.3,
            lambda s: s[:3] not in ("000", "666") and s[0] != "9" and s[4:6] != "00" and s[7:] != "0000",
            context=("social security", "ssn", "identity", "taxpayer")),
    Pattern("local_phone", _spans(r"(?<![0-9+().-])(?<![0-9)]\x20)\(?0?[0-9]{2,4}\)?[\x20/-][0-9]{3,4}[\x20-]?[0-9]{3,5}(?![\x20-]?[0-9])"), 0.2,
            lambda s: 8 <= len(digits(s)) <= 12, context=("tel", "phone", "call", "mobile", "fax", "móvil", "handy")),
]
KINDS = [p.kind for p in PATTERNS]
CERTAIN = [p.kind for p in PATTERNS if p.certain]
# Words that speak for a harmless number.
HARMLESS = re.compile(r"\b(?:isbn|issn|doi|order|invoice|version|serial|article|page)\b")
_CONTEXT = {p.kind: re.compile(r"\b(?:" + "|".join(p.context) + r")") for p in PATTERNS if p.context}
_DIGIT = re.compile("[0-9]")

Finding = tuple[str, int, int, float]


def findings(text: str, threshold: float = THRESHOLD) -> list[Finding]:
    """kind, start, end and score of all personal data in a text, by kind and start.

    Uncertain findings never overlap certain ones."""
    has_digit, found = _DIGIT.search(text) is not None, []
    for p in PATTERNS:
        if not ("@" in text if p.kind == "email" else has_digit):
            continue
        for start, end in p.find(text):
            span = text[start:end]
            if not p.needed(span):
                continue
            near = f"{text[max(0, start - NEAR):start]} {text[end:end + NEAR]}".lower()
            score = p.score + CHECKED * p.checked(span)
            if p.kind in _CONTEXT and _CONTEXT[p.kind].search(near):
                score += CONTEXT
            if HARMLESS.search(near):
                score += AGAINST
            if p.certain:
                score = max(score, threshold)
            elif score < threshold or any(s < end and start < e for _, s, e, _ in found):
                continue
            found.append((p.kind, start, end, round(min(score, 1.0), 2)))
    return found


_SCHEMA = pa.schema([("doc_id", pa.int64()), ("findings", pa.list_(pa.struct(
    [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])))])


def find_personal_data(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id and `findings` (kind, start, end, score) of every document (doc_id, text)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end", "score"), x)) for x in findings(text.as_py() or "", threshold)]
                     for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, _SCHEMA.field(1).type)], schema=_SCHEMA)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        find, "doc_id long, findings array<struct<kind: string, start: long, end: long, score: double>>")


def _number_of(kind: str) -> Column:
    return F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")


def _listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def summarize_findings(found: DataFrame) -> DataFrame:
    """For each row of `find_personal_data`: numbers of certain findings by kind, a digest of them, and all spans as text."""
    certain = F.filter("findings", lambda x: x["kind"].isin(CERTAIN))
    return found.select(
        "doc_id", *map(_number_of, CERTAIN),
        F.sha2(_listed(certain), 256).alias("base_sha256"), _listed(F.col("findings")).alias("spans"))


def mask_personal_data(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents with every finding in `text` replaced by its kind in brackets; other columns stay as they are."""
    at = docs.columns.index("text")

    def mask(text: str | None) -> str | None:
        parts, done = [], 0
        for kind, start, end, _ in sorted(findings(text or "", threshold), key=lambda x: (x[1], -x[2])):
            if start >= done:
                parts += [text[done:start], f"[{kind}]"]
            done = max(done, end)
        return "".join([*parts, text[done:]]) if parts else text

    def hide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(batch.columns)
            columns[at] = pa.array([mask(text.as_py()) for text in columns[at]], columns[at].type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(hide, docs.schema)
