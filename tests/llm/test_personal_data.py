"""Findings of personal data against plain searches.  All names and numbers are made up for the tests."""

import hashlib
import random
import re

import pytest

from scholarlake.llm import personal_data as P

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(number):
    total = 0
    for i, c in enumerate(reversed(number)):
        d = int(c) * (1 + i % 2)
        total += d // 10 + d % 10
    return total % 10 == 0


def plain_findings(text):
    number = lambda m: re.sub("[^0-9]", "", m[0])
    out = [("email", *m.span()) for m in EMAIL.finditer(text)]
    out += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    out += [("card", *m.span()) for m in CARD.finditer(text) if 16 <= len(number(m)) <= 19 and luhn(number(m))]
    return out + [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= len(number(m)) <= 15]


def test_certain_findings_equal_plain_search():
    rng = random.Random(4)
    pieces = ["@", ".", "-", "+", " ", "a", "é", "1", "255", "256", "0012", "4", "(", ")", "mail", "x@y.zz", "10.0.0.1",
              "4111111111111111", "+1 (017) 555-7713", "\n", "_", "4929 3483 8534 6306"]
    total = 0
    for _ in range(20_000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 12)))
        expected = plain_findings(text)
        assert [x[:3] for x in P.findings(text) if x[0] in P.CERTAIN] == expected, text
        total += len(expected)
    assert total > 10_000


@pytest.mark.parametrize("text, kinds", [
    ("Bank account GB82 WEST 1234 5698 7654 32 is closed", ["account"]),
    ("Code GB83WEST12345698765432 is closed", []),
    ("his social security number is 123-45-6789", ["identity"]),
    ("part 123-45-6789 of the order", []),
    ("paid by card 378282246310005", ["short_card"]),
    ("sample 378282246310005", []),
    ("phone: (030) 5550 1234", ["local_phone"]),
    ("between 030 5550 1234", []),
])
def test_checksums_and_context_decide_about_the_rest(text, kinds):
    assert [x[0] for x in P.findings(text)] == kinds


def test_whole_table_with_odd_rows(spark, documents):
    long = "x " * 600_000 + "ann@example.com"
    texts = ["Write to bob@example.com or +44 20 5550 1234", None, "", long, "é bob@example.com", "é bob@example.com"]
    docs = documents(texts, findings=["clash"] * 6)
    rows = {r["doc_id"]: r for r in P.summarize_findings(P.find_personal_data(docs)).collect()}
    assert len(rows) == 6
    assert rows[0]["spans"] == "email:9:24,phone:28:44" and (rows[0]["n_email"], rows[0]["n_phone"]) == (1, 1)
    assert rows[0]["base_sha256"] == hashlib.sha256(b"email:9:24,phone:28:44").hexdigest()
    assert rows[1]["base_sha256"] == rows[2]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert rows[3]["spans"] == "email:1200000:1200015"
    assert rows[4]["spans"] == rows[5]["spans"] == "email:2:17"
    masked = {r["doc_id"]: r for r in P.mask_personal_data(docs).collect()}
    assert masked[0]["text"] == "Write to [email] or [phone]" and masked[1]["text"] is None
    assert masked[4]["findings"] == "clash"
    assert P.find_personal_data(docs.limit(0)).count() == 0
