"""Personal identifiers: formats against plain regular expressions, and finds by surroundings.

All names, addresses and numbers are made up for the tests."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from kinoscope.llm import private_data

FORMATS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}

TEXTS = [
    "write to a.b@c.d@e.f, or x@y.z_u@v.w! @no.one me@host",
    "hosts 1.2.3.4.5.6.7.8 and 256.1.1.1 and 001.02.3.255 and 1.2.3 9.9.9.9",
    "cards 4111 1111 1111 1111, 4111-1111-1111-1112, 79927398713, 5500 0000 0000 0004 12",
    "phones +1 (555) 010-9999, +12 34, +44 20 7946 0958 1234 5678, ++49 30 901820",
    "é1.2.3.4 😀 +1 555 010 9999\n😀😀a@b.cd",
    "", None, " ", "no identifiers here", "9" * 30_000, "a" * 30_000 + "@b.c", "1 " * 20_000, "x@" * 10_000,
]


def luhn(digits: str) -> bool:
    pairs = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(p // 10 + p % 10 for p in pairs) % 10 == 0


def expected(text: str | None) -> list[tuple]:
    found = []
    for order, (kind, pattern) in enumerate(FORMATS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            valid = {
                "email": True,
                "ip": kind == "ip" and all(int(p) < 256 for p in m.group().split(".")),
                "card": 14 <= len(digits) <= 19 and luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }
            if valid[kind]:
                found.append((m.start(), order, m.end(), kind))
    return [(s, e, k) for s, _, e, k in sorted(found)]


def found(spark, texts: list, extra: str = "") -> list[list[tuple]]:
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    rows = rows.select("*", *[F.lit(1).alias(c) for c in extra.split()])
    return [[(s["start"], s["end"], s["kind"]) for s in r["spans"]] for r in private_data.find(rows).orderBy("doc_id").collect()]


def test_formats_equal_plain_expressions(spark):
    got = found(spark, TEXTS, "row spans kind start end instance salt")
    assert [[s for s in spans if s[2] != "other"] for spans in got] == [expected(t) for t in TEXTS]


def test_surroundings_reveal_numbers_without_a_known_format(spark):
    texts = [f"please call mobile +1 555 010 {n:04} before noon" for n in range(12)]
    texts += ["please call mobile 5550107777 before noon", "order 5550108888 was sent", "version 2024.10.1 of the tool"]
    got = found(spark, texts)
    assert all(len(spans) == 1 and spans[0][2] == "phone" for spans in got[:12])
    assert got[12] == [(19, 29, "other")] and got[13:] == [[], []]


def test_a_value_found_once_is_found_elsewhere(spark):
    texts = [f"mail boss{n}@corp.example today" for n in range(12)] + ["mail boss-77 today", "then BOSS-77 left"]
    assert found(spark, texts)[12:] == [[(5, 12, "other")], [(5, 12, "other")]]


def test_keys_are_found_and_quoted_values_beside_them(spark):
    texts = [f'token = "{n:02}ab{"0f1e2d3c" * 4}"' for n in range(9)] + ['token = "Abc123xyz"', 'size: "Abc123xyw"']
    got = found(spark, texts)
    assert got[0] == [(9, 45, "other")] and got[9] == [(9, 18, "other")] and got[10] == []


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, "a@b.c"), (1, "a@b.c"), (None, "a@b.c")]])
def test_empty_tables_and_repeated_rows(spark, rows):
    spans = private_data.find(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((str(r["doc_id"]), len(r["spans"])) for r in spans) == sorted((str(i), int(t is not None)) for i, t in rows)
