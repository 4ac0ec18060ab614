"""Ranked search against a plain version on small made-up tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinoscope.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall((text or "").translate(LOWER)))


def expected(docs: list, queries: list, k: int) -> list[tuple]:
    counted = [(i, c) for i, t in docs if i is not None and (c := terms(t))]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(t for _, c in counted for t in c)
    out = []
    for query, text in queries:
        found = []
        for doc, c in counted:
            m = 75 + 25 * sum(c.values()) * n // total
            score = sum(
                times * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t, times in terms(text).items() if t in c
            )
            if score > 0:
                found.append((-score, doc))
        out += [(query, r + 1, doc, -s) for r, (s, doc) in enumerate(sorted(found)[:k])]
    return sorted(out, key=str)


def search(spark, docs: list, queries: list, k: int) -> list[tuple]:
    d = spark.createDataFrame(docs, "doc_id long, text string").withColumns({c: F.lit("x") for c in ("terms", "ids", "score", "query")})
    q = spark.createDataFrame(queries, "item_id int, text string").withColumns({"id": F.lit(0), "rank": F.lit(0)})
    return sorted(map(tuple, lexical_search.search(d.repartition(5), q, k).collect()), key=str)


@pytest.mark.parametrize("per_tile, per_block", [(64, 200_000), (2, 5)])
def test_equals_a_plain_version(spark, monkeypatch, per_tile, per_block):
    monkeypatch.setattr(lexical_search, "QUERIES_PER_TILE", per_tile)
    monkeypatch.setattr(lexical_search, "TERMS_PER_BLOCK", per_block)
    monkeypatch.setattr(lexical_search, "PIECE_BYTES", 50)
    rng = random.Random(1)
    words = ["The", "the", "É", "é", "a1", "x-y", "don't", "漢字", "Z", "q_r", *map(str, range(20))]
    docs = [(n, " ".join(rng.choices(words, k=rng.randrange(30)))) for n in range(150)]
    docs += [(200 + n, docs[7][1]) for n in range(30)]
    docs += [(300, None), (301, ""), (302, "..."), (None, "the the"), (303, "the " * 5000)]
    queries = [(n, " ".join(rng.choices(words, k=9))) for n in range(7)] + [(7, None), (8, ""), (9, "absent"), (10, "the the the")]
    assert search(spark, docs, queries, 4) == expected(docs, queries, 4)


@pytest.mark.parametrize("docs, queries", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, "a")])])
def test_empty_tables_find_nothing(spark, docs, queries):
    assert search(spark, docs, queries, 3) == []


def test_repeated_queries_count_once(spark):
    docs = [(1, "a b"), (2, "c"), (3, "d"), (1, "a b")]
    assert search(spark, docs, [(1, "a"), (1, "a")], 3) == expected(docs, [(1, "a")], 3)


def test_no_product_reaches_the_exact_bound():
    queries = [Counter({b"a": 2**40, b"b": 3}), Counter({b"b": 2**41})]
    (_, ids, parts), = lexical_search.query_tiles(queries, {b"a": 0, b"b": 1}, np.array([1000, 7]), 1_000_000)
    assert ids.tolist() == [0, 1] and len(parts) > 1
    assert all(p.sum(axis=1).max() * 1_000_000 < lexical_search.EXACT for p in parts)
    assert sum(p.astype(np.int64) for p in parts).tolist() == [[2**40 * 1000, 21], [0, 2**41 * 7]]
