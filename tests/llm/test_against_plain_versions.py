"""Revisits, the source mix and the whole corpus against slow, plain versions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest

import corpus_pipeline
from kinoscope.llm import revisits, source_mix

RECORD = "record_id long, url string, fetched_at timestamp, is_revisit boolean, digest string, headers map<string,string>"


def plain_resolution(rows: list[tuple], page: dict) -> dict[int, tuple]:
    """Search all earlier responses of a page for each revisit."""
    out = {}
    for record, url, at, is_revisit, digest, headers in rows:
        if not is_revisit:
            continue
        ours = headers or {}
        earlier = [r for r in rows if not r[3] and url and at and r[1] and r[2] and page[r[1]] == page[url] and (r[2], r[0]) < (at, record)]
        if not earlier:
            out[record] = ("no_response", None, None)
            continue
        best = max(earlier, key=lambda r: (r[2], r[0]))
        theirs = best[5] or {}
        checks = [(ours.get("etag"), theirs.get("etag")), (ours.get("last-modified"), theirs.get("last-modified")), (digest, best[4])]
        decisive = next((a == b for a, b in checks if a is not None and b is not None), False)
        merged = theirs | {k: v for k, v in ours.items() if k != "content-length"}
        out[record] = ("resolved", best[0], merged) if decisive else ("changed", None, None)
    return out


@pytest.mark.parametrize("seed", [1, 2])
def test_revisits_equal_a_plain_search(spark, seed):
    rng = random.Random(seed)
    page = {f"{scheme}://Site.example/{p}{end}": p for scheme in ("http", "https") for p in "abc" for end in ("", "/", "?utm_source=x", "#top")}
    some = lambda *values: rng.choice([None, *values])
    rows = []
    for record in range(400):
        sent = {"etag": some("1", "2"), "last-modified": some("Mon", "Tue"), "content-length": some("5", "9"), "age": some("1", "2", "3")}
        at = None if rng.random() < 0.03 else dt.datetime(2024, 1, 1) + dt.timedelta(hours=rng.randrange(60))
        url = None if rng.random() < 0.03 else rng.choice(list(page))
        rows.append((record, url, at, rng.random() < 0.6, some("d1", "d2"), some({k: v for k, v in sent.items() if v})))
    got = revisits.resolve(spark.createDataFrame(rows, RECORD)).collect()
    want = plain_resolution(rows, page)
    assert len({o for o, _, _ in want.values()}) == 3 and len(got) == len(want)
    headers = lambda r: None if r["headers"] is None else {h["key"]: h["value"] for h in r["headers"]}
    assert {r["record_id"]: (r["outcome"], r["response_id"], headers(r)) for r in got} == want


def test_mix_goes_on_when_sources_run_out(spark):
    """Every document fills one block; the pattern starts anew without each source that has ended."""
    weights, left = {"a": 5, "b": 3, None: 2}, Counter({"a": 12, "b": 20, None: 3})
    docs = [(n, s, "x" * 10) for n, s in enumerate(left.elements())]
    rows = source_mix.mix(spark.createDataFrame(docs, "doc_id long, source string, text string"), weights, block_chars=10).collect()
    order = []
    while left:
        pattern = source_mix.one_period({s: weights[s] for s in weights if s in left})
        for source in pattern:
            order.append(source)
            left[source] -= 1
            if not left[source]:
                del left[source]
                break
    assert [r["source"] for r in sorted(rows, key=lambda r: r["slot"])] == order
    assert sorted(r["slot"] for r in rows) == list(range(len(docs)))


def test_corpus_from_end_to_end(spark, scratch):
    """Made-up texts: clean ones, a copy, a passage that two share, one that is too short, NULL and empty."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    shared = prose(60)
    texts = [prose(200) for _ in range(20)]
    texts += [texts[3], f"{prose(150)} {shared} {prose(30)}", f"{prose(170)} {shared} {prose(40)}", "too short", None, ""]
    rows = [(n, t, "en", f"s{n % 3}", len(t or "")) for n, t in enumerate(texts)]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/documents.parquet")
    got = {r["doc_id"]: r for r in corpus_pipeline.run(spark, scratch).collect()}
    assert got.keys() == {*range(20), 21, 22}
    assert all(got[n]["text"] == texts[n] for n in (*range(20), 21))
    assert got[22]["text"] == " ".join(texts[22].replace(shared, "").split())
    spark.createDataFrame([], columns).write.parquet(f"{scratch}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").isEmpty()
