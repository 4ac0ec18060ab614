"""Text operators against brute force, round trips and fixed laws, on small made-up rows.

The rows include NULL and empty texts, repeated rows, ties and odd white space."""

from __future__ import annotations

import hashlib
import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from kinoscope.llm import bpe, byte_model, quality_rules, repeated_text, revisits, simhash, source_mix, text_scores
from kinoscope.llm import token_counts, toxicity, vector_search
from kinoscope.llm.text import find_package
from pyspark.sql import functions as F

WORDS = ["the", "of", "rain", "Salt", "é", "stone,", "a", "##", "sea　side"]
PASSAGE = " ".join(f"p{i}" for i in range(26))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    make = lambda n: "".join(rng.choice(WORDS) + rng.choice([" ", " ", "\n", "  ", "\t"]) for _ in range(n))
    out: dict[int, str | None] = {n: make(rng.choice([1, 3, 30, 200])) for n in range(40)}
    out |= {40: None, 41: "", 42: " \n ", 43: out[7], 44: out[7], 45: "w " * 90, 46: make(900)}
    out |= {n: f"{make(5)}{PASSAGE} {make(8)}" for n in range(50, 60)}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    find_package(spark)
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, words string").repartition(3).cache()


def split(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_quality_measurements(docs, texts):
    rows = {r["doc_id"]: r for r in quality_rules.ledger(docs).collect()}
    assert rows.keys() == texts.keys()
    for i, text in texts.items():
        words = split(text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if x.encode().split()]
        want = (len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered))
        assert tuple(rows[i][c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == want, i


def test_policies_and_ablation(docs):
    rows = quality_rules.ledger(docs).cache()
    kept = rows.where(quality_rules.passes(quality_rules.STANDARD)).select("doc_id")
    out = quality_rules.keep_passing(docs)
    assert out.columns == docs.columns
    assert sorted(r[0] for r in out.select("doc_id").collect()) == sorted(r[0] for r in kept.collect())
    cost = {(r["policy"], r["rule"]): r for r in quality_rules.ablation(rows).collect()}
    assert cost["base-1", "few_words"]["n_failed"] == rows.where("n_words < 10").count()


def test_simhash_groups(docs, texts):
    def print_of(text):
        words = (text or "").encode().lower().split()
        parts = [b" ".join(words[k : k + 3]) for k in range(len(words) - 2)] or [b" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: print_of(t) for i, t in texts.items()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    got = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    assert {i: (r["fingerprint"] % 2**64, r["component_id"]) for i, r in got.items()} == {i: (prints[i], group[i]) for i in prints}


def test_crowded_fingerprints_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWD", 8)
    find_package(spark)
    rng = random.Random(2)
    values = sorted({rng.getrandbits(10) << 20 for _ in range(150)})
    edges = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long")).collect()
    whole = lambda links: _components(values, links)
    assert whole([tuple(e) for e in edges]) == whole([(a, b) for a in values for b in values if (a ^ b).bit_count() <= 2])


def _components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


@pytest.mark.parametrize("crowd", [500, 4])
def test_repeated_passages(docs, texts, monkeypatch, crowd):
    monkeypatch.setattr(repeated_text, "CROWD", crowd)
    seen, want = set(), {}
    for i in sorted(texts):
        words = split(texts[i])
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            gone |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        want[i] = (len(words), len(gone), b" ".join(w for k, w in enumerate(words) if k not in gone).decode())
    for r in repeated_text.repeated_words(docs).collect():
        n, removed, kept = want[r["doc_id"]]
        assert (r["n_words"], r["n_removed"]) == (n, removed)
        assert r["kept_text"] == (kept if removed else None)
        assert removed or bytes(r["digest"]) == hashlib.sha256(kept.encode()).digest()


def test_mix_stays_within_one_block():
    for weights in ({"a": 3, "b": 5, "c": 1}, {"a": 7, "b": 1, None: 2}):
        slots, placed = source_mix.one_period(weights), Counter()
        for n, source in enumerate(slots, 1):
            placed[source] += 1
            assert all(abs(placed[s] * len(slots) - w * n) < len(slots) for s, w in weights.items())


def test_mix_places_every_document_once(docs, texts):
    rows = source_mix.mix(docs, block_chars=100).collect()
    assert sorted(r["doc_id"] for r in rows) == sorted(texts)
    assert len({(r["slot"]) for r in rows}) == len({(r["source"], r["block"]) for r in rows})
    out = source_mix.in_mixed_order(docs)
    assert out.columns == docs.columns and out.count() == len(texts)


def test_encoded_corpus_keeps_the_order_of_the_mix(spark, docs):
    """The mix is read back from several files in another order."""
    places = {r["doc_id"]: (r["slot"], r["offset"]) for r in source_mix.mix(docs).collect()}
    rows = corpus_pipeline.encode_texts(spark, docs.orderBy(F.desc("doc_id")), "").collect()
    assert {r["doc_id"]: (r["slot"], r["offset"]) for r in rows} == places
    assert [(r["slot"], r["offset"]) for r in rows] == sorted(places.values())


def test_encoding_equals_the_public_library(docs, texts):
    tiktoken = pytest.importorskip("tiktoken")
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE))
    public = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.encoder_for(ranks).merges.ranks, special_tokens={})
    for r in bpe.decode(bpe.encode(docs, ranks), ranks).collect():
        text = texts[r["doc_id"]] or ""
        assert r["token_ids"] == public.encode_ordinary(text) and r["decoded"] == text


def plain_merges(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Byte-pair encoding as defined: the lowest-ranked pair merges first, from left to right."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while found := [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]:
        i = min(found)[1]
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return [ranks[p] for p in parts]


def test_encoding_equals_merging_pair_by_pair():
    encoder, rng = bpe.encoder_for(bpe.read_ranks()), random.Random(8)
    for letters in ("ab", "aeinrst", " =-", "\n\t ", "abcdefghijklmnopqrstuvwxyzéö", "0123456789", "日本語ａ"):
        for _ in range(300):
            piece = "".join(rng.choice(letters) for _ in range(rng.randint(1, 40))).encode()
            assert encoder.encode_piece(piece) == plain_merges(piece, encoder.merges.ranks), piece


def test_encoder_stays_small_over_many_different_words():
    """Words made up for the test, each new to the encoder."""
    encoder, rng = bpe.Encoder(bpe.read_ranks()), random.Random(8)
    text = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(20_000))
    tracemalloc.start()
    encoder.encode(text)
    grown = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert grown < 30e6


def test_plain_words_need_no_splitting():
    encoder, split = bpe.Encoder(bpe.read_ranks()), []
    pieces, encoder.pieces = encoder.pieces, lambda text: split.append(text) or pieces(text)
    ids = encoder.encode("It rained stones, didn't it")
    assert split == ["It", " stones,", " didn't"]
    assert b"".join(map(encoder.merges.tokens.get, ids)) == b"It rained stones, didn't it"


def test_stream_decoder_holds_back_unfinished_characters():
    decoder = bpe.StreamDecoder({0: "é".encode()[:1], 1: "é".encode()[1:]})
    assert [decoder.feed([0]), decoder.feed([1]), decoder.feed([], True)] == ["", "é", ""]


def test_counts_after_edits_equal_a_fresh_count():
    encode = bpe.encoder_for(bpe.read_ranks()).encode
    count, rng = token_counts.TokenCounter(encode), random.Random(3)
    for _ in range(3000):
        text = "".join(rng.choice(" \n\ta'1. éb") for _ in range(rng.randint(0, 30)))
        a, b = sorted((rng.randint(0, len(text)), rng.randint(0, len(text))))
        new = rng.choice(["", " ", "x", " y "])
        before, after, _, _ = token_counts.count_edited(text, [(a, b, new)], count)
        assert (before, after) == (len(encode(text)), len(encode(text[:a] + new + text[b:])))


def test_counting_remembers_each_segment_once():
    ranks = bpe.read_ranks()
    remembered = bpe.encoder_for(ranks).words
    before, text = len(remembered), "rain on qwzx stones"
    assert token_counts.counter_for(ranks)(text) == len(bpe.Encoder(ranks).encode(text))
    assert len(remembered) == before and "qwzx" not in remembered


def test_top_k_against_all_products(spark):
    find_package(spark)
    rng = np.random.default_rng(1)
    vectors = {i: rng.integers(-3, 4, 6).tolist() for i in range(300)} | {300: None, 301: [0] * 6, 302: [1, None, 1, 1, 1, 1]}
    table = spark.createDataFrame([(i, v and [x if x is None else x / 256 for x in v]) for i, v in vectors.items()], "vec_id long, e array<double>")
    rows = table.select("vec_id", vector_search.whole_numbers(F.col("e")).alias("vector"))
    got = sorted(map(tuple, vector_search.top_k(rows, F.col("vec_id") % 50 == 1, k=5).collect()))
    good = {i: np.array(v) for i, v in vectors.items() if v and None not in v}
    want = []
    for q in (i for i in good if i % 50 == 1):
        best = sorted((-int(good[q] @ v), i) for i, v in good.items() if i != q)[:5]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert got == sorted(want)


def test_likelihoods(docs, texts):
    rows = text_scores.score(docs, F.col("doc_id") % 7 == 2).collect()
    tokens = {i: [*(t or "").encode().lower().split(), b""] for i, t in texts.items()}
    counts = Counter(w for i, t in tokens.items() if i % 7 != 2 for w in t)
    total = counts.total() + len(counts) + 1
    for r in rows:
        words = tokens[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(words), sum(w in counts for w in words), counts.total())
        assert r["base_score"] == pytest.approx(sum(np.log10((counts[w] + 1) / total) for w in words))
        assert r["score"] < 0


def byte_log10(trained: dict[bytes, int], asked: list[bytes]) -> np.ndarray:
    """Log10 probabilities of the last bytes of ``asked``, each after the bytes before it."""
    code = lambda g: int.from_bytes(g[-2::-1].ljust(byte_model.DEPTH, b" ") + g[-1:])
    counts = dict.fromkeys(map(code, asked), 0) | {code(g): n for g, n in trained.items()}
    codes = np.array(sorted(counts))
    n = np.array([counts[c] for c in codes.tolist()])
    found = byte_model.log10(codes, n, byte_model.trunk(*byte_model.trunk_parts(codes, n)))
    return found[np.searchsorted(codes, [code(g) for g in asked])]


def test_byte_model_is_a_distribution():
    trained = {b"a": 5, b"b": 9, b"ab": 5, b"xyzab": 20, b"xyzac": 1}
    for context in (b"", b"a", b"xyza", b"never", b"yza"):
        assert (10 ** byte_log10(trained, [context + bytes([c]) for c in range(256)])).sum() == pytest.approx(1)
    after, alone = byte_log10(trained, [b"ab", b"b"])
    assert after > alone


def test_rare_contexts_count_in_large_collections():
    """A context seen 400 times among 100 million bytes still decides what follows it."""
    trained = {b"e": 10**8, b"qzjxke": 3, b"qzjxkw": 400}
    assert byte_log10(trained, [b"qzjxkw"])[0] > np.log10(0.9)


def test_word_order_changes_the_likelihood(spark):
    """Made-up sentences: the same words in their usual order and shuffled."""
    find_package(spark)
    usual = "the cat sat on a mat by the old door"
    rows = [(n, usual) for n in range(50)] + [(50, usual), (51, "mat the a door on old sat the by cat")]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in text_scores.score(table, F.col("doc_id") >= 50).collect()}
    assert scores[50] > scores[51] + 5


def test_toxicity_on_held_out_texts(spark):
    """Made-up texts; a fifth of them holds an invented insult stem that the labels name."""
    find_package(spark)
    rng = random.Random(4)
    rows = [(i, " ".join([*(rng.choice(WORDS) for _ in range(20)), f"grumpf{rng.choice('abc')}" if i % 5 == 0 else "calm"]), int(i % 5 == 0)) for i in range(400)]
    table = spark.createDataFrame([*rows, (400, None, 0), (401, "", 0)], "doc_id long, text string, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(table, toxicity.fit(table.where("doc_id < 300"))).collect()}
    assert all((scores[i] >= 0.5) == bool(toxic) for i, _, toxic in rows if i >= 300) and scores[400] < 0.5


@pytest.mark.parametrize("fit_rows", [20_000, 400])
def test_rare_and_short_insults_count(spark, monkeypatch, fit_rows):
    """Made-up texts with 700 invented insults of three to five letters, each in few texts."""
    monkeypatch.setattr(toxicity, "FIT_ROWS", fit_rows)
    find_package(spark)
    rng = random.Random(6)
    letters = "bdfgklmnprstvz"
    insults = rng.sample([a + v + b for a in letters for v in "aeiou" for b in letters], 350)
    insults += [f"q{w}{'x' * (n % 2)}" for n, w in enumerate(insults)]
    text = lambda *more: " ".join([*(rng.choice(WORDS) for _ in range(12)), *more])
    rows = [(text(w), 1) for w in insults for _ in range(4)] + [(text("calm"), 0) for _ in range(6000)]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, text string, toxic int")
    asked = spark.createDataFrame([(i, text(w)) for i, w in enumerate([*insults, *["calm"] * 100])], "doc_id long, text string")
    marked = {r["doc_id"] for r in toxicity.score(asked, toxicity.fit(table)).where("score >= 0.5").collect()}
    assert marked == set(range(len(insults)))


def test_revisits_take_the_latest_confirmed_response(spark):
    """Made-up crawl records of one page under two spellings, and of an unknown page."""
    find_package(spark)
    record = "record_id long, url string, fetched_at timestamp, is_revisit boolean, digest string, headers map<string,string>"
    at = lambda n: __import__("datetime").datetime(2024, 1, n)
    rows = [
        (1, "http://A.org/x.html", at(1), False, "d1", {"ETag": "1", "Content-Length": "9"}),
        (2, "https://a.org/x#top", at(2), False, "d2", {"ETag": "2", "Content-Length": "8", "Age": "1"}),
        (3, "https://a.org/x?utm_source=f", at(3), True, None, {"ETag": 'W/2', "Content-Length": "0", "Age": "5"}),
        (4, "https://a.org/x", at(4), True, None, {"ETag": "1"}),
        (5, "https://b.org/", at(4), True, None, None),
        (6, None, None, True, None, None),
    ]
    got = {r["record_id"]: r for r in revisits.resolve(spark.createDataFrame(rows, record)).collect()}
    assert {i: (r["outcome"], r["response_id"]) for i, r in got.items()} == {3: ("resolved", 2), 4: ("changed", None), 5: ("no_response", None), 6: ("no_response", None)}
    assert dict(map(tuple, got[3]["headers"])) == {"age": "5", "content-length": "8", "etag": "W/2"}


def test_empty_tables_give_no_rows(docs):
    none = docs.where("doc_id < 0")
    ranks = bpe.read_ranks()
    for rows in (quality_rules.ledger(none), simhash.near_duplicates(none), repeated_text.repeated_words(none), source_mix.mix(none),
                 bpe.encode(none, ranks), token_counts.edited_counts(none, ranks), text_scores.score(none, F.lit(False)),
                 toxicity.score(none, (0.0, {})), vector_search.top_k(none.select(F.col("doc_id").alias("vec_id"), F.array(F.lit(1)).alias("vector")), F.lit(True))):
        assert rows.count() == 0


@pytest.mark.parametrize("size", [7, 50, 10_000])
def test_grams_in_slices_are_those_of_whole_texts(size):
    whole = [b"", b"abcdefg", b"x" * 49, bytes(range(40, 120)) * 3, b"end "]
    codes, starts = byte_model.grams(whole)
    want = np.split(codes, starts[1:])
    got = [[] for _ in whole]
    for texts, part, cuts in byte_model.gram_slices(whole, size):
        for n, piece in zip(texts, np.split(part, cuts[1:])):
            got[n].append(piece)
    assert all(np.array_equal(np.concatenate(g), w) for g, w in zip(got, want))


def test_a_short_text_may_share_its_id_with_a_repetitive_one(spark):
    """Made-up rows: one id, one text that repeats itself and one of three words."""
    find_package(spark)
    rows = [(1, f"{PASSAGE} {PASSAGE}"), (1, "only three words"), (2, PASSAGE)]
    got = repeated_text.repeated_words(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == 3 and {r["n_words"] for r in got} == {52, 3, 26}


def test_the_encoded_corpus_replaces_columns_named_like_places(docs):
    rows = corpus_pipeline.encode_texts(docs.sparkSession, docs.withColumns({"slot": F.lit("x"), "Offset": F.lit("y")}), "")
    assert [c.lower() for c in rows.columns].count("slot") == 1 == [c.lower() for c in rows.columns].count("offset")
    assert dict(rows.dtypes)["slot"] == "bigint" and rows.count() == docs.count()


def test_both_directions_in_one_pass(docs, texts):
    ranks = bpe.read_ranks()
    apart = {r["doc_id"]: (r["token_ids"], r["decoded"]) for r in bpe.decode(bpe.encode(docs, ranks), ranks).collect()}
    assert {r["doc_id"]: tuple(r["coded"]) for r in bpe.encode_and_decode(docs, ranks).collect()} == apart


@pytest.mark.parametrize("sent_ids", [0, 100])
def test_filters_with_repeated_and_missing_ids(spark, monkeypatch, sent_ids):
    """Made-up rows: an id with two texts, rows repeated whole, and copies without an id."""
    find_package(spark)
    monkeypatch.setattr(repeated_text, "MAX_SENT_IDS", sent_ids)
    prose = lambda seed: " ".join(random.Random(seed).choices([f"w{n}" for n in range(500)], k=60))
    a, b, c, d = map(prose, range(4))
    rows = [(1, a), (1, a), (2, a), (3, b), (3, c), (4, c), (None, d), (None, d), (None, a), (None, None), (5, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("x"))
    got = Counter((r["doc_id"], r["text"]) for r in simhash.keep_one_each(docs).collect())
    assert got == Counter([(1, a), (3, b), (3, c), (5, d), (None, d), (None, a), (None, None)])

    rows = [(1, a), (2, f"{a} {b}"), (2, f"{a} {b}"), (3, f"{a} {c}"), (3, f"{d} {b}"), (4, f"x {d}"), (None, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("digest", F.lit("x"))
    got = Counter((r["doc_id"], r["text"]) for r in repeated_text.remove_repeats(docs).collect())
    assert got == Counter([(1, a), (2, b), (2, b), (3, f"{a} {c}"), (3, f"{d} {b}"), (4, "x"), (None, "y")])
