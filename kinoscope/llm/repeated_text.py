"""Exact removal of long word sequences that occur earlier in the collection.

The sequences are the deep internal nodes of a suffix tree over all texts, which is never
built whole. Each suffix is named by a prefix of variable length: up to the end of the
six-word run with the smallest hash among its first 20 words. Equal 20-word sequences have
equal such runs, so they meet in one group. Runs that one document alone has are leaves and
stop there. Each remaining group gets its suffixes' texts and builds its own subtree, held
as sorted suffixes. Where more than ``CROWD``
documents share a run, the prefix is the whole sequence: one deep node, of which only the
earliest place matters. That is found by aggregation, so no task gets such a group.

Earlier means a smaller document id, then an earlier start. Exact copies are settled by a
digest. NULL and empty texts have no words and stay as they are. Rows that repeat an id
count as one document. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinoscope.session import checkpoint_root

RUN_WORDS = 6
CROWD = 500
ROWS_PER_BATCH = 500
PLACES_AT_ONCE = 20_000
MAX_SENT_IDS = 3_000_000


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _rolling(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive words."""
    out = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        out = out * np.uint64(0x100000001B3) + hashes[k : k + len(out)]
    return _mix(out)


class Windows:
    """The windows of one text: hashes, and the run of words that names each one's group."""

    def __init__(self, words: list[bytes], length: int):
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        runs = _rolling(hashes, RUN_WORDS)
        places = length - RUN_WORDS + 1
        self.n = len(words) - length + 1
        smallest = np.lib.stride_tricks.sliding_window_view(runs, places).argmin(axis=1) + np.arange(self.n)
        # Neighbouring windows mostly share their run; each such stretch is one entry.
        self.first = np.flatnonzero(np.r_[True, smallest[1:] != smallest[:-1]])
        self.last = np.r_[self.first[1:], self.n] - 1
        self.run = runs[smallest[self.first]].view(np.int64)
        self.whole = _rolling(hashes, length)

    def repeated_here(self) -> np.ndarray:
        """Windows that start earlier in the same text."""
        repeated = np.ones(self.n, bool)
        repeated[np.unique(self.whole, return_index=True)[1]] = False
        return repeated

    def entries(self, shared: np.ndarray, crowded: np.ndarray) -> Iterator[tuple[int, int, int, bool]]:
        """``(group, first window, last window, is crowded)`` of everything that other texts may
        have too. Windows of a crowded run stand alone, named by all their words."""
        in_crowd = np.isin(self.run, crowded)
        for i in np.flatnonzero(np.isin(self.run, shared)).tolist():
            a, b = int(self.first[i]), int(self.last[i])
            if in_crowd[i]:
                for s in range(a, b + 1):
                    yield int(self.whole[s].view(np.int64)), s, s, True
            else:
                yield int(self.run[i]), a, b, False


def later_windows(contexts: list[tuple[int, int, str]], length: int) -> list[int]:
    """For each ``(doc_id, start, words)``, a bit per window that has an equal one earlier.

    Sorted suffixes stand for the subtree: those that begin with the same ``length`` words hang
    below one deep internal node, and all but the earliest place repeat it. A place that is
    listed twice, by repeated rows, counts once."""
    suffixes = []
    for n, (doc, start, text) in enumerate(contexts):
        words = text.split(" ")
        suffixes += [(words[k : k + length], doc, start + k, n, k) for k in range(len(words) - length + 1)]
    suffixes.sort()
    later = [0] * len(contexts)
    first: tuple = (None, None, None)
    for words, doc, start, n, k in suffixes:
        if words != first[0]:
            first = words, doc, start
        elif (doc, start) != first[1:]:
            later[n] |= 1 << k
    return later


def _profile(docs: DataFrame, length: int) -> DataFrame:
    """Per document: words, digest, whether it repeats itself, and its distinct runs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(at, ROWS_PER_BATCH)
                n, digests, own, runs = [], [], [], []
                for text in part.column(1):
                    words = (text.as_py() or b"").split()
                    n.append(len(words))
                    digests.append(hashlib.sha256(b" ".join(words)).digest())
                    if len(words) < length:
                        own.append(False)
                        runs.append([])
                        continue
                    w = Windows(words, length)
                    own.append(len(np.unique(w.whole)) < w.n)
                    runs.append(np.unique(w.run))
                arrays = [part.column(0), pa.array(n, pa.int64()), pa.array(digests, pa.binary()), pa.array(own), pa.array(runs, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_words", "digest", "repeats_itself", "runs"])

    return docs.mapInArrow(run, "doc_id long, n_words long, digest binary, repeats_itself boolean, runs array<long>")


def _packed(docs: DataFrame) -> DataFrame:
    """The texts compressed one by one, as they are shuffled and stored from here on."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(3).compress
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_PER_BATCH):
                part = batch.slice(at, ROWS_PER_BATCH)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([pack(t.as_py() or b"") for t in part.column(1)], pa.binary())], ["doc_id", "text"])

    return docs.mapInArrow(run, "doc_id long, text binary")


def _unpacked(batch: pa.RecordBatch) -> Iterator[tuple]:
    """The rows of a batch whose second column holds packed texts."""
    unpack = zstandard.ZstdDecompressor().decompress
    for at in range(0, batch.num_rows, ROWS_PER_BATCH):
        for doc, text, *rest in zip(*[c.to_pylist() for c in batch.slice(at, ROWS_PER_BATCH).columns]):
            yield doc, unpack(text), *rest


def _places(texts: DataFrame, length: int, crowded: bool) -> DataFrame:
    """Where texts have shared runs: with the words around them, or for crowded ones with a
    cryptographic digest of the window's words. Windows that start earlier in the same text are left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.int32(), pa.binary()]
        pack = lambda rows: pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], ["group", "doc_id", "start", "context"])
        rows: list[tuple] = []
        for batch in batches:
            for doc, text, shared, crowd in _unpacked(batch):
                if not (crowd if crowded else shared):
                    continue
                words = text.split()
                if len(words) < length:  # another text of the same id has the runs
                    continue
                w = Windows(words, length)
                new = np.r_[0, np.cumsum(~w.repeated_here())]
                for group, a, b, is_crowded in w.entries(np.array(shared), np.array(crowd, np.int64)):
                    if is_crowded == crowded and new[b + 1] > new[a]:
                        context = b" ".join(words[a : b + length])
                        rows.append((group, doc, a, hashlib.blake2b(context, digest_size=16).digest() if crowded else context))
                if len(rows) >= PLACES_AT_ONCE:
                    yield pack(rows)
                    rows = []
        yield pack(rows)

    return texts.select("doc_id", "text", "shared", "crowded").mapInArrow(run, "group long, doc_id long, start int, context binary")


def _subtrees(groups: DataFrame, length: int) -> DataFrame:
    """``(doc_id, start, later)`` for the contexts of each group that repeat something."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple[int, int, int]] = []
            for members in batch.column(0):
                contexts = [(m["doc_id"], m["start"], m["context"].decode("utf-8", "surrogateescape")) for m in members.as_py()]
                out += [(c[0], c[1], bits) for c, bits in zip(contexts, later_windows(contexts, length)) if bits]
            kinds = [pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], t) for k, t in enumerate(kinds)], ["doc_id", "start", "later"])

    return groups.select("members").mapInArrow(run, "doc_id long, start int, later long")


def _cut(texts: DataFrame, length: int) -> DataFrame:
    """The words that stay in each text, given what its groups decided."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, removed, kept = [], [], []
            for doc, text, shared, crowded, found in _unpacked(batch):
                words = text.split()
                if len(words) < length:
                    continue
                w = Windows(words, length)
                later = w.repeated_here()
                # Subtrees name what repeats; of a crowded window only the earliest place is named.
                decided = {f["start"]: f["later"] for f in found or ()}
                for _, a, b, is_crowded in w.entries(np.array(shared or [], np.int64), np.array(crowded or [], np.int64)):
                    bits = decided.get(a, int(is_crowded))
                    for s in range(a, b + 1) if bits else ():
                        later[s] |= bits >> (s - a) & 1 == 1
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, np.flatnonzero(later), 1)
                np.add.at(change, np.flatnonzero(later) + length, -1)
                stays = np.cumsum(change)[:-1] == 0
                ids.append(doc)
                removed.append(int((~stays).sum()))
                kept.append(b" ".join([words[i] for i in np.flatnonzero(stays).tolist()]))
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary())], ["doc_id", "n_removed", "kept"])

    return texts.select("doc_id", "text", "shared", "crowded", "found").mapInArrow(run, "doc_id long, n_removed long, kept binary")


def repeated_words(docs: DataFrame, length: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_removed, kept_text, digest)``, one row per row of ``docs``.

    Every word of a window of ``length`` words that also starts earlier is removed.
    ``kept_text`` holds the remaining words joined by blanks, NULL where all words stay;
    ``digest`` is the SHA-256 of all words joined by blanks. ``length`` is at least 6 and at
    most 60 words."""
    if not RUN_WORDS <= length <= 60:
        raise ValueError("length must be between 6 and 60 words")
    checkpoint_root(docs.sparkSession)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    profile = _profile(docs, length).checkpoint()

    firsts = profile.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    runs = profile.select("doc_id", F.explode("runs").alias("run"))
    shared = runs.groupBy("run").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = runs.join(shared, "run").groupBy("doc_id").agg(
        F.collect_list("run").alias("shared"), F.collect_list(F.when(F.col("n") > CROWD, F.col("run"))).alias("crowded")
    )
    own = profile.where("repeats_itself").select("doc_id").distinct()
    work = shared.join(own, "doc_id", "full").join(firsts.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    texts = _packed(docs).join(work.hint("merge"), "doc_id").checkpoint()

    groups = _places(texts, length, crowded=False).groupBy("group").agg(F.collect_list(F.struct("doc_id", "start", "context")).alias("members"))
    repeats = _subtrees(groups.where(F.size("members") > 1), length)
    nodes = _places(texts, length, crowded=True).groupBy("context").agg(F.min(F.struct("doc_id", "start")).alias("first"))
    found = repeats.union(nodes.select("first.doc_id", "first.start", F.lit(0).cast("long")))
    found = found.groupBy("doc_id").agg(F.collect_list(F.struct("start", "later")).alias("found"))
    cut = _cut(texts.join(found, "doc_id", "left"), length).where("n_removed > 0").dropDuplicates(["doc_id"])

    rows = profile.select("doc_id", "n_words", "digest").join(firsts, "digest").join(cut, "doc_id", "left")
    copy = (F.col("doc_id") != F.col("first_id")) & (F.col("n_words") >= length)
    return rows.select(
        "doc_id",
        "n_words",
        F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(copy, F.lit("")).otherwise(F.col("kept").cast("string")).alias("kept_text"),
        "digest",
    )


def remove_repeats(docs: DataFrame, length: int = 20) -> DataFrame:
    """``docs`` with repeated passages cut from ``text`` (and ``n_chars`` brought up to date, if
    there is one). Texts without repeats keep their white space; no row is dropped. Different
    texts that share an id stay whole."""
    changed = repeated_words(docs, length).groupBy(F.col("doc_id").alias("__id")).agg(
        F.first("kept_text").alias("__kept"), F.min("digest").alias("least"), F.max("digest").alias("most")
    )
    changed = changed.where("__kept IS NOT NULL AND least = most").select("__id", "__kept").checkpoint()
    # Few texts change. An id takes some 20 bytes, so up to a limit the ids go to the texts, and only
    # the texts that change are shuffled to meet their new form.
    ids = changed.select("__id")
    ids = F.broadcast(ids) if changed.count() <= MAX_SENT_IDS else ids.hint("merge")
    same = docs["doc_id"] == ids["__id"]
    touched = docs.join(ids, same, "left_semi").join(changed.hint("merge"), docs["doc_id"] == changed["__id"])
    new = {"text": F.col("__kept")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.length("__kept").cast(docs.schema["n_chars"].dataType)
    touched = touched.select(*[new[c].alias(c) if c in new else docs[f"`{c}`"] for c in docs.columns])
    return docs.join(ids, same, "left_anti").union(touched)
