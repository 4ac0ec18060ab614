"""Log probabilities of texts under models learned from the collection itself.

Two models: add-one word frequencies, and context-tree weighting over bytes (see
``byte_model``). Texts are dealt into chunks. Each chunk asks once for every distinct gram,
a byte with those before it; grams meet in buckets of whole branches of the context tree,
which count them over all chunks and send the probabilities back. Words that make up at
least ``FREQUENT`` of the training tokens, at most 1 / FREQUENT of them, are looked up on the
spot; all others are joined. So nothing that grows with the collection is sent to every executor.

NULL and empty texts have one token, their end. Repeated rows are scored each by itself; an
empty table gives no rows. Words meet by a 64-bit hash. Other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinoscope.llm import byte_model
from kinoscope.session import job_folder

FREQUENT = 2.0**-21
WORDS_AT_ONCE = 200_000
CHUNK_BYTES = 8_000_000
SLICE_BYTES = 1_000_000
GRAMS_AT_ONCE = 1_000_000

ASKED = "chunk long, bucket long, size long, codes binary, counts binary"

END = b""  # the end of a text, counted like a word


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)).view(np.int64)


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)`` over ``(text, trains)`` rows: how often training texts have each word of any text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        pack = lambda: pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for text, trains in zip(batch.column(0), batch.column(1).to_pylist()):
                words = (text.as_py() or b"").lower().split()
                if trains:
                    counts.update(words)
                    counts[END] += 1
                else:
                    counts.update(dict.fromkeys(words, 0))
                if len(counts) >= WORDS_AT_ONCE:
                    yield pack()
                    counts.clear()
        yield pack()

    return docs.select("text", "trains").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _hashed(counts: DataFrame) -> DataFrame:
    """``(hash, n)`` per word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_hashes(batch.column(0).to_pylist())), batch.column(1)], ["hash", "n"])

    return counts.select("word", "n").mapInArrow(run, "hash long, n long")


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers byte by byte, all lowest bytes first, as sorted ones compress well so."""
    return pa.compress(numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, n: int) -> np.ndarray:
    raw = pa.decompress(packed, 8 * n, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, n).T).view("<i8").ravel()


def _words(text: bytes | None) -> list[bytes]:
    return [*(text or b"").lower().split(), END]


def _by_bucket(codes: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of sorted grams by bucket, and where each bucket starts in it."""
    mixed = byte_model.branch(codes) * 0x9E3779B1 & 0xFFFFFFFF
    bucket = (mixed ^ mixed >> 15) % buckets
    order = np.argsort(bucket, kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def _tally(parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct grams of all parts in order, with their summed counts; merged now and then, so
    that no more than about twice the result is held."""
    held, size = [(np.empty(0, np.int64), np.empty(0, np.int64))], 0

    def merge() -> tuple[np.ndarray, np.ndarray]:
        codes, counts = map(np.concatenate, zip(*held))
        codes, place = np.unique(codes, return_inverse=True)
        return codes, np.bincount(place, counts, len(codes)).astype(np.int64)

    for codes, counts in parts:
        held.append((codes, counts))
        size += len(codes)
        if size >= max(GRAMS_AT_ONCE, len(held[0][0])):
            held, size = [merge()], 0
    return merge()


def _joined(table: pa.Table) -> Iterator[bytes]:
    return (b" ".join(_words(t.as_py())) for t in table["text"])


def asked_grams(rows: DataFrame, buckets: int) -> DataFrame:
    """``(chunk, bucket, size, codes, counts)``: each chunk's distinct grams and how often its training texts have them."""

    def run(table: pa.Table) -> pa.Table:
        held_out = table["held_out"].to_numpy()

        def parts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            for texts, codes, starts in byte_model.gram_slices(_joined(table), SLICE_BYTES):
                trains = np.repeat(~held_out[texts], np.diff(np.r_[starts, len(codes)]))
                yield np.unique(codes[trains], return_counts=True)
                others = np.unique(codes[~trains])
                yield others, np.zeros(len(others), np.int64)

        codes, counts = _tally(parts())
        order, cuts = _by_bucket(codes, buckets)
        parts = [(b, order[cuts[b] : cuts[b + 1]]) for b in np.flatnonzero(np.diff(cuts)).tolist()]
        chunk = table["chunk"][0].as_py()
        return pa.table({
            "chunk": pa.array([chunk] * len(parts), pa.int64()),
            "bucket": pa.array([b for b, _ in parts], pa.int64()),
            "size": pa.array([len(at) for _, at in parts], pa.int64()),
            "codes": pa.array([_pack(codes[at]) for _, at in parts], pa.binary()),
            "counts": pa.array([_pack(counts[at]) for _, at in parts], pa.binary()),
        })

    return rows.select("chunk", "text", "held_out").groupBy("chunk").applyInArrow(run, ASKED)


def _merged(asked: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """A bucket's distinct grams and their counts over all chunks."""
    rows = zip(asked["size"], asked["codes"], asked["counts"])
    return _tally((_unpack(codes.as_py(), n.as_py()), _unpack(counts.as_py(), n.as_py())) for n, codes, counts in rows)


def fit(asked: DataFrame) -> tuple[np.ndarray, ...]:
    """The trunk of the byte model, from the ``asked_grams`` of all chunks."""

    def run(table: pa.Table) -> pa.Table:
        return pa.table(dict(zip(("key", "zeros", "ones", "below"), byte_model.trunk_parts(*_merged(table)))))

    parts = asked.groupBy("bucket").applyInArrow(run, "key long, zeros long, ones long, below double")
    sums = parts.groupBy("key").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]).toArrow()
    return byte_model.trunk(*[sums[c].to_numpy() for c in ("key", "zeros", "ones", "below")]) if len(sums) else ()


def answers(asked: DataFrame, trunk) -> DataFrame:
    """``(chunk, bucket, log10)``: the log10 probabilities of the grams that each chunk asked for."""

    def run(table: pa.Table) -> pa.Table:
        codes, counts = _merged(table)
        found = byte_model.log10(codes, counts, trunk.value).astype("<f4")
        back = [found[np.searchsorted(codes, _unpack(c, n))].tobytes() for n, c in zip(table["size"].to_pylist(), table["codes"].to_pylist())]
        return pa.table({"chunk": table["chunk"], "bucket": table["bucket"], "log10": pa.array(back, pa.binary())})

    return asked.groupBy("bucket").applyInArrow(run, "chunk long, bucket long, log10 binary")


def score(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)`` per row.

    Both models learn from the rows where ``held_out`` is false. The counts of words and grams
    are written to the session's shared folder, as later steps read them more than once."""
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"), held_out.alias("held_out"))
    folder = job_folder(spark, "word_counts")
    word_counts(rows.withColumn("trains", ~F.col("held_out"))).write.parquet(folder)
    counts = spark.read.schema("word binary, n long").parquet(folder)
    tokens, distinct = (x or 0 for x in counts.agg(F.sum("n"), F.count_if(F.col("n") > 0)).first())

    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    chunks = max(-(-size // CHUNK_BYTES), int(spark.conf.get("spark.sql.shuffle.partitions")))
    rows = rows.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)))
    folder = job_folder(spark, "gram_counts")
    asked_grams(rows, chunks).write.parquet(folder)
    asked = spark.read.schema(ASKED).parquet(folder)
    trunk = spark.sparkContext.broadcast(fit(asked))

    frequent = F.col("n") >= max(1, tokens * FREQUENT)
    table = _hashed(counts.where(frequent)).orderBy("hash").toArrow()
    known = spark.sparkContext.broadcast((np.r_[table["hash"].to_numpy(), np.iinfo(np.int64).max], np.log10(np.r_[table["n"].to_numpy(), 0] + 1)))

    def run(table: pa.Table, answered: pa.Table) -> pa.Table:
        hashes, counted = known.value
        slices = []
        for texts, codes, starts in byte_model.gram_slices(_joined(table), SLICE_BYTES):
            codes, place = np.unique(codes, return_inverse=True)
            slices.append((texts, codes, place.astype(np.int32), starts))
        codes = _tally((own, np.zeros(len(own), np.int64)) for _, own, _, _ in slices)[0]
        found = np.empty(len(codes), np.float32)
        found[_by_bucket(codes, chunks)[0]] = np.frombuffer(b"".join(answered.sort_by("bucket")["log10"].to_pylist()), "<f4")
        scores = np.zeros(len(table))
        for texts, own, place, starts in slices:
            scores[texts] += np.add.reduceat(found[np.searchsorted(codes, own)].astype(np.float64)[place], starts)
        out: list[tuple] = []
        for text in table["text"]:
            words = _hashes(_words(text.as_py()))
            at = np.searchsorted(hashes, words)
            hit = hashes[at] == words
            out.append((len(words), int(hit.sum()), float(counted[at[hit]].sum()), words[~hit]))
        kinds = {"n_tokens": pa.int64(), "n_known": pa.int64(), "counted": pa.float64(), "rare": pa.list_(pa.int64())}
        arrays = {c: pa.array([r[k] for r in out], t) for k, (c, t) in enumerate(kinds.items())}
        return pa.table({"doc_id": table["doc_id"], "held_out": table["held_out"], **arrays, "score": scores})

    looked_up = rows.groupBy("chunk").cogroup(answers(asked, trunk).groupBy("chunk")).applyInArrow(
        run, "doc_id long, held_out boolean, n_tokens long, n_known long, counted double, rare array<long>, score double"
    )
    looked_up = looked_up.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    rare = looked_up.select("row", F.explode("rare").alias("hash")).join(_hashed(counts.where(~frequent)).hint("merge"), "hash")
    rare = rare.groupBy("row").agg(F.count_if(F.col("n") > 0).alias("r_known"), F.sum(F.log10(F.col("n") + 1)).alias("r_counted"))
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return looked_up.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        plus("n_known", "r_known").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (plus("counted", "r_counted") - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"),
        "score",
    )
