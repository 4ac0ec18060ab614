"""Near-duplicate documents by 64-bit SimHash fingerprints and an exact bit distance.

Equal fingerprints are reduced to one row first, so thousands of copies count once. Two
fingerprints within r bits differ in at most r of r + 2 blocks and so share two whole
blocks; only fingerprints that share such a pair of blocks meet. Where they meet they are
sorted by population count and compared tile by tile with exclusive-or and bit counts;
tile pairs whose population counts are further apart than r cannot match and are skipped.
A meeting place that gets crowded is split into pairs of tiles, each a task's worth, so no
group has to fit into one task and no pair is lost.

NULL and empty texts have fingerprint zero and link like any other. Rows are documents;
rows that repeat an id count as that document. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinoscope.llm.components import connected_components
from kinoscope.session import checkpoint_root

HASH_SEED = 42
TILE = 256
CROWD = 1024
VOTES_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of a text: each bit is the strict majority over its shingles' XXH64.

    A to Z are lower-cased; a text with fewer words than a shingle is one shingle."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = [0, *(ends[:-shingle_words]).tolist()]
    hashed = xxhash.xxh64_intdigest
    hashes = np.array([hashed(joined[a:b], HASH_SEED) for a, b in zip(starts, (ends[shingle_words - 1 :] - 1).tolist())], ">u8")
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), VOTES_AT_ONCE):
        part = hashes[at : at + VOTES_AT_ONCE]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` per row, the fingerprint as a signed 64-bit integer."""
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(prints, np.uint64).view(np.int64))], ["doc_id", "fingerprint"]
            )

    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def _groups(prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Edges that connect the fingerprints within ``max_bits`` of each other, each linked
    group as a star around one of its members."""
    prints = prints[np.argsort(np.bitwise_count(prints), kind="stable")]
    ones = np.bitwise_count(prints).astype(np.int16)
    near = np.zeros((len(prints), len(prints)), bool)
    for i in range(0, len(prints), TILE):
        a = slice(i, i + TILE)
        for j in range(i, len(prints), TILE):
            if ones[j] - ones[a][-1] > max_bits:
                break
            b = slice(j, j + TILE)
            near[a, b] = np.bitwise_count(prints[a, None] ^ prints[None, b]) <= max_bits
            near[b, a] = near[a, b].T
    label = np.arange(len(prints), dtype=np.int32)
    while True:
        new = np.where(near, label, np.int32(len(prints))).min(axis=1)
        if (new == label).all():
            break
        label = new
    star = np.flatnonzero(label != np.arange(len(prints)))
    signed = prints.view(np.int64)
    return list(zip(signed[star].tolist(), signed[label[star]].tolist()))


def _shared_blocks(value: Column, max_bits: int) -> Column:
    """The ways in which a fingerprint can meet another: two of ``max_bits + 2`` blocks."""
    cuts = [round(64 * k / (max_bits + 2)) for k in range(max_bits + 3)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(cuts, cuts[1:])]
    signed = lambda m: m - (1 << 64) if m >> 63 else m
    return F.array(
        *[
            F.struct(F.lit(n).alias("pair"), value.bitwiseAND(F.lit(signed(x | y)).cast("long")).alias("bits"))
            for n, (x, y) in enumerate(combinations(masks, 2))
        ]
    )


def _tile_pairs(max_bits: int) -> Column:
    """For a row of a crowded place with ``n_tiles`` tiles per population count: every pair of
    tiles within reach that its own tile is part of, named the same from both sides."""
    own, tile = F.col("ones"), F.col("tile")
    step = lambda d: F.transform(
        F.sequence(F.lit(0), F.col("n_tiles") - 1),
        lambda t: F.concat_ws(",", own + min(d, 0), F.lit(abs(d)), F.when(F.lit(d > 0), tile).when(F.lit(d < 0), t).otherwise(F.least(tile, t)),
                              F.when(F.lit(d > 0), t).when(F.lit(d < 0), tile).otherwise(F.greatest(tile, t))),
    )
    return F.flatten(F.array(*[step(d) for d in range(-max_bits, max_bits + 1)]))


def linked_fingerprints(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct fingerprints within ``max_bits`` bits."""
    met = prints.select("fingerprint", F.explode(_shared_blocks(F.col("fingerprint"), max_bits)).alias("m")).select("fingerprint", "m.*")
    crowded = met.groupBy("pair", "bits").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > CROWD)
    crowded = crowded.select("pair", "bits", F.ceil(F.col("n") / CROWD).cast("int").alias("n_tiles"))
    met = met.join(crowded, ["pair", "bits"], "left").withColumns(
        {"ones": F.bit_count("fingerprint"), "tile": F.pmod(F.xxhash64("fingerprint"), F.col("n_tiles")).cast("int")}
    )
    places = F.when(F.col("n_tiles").isNull(), F.array(F.lit(""))).otherwise(_tile_pairs(max_bits))
    met = met.select("fingerprint", "pair", "bits", F.explode(places).alias("place"))
    lists = met.groupBy("pair", "bits", "place").agg(F.collect_list("fingerprint").alias("prints")).where(F.size("prints") > 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = [e for x in batch.column(0) for e in _groups(x.values.to_numpy(zero_copy_only=False).view(np.uint64), max_bits)]
            yield pa.RecordBatch.from_arrays([pa.array([e[k] for e in edges], pa.int64()) for k in (0, 1)], ["a", "b"])

    return lists.select("prints").mapInArrow(run, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``: the smallest id that a chain of links reaches."""
    checkpoint_root(docs.sparkSession)
    rows = fingerprints(docs, shingle_words, id_col, text_col).checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")).checkpoint()
    roots = connected_components(linked_fingerprints(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    # Only linked fingerprints need a common id; all others keep their own first one.
    linked = prints.join(roots, "fingerprint")
    firsts = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = linked.join(firsts, "component").select("fingerprint", "component_id")
    named = prints.join(linked, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return rows.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the smallest id.

    Rows that repeat an id are one document; where it stays, each of its texts stays once.
    Nothing tells rows without an id apart, so each distinct text among them stays once."""
    found = near_duplicates(docs, shingle_words, max_bits)
    ids = found.groupBy(F.col("doc_id").alias("__id")).agg(
        F.count(F.lit(1)).alias("__n"), F.min("component_id").alias("__first")
    )
    kept = ids.where("__id IS NULL OR __id = __first")
    joined = lambda ids: docs.join(ids, docs["doc_id"].eqNullSafe(ids["__id"]), "left_semi")
    return joined(kept.where("__n = 1")).union(joined(kept.where("__n > 1")).dropDuplicates(["doc_id", "text"]))
