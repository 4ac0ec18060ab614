"""Exact ranked search: the best documents of a collection for each query text.

A document's score is the sum, over the query's terms, of the term's weight times its impact
on the document. All are whole numbers, so a block of queries against a block of documents is
one dense matrix product in float64, which is exact as long as no sum reaches 2^53. Query
tiles hold only the terms that their queries have; terms are split into groups whose sums stay
below that bound, and the groups' products are added as 64-bit integers.

Queries are read in blocks of bounded size; each block is sent to the executors, which read
all documents: once for the document counts of its terms, once more (only the terms' counts,
written to the session's shared folder) for the scores. Tasks keep the best ``k`` of each
query over their documents, ties by the smaller id, and Spark merges these.

A term is a run of letters, digits and characters outside ASCII; only A to Z are lower-cased.
NULL and empty texts have no terms: such documents are never found, such queries find
nothing. Distinct query texts of one id are one query; repeated queries count once, repeated
documents each by themselves. Rows without a document id take no part. Other columns are
ignored; empty tables give no rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinoscope.operators.ranking import top_k_per_group
from kinoscope.session import job_folder

EXACT = 2**53
TERMS_PER_BLOCK = 200_000
QUERIES_PER_TILE = 64
CELLS_PER_TILE = 1_000_000
PIECE_BYTES = 1 << 20

# Bytes as terms see them: A to Z in lower case, other ASCII characters than letters and digits blank.
FOLDED = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256))

HITS = "doc_id long, terms long, ids binary, counts binary"
FOUND = "query int, doc_id long, score long"


def terms(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a text, in order, about a megabyte at a time."""
    text = (text or b"").translate(FOLDED)
    at = 0
    while at < len(text):
        end = text.find(b" ", at + PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def query_blocks(queries: DataFrame) -> Iterator[dict[object, Counter]]:
    """Each query's terms with their counts, in blocks of about ``TERMS_PER_BLOCK`` terms."""
    block: dict[object, Counter] = {}
    size = 0
    for row in queries.distinct().repartition("id").sortWithinPartitions("id").toLocalIterator():
        if size >= TERMS_PER_BLOCK and row["id"] not in block:
            yield block
            block, size = {}, 0
        counts = block.setdefault(row["id"], Counter())
        for part in terms(row["text"]):
            counts.update(part)
        size += len(counts)
    if block:
        yield block


def count_hits(docs: DataFrame, vocabulary) -> DataFrame:
    """Per document with terms: how many it has, and which of the vocabulary how often."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = vocabulary.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                n, seen = 0, Counter()
                for part in terms(text.as_py()):
                    n += len(part)
                    seen.update(filter(number.__contains__, part))
                if n:
                    ids = np.array([number[t] for t in seen], "<i4")
                    rows.append((doc_id, n, ids.tobytes(), np.array(list(seen.values()), "<i8").tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], ["doc_id", "terms", "ids", "counts"]
            )

    return docs.mapInArrow(run, HITS)


def document_frequencies(hits: DataFrame, size: int) -> np.ndarray:
    """In how many documents each term of the vocabulary occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(size, np.int64)
        for batch in batches:
            n += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), "<i4"), minlength=size)
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(n[at])], ["id", "n"])

    counted = hits.select("ids").mapInArrow(run, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(size, np.int64)
    out[counted["id"].to_numpy()] = counted["n"].to_numpy()
    return out


def query_tiles(block: list[Counter], number: dict[bytes, int], weights: np.ndarray, largest_impact: int) -> list[tuple]:
    """Tiles ``(first query, term ids, matrices)``: the matrices add up to the weight of each
    term in each query, and no product of one of them with impacts has a sum of 2^53 or more."""
    tiles = []
    for first in range(0, len(block), QUERIES_PER_TILE):
        queries = block[first : first + QUERIES_PER_TILE]
        ids = np.array(sorted({number[t] for q in queries for t in q}), np.int64)
        weight = np.zeros((len(queries), len(ids)), np.int64)
        for row, q in enumerate(queries):
            at = np.searchsorted(ids, [number[t] for t in q]) if q else []
            weight[row, at] = np.fromiter(q.values(), np.int64, len(q))
        weight *= weights[ids]
        room = (EXACT - 1) // largest_impact
        parts = []
        while weight.any():
            # Of each query, as much weight as fits below the bound, from the first term on.
            before = np.cumsum(weight, axis=1) - weight
            part = np.clip(room - before, 0, weight)
            parts.append(part.astype(np.float64))
            weight = weight - part
        tiles.append((first, ids, parts))
    return tiles


def impacts(counts: np.ndarray, lengths: np.ndarray, documents: int, total_terms: int) -> np.ndarray:
    """The impact of a term on a document: it saturates with the term's count and falls with the
    document's length relative to the average. Below 10^6."""
    m = 75 + 25 * lengths * documents // total_terms
    return 1_000_000_000 * counts // (1000 * counts + 12 * m)


def best_of(scores: np.ndarray, doc_ids: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` highest scores above zero, equal ones by ascending id."""
    at = np.flatnonzero(scores > 0)
    if len(at) > k:
        least = np.partition(scores[at], -k)[-k]
        at = at[scores[at] >= least]
    return at[np.lexsort((doc_ids[at], -scores[at]))][:k]


def score_hits(hits: DataFrame, tiles, size: int, documents: int, total_terms: int, k: int) -> DataFrame:
    """``(query, doc_id, score)``: each task's best ``k`` documents of each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        rows_at_once = max(1, CELLS_PER_TILE // max([1, *[len(ids) for _, ids, _ in tiles.value]]))
        for whole in batches:
            for start in range(0, whole.num_rows, rows_at_once):
                batch = whole.slice(start, rows_at_once)
                doc_ids, packed = batch.column(0).to_numpy(), batch.column(2).to_pylist()
                n_hits = np.array([len(p) // 4 for p in packed])
                ids = np.frombuffer(b"".join(packed), "<i4")
                counts = np.frombuffer(b"".join(batch.column(3).to_pylist()), "<i8")
                row = np.repeat(np.arange(len(doc_ids)), n_hits)
                impact = impacts(counts, np.repeat(batch.column(1).to_numpy(), n_hits), documents, total_terms)
                place = np.full(size, -1)
                for first, tile_ids, parts in tiles.value:
                    place[tile_ids] = np.arange(len(tile_ids))
                    column = place[ids]
                    dense = np.zeros((len(tile_ids), len(doc_ids)))
                    dense[column[column >= 0], row[column >= 0]] = impact[column >= 0]
                    place[tile_ids] = -1
                    for q, scores in enumerate(sum((part @ dense).astype(np.int64) for part in parts) if parts else ()):
                        known = best.get(first + q)
                        at = best_of(scores, doc_ids, k)
                        if not len(at):
                            continue
                        found = (doc_ids[at], scores[at])
                        if known:
                            merged = [np.concatenate(pair) for pair in zip(known, found)]
                            keep = best_of(merged[1], merged[0], k)
                            found = (merged[0][keep], merged[1][keep])
                        best[first + q] = found
        for query, (doc_ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([query] * len(doc_ids), pa.int32()), pa.array(doc_ids), pa.array(scores)], ["query", "doc_id", "score"]
            )

    return hits.mapInArrow(run, FOUND)


def search(
    docs: DataFrame, queries: DataFrame, k: int = 20, doc_id: str = "doc_id", query_id: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``k`` best documents of each query, best first."""
    spark = docs.sparkSession
    docs = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    queries = queries.select(F.col(query_id).alias("id"), F.col(text_col).cast("binary").alias("text"))
    id_type = queries.schema["id"].dataType
    found = spark.createDataFrame([], f"{query_id} {id_type.simpleString()}, rank long, doc_id long, score long")
    for block in query_blocks(queries):
        number = {t: i for i, t in enumerate(sorted({t for q in block.values() for t in q}))}
        folder = job_folder(spark, "term_hits")
        count_hits(docs, spark.sparkContext.broadcast(number)).write.parquet(folder)
        hits = spark.read.schema(HITS).parquet(folder)
        documents, total_terms = hits.agg(F.count(F.lit(1)), F.sum("terms")).first()
        if not documents or not number:
            continue
        df = document_frequencies(hits, len(number))
        weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in df.tolist()], np.int64)
        tiles = spark.sparkContext.broadcast(query_tiles(list(block.values()), number, weights, 1_000_000))
        scored = score_hits(hits, tiles, len(number), documents, total_terms, k)
        best = top_k_per_group(scored, ["query"], k, [F.col("score").desc(), F.col("doc_id").asc()])
        ids = spark.createDataFrame(list(enumerate(block)), f"query int, {query_id} {id_type.simpleString()}")
        found = found.unionByName(best.join(F.broadcast(ids), "query").select(query_id, "rank", "doc_id", "score"))
    return found
