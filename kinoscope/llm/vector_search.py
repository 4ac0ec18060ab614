"""Exact top-k search by inner product with the threshold algorithm.

Candidates are dealt into blocks. A block keeps one list per dimension, sorted by that
component. A query walks down the lists together, from the end that favours it, and scores
every vector it meets in full. What it has not met scores at most the sum over the lists of
its component times the value it has come to; once that is below the k-th best score, the
rest of the block cannot matter. The best of all blocks are then merged.

Vectors that are NULL or hold NULL, NaN or infinity take no part; missing components at
the end of shorter vectors count as zero. Ties go to the smaller id. A query never finds
rows with its own id. Other columns are ignored; empty tables give no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
QUERY_ROWS = 1024
FIRST_DEPTH = 32


class SortedLists:
    """A block of integer vectors with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[by_id], vectors[by_id].astype(np.float64)  # whole numbers stay exact
        self.order = np.argsort(-self.vectors, axis=0, kind="stable").astype(np.int32)

    def top(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best, larger scores and then smaller ids first."""
        n = len(self.ids)
        used = np.flatnonzero(query)
        weights = query[used].astype(np.float64)
        whole = query.astype(np.float64)
        met = self.ids == query_id
        found, scores = np.empty(0, np.int64), np.empty(0)
        at, depth = 0, FIRST_DEPTH
        while True:
            depth = min(depth, n)
            # The next stretch of every list, from the end that favours the query.
            reached = np.full(n, not len(used))
            reached[self.order[at:depth, used[weights > 0]]] = True
            reached[self.order[n - depth : n - at, used[weights < 0]]] = True
            new = np.flatnonzero(reached & ~met)
            met[new] = True
            found, scores = np.r_[found, new], np.r_[scores, self.vectors[new] @ whole]
            best = np.lexsort((found, -scores))[:k]
            found, scores = found[best], scores[best]
            if depth == n or not len(used):
                return self.ids[found], scores.astype(np.int64)
            # The most that a vector below this depth in every list can score.
            edge = np.where(weights > 0, self.order[depth - 1, used], self.order[n - depth, used])
            bound = float(self.vectors[edge, used] @ weights)
            if len(found) == k and scores[-1] > bound:
                return self.ids[found], scores.astype(np.int64)
            at, depth = depth, 2 * depth


def whole_numbers(vector: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of every component, NULL for vectors that cannot take part."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(good, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def top_k(vectors: DataFrame, queries: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each row that fits ``queries``, the k rows with the
    highest inner products. ``vector_col`` holds arrays of whole numbers."""
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<long>").alias("vector"), queries.alias("asks"))
    rows = rows.where("vec_id IS NOT NULL AND vector IS NOT NULL")
    n, n_asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, query_blocks = -(-n // BLOCK_ROWS) or 1, -(-n_asking // QUERY_ROWS) or 1
    own, all_of = lambda m: F.array(F.pmod(F.xxhash64("vec_id"), F.lit(m)).cast("int")), lambda m: F.sequence(F.lit(0), F.lit(m - 1))
    candidates = rows.select("vec_id", "vector", F.lit(False).alias("asks"), F.explode(own(blocks)).alias("block"), F.lit(query_blocks).alias("m"))
    candidates = candidates.select("vec_id", "vector", "asks", "block", F.explode(all_of(query_blocks)).alias("part")).drop("m")
    asking = rows.where("asks").dropDuplicates(["vec_id"])
    asking = asking.select("vec_id", "vector", "asks", F.explode(all_of(blocks)).alias("block"), own(query_blocks)[0].alias("part"))

    def search(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        lists = table["vector"].to_pylist()
        matrix = np.zeros((len(ids), max(map(len, lists))), np.int64)
        for row, x in zip(matrix, lists):
            row[: len(x)] = x
        asks = table["asks"].to_numpy()
        out: list[list[np.ndarray]] = [[], [], []]
        if not asks.all():
            block = SortedLists(ids[~asks], matrix[~asks])
            for query_id, query in zip(ids[asks].tolist(), matrix[asks]):
                found, scores = block.top(query_id, query, k)
                for column, values in zip(out, (np.full(len(found), query_id), found, scores)):
                    column.append(values)
        return pa.table({name: np.concatenate([np.empty(0, np.int64), *c]).astype(np.int64) for name, c in zip(("query_id", "vec_id", "score"), out)})

    found = candidates.union(asking).groupBy("block", "part").applyInArrow(search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
