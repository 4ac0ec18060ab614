"""Connected components of an undirected graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinoscope.session import checkpoint_root


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(node, component)`` for every node of an edge, the component being its smallest node.

    Each round hangs the larger neighbours of a node, then the smaller ones, on the smallest
    node in reach (alternating large and small stars), until the edges form stars and a round
    changes nothing. A round's edges are checkpointed, so a lost executor costs one round.
    Edges with a NULL end and loops are ignored; no edges give no rows."""
    checkpoint_root(edges.sparkSession)
    now = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    now = now.where("a > b").distinct().checkpoint()
    mark = _mark(now)
    while mark[0]:
        both = now.union(now.select("b", "a"))
        hubs = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(hubs, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a > b").distinct()
        hubs = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(hubs, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        now = small.select("e.*").where("a > b").distinct().checkpoint()
        before, mark = mark, _mark(now)
        if before == mark:
            break
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _mark(edges: DataFrame) -> tuple:
    """Row count and checksum: equal for equal sets of edges."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
