"""Ordering helpers that stay distributed: exact positions, top-k and label order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinoscope.operators.sequences import CHUNK, range_chunks


def _order_columns(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order]


def with_position(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Add a 1-based position in the given sort order without a single-task window.

    The rows are range-partitioned by the sort (one shuffle, checkpointed so both
    passes below see the same chunks); each chunk numbers its own rows, and the chunk
    sizes (one small row per chunk) give each chunk's offset. Ties keep distinct
    consecutive positions."""
    keys = _order_columns(order)
    chunked = range_chunks(df, keys)
    local = chunked.withColumn("__local", F.row_number().over(Window.partitionBy(CHUNK).orderBy(*keys)))
    sizes = chunked.groupBy(CHUNK).agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.select(
        CHUNK,
        (F.sum("__n").over(Window.orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1))).alias("__offset"),
    )
    return (
        local.join(F.broadcast(offsets), CHUNK)
        .withColumn(name, (F.coalesce(F.col("__offset"), F.lit(0)) + F.col("__local")).cast("long"))
        .drop(CHUNK, "__local", "__offset")
    )


def top_k(df: DataFrame, n: int, order: Sequence[Column | str], rank_name: str = "rank") -> DataFrame:
    """The first n rows in a total order, numbered 1..n.

    Plans as a partial top-k per partition followed by a merge of at most
    n rows per partition, so the ranking window only ever sees n rows."""
    keys = _order_columns(order)
    head = df.orderBy(*keys).limit(n)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*keys)).cast("long"))


def top_k_per_group(
    df: DataFrame, group: Sequence[str], n: int, order: Sequence[Column | str], rank_name: str = "rank"
) -> DataFrame:
    """The first n rows of each group in a total order, numbered 1..n per group.

    The rank filter lets Spark insert a group limit before the shuffle, so each
    group ships at most n rows per map partition."""
    keys = _order_columns(order)
    w = Window.partitionBy(*group).orderBy(*keys)
    return df.withColumn(rank_name, F.row_number().over(w).cast("long")).where(F.col(rank_name) <= n)
