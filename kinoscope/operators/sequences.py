"""Row-to-row steps within ordered groups that stay safe when one group is huge.

A window partitioned by a key sends every row of that key to one task, so a key that
holds a large share of the data becomes one long straggler task. ``with_previous``
instead range-partitions the rows on (key, order): a hot key spreads over several
partitions, each partition pairs its own consecutive rows, and the first row of a key
in a partition takes its predecessor from the last row of the nearest earlier
partition (one small row per partition, so that table is bounded by the partition
count, not by the data).

Range bounds come from a sample, and a recomputed stage could draw different ones,
so the chunked rows are checkpointed once (to the session's shared checkpoint
folder) before the local and the per-chunk passes read them: both see the same
chunks, also after a lost executor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinoscope.session import checkpoint_root

CHUNK = "__chunk"


def range_chunks(df: DataFrame, sort_cols: Sequence[str | Column]) -> DataFrame:
    """The rows range-partitioned on ``sort_cols`` with their partition number in
    ``__chunk``, checkpointed so every later pass sees the same chunks."""
    checkpoint_root(df.sparkSession)
    return df.repartitionByRange(*sort_cols).withColumn(CHUNK, F.spark_partition_id()).checkpoint(eager=True)


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + c`` for each value column: that column on the previous row of the
    same key in ascending ``order`` (NULL on a key's first row).

    ``keys`` and ``order`` must not be NULL and must order the rows of a key totally
    (add a unique id as the last order column). Input that already carries
    ``__chunk`` from ``range_chunks`` on the same sort columns is used as chunked."""
    keys, order, values = list(keys), list(order), list(values)
    sort_cols = keys + order
    own_chunks = CHUNK not in df.columns
    ranged = range_chunks(df, sort_cols) if own_chunks else df

    local_w = Window.partitionBy(CHUNK, *keys).orderBy(*order)
    local = ranged.withColumns({f"{prefix}{c}": F.lag(c).over(local_w) for c in values}).withColumn(
        "__first", F.row_number().over(local_w) == 1
    )

    # Last row of each non-empty partition, then the last row of the partition before it.
    last_row = F.struct(*sort_cols, *[F.col(c).alias(f"__v_{c}") for c in values])
    last = ranged.groupBy(CHUNK).agg(F.max(last_row).alias("__last"))
    carry = last.select(
        CHUNK, F.lag("__last").over(Window.orderBy(CHUNK)).alias("__carry")
    ).where(F.col("__carry").isNotNull())
    carry = carry.select(
        CHUNK,
        *[F.col(f"__carry.{k}").alias(f"__carry_{k}") for k in keys],
        *[F.col(f"__carry.__v_{c}").alias(f"__carry_{c}") for c in values],
    )

    joined = local.join(F.broadcast(carry), CHUNK, "left")
    same_key = F.col("__first")
    for k in keys:
        same_key = same_key & (F.col(f"__carry_{k}") == F.col(k))
    same_key = F.coalesce(same_key, F.lit(False))
    out = joined.withColumns(
        {f"{prefix}{c}": F.when(same_key, F.col(f"__carry_{c}")).otherwise(F.col(f"{prefix}{c}")) for c in values}
    )
    out = out.drop("__first", *[f"__carry_{k}" for k in keys], *[f"__carry_{c}" for c in values])
    return out.drop(CHUNK) if own_chunks else out


def fill_forward(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the latest non-NULL ``value`` at or before each row within its key
    in ascending ``order`` (NULL until the key's first non-NULL value).

    Same layout as ``with_previous``: a running ``last`` within each range partition,
    and for a key's rows that precede its first value in a partition, the latest value
    of that key in earlier partitions. Keys are contiguous in range order, so that
    carry is the latest non-NULL (last key, last value) of the earlier partitions,
    valid when its key matches."""
    keys, order = list(keys), list(order)
    sort_cols = keys + order
    own_chunks = CHUNK not in df.columns
    ranged = range_chunks(df, sort_cols) if own_chunks else df

    running = Window.partitionBy(CHUNK, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn(name, F.last(value, ignorenulls=True).over(running))

    # Per partition: its last key and that key's last value within the partition.
    last_row = F.max(F.struct(*sort_cols, F.col(value).alias("__v")))
    last_valued = F.max(F.when(F.col(value).isNotNull(), F.struct(*sort_cols, F.col(value).alias("__v"))))
    per_part = ranged.groupBy(CHUNK).agg(last_row.alias("__last"), last_valued.alias("__lastv"))
    same_as_last = F.lit(True)
    for k in keys:
        same_as_last = same_as_last & (F.col(f"__lastv.{k}") == F.col(f"__last.{k}"))
    marks = per_part.select(
        CHUNK,
        F.when(F.coalesce(same_as_last, F.lit(False)), F.struct(*[F.col(f"__last.{k}").alias(k) for k in keys], F.col("__lastv.__v").alias("__v"))).alias("__mark"),
    )
    earlier = Window.orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = marks.select(CHUNK, F.last("__mark", ignorenulls=True).over(earlier).alias("__carry")).where(
        F.col("__carry").isNotNull()
    )
    carry = carry.select(CHUNK, *[F.col(f"__carry.{k}").alias(f"__carry_{k}") for k in keys], F.col("__carry.__v").alias("__carry_v"))

    joined = local.join(F.broadcast(carry), CHUNK, "left")
    same_key = F.lit(True)
    for k in keys:
        same_key = same_key & (F.col(f"__carry_{k}") == F.col(k))
    filled = F.when(F.col(name).isNull() & F.coalesce(same_key, F.lit(False)), F.col("__carry_v")).otherwise(F.col(name))
    out = joined.withColumn(name, filled).drop(*[f"__carry_{k}" for k in keys], "__carry_v")
    return out.drop(CHUNK) if own_chunks else out
