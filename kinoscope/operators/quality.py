"""Data-quality reports over the raw exports: unusable values and unmatched keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from kinoscope import presets
from kinoscope.functions import null_if_token, to_clean_double


def catalog_quality_report(details: DataFrame, cols: Sequence[str] = presets.DETAIL_NUMERIC_COLUMNS) -> DataFrame:
    """Per numeric column: rows, values missing (NULL, NaN or a missing token) and values
    present but unusable as numbers. One aggregate pass for all columns."""
    types = {f.name: f.dataType for f in details.schema.fields}
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in cols:
        raw = F.col(c)
        if isinstance(types[c], StringType):
            present = null_if_token(raw)
        elif isinstance(types[c], (DoubleType, FloatType)):
            present = F.when(~F.isnan(raw), raw)
        else:
            present = raw
        clean = to_clean_double(present, types[c])
        aggs += [
            F.count_if(present.isNull()).alias(f"m_{c}"),
            F.count_if(present.isNotNull() & clean.isNull()).alias(f"u_{c}"),
        ]
    wide = details.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.col("__rows").cast("long").alias("rows"),
                F.col(f"m_{c}").cast("long").alias("missing"),
                F.col(f"u_{c}").cast("long").alias("unusable"),
                F.lit(i + 1).cast("long").alias("position"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(F.inline(rows))


def titles_without_stats(details: DataFrame, stats: DataFrame, key: str = "mal_id") -> DataFrame:
    """Title rows whose key has no counts row (a left anti join)."""
    return details.join(stats.select(key), key, "left_anti").select(key, "title")


def orphan_stats(details: DataFrame, stats: DataFrame, key: str = "mal_id") -> DataFrame:
    """Counts rows whose key is absent from the titles; repeated rows stay repeated."""
    return stats.join(details.select(key), key, "left_anti").select(key, F.when(~F.isnan("total"), F.col("total")).alias("total"))


def stats_total_mismatch(stats: DataFrame, states: Sequence[str] = presets.LIST_STATES) -> DataFrame:
    """Counts rows whose total differs from the sum of the five list states; rows with
    any missing value are not reported."""
    cols = ["total", *states]
    ok = F.lit(True)
    for c in cols:
        ok = ok & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    valid = stats.where(ok)
    state_sum = sum((F.col(c) for c in states[1:]), F.col(states[0]))
    return (
        valid.select("mal_id", "total", state_sum.alias("state_sum"))
        .where(F.col("total") != F.col("state_sum"))
        .withColumn("diff", F.col("total") - F.col("state_sum"))
    )
