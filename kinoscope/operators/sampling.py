"""Repeatable samples chosen by a keyed hash, independent of partitioning and row order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinoscope import presets


def sample_rows(
    df: DataFrame, key: str = "mal_id", n: int = presets.SAMPLE_SIZE, seed: int = presets.SAMPLE_SEED
) -> DataFrame:
    """Exactly min(n, rows) rows: those whose hex MD5 of ``'<seed>:<key>'`` is smallest,
    ties by key. Plans as a per-partition top-n and a merge of n rows per partition."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return df.orderBy(digest.asc(), F.col(key).asc()).limit(n)


def score_vs_members(view: DataFrame, n: int = presets.SAMPLE_SIZE, seed: int = presets.SAMPLE_SEED) -> DataFrame:
    """Sample of scored titles with members above zero: mal_id, title, type, members, score."""
    qualifying = view.where(F.col("score").isNotNull() & F.col("members").isNotNull() & (F.col("members") > 0))
    return sample_rows(qualifying, "mal_id", n, seed).select("mal_id", "title", "type", "members", "score")


def score_vs_completion(view: DataFrame, n: int = presets.SAMPLE_SIZE, seed: int = presets.SAMPLE_SEED) -> DataFrame:
    """Sample of titles with a score and a completion ratio."""
    qualifying = view.where(F.col("score").isNotNull() & F.col("Completion_Ratio").isNotNull())
    return sample_rows(qualifying, "mal_id", n, seed).select("mal_id", "title", "type", "Completion_Ratio", "score")


def keyed_split(df: DataFrame, key_cols: Sequence[str], test_fraction: float = 0.2, seed: int = presets.SAMPLE_SEED):
    """Deterministic train/test split by a hash of the key columns (repeatable on any layout)."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]), F.lit(10000))
    is_test = bucket < F.lit(int(test_fraction * 10000))
    return df.where(~is_test), df.where(is_test)
