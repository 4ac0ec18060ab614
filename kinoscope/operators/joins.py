"""The title-to-counts join and its one-to-one key check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class KeyViolationError(ValueError):
    """Raised when a join key repeats on either side of a one-to-one join."""


def key_violations(details: DataFrame, stats: DataFrame, key: str = "mal_id") -> DataFrame:
    """(side, key, n) for every key that occurs in two or more rows of either table.

    Each table is checked whole, whether or not the key has a partner on the other
    side; identical repeated rows count like different ones. Partial aggregation
    keeps the shuffle at one row per key and map partition."""

    def side(df: DataFrame, name: str) -> DataFrame:
        return (
            df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
            .select(F.lit(name).alias("side"), F.col(key), F.col("n"))
        )

    return side(details, "details").unionByName(side(stats, "stats"))


def assert_unique_keys(details: DataFrame, stats: DataFrame, key: str = "mal_id") -> None:
    """Fail when a key repeats on either side; reports a few offending keys."""
    bad = key_violations(details, stats, key).limit(5).collect()
    if bad:
        shown = ", ".join(f"{r['side']}:{r[key]} x{r['n']}" for r in bad)
        raise KeyViolationError(f"{key} is not unique: {shown}")


def join_stats(details: DataFrame, stats: DataFrame, key: str = "mal_id") -> DataFrame:
    """Left outer equi-join of titles to their counts; every title row is kept once.

    Non-key columns present on both sides get ``_x`` and ``_y`` suffixes. Both sides
    grow together, so the join is left to the planner (sort-merge, or broadcast when
    adaptive execution measures one side as small)."""
    shared = (set(details.columns) & set(stats.columns)) - {key}
    if shared:
        details = details.withColumnsRenamed({c: f"{c}_x" for c in shared})
        stats = stats.withColumnsRenamed({c: f"{c}_y" for c in shared})
    return details.join(stats, on=key, how="left")
