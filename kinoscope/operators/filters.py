"""Faceted filtering of the enriched catalog and the title search of the data explorer."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from kinoscope import presets
from kinoscope.functions import matches_pattern

BOUNDS_SCHEMA = StructType(
    [
        StructField("score_min", DoubleType(), False),
        StructField("score_max", DoubleType(), False),
        StructField("year_min", LongType(), False),
        StructField("year_max", LongType(), False),
    ]
)


@dataclass(frozen=True)
class Bounds:
    """Default ranges of the score and year filters."""

    score_min: float
    score_max: float
    year_min: int
    year_max: int


@dataclass(frozen=True)
class FilterSpec:
    """Parameters of the faceted filter; ``None`` ranges take the catalog's bounds."""

    score_range: tuple[float, float] | None = None
    year_range: tuple[int, int] | None = None
    type: str | None = "All"
    genres: Sequence[str] = field(default_factory=tuple)
    include_unscored: bool = False
    include_unknown_year: bool = False


def compute_bounds(catalog: DataFrame) -> Bounds:
    """Score bounds rounded to one decimal, half to even on the exact binary value
    (8.35 gives 8.3), and year bounds truncated to integers, with fixed fallbacks
    for a column without values.

    One aggregate job; only its single row reaches the driver, where the two
    scalars are rounded exactly."""
    row = catalog.agg(
        F.min("score").alias("smin"),
        F.max("score").alias("smax"),
        F.min("year_clean").alias("ymin"),
        F.max("year_clean").alias("ymax"),
    ).first()
    smin, smax = (row["smin"], row["smax"]) if row["smin"] is not None else (None, None)
    score_lo, score_hi = presets.SCORE_BOUNDS_FALLBACK
    year_lo, year_hi = presets.YEAR_BOUNDS_FALLBACK
    if smin is not None:
        score_lo, score_hi = round(float(smin), 1), round(float(smax), 1)
    if row["ymin"] is not None:
        year_lo, year_hi = math.trunc(row["ymin"]), math.trunc(row["ymax"])
    return Bounds(float(score_lo), float(score_hi), int(year_lo), int(year_hi))


def range_filter(col: Column, lo: float, hi: float, keep_null: bool = False) -> Column:
    """Inclusive range predicate, optionally keeping missing values."""
    cond = col.between(F.lit(lo), F.lit(hi))
    return (cond | col.isNull()) if keep_null else F.coalesce(cond, F.lit(False))


def catalog_predicate(spec: FilterSpec, bounds: Bounds | None = None) -> Column:
    """The AND of the active facets; inactive facets add no predicate at all."""
    score_range = spec.score_range or (bounds.score_min, bounds.score_max)
    year_range = spec.year_range or (bounds.year_min, bounds.year_max)
    cond = range_filter(F.col("score"), *score_range, keep_null=spec.include_unscored)
    cond = cond & range_filter(F.col("year_clean"), *year_range, keep_null=spec.include_unknown_year)
    if spec.type is not None and spec.type != "All":
        cond = cond & F.coalesce(F.col("type") == F.lit(spec.type), F.lit(False))
    if spec.genres:
        wanted = F.array(*[F.lit(g) for g in spec.genres])
        cond = cond & F.coalesce(F.arrays_overlap(F.col("genres_list"), wanted), F.lit(False))
    return cond


def filter_catalog(
    catalog: DataFrame,
    spec: FilterSpec | None = None,
    bounds: Bounds | None = None,
    bounds_source: DataFrame | None = None,
) -> DataFrame:
    """Faceted filter; with the default spec this gives the default view.

    Missing ranges take the bounds of ``bounds_source`` (by default the catalog
    itself). An empty result is a valid answer."""
    spec = spec or FilterSpec()
    if bounds is None and (spec.score_range is None or spec.year_range is None):
        bounds = compute_bounds(bounds_source if bounds_source is not None else catalog)
    return catalog.where(catalog_predicate(spec, bounds))


def title_search(
    view: DataFrame,
    pattern: str = "",
    columns: Sequence[str] | None = presets.EXPLORER_COLUMNS,
    key: str = "mal_id",
    literal: bool = False,
) -> DataFrame:
    """Rows whose title contains a match of the pattern (Java regex, case-insensitive for
    all Unicode letters), with the key and the chosen columns. An empty pattern keeps
    every row; an empty column choice keeps all columns."""
    if pattern:
        view = view.where(matches_pattern(F.col("title"), pattern, literal))
    cols = [c for c in (columns or view.columns) if c != key]
    return view.select(key, *cols)
