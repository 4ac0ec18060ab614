"""Rule-based labels and lookups: eras, source groups, durations, binge categories, studios."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinoscope import presets
from kinoscope.functions.numeric import finite


def categorize_era(year: Column, labels: Sequence[str] = presets.ERA_ORDER) -> Column:
    """Release era of a year: before 2000, 2000-2010, 2011-2020, after 2020, or Unknown."""
    classic, golden, modern, current, unknown = labels
    return (
        F.when(year.isNull(), F.lit(unknown))
        .when(year < 2000, F.lit(classic))
        .when(year <= 2010, F.lit(golden))
        .when(year <= 2020, F.lit(modern))
        .otherwise(F.lit(current))
    )


def encode_source(
    source: Column,
    rules: Sequence[tuple[str, Sequence[str]]] = presets.SOURCE_RULES,
    missing_label: str = presets.SOURCE_MISSING_LABEL,
    other_label: str = presets.SOURCE_OTHER_LABEL,
) -> Column:
    """Source-material group by case-insensitive substring rules; the first matching rule wins."""
    lowered = F.lower(source)
    expr = F.when(source.isNull(), F.lit(missing_label))
    for label, tokens in rules:
        hit = F.lit(False)
        for token in tokens:
            hit = hit | lowered.contains(token)
        expr = expr.when(hit, F.lit(label))
    return expr.otherwise(F.lit(other_label))


def categorize_binge(hours: Column, labels: Sequence[str] = presets.BINGE_ORDER) -> Column:
    """Binge category of a total watch time in hours; buckets are closed on the right."""
    quick, weekend, week, standard, long_, unknown = labels
    return (
        F.when(hours.isNull() | (hours <= 0), F.lit(unknown))
        .when(hours <= 2, F.lit(quick))
        .when(hours <= 5, F.lit(weekend))
        .when(hours <= 13, F.lit(week))
        .when(hours <= 50, F.lit(standard))
        .otherwise(F.lit(long_))
    )


def lookup_duration(
    type_col: Column,
    minutes: Mapping[str, float] = presets.DURATION_MINUTES,
    default: float = presets.DEFAULT_DURATION_MINUTES,
) -> Column:
    """Minutes per episode by exact format text; the default for any other or missing format."""
    expr = None
    for key, value in minutes.items():
        cond = type_col == F.lit(key)
        expr = F.when(cond, F.lit(float(value))) if expr is None else expr.when(cond, F.lit(float(value)))
    return expr.otherwise(F.lit(float(default)))


def watch_hours(episodes: Column, minutes: Column) -> Column:
    """Total watch time in hours: episodes times minutes, over 60; NULL if not finite."""
    return finite(episodes * minutes / F.lit(60.0))


def age_years(year: Column, as_of: int = presets.CURRENT_YEAR) -> Column:
    """Years since release as of a fixed year; NULL when zero, negative or unknown."""
    age = F.lit(float(as_of)) - year
    return F.when(age > 0, age)


def list_length(col: Column) -> Column:
    """Number of items, repeats included."""
    return F.size(col).cast("long")


def first_item(col: Column, default: str = "Unknown") -> Column:
    """First item of an array, or the default for an empty one."""
    return F.coalesce(F.get(col, 0), F.lit(default))


def membership_flag(col: Column, names: Iterable[str] = presets.TOP_STUDIOS) -> Column:
    """1 when any item equals one of the names ignoring case, else 0."""
    lowered = [n.lower() for n in names]
    return F.exists(col, lambda s: F.lower(s).isin(lowered)).cast("long")


def label_position(col: Column, order: Sequence[str]) -> Column:
    """1-based place of a label in a declared order; labels not listed come after all of them."""
    pos = F.array_position(F.array(*[F.lit(x) for x in order]), col)
    return F.when(pos > 0, pos).otherwise(F.lit(len(order) + 1)).cast("long")
