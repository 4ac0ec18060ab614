"""Catalog feature job: clean the raw exports, join title and audience tables, derive features.

Each ``add_*`` step is a DataFrame -> DataFrame transform that appends columns, so the
steps chain with ``df.transform`` and Catalyst prunes whatever a caller does not select.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from kinoscope import presets
from kinoscope.functions import (
    age_years,
    categorize_binge,
    categorize_era,
    encode_source,
    finite,
    first_item,
    list_length,
    lookup_duration,
    membership_flag,
    null_if_token,
    parse_list_column,
    resolve_year,
    safe_ratio,
    to_clean_double,
    watch_hours,
)
from kinoscope.operators.joins import assert_unique_keys, join_stats

# Derived columns, in the order the enriched catalog lists them.
DERIVED_COLUMNS = (
    "year_clean",
    "genres_list",
    "studios_list",
    "themes_list",
    "genre_count",
    "primary_studio",
    "Engagement_Ratio",
    "Hype_vs_Action_Ratio",
    "Completion_Ratio",
    "Backlog_Ratio",
    "Drop_Rate",
    "Release_Era",
    "Anime_Age_Years",
    "Popularity_to_Age_Ratio",
    "Source_Material_Encoded",
    "Top_Tier_Studio_Flag",
    "Est_Duration_Min",
    "Total_Watch_Time_Hours",
    "Binge_Category",
)


def clean_missing(df: DataFrame, tokens: Iterable[str] = presets.MISSING_TOKENS) -> DataFrame:
    """Text equal to a missing-value token becomes NULL; NaN numbers become NULL."""
    tokens = list(tokens)
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StringType):
            c = null_if_token(c, tokens)
        elif isinstance(field.dataType, (DoubleType, FloatType)):
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(field.name))
    return df.select(*cols)


def coerce_numeric(df: DataFrame, cols: Iterable[str] = presets.NUMERIC_COLUMNS) -> DataFrame:
    """Turn the listed columns into clean doubles; absent columns are skipped.

    Text must be plainly a number (sign, digits, fraction, exponent) or it becomes NULL;
    numbers lose NaN and infinities."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: to_clean_double(F.col(c), types[c]) for c in cols if c in types})


def add_year_clean(df: DataFrame) -> DataFrame:
    """year_clean: the explicit numeric year, else the year of start_date."""
    return df.withColumn("year_clean", resolve_year(F.col("year"), F.col("start_date")))


def add_list_columns(df: DataFrame) -> DataFrame:
    """genres_list, studios_list and themes_list from their list text."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns(
        {f"{c}_list": parse_list_column(F.col(c), types.get(c)) for c in ("genres", "studios", "themes")}
    )


def add_studio_features(df: DataFrame, top_studios: Iterable[str] = presets.TOP_STUDIOS) -> DataFrame:
    """genre_count, primary_studio and Top_Tier_Studio_Flag from the parsed lists."""
    return df.withColumns(
        {
            "genre_count": list_length(F.col("genres_list")),
            "primary_studio": first_item(F.col("studios_list")),
            "Top_Tier_Studio_Flag": membership_flag(F.col("studios_list"), top_studios),
        }
    )


def add_engagement_ratios(df: DataFrame) -> DataFrame:
    """Five audience ratios; each is NULL for a zero or missing denominator."""
    return df.withColumns(
        {
            "Engagement_Ratio": safe_ratio(F.col("favorites"), F.col("members")),
            "Hype_vs_Action_Ratio": safe_ratio(F.col("scored_by"), F.col("members")),
            "Completion_Ratio": safe_ratio(F.col("completed"), F.col("total")),
            "Backlog_Ratio": safe_ratio(F.col("plan_to_watch"), F.col("total")),
            "Drop_Rate": safe_ratio(F.col("dropped"), F.col("total")),
        }
    )


def add_release_era(df: DataFrame) -> DataFrame:
    """Release_Era from year_clean."""
    return df.withColumn("Release_Era", categorize_era(F.col("year_clean")))


def add_age_and_popularity(df: DataFrame, as_of: int = presets.CURRENT_YEAR) -> DataFrame:
    """Anime_Age_Years as of a fixed year and members per year of age."""
    df = df.withColumn("Anime_Age_Years", age_years(F.col("year_clean"), as_of))
    return df.withColumn("Popularity_to_Age_Ratio", safe_ratio(F.col("members"), F.col("Anime_Age_Years")))


def add_source_material(df: DataFrame) -> DataFrame:
    """Source_Material_Encoded from the free-text source."""
    return df.withColumn("Source_Material_Encoded", encode_source(F.col("source")))


def add_watch_time(df: DataFrame) -> DataFrame:
    """Est_Duration_Min, Total_Watch_Time_Hours and Binge_Category."""
    df = df.withColumn("Est_Duration_Min", lookup_duration(F.col("type")))
    df = df.withColumn("Total_Watch_Time_Hours", watch_hours(F.col("episodes"), F.col("Est_Duration_Min")))
    return df.withColumn("Binge_Category", categorize_binge(F.col("Total_Watch_Time_Hours")))


def _ensure_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    missing = {n: F.lit(None).cast("double") for n in names if n not in df.columns}
    return df.withColumns(missing) if missing else df


def derive_features(df: DataFrame) -> DataFrame:
    """Append the nineteen derived columns to a cleaned, numeric table.

    Audience-count columns absent from the input (a title table without its counts)
    are treated as missing, so the ratios over them are NULL."""
    base = list(df.columns)
    df = _ensure_columns(df, ("scored_by", "members", "favorites", "completed", "total", "plan_to_watch", "dropped"))
    df = (
        df.transform(add_year_clean)
        .transform(add_list_columns)
        .transform(add_studio_features)
        .transform(add_engagement_ratios)
        .transform(add_release_era)
        .transform(add_age_and_popularity)
        .transform(add_source_material)
        .transform(add_watch_time)
    )
    return df.select(*[F.col(f"`{c}`") for c in base], *DERIVED_COLUMNS)


def prepare_details(details: DataFrame) -> DataFrame:
    """Title table after missing tokens become NULL and numeric columns become numbers."""
    return coerce_numeric(clean_missing(details))


def details_features(details: DataFrame) -> DataFrame:
    """Per-title features computable from the title table alone (no audience counts)."""
    return derive_features(prepare_details(details))


def enrich_catalog(details: DataFrame, stats: DataFrame, check_keys: bool = True) -> DataFrame:
    """The main load job: one row per title with its audience counts and nineteen features.

    Missing tokens become NULL, a repeated mal_id in either table fails the job
    (checked before anything else runs), titles are left-joined to their counts,
    numeric columns are coerced and the features derived."""
    details = clean_missing(details)
    stats = clean_missing(stats)
    if check_keys:
        assert_unique_keys(details, stats)
    joined = join_stats(details, stats)
    return derive_features(coerce_numeric(joined))
