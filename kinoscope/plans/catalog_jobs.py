"""Catalog jobs: each reads the raw tables under a data folder and returns a DataFrame.

Every job takes ``(spark, root)`` where ``root`` holds ``details.parquet`` and
``stats.parquet``. Summaries and statistics take a ``spec``, the faceted filter that
chooses their titles; without one they describe the default view.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoscope import presets
from kinoscope.operators import features, filters, joins, quality, sampling, stats, summaries
from kinoscope.operators.filters import FilterSpec
from kinoscope.session import job_folder
from kinoscope.sources import read_table, read_tables


# ----------------------------------------------------------------------------- inputs and views


def load_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The title export and audience counts with declared schemas; fails naming any absent input."""
    t = read_tables(spark, root, ["details", "stats"])
    return t["details"], t["stats"]


def load_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The enriched catalog (one row per title, 42 columns), computed from the raw tables."""
    details, stats_ = load_inputs(spark, root)
    return features.enrich_catalog(details, stats_)


def default_bounds(spark: SparkSession, root: str) -> filters.Bounds:
    """Default filter bounds. The join keeps each title row exactly once (keys are
    checked), so the bounds are taken from the title table alone, without the join."""
    return filters.compute_bounds(features.details_features(read_table(spark, root, "details")))


def catalog_view(spark: SparkSession, root: str, spec: FilterSpec | None = None) -> DataFrame:
    """The enriched catalog under a faceted filter; the default spec gives the default view."""
    spec = spec or FilterSpec()
    return filters.filter_catalog(load_catalog(spark, root), spec, _bounds_for(spark, root, spec))


def _bounds_for(spark: SparkSession, root: str, spec: FilterSpec) -> filters.Bounds | None:
    """The default bounds, if the filter leaves a range open."""
    return default_bounds(spark, root) if spec.score_range is None or spec.year_range is None else None


def _checked_details(spark: SparkSession, root: str) -> DataFrame:
    """The raw title export, after the one-to-one check of the keys of both inputs."""
    details, stats_ = load_inputs(spark, root)
    joins.assert_unique_keys(details, stats_)
    return details


def all_titles(spark: SparkSession, root: str) -> DataFrame:
    """The whole catalog for jobs that read no audience counts: without the join."""
    return features.details_features(_checked_details(spark, root))


def titles_view(spark: SparkSession, root: str, spec: FilterSpec | None = None) -> DataFrame:
    """The rows of ``catalog_view`` for jobs that read no audience counts: without the join.

    Repeated keys still fail the job. The score range is also applied to the raw column, where
    the Parquet reader can skip row groups by it."""
    spec = spec or FilterSpec()
    details = _checked_details(spark, root)
    bounds = _bounds_for(spark, root, spec)
    if not spec.include_unscored:
        details = details.where(F.col("score").between(*(spec.score_range or (bounds.score_min, bounds.score_max))))
    return filters.filter_catalog(features.details_features(details), spec, bounds)


def _details_view(spark: SparkSession, root: str) -> DataFrame:
    return features.details_features(read_table(spark, root, "details"))


# ----------------------------------------------------------------------------- load and per-title features


def enrich_catalog(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Load, validate, join and derive the catalog; write it as Parquet and return the
    written table. Rerunning with the same ``output`` overwrites it whole."""
    output = output or job_folder(spark, "enriched_catalog")
    load_catalog(spark, root).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def csv_catalog_load(
    spark: SparkSession, folder: str, output: str | None = None, multi_line: bool = True
) -> DataFrame:
    """The enriched catalog from the two CSV exports ``details.csv`` and ``stats.csv`` of a
    folder, written as Parquet: the same rows as ``enrich_catalog`` gives for Parquet inputs.

    Columns are found by their header names. The error for an incomplete delivery names
    every absent file and column; a repeated title id fails the job before it writes."""
    t = read_tables(spark, folder, ["details", "stats"], "csv", multi_line)
    output = output or job_folder(spark, "enriched_catalog")
    features.enrich_catalog(t["details"], t["stats"]).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    """Title ids that repeat in either input, with the side and the number of rows."""
    details, stats_ = load_inputs(spark, root)
    return joins.key_violations(details, stats_)


def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Clean numbers for the numeric columns of the title export."""
    d = features.prepare_details(read_table(spark, root, "details"))
    return d.select("mal_id", *presets.DETAIL_NUMERIC_COLUMNS)


def resolve_year(spark: SparkSession, root: str) -> DataFrame:
    """Release year per title: explicit year, else the year of the start date."""
    return _details_view(spark, root).select("mal_id", "year_clean")


def parse_list_columns(spark: SparkSession, root: str) -> DataFrame:
    """Genres, studios and themes as lists of trimmed items."""
    return _details_view(spark, root).select("mal_id", "genres_list", "studios_list", "themes_list")


def studio_features(spark: SparkSession, root: str) -> DataFrame:
    """Genre count, primary studio and top-tier flag per title."""
    return _details_view(spark, root).select("mal_id", "genre_count", "primary_studio", "Top_Tier_Studio_Flag")


def engagement_ratios(spark: SparkSession, root: str) -> DataFrame:
    """The five audience ratios per title of the joined catalog."""
    return load_catalog(spark, root).select(
        "mal_id", "Engagement_Ratio", "Hype_vs_Action_Ratio", "Completion_Ratio", "Backlog_Ratio", "Drop_Rate"
    )


def release_era(spark: SparkSession, root: str) -> DataFrame:
    """Release era label per title."""
    return _details_view(spark, root).select("mal_id", "Release_Era")


def age_and_popularity(spark: SparkSession, root: str) -> DataFrame:
    """Age in years and members per year of age, per title."""
    return _details_view(spark, root).select("mal_id", "Anime_Age_Years", "Popularity_to_Age_Ratio")


def source_material(spark: SparkSession, root: str) -> DataFrame:
    """Source-material group per title."""
    return _details_view(spark, root).select("mal_id", "Source_Material_Encoded")


def watch_time(spark: SparkSession, root: str) -> DataFrame:
    """Minutes per episode, total watch hours and binge category per title."""
    return _details_view(spark, root).select("mal_id", "Est_Duration_Min", "Total_Watch_Time_Hours", "Binge_Category")


# ----------------------------------------------------------------------------- filters and explorer


def filter_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Default score and year bounds as one row."""
    b = default_bounds(spark, root)
    return spark.createDataFrame([(b.score_min, b.score_max, b.year_min, b.year_max)], filters.BOUNDS_SCHEMA)


def filter_catalog(spark: SparkSession, root: str, spec: FilterSpec | None = None) -> DataFrame:
    """The enriched catalog under a faceted filter (default: the default view)."""
    return catalog_view(spark, root, spec)


def title_search(
    spark: SparkSession,
    root: str,
    pattern: str = "",
    columns: Sequence[str] | None = presets.EXPLORER_COLUMNS,
    spec: FilterSpec | None = None,
) -> DataFrame:
    """Data explorer: view rows whose title matches a case-insensitive regex."""
    return filters.title_search(catalog_view(spark, root, spec), pattern, columns)


def distinct_types(spark: SparkSession, root: str) -> DataFrame:
    """Formats present in the whole catalog, numbered in code-point order."""
    return summaries.distinct_values(all_titles(spark, root), "type")


def distinct_genres(spark: SparkSession, root: str) -> DataFrame:
    """Distinct genres of the whole catalog, numbered in code-point order."""
    return summaries.distinct_items(all_titles(spark, root), "genres_list", "genre")


# ----------------------------------------------------------------------------- default-view summaries


def summary_kpis(spark: SparkSession, root: str, spec: FilterSpec | None = None) -> DataFrame:
    """Headline figures of the default view plus the unfiltered genre count."""
    spec = spec or FilterSpec()
    titles = all_titles(spark, root)
    return summaries.summary_kpis(filters.filter_catalog(titles, spec, _bounds_for(spark, root, spec)), titles)


def catalog_columns(spark: SparkSession, root: str) -> list[str]:
    """The enriched catalog's columns, known from the declared schemas without any work."""
    return features.enrich_catalog(*load_inputs(spark, root), check_keys=False).columns


def dataset_shape(spark: SparkSession, root: str, spec: FilterSpec | None = None) -> DataFrame:
    """Rows before and after the default filter, and the catalog's column count."""
    spec = spec or FilterSpec()
    in_view = filters.catalog_predicate(spec, _bounds_for(spark, root, spec))
    return summaries.dataset_shape(all_titles(spark, root), in_view, len(catalog_columns(spark, root)))


def missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Percent missing of six key columns over the whole catalog."""
    return summaries.missing_profile(all_titles(spark, root))


def type_counts(spark: SparkSession, root: str, spec: FilterSpec | None = None) -> DataFrame:
    """Titles per format in the default view."""
    return summaries.value_counts(titles_view(spark, root, spec), "type")


def source_summary(spark: SparkSession, root: str, spec: FilterSpec | None = None) -> DataFrame:
    """Titles and mean score per source group in the default view."""
    return summaries.source_summary(titles_view(spark, root, spec))


def genre_counts(spark: SparkSession, root: str, spec: FilterSpec | None = None) -> DataFrame:
    """Genre occurrences in the default view."""
    return summaries.item_counts(titles_view(spark, root, spec), "genres_list", "genre")


def theme_counts(spark: SparkSession, root: str, spec: FilterSpec | None = None) -> DataFrame:
    """Theme occurrences in the default view."""
    return summaries.item_counts(titles_view(spark, root, spec), "themes_list", "theme")


def studio_summary(
    spark: SparkSession, root: str, min_count: int = presets.STUDIO_MIN_COUNT, spec: FilterSpec | None = None
) -> DataFrame:
    """Scored titles and mean score per primary studio with enough scored titles."""
    return summaries.studio_summary(titles_view(spark, root, spec), min_count)


def era_summary(spark: SparkSession, root: str, spec: FilterSpec | None = None) -> DataFrame:
    """Titles, mean score and mean members per release era."""
    return summaries.era_summary(titles_view(spark, root, spec))


def yearly_trend(spark: SparkSession, root: str, spec: FilterSpec | None = None) -> DataFrame:
    """Titles and mean score per year with trailing three-row moving averages."""
    return summaries.yearly_trend(titles_view(spark, root, spec))


def genre_yearly_trend(spark: SparkSession, root: str, spec: FilterSpec | None = None) -> DataFrame:
    """Titles and mean score per genre and year, with per-genre moving averages."""
    return summaries.genre_yearly_trend(titles_view(spark, root, spec))


def studio_tier_summary(spark: SparkSession, root: str, spec: FilterSpec | None = None) -> DataFrame:
    """Titles, scored titles and mean score by top-tier studio flag."""
    return summaries.studio_tier_summary(titles_view(spark, root, spec))


def checked_length(n: int) -> int:
    if not 5 <= n <= 30:
        raise ValueError(f"a ranking has 5 to 30 rows, not {n}")
    return n


def top_genres(spark: SparkSession, root: str, n: int = presets.TOP_N, spec: FilterSpec | None = None) -> DataFrame:
    """The n most frequent genres of the default view."""
    return summaries.top_items(genre_counts(spark, root, spec), "genre", checked_length(n))


def top_studios(spark: SparkSession, root: str, n: int = presets.TOP_N, spec: FilterSpec | None = None) -> DataFrame:
    """The n best-scored primary studios among those with enough scored titles."""
    return summaries.top_studios(studio_summary(spark, root, spec=spec), checked_length(n))


def binge_category_counts(spark: SparkSession, root: str, spec: FilterSpec | None = None) -> DataFrame:
    """Titles per binge category in declared order."""
    return summaries.binge_category_counts(titles_view(spark, root, spec))


def era_binge_matrix(spark: SparkSession, root: str, spec: FilterSpec | None = None) -> DataFrame:
    """Titles and mean score per (era, binge category) pair."""
    return summaries.era_binge_matrix(titles_view(spark, root, spec))


def type_year_counts(spark: SparkSession, root: str, spec: FilterSpec | None = None) -> DataFrame:
    """Titles and mean score per (year, format)."""
    return summaries.type_year_counts(titles_view(spark, root, spec))


def genre_score_summary(spark: SparkSession, root: str, spec: FilterSpec | None = None) -> DataFrame:
    """Titles and mean score per genre."""
    return summaries.genre_score_summary(titles_view(spark, root, spec))


def genre_pair_counts(spark: SparkSession, root: str, spec: FilterSpec | None = None) -> DataFrame:
    """Titles containing each pair of genres."""
    return summaries.genre_pair_counts(titles_view(spark, root, spec))


def top_engaged_titles(
    spark: SparkSession, root: str, n: int = 20, min_members: float = 1000, spec: FilterSpec | None = None
) -> DataFrame:
    """Titles with the highest favourite share among those with at least ``min_members``."""
    return summaries.top_engaged_titles(titles_view(spark, root, spec), n, min_members)


def score_vs_members_sample(spark: SparkSession, root: str, spec: FilterSpec | None = None) -> DataFrame:
    """Repeatable sample of scored titles with members."""
    return sampling.score_vs_members(titles_view(spark, root, spec))


def score_vs_completion_sample(spark: SparkSession, root: str, spec: FilterSpec | None = None) -> DataFrame:
    """Repeatable sample of titles with score and completion ratio."""
    return sampling.score_vs_completion(catalog_view(spark, root, spec))


# ----------------------------------------------------------------------------- statistical profile


def scale_features(spark: SparkSession, root: str, spec: FilterSpec | None = None) -> DataFrame:
    """Min-max and z-score versions of seven features over complete rows of the default view."""
    return stats.scale_features(catalog_view(spark, root, spec))


def scaling_summary(
    spark: SparkSession, root: str, feature: str = "score", spec: FilterSpec | None = None
) -> DataFrame:
    """Mean and variance of a feature in its three forms."""
    return stats.scaling_summary(scale_features(spark, root, spec), feature)


def coverage_gate(spark: SparkSession, root: str, spec: FilterSpec | None = None) -> DataFrame:
    """Which numeric columns have enough values for the correlation matrix."""
    return stats.coverage_gate(catalog_view(spark, root, spec))


def correlation_matrix(spark: SparkSession, root: str, spec: FilterSpec | None = None) -> DataFrame:
    """Pairwise Pearson correlation among well-covered columns."""
    return stats.correlation_matrix(catalog_view(spark, root, spec))


def score_histogram(
    spark: SparkSession, root: str, bins: int = presets.HISTOGRAM_BINS, spec: FilterSpec | None = None
) -> DataFrame:
    """Forty equal-width bins of score in the default view."""
    return stats.histogram(titles_view(spark, root, spec), "score", bins)


def feature_histograms(
    spark: SparkSession, root: str, feature: str = "score", spec: FilterSpec | None = None
) -> DataFrame:
    """Histograms of a feature in original, min-max and z-score form."""
    return stats.feature_histograms(scale_features(spark, root, spec), feature)


def score_box_summary(spark: SparkSession, root: str, spec: FilterSpec | None = None) -> DataFrame:
    """Quartiles and whiskers of score."""
    return stats.box_summary(titles_view(spark, root, spec), "score")


def score_box_outliers(spark: SparkSession, root: str, spec: FilterSpec | None = None) -> DataFrame:
    """Titles whose score lies beyond the whiskers."""
    return stats.box_outliers(titles_view(spark, root, spec), "score")


def score_trendline(spark: SparkSession, root: str, spec: FilterSpec | None = None) -> DataFrame:
    """Least-squares line of score on completion ratio at 100 even points."""
    return stats.numeric_trendline(catalog_view(spark, root, spec), "Completion_Ratio", "score")


def score_log_trendline(spark: SparkSession, root: str, spec: FilterSpec | None = None) -> DataFrame:
    """Least-squares line of score on log10 members at 100 geometric points."""
    return stats.log_trendline(titles_view(spark, root, spec), "members", "score")


def score_linear_model(spark: SparkSession, root: str, spec: FilterSpec | None = None) -> DataFrame:
    """Least-squares model of score on six standardized audience features."""
    return stats.least_squares(spark, scale_features(spark, root, spec), "score", presets.LINEAR_MODEL_FEATURES)


def approx_members_quantiles(
    spark: SparkSession, root: str, probs: Sequence[float] = (0.01, 0.25, 0.5, 0.75, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of members over the whole catalog (rank error about 1/accuracy)."""
    q = all_titles(spark, root).agg(
        F.percentile_approx("members", list(probs), accuracy).alias("q"), F.count("members").alias("n")
    ).where(F.col("n") > 0)
    rows = F.array(*[F.struct(F.lit(float(p)).alias("p"), F.col("q")[i].alias("value")) for i, p in enumerate(probs)])
    return q.select(F.inline(rows))


# ----------------------------------------------------------------------------- data quality


def catalog_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing and unusable values per numeric column of the title export."""
    return quality.catalog_quality_report(read_table(spark, root, "details"))


def titles_without_stats(spark: SparkSession, root: str) -> DataFrame:
    """Titles without an audience counts row."""
    details, stats_ = load_inputs(spark, root)
    return quality.titles_without_stats(details, stats_)


def orphan_stats(spark: SparkSession, root: str) -> DataFrame:
    """Audience counts rows whose title is absent from the export."""
    details, stats_ = load_inputs(spark, root)
    return quality.orphan_stats(details, stats_)


def stats_total_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Audience counts rows whose total differs from the sum of the five states."""
    return quality.stats_total_mismatch(read_table(spark, root, "stats"))
