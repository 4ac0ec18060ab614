"""Whole-view reports and model jobs.

A report computes every table of a dashboard view from one materialised copy of
the view (a reliable checkpoint in the shared folder, so a lost executor does not
recompute the join) and returns them stacked as ``(section, row, payload)`` with
each result row as JSON, in one DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoscope import presets
from kinoscope.operators import events, filters, models, sampling, stats, summaries
from kinoscope.operators.filters import FilterSpec
from kinoscope.plans.catalog_jobs import checked_length, default_bounds, load_catalog
from kinoscope.session import checkpoint_root
from kinoscope.sources import read_table


def stack_sections(sections: dict[str, DataFrame]) -> DataFrame:
    """Stack result tables as (section, row, payload) with each row's values as JSON.

    ``row`` is a per-section sequence number for sections whose order is defined,
    else NULL."""
    parts = []
    for name, df in sections.items():
        parts.append(
            df.select(
                F.lit(name).alias("section"),
                (F.col("__row") if "__row" in df.columns else F.lit(None)).cast("long").alias("row"),
                F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns if c != "__row"])).alias("payload"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _materialised_view(spark: SparkSession, root: str, spec: FilterSpec | None) -> tuple[DataFrame, DataFrame, Column]:
    """The catalog, its checkpointed view, and the filter between them."""
    checkpoint_root(spark)
    catalog = load_catalog(spark, root)
    in_view = filters.catalog_predicate(spec or FilterSpec(), default_bounds(spark, root))
    return catalog, catalog.where(in_view).checkpoint(eager=True), in_view


def default_view_report(
    spark: SparkSession, root: str, top_n: int = presets.TOP_N, search: str = "", spec: FilterSpec | None = None
) -> DataFrame:
    """The default view's KPIs, type, source, genre and studio tables, yearly and era
    trends, both samples and the explorer listing, from one materialised view."""
    checked_length(top_n)
    catalog, view, _ = _materialised_view(spark, root, spec)
    genre_counts = summaries.item_counts(view, "genres_list", "genre")
    studios = summaries.studio_summary(view)
    sections = {
        "kpis": summaries.summary_kpis(view, catalog),
        "type_counts": summaries.value_counts(view, "type"),
        "source_summary": summaries.source_summary(view),
        "top_genres": summaries.top_items(genre_counts, "genre", top_n).withColumn("__row", F.col("rank")),
        "top_studios": summaries.top_studios(studios, top_n).withColumn("__row", F.col("rank")),
        "yearly_trend": summaries.yearly_trend(view),
        "era_summary": summaries.era_summary(view).withColumn("__row", F.col("era_order")),
        "score_vs_members": sampling.score_vs_members(view),
        "score_vs_completion": sampling.score_vs_completion(view),
        "explorer": filters.title_search(view, search),
    }
    return stack_sections(sections)


def developer_profile_report(
    spark: SparkSession, root: str, feature: str = "score", spec: FilterSpec | None = None
) -> DataFrame:
    """The developer view: dataset shape, missingness, score histogram, box summary and outliers,
    scaling comparison with its histograms and correlation matrix, from one materialised view."""
    catalog, view, in_view = _materialised_view(spark, root, spec)
    scaled = stats.scale_features(view).checkpoint(eager=True)
    sections = {
        "dataset_shape": summaries.dataset_shape(catalog, in_view, len(catalog.columns)),
        "missing_profile": summaries.missing_profile(catalog).withColumn("__row", F.col("position")),
        "score_histogram": stats.histogram(view, "score").withColumn("__row", F.col("bin")),
        "score_box_summary": stats.box_summary(view, "score"),
        "score_box_outliers": stats.box_outliers(view, "score"),
        "scaling_summary": stats.scaling_summary(scaled, feature),
        "feature_histograms": stats.feature_histograms(scaled, feature).withColumn("__row", F.col("bin")),
        "correlation_matrix": stats.correlation_matrix(view),
    }
    return stack_sections(sections)


RECENT_SERIES = FilterSpec(
    type="TV", genres=("Action", "Drama"), year_range=(2000, 2026), include_unscored=True, include_unknown_year=True
)


def as_figures(section: str, df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """A result table in long form: ``(section, item, metric, value)`` per row and non-key column.
    ``item`` is the row's key as text, whole numbers without a fraction; ``all`` without a key."""
    text = lambda c: F.col(c).cast("long").cast("string") if dict(df.dtypes)[c] == "double" else F.col(c).cast("string")
    item = F.concat_ws("/", *map(text, keys)) if keys else F.lit("all")
    figures = [F.struct(F.lit(c).alias("metric"), F.col(c).cast("double").alias("value")) for c in df.columns if c not in keys]
    return df.select(F.lit(section).alias("section"), item.alias("item"), F.inline(F.array(*figures)))


def filtered_view_report(spark: SparkSession, root: str, spec: FilterSpec = RECENT_SERIES) -> DataFrame:
    """All summary tables, trends and statistics of the titles that a filter chooses, in long form;
    no rows if it chooses none. Computed from one materialised view."""
    catalog, view, _ = _materialised_view(spark, root, spec)
    parts = [
        as_figures("summary_kpis", summaries.summary_kpis(view, catalog)),
        as_figures("type_counts", summaries.value_counts(view, "type"), ["type"]),
        as_figures("source_summary", summaries.source_summary(view), ["Source_Material_Encoded"]),
        as_figures("genre_counts", summaries.item_counts(view, "genres_list", "genre"), ["genre"]),
        as_figures("studio_summary", summaries.studio_summary(view), ["primary_studio"]),
        as_figures("yearly_trend", summaries.yearly_trend(view), ["year_clean"]),
        as_figures("era_summary", summaries.era_summary(view), ["Release_Era"]),
        as_figures("score_box_summary", stats.box_summary(view, "score")),
        as_figures("correlation_matrix", stats.correlation_matrix(view), ["col_x", "col_y"]),
    ]
    return reduce(DataFrame.unionByName, parts).where(F.lit(not view.isEmpty()))


def title_segments(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Segments of the default view's titles by k-means on their standardized features."""
    catalog = load_catalog(spark, root)
    view = filters.filter_catalog(catalog, FilterSpec(), default_bounds(spark, root))
    return models.segment_titles(stats.scale_features(view), k)


def favorite_propensity(spark: SparkSession, root: str) -> DataFrame:
    """Per (user, title) probability of a favourite mark, from list history, trained on is_favorite."""
    return models.favourite_propensity(events.valid_events(read_table(spark, root, "list_events")))
