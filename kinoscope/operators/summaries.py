"""Grouped summaries of a catalog view: counts, means, trends, category tables.

All groupings aggregate partially on the map side before the shuffle, so a key
holding a large share of the rows costs one partial row per map partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinoscope import presets
from kinoscope.functions import fill_label, label_position
from kinoscope.operators.ranking import top_k, with_position


def distinct_values(catalog: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """Distinct non-NULL values, exact text, numbered in code-point order."""
    name = name or col
    values = catalog.where(F.col(col).isNotNull()).select(F.col(col).alias(name)).distinct()
    return with_position(values, [name])


def distinct_items(catalog: DataFrame, col: str, name: str) -> DataFrame:
    """Distinct items of an array column, exact text, numbered in code-point order."""
    items = catalog.select(F.explode(col).alias(name)).distinct()
    return with_position(items, [name])


def count_distinct_items(catalog: DataFrame, col: str) -> DataFrame:
    """One row with the number of distinct items of an array column."""
    return catalog.select(F.explode(col).alias("item")).agg(F.count_distinct("item").alias("n"))


def item_counts(view: DataFrame, col: str, name: str) -> DataFrame:
    """Occurrences of each array item over all rows; repeats within a row count each time."""
    return view.select(F.explode(col).alias(name)).groupBy(name).agg(F.count(F.lit(1)).alias("count"))


def value_counts(view: DataFrame, col: str, label: str = "Unknown") -> DataFrame:
    """Rows per value, with a missing value counted under a label."""
    return view.groupBy(fill_label(F.col(col), label).alias(col)).agg(F.count(F.lit(1)).alias("count"))


def summary_kpis(view: DataFrame, catalog: DataFrame) -> DataFrame:
    """Titles and mean score, episodes and members of the view, plus the number of
    distinct genres of the whole catalog (which ignores the filters).

    The two one-row results are stacked and merged, which needs no join."""
    kpis = view.agg(
        F.count(F.lit(1)).alias("titles"),
        F.avg("score").alias("avg_score"),
        F.avg("episodes").alias("avg_episodes"),
        F.avg("members").alias("avg_members"),
    )
    genres = count_distinct_items(catalog, "genres_list").select(F.col("n").alias("available_genres"))
    both = kpis.unionByName(genres, allowMissingColumns=True)
    return both.agg(*[F.max(c).alias(c) for c in both.columns])


def dataset_shape(catalog: DataFrame, in_view: Column, columns: int) -> DataFrame:
    """Rows before and after filtering, in one pass, and the number of catalog columns."""
    return catalog.agg(
        F.count(F.lit(1)).alias("rows_total"), F.count_if(in_view).alias("rows_filtered")
    ).withColumn("columns", F.lit(columns).cast("long"))


def missing_profile(catalog: DataFrame, cols: Sequence[str] = presets.MISSING_PROFILE_COLUMNS) -> DataFrame:
    """Percent of NULL values per column (0 to 100) in one pass; NULL for an empty table."""
    aggs = [F.avg(F.col(c).isNull().cast("double")).alias(c) for c in cols]
    wide = catalog.agg(*aggs)
    stacked = wide.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), (F.col(c) * 100).alias("missing_pct"), F.lit(i + 1).cast("long").alias("position"))
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("r")
    )
    return stacked.select("r.column", "r.missing_pct", "r.position")


def source_summary(view: DataFrame) -> DataFrame:
    """Titles and mean score per source-material group."""
    return view.groupBy("Source_Material_Encoded").agg(
        F.count(F.lit(1)).alias("count"), F.avg("score").alias("avg_score")
    )


def studio_summary(view: DataFrame, min_count: int = presets.STUDIO_MIN_COUNT) -> DataFrame:
    """Scored titles and mean score per primary studio other than Unknown, for studios
    with at least ``min_count`` scored titles."""
    return (
        view.where(F.col("primary_studio") != F.lit("Unknown"))
        .groupBy("primary_studio")
        .agg(F.count("score").alias("count"), F.avg("score").alias("avg_score"))
        .where(F.col("count") >= min_count)
    )


def era_summary(view: DataFrame, order: Sequence[str] = presets.ERA_ORDER) -> DataFrame:
    """Titles, mean score and mean members per release era, with the era's place in order."""
    return (
        view.groupBy("Release_Era")
        .agg(F.count(F.lit(1)).alias("count"), F.avg("score").alias("avg_score"), F.avg("members").alias("avg_members"))
        .withColumn("era_order", label_position(F.col("Release_Era"), order))
    )


def binge_category_counts(view: DataFrame, order: Sequence[str] = presets.BINGE_ORDER) -> DataFrame:
    """Titles per binge category, with the category's place in the declared order."""
    return (
        view.groupBy("Binge_Category")
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("binge_order", label_position(F.col("Binge_Category"), order))
    )


def yearly_summary(view: DataFrame) -> DataFrame:
    """Titles and mean score per known year."""
    return (
        view.where(F.col("year_clean").isNotNull())
        .groupBy("year_clean")
        .agg(F.count(F.lit(1)).alias("count"), F.avg("score").alias("avg_score"))
    )


def moving_average(
    df: DataFrame,
    order: str,
    cols: Sequence[str],
    size: int = 3,
    suffix: str = "_ma3",
    partition: Sequence[str] = (),
) -> DataFrame:
    """Trailing mean over this row and the ``size - 1`` preceding rows (rows, not a time
    range) of the same ``partition`` series; NULLs are skipped. Meant for aggregated
    series (one row per period), so each ordered window sees one row per period,
    never row-level data."""
    w = Window.partitionBy(*partition).orderBy(order).rowsBetween(-(size - 1), 0)
    return df.withColumns({f"{c}{suffix}": F.avg(F.col(c).cast("double")).over(w) for c in cols})


def yearly_trend(view: DataFrame) -> DataFrame:
    """Yearly counts and mean score with trailing three-row moving averages."""
    yearly = yearly_summary(view)
    return moving_average(yearly, "year_clean", ["count", "avg_score"]).select(
        "year_clean", "count", "avg_score", "count_ma3", "avg_score_ma3"
    )


def genre_yearly_trend(view: DataFrame) -> DataFrame:
    """Per (genre, known year): titles listing the genre (a repeat within a title counts
    once) and their mean score, with trailing three-row moving averages along each
    genre's years. The per-title explode is bounded by the title's own list, and the
    windows run over the aggregated (genre, year) series."""
    per_title = view.where(F.col("year_clean").isNotNull()).select(
        "year_clean", "score", F.explode(F.array_distinct("genres_list")).alias("genre")
    )
    yearly = per_title.groupBy("genre", "year_clean").agg(
        F.count(F.lit(1)).alias("titles"), F.avg("score").alias("avg_score")
    )
    return moving_average(yearly, "year_clean", ["titles", "avg_score"], partition=["genre"]).select(
        "genre", "year_clean", "titles", "avg_score", "titles_ma3", "avg_score_ma3"
    )


def studio_tier_summary(view: DataFrame) -> DataFrame:
    """Titles, scored titles and mean score with and without a top-tier studio."""
    return view.groupBy("Top_Tier_Studio_Flag").agg(
        F.count(F.lit(1)).alias("titles"), F.count("score").alias("scored_titles"), F.avg("score").alias("avg_score")
    )


def era_binge_matrix(view: DataFrame) -> DataFrame:
    """Titles and mean score for each (release era, binge category) pair present."""
    return view.groupBy("Release_Era", "Binge_Category").agg(
        F.count(F.lit(1)).alias("count"), F.avg("score").alias("avg_score")
    )


def type_year_counts(view: DataFrame) -> DataFrame:
    """Titles and mean score per (year, format), missing formats as Unknown."""
    return view.groupBy("year_clean", fill_label(F.col("type")).alias("type")).agg(
        F.count(F.lit(1)).alias("count"), F.avg("score").alias("avg_score")
    )


def genre_score_summary(view: DataFrame) -> DataFrame:
    """Titles listing each genre (a repeat within a title counts once) and their mean score."""
    per_title = view.select("score", F.explode(F.array_distinct("genres_list")).alias("genre"))
    return per_title.groupBy("genre").agg(F.count(F.lit(1)).alias("titles"), F.avg("score").alias("avg_score"))


def genre_pair_counts(view: DataFrame) -> DataFrame:
    """Titles containing each unordered pair of different genres, genre_a < genre_b.

    Pairs are formed inside one title's own genre list (bounded by that list), never
    across titles; the shuffle then carries partial counts per pair."""
    genres = F.array_sort(F.array_distinct(F.col("genres_list")))
    indexed = view.select(genres.alias("g")).where(F.size("g") >= 2)
    pairs = indexed.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(0), F.size("g") - 2),
                    lambda i: F.transform(
                        F.slice("g", i + 2, F.size("g")),
                        lambda other: F.struct(F.get("g", i).alias("genre_a"), other.alias("genre_b")),
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.groupBy("p.genre_a", "p.genre_b").agg(F.count(F.lit(1)).alias("titles"))


def top_items(counts: DataFrame, name: str, n: int = presets.TOP_N) -> DataFrame:
    """The n largest counts, ties by name in code-point order, ranked from 1."""
    ranked = top_k(counts, n, [F.col("count").desc(), F.col(name).asc()])
    return ranked.select("rank", name, "count")


def top_studios(studios: DataFrame, n: int = presets.TOP_N) -> DataFrame:
    """The n studios with the highest mean score, ties by name, ranked from 1."""
    ranked = top_k(studios, n, [F.col("avg_score").desc(), F.col("primary_studio").asc()])
    return ranked.select("rank", "primary_studio", "count", "avg_score")


def top_engaged_titles(view: DataFrame, n: int = 20, min_members: float = 1000) -> DataFrame:
    """Titles with the highest favourite share among those with enough members."""
    qualifying = view.where((F.col("members") >= min_members) & F.col("Engagement_Ratio").isNotNull())
    ranked = top_k(qualifying, n, [F.col("Engagement_Ratio").desc(), F.col("mal_id").asc()])
    return ranked.select("rank", "mal_id", "title", "members", "favorites", "Engagement_Ratio")
