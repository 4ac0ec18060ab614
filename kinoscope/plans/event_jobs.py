"""List-update feed jobs (batch): validation, activity, funnels and audience rebuilds.

Every job takes ``(spark, root)`` where ``root`` holds ``list_events.parquet``
(and ``stats.parquet`` / ``details.parquet`` / ``detail_changes.parquet`` where
named). The streaming forms of the state jobs live in ``kinoscope.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoscope import presets
from kinoscope.operators import changes, events, features, viewing
from kinoscope.operators.joins import KeyViolationError
from kinoscope.session import checkpoint_root, job_folder
from kinoscope.sources import read_table, read_tables
from kinoscope.sources.schemas import LIST_EVENTS


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "list_events")


def write_validated_events(events_df: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Write the feed once, split by outcome, and return both parts: ``outcome=clean`` holds
    one row per valid event_id with its normalised status, ``outcome=quarantine`` the
    invalid ones with their reason. One pass and one shuffle (the copy removal);
    rerunning overwrites both parts whole, and a part without rows is an empty table."""
    validated = events.with_validation(events_df).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    validated.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("outcome").parquet(output)
    written = events_df.sparkSession.read.schema(validated.schema).parquet(output)
    return written.where("outcome = 'clean'").drop("outcome"), written.where("outcome = 'quarantine'").drop("outcome")


def clean_list_events(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Validate the feed, write the clean events and the quarantine, return the clean table."""
    output = output or job_folder(spark, "validated_events")
    clean, _ = write_validated_events(_events(spark, root), output)
    return clean.select(*events_columns())


def events_quarantine(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Validate the feed and return the quarantined rows with the reason."""
    output = output or job_folder(spark, "validated_events")
    _, quarantine = write_validated_events(_events(spark, root), output)
    return quarantine.select(*events_columns(), "reason")


def events_columns() -> list[str]:
    """Columns of the list-update feed, in declared order."""
    return [f.name for f in LIST_EVENTS.fields]


def completion_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Users who started, completed or dropped each title, and the completion rate."""
    return events.completion_funnel(events.valid_events(_events(spark, root)))


def title_monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    """Updates and distinct users per title and UTC month."""
    return events.title_monthly_activity(events.valid_events(_events(spark, root)))


def status_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How often users moved titles between list states, per (from, to) pair."""
    return events.status_transitions(events.valid_events(_events(spark, root)))


def user_activity_sessions(spark: SparkSession, root: str, gap_minutes: int = 30) -> DataFrame:
    """Per user, update sessions split by pauses of more than ``gap_minutes``."""
    return events.activity_sessions(events.valid_events(_events(spark, root)), gap_minutes)


def drop_progress(spark: SparkSession, root: str) -> DataFrame:
    """How far users who dropped a title had got: per title, dropped users and the mean
    episodes seen, also as a share of the title's episodes. The title export must hold
    each title once."""
    t = read_tables(spark, root, ["details", "list_events"])
    changes.assert_unique_titles(t["details"])
    episodes = features.prepare_details(t["details"]).select("mal_id", "episodes")
    state = events.latest_state(events.valid_events(t["list_events"]))
    return events.drop_progress(state, episodes)


def approx_distinct_users_per_title(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct users per title."""
    return events.approx_distinct_users_per_title(_events(spark, root))


def daily_active_users_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct users per UTC day."""
    return events.daily_active_users_approx(_events(spark, root))


def platform_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Updates per UTC day and platform."""
    return events.platform_daily_counts(_events(spark, root))


def late_event_report(spark: SparkSession, root: str) -> DataFrame:
    """Updates, late updates and the greatest lag per UTC arrival day."""
    return events.late_event_report(_events(spark, root))


def weekly_top_new_titles(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Per ISO week, the titles that gained the most new list users."""
    return events.weekly_top_new_titles(events.valid_events(_events(spark, root)), n)


def latest_list_state_batch(spark: SparkSession, root: str) -> DataFrame:
    """Each user's current entry per title, computed over the whole feed at once."""
    return events.latest_state(events.valid_events(_events(spark, root)))


def user_score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Users per (title, current score 1 to 10)."""
    return events.user_score_histogram(latest_list_state_batch(spark, root))


def audience_stats_batch(spark: SparkSession, root: str) -> DataFrame:
    """Per-title audience counts rebuilt from the feed over all rows at once."""
    return events.audience_counts(latest_list_state_batch(spark, root))


def stats_drift(spark: SparkSession, root: str) -> DataFrame:
    """Exported totals against totals rebuilt from the feed, per title."""
    stats_ = read_table(spark, root, "stats")
    dup = stats_.groupBy("mal_id").count().where(F.col("count") > 1).limit(3).collect()
    if dup:
        raise KeyViolationError(f"mal_id repeats in stats: {', '.join(str(r['mal_id']) for r in dup)}")
    export = stats_.select("mal_id", F.when(~F.isnan("total"), F.col("total")).alias("export_total"))
    rebuilt = audience_stats_batch(spark, root).select("mal_id", F.col("total").alias("event_total"))
    joined = export.join(rebuilt, "mal_id", "full_outer")
    return joined.select(
        "mal_id", "export_total", "event_total", (F.col("event_total") - F.col("export_total")).alias("diff")
    )


def catalog_upsert(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Merge the change feed into the title export, write the merged catalog, return it.

    The output is a new table (never the input it reads); rerunning with the same
    ``output`` rewrites the same rows."""
    t = read_tables(spark, root, ["details", "detail_changes"])
    output = output or job_folder(spark, "merged_catalog")
    changes.catalog_upsert(t["details"], t["detail_changes"]).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def catalog_history(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Every version of every title with its time span, written as a table: read the catalog as of
    any date with ``valid_from`` NULL or not after it and ``valid_to`` NULL or after it."""
    t = read_tables(spark, root, ["details", "detail_changes"])
    output = output or job_folder(spark, "catalog_history")
    changes.catalog_history(t["details"], t["detail_changes"]).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)


def catalog_refresh(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Bring the enriched catalog up to date from both feeds in one run.

    Title changes are merged, audience counts rebuilt from the valid list updates, and all
    features derived. Under ``output`` the run writes ``updates`` (valid and quarantined list
    updates) and ``catalog``, which it returns. Both are replaced whole from all rows of the
    feeds, so a rerun applies nothing twice."""
    t = read_tables(spark, root, ["details", "detail_changes", "list_events"])
    output = output or job_folder(spark, "catalog_refresh")
    titles = changes.catalog_upsert(t["details"], t["detail_changes"])
    updates, _ = write_validated_events(t["list_events"], f"{output}/updates")
    counts = events.audience_counts(events.latest_state(updates))
    counts = counts.select("mal_id", *[F.col(c).cast("double").alias(c) for c in (*presets.LIST_STATES, "total")])
    # The merge and the grouping leave each title once.
    features.enrich_catalog(titles, counts, check_keys=False).write.mode("overwrite").parquet(f"{output}/catalog")
    return spark.read.parquet(f"{output}/catalog")


VERSION_COLUMNS = ("type", "year_clean", "genres_list", "primary_studio", "Release_Era", "Source_Material_Encoded")


def list_event_facts(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Every valid list update with its title's catalog data as they stood at that moment,
    written as a table. A later change of the catalog never alters earlier facts."""
    t = read_tables(spark, root, ["details", "detail_changes", "list_events"])
    output = output or job_folder(spark, "list_event_facts")
    updates, _ = write_validated_events(t["list_events"], f"{output}/updates")
    updates = updates.select("event_id", "user_id", "mal_id", "status", "user_score", "event_time")
    changes.assert_unique_titles(t["details"])
    placed = changes.as_of_versions(updates, t["detail_changes"], t["details"])
    exported = features.details_features(t["details"]).select("mal_id", F.lit(-1).cast("long").alias("version"), *VERSION_COLUMNS)
    later = changes.counted_changes(t["detail_changes"]).where("op = 'upsert'")
    later = features.details_features(later).select("mal_id", F.col("change_id").alias("version"), *VERSION_COLUMNS)
    version = F.when(F.col("in_catalog"), F.coalesce("change_id", F.lit(-1)))
    facts = placed.withColumn("version", version).join(exported.unionByName(later), ["mal_id", "version"], "left")
    facts.select(*updates.columns, "in_catalog", "change_id", *VERSION_COLUMNS).write.mode("overwrite").parquet(f"{output}/facts")
    return spark.read.parquet(f"{output}/facts")


def user_retention_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """How many of the users who joined in a month were active in each later month."""
    return events.retention_cohorts(_events(spark, root))


def user_year_review(spark: SparkSession, root: str) -> DataFrame:
    """Each user's years: titles finished, hours watched, most watched genre, and the share of
    users with fewer hours. The title export must hold each title once."""
    t = read_tables(spark, root, ["details", "list_events"])
    changes.assert_unique_titles(t["details"])
    return viewing.year_review(events.valid_events(t["list_events"]), features.details_features(t["details"]))


def audience_history(spark: SparkSession, root: str) -> DataFrame:
    """How each title's audience developed: users in each list state at every month's end."""
    checkpoint_root(spark)
    return viewing.audience_history(events.valid_events(_events(spark, root)))


def completion_times(spark: SparkSession, root: str) -> DataFrame:
    """How soon viewers finish each title, allowing for those who started too recently to know."""
    return viewing.completion_times(events.valid_events(_events(spark, root)))
