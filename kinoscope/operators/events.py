"""Batch jobs over the user list-update feed.

The feed holds redelivered copies (rows equal in event_id) and free-form status
text. Every job first removes copies by event_id (a shuffle on a unique, well
spread key) and validates statuses; groupings then aggregate partially on the map
side, so a title holding a large share of the rows never lands whole in one task.
Days are UTC calendar days computed from epoch seconds, independent of the
session time zone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinoscope import presets
from kinoscope.functions import trim_ws
from kinoscope.operators.ranking import top_k_per_group
from kinoscope.operators.sequences import fill_forward, range_chunks, with_previous

SECONDS_PER_DAY = 86400


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(SECONDS_PER_DAY * 1_000_000)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(ts), "month")


def utc_week(ts: Column) -> Column:
    """Monday starting the ISO week (UTC) of a timestamp."""
    day = utc_day(ts)
    return F.date_sub(day, F.weekday(day))


def normalized_status(col: Column) -> Column:
    """Status text trimmed of white space and lower-cased."""
    return F.lower(trim_ws(col))


def is_valid_status(col: Column, states: Sequence[str] = presets.LIST_STATES) -> Column:
    """True when the normalised status is one of the list states; never NULL."""
    return F.coalesce(normalized_status(col).isin(list(states)), F.lit(False))


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per event_id; copies are equal in every column, so any one stands for all."""
    return events.dropDuplicates(["event_id"])


def valid_events(events: DataFrame) -> DataFrame:
    """Distinct events with a valid status, status replaced by its normalised text."""
    deduped = distinct_events(events)
    return deduped.where(is_valid_status(F.col("status"))).withColumn("status", normalized_status(F.col("status")))


def with_validation(events: DataFrame) -> DataFrame:
    """Distinct events with ``reason``: NULL when valid (status normalised), else
    'missing status' (NULL or only white space) or 'unknown status' (raw status kept)."""
    deduped = distinct_events(events)
    norm = normalized_status(F.col("status"))
    reason = (
        F.when(is_valid_status(F.col("status")), F.lit(None).cast("string"))
        .when(F.col("status").isNull() | (trim_ws(F.col("status")) == ""), F.lit("missing status"))
        .otherwise(F.lit("unknown status"))
    )
    return deduped.withColumn("reason", reason).withColumn(
        "status", F.when(F.col("reason").isNull(), norm).otherwise(F.col("status"))
    )


def quarantined_events(events: DataFrame) -> DataFrame:
    """The rows of the feed that fail status validation, one per event_id, with the reason."""
    return with_validation(events).where(F.col("reason").isNotNull())


def latest_state(valid: DataFrame) -> DataFrame:
    """Each user's current entry per title: the row with the latest event_time, ties by
    the larger event_id, whatever the arrival order.

    A max over a struct ordered by (event_time, event_id) is an ordinary aggregate, so
    it combines partially on the map side and is insensitive to copies and order."""
    best = F.max(
        F.struct(
            F.col("event_time"),
            F.col("event_id"),
            F.col("status"),
            F.col("user_score"),
            F.col("episodes_seen"),
            F.col("is_favorite"),
        )
    ).alias("s")
    return valid.groupBy("user_id", "mal_id").agg(best).select(
        "user_id", "mal_id", "s.status", "s.user_score", "s.episodes_seen", "s.is_favorite", "s.event_time", "s.event_id"
    )


def audience_counts(state: DataFrame, states: Sequence[str] = presets.LIST_STATES) -> DataFrame:
    """Per-title audience counts from per-user states: users per status, their total,
    scored users (score 1 to 10), their mean score, and favourites."""
    scored = F.col("user_score").between(1, 10)
    aggs = [F.count_if(F.col("status") == F.lit(s)).alias(s) for s in states]
    aggs += [
        F.count(F.lit(1)).alias("total"),
        F.count_if(scored).alias("scored_by"),
        F.avg(F.when(scored, F.col("user_score"))).alias("score"),
        F.count_if(F.col("is_favorite")).alias("favorites"),
    ]
    out = state.groupBy("mal_id").agg(*aggs)
    return out.select("mal_id", *[F.col(s).cast("long") for s in states], F.col("total").cast("long"),
                      F.col("scored_by").cast("long"), "score", F.col("favorites").cast("long"))


def user_score_histogram(state: DataFrame) -> DataFrame:
    """Users per (title, current score) for scores 1 to 10."""
    return (
        state.where(F.col("user_score").between(1, 10))
        .groupBy("mal_id", "user_score")
        .agg(F.count(F.lit(1)).alias("users"))
    )


def completion_funnel(valid: DataFrame) -> DataFrame:
    """Per title: distinct users who ever started (watching or completed), completed or
    dropped it, and completed / started.

    Distinct users are found by first collapsing to one row per (title, user) with
    three flags, which combines on the map side; the per-title shuffle then carries
    partial counts only."""
    per_user = valid.groupBy("mal_id", "user_id").agg(
        F.max(F.col("status").isin("watching", "completed").cast("int")).alias("s"),
        F.max((F.col("status") == "completed").cast("int")).alias("c"),
        F.max((F.col("status") == "dropped").cast("int")).alias("d"),
    )
    out = per_user.groupBy("mal_id").agg(
        F.sum("s").cast("long").alias("started"),
        F.sum("c").cast("long").alias("completed"),
        F.sum("d").cast("long").alias("dropped"),
    )
    return out.withColumn("completion_rate", F.try_divide(F.col("completed").cast("double"), F.col("started")))


def title_monthly_activity(valid: DataFrame) -> DataFrame:
    """Updates and distinct active users per (title, UTC month)."""
    keyed = valid.select("mal_id", utc_month(F.col("event_time")).alias("month"), "user_id")
    per_user = keyed.groupBy("mal_id", "month", "user_id").agg(F.count(F.lit(1)).alias("u"))
    return per_user.groupBy("mal_id", "month").agg(
        F.sum("u").cast("long").alias("updates"), F.count(F.lit(1)).cast("long").alias("users")
    )


def approx_distinct(col: str, lg_config_k: int = 14) -> Column:
    """Estimated number of distinct values, from a DataSketches HLL sketch.

    With lgConfigK 14 the relative standard error is about 0.8%. Small groups stay in
    the sketch's list mode, where the count is essentially exact and the partial
    sketch shipped per map partition is a few bytes per value, not a fixed array."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_config_k)).cast("long")


def approx_distinct_users_per_title(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct users per title, any status; copies cannot change it. Sketches
    merge on the map side, so a hot title costs one sketch per map partition."""
    return events.groupBy("mal_id").agg(approx_distinct("user_id", lg_config_k).alias("users_approx"))


def daily_active_users_approx(events: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct users with any update per UTC day."""
    return events.groupBy(utc_day(F.col("event_time")).alias("day")).agg(
        approx_distinct("user_id", lg_config_k).alias("users_approx")
    )


def platform_daily_counts(events: DataFrame) -> DataFrame:
    """Distinct updates per (UTC day, platform), missing platforms as 'unknown'."""
    return (
        distinct_events(events)
        .groupBy(utc_day(F.col("event_time")).alias("day"), F.coalesce(F.col("platform"), F.lit("unknown")).alias("platform"))
        .agg(F.count(F.lit(1)).alias("updates"))
    )


def late_event_report(events: DataFrame, late_after_seconds: int = SECONDS_PER_DAY) -> DataFrame:
    """Per UTC arrival day: distinct updates, those more than a day late, and the
    greatest lag in whole seconds (rounded down)."""
    lag_us = F.unix_micros("ingest_time") - F.unix_micros("event_time")
    return (
        distinct_events(events)
        .select(utc_day(F.col("ingest_time")).alias("day"), lag_us.alias("lag_us"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("updates"),
            F.count_if(F.col("lag_us") > F.lit(late_after_seconds * 1_000_000)).alias("late"),
            F.floor(F.max("lag_us") / F.lit(1_000_000)).cast("long").alias("max_lag_seconds"),
        )
    )


def on_time_for_day(day: Column, cutoff_days: int = 2) -> Column:
    """True when ingest_time is at most ``cutoff_days`` after the end of the UTC day."""
    closes_at = (F.unix_date(day).cast("long") + 1 + cutoff_days) * F.lit(SECONDS_PER_DAY * 1_000_000)
    return F.unix_micros("ingest_time") <= closes_at


def daily_counts_of_accepted(rows: DataFrame) -> DataFrame:
    """Per (day, status): distinct event_ids and distinct users among accepted rows.

    Copies (equal event_id) may sit in different batches, so they are removed here;
    distinct users come from one row per (day, status, user), which combines on the
    map side."""
    per_user = rows.dropDuplicates(["event_id"]).groupBy("day", "status", "user_id").agg(F.count(F.lit(1)).alias("u"))
    return per_user.groupBy("day", "status").agg(
        F.sum("u").cast("long").alias("updates"), F.count(F.lit(1)).cast("long").alias("users")
    )


def daily_status_counts(valid: DataFrame, cutoff_days: int = 2) -> DataFrame:
    """Per (UTC day of event_time, status): counted updates and distinct users, where a
    row counts unless it arrived more than ``cutoff_days`` after the end of its day.
    The batch form of the streaming daily count."""
    day = utc_day(F.col("event_time"))
    on_time = valid.withColumn("day", day).where(on_time_for_day(F.col("day"), cutoff_days))
    return daily_counts_of_accepted(on_time)


def weekly_top_new_titles(valid: DataFrame, n: int = 10) -> DataFrame:
    """Per ISO week (Monday, UTC): the n titles that the most users joined that week,
    ties by mal_id. A user joins a title at their earliest valid update for it."""
    joins = valid.groupBy("user_id", "mal_id").agg(F.min("event_time").alias("t"))
    weekly = joins.groupBy(utc_week(F.col("t")).alias("week"), "mal_id").agg(F.count(F.lit(1)).alias("new_users"))
    ranked = top_k_per_group(weekly, ["week"], n, [F.col("new_users").desc(), F.col("mal_id").asc()])
    return ranked.select("week", "rank", "mal_id", F.col("new_users").cast("long"))


def status_transitions(valid: DataFrame) -> DataFrame:
    """Per (from_status, to_status): how often a user moved a title from one list state to
    another, and how many distinct users did, from consecutive valid updates of the
    same user and title in event_time order (ties by event_id). Updates that keep the
    state (an episode count change, say) are not moves.

    The predecessor of each update comes from ``with_previous``, which splits a hot
    (user, title) pair over several tasks; the counts then aggregate partially."""
    paired = with_previous(
        valid.select("user_id", "mal_id", "event_time", "event_id", "status"),
        keys=["user_id", "mal_id"],
        order=["event_time", "event_id"],
        values=["status"],
    )
    moves = paired.where(F.col("prev_status").isNotNull() & (F.col("prev_status") != F.col("status")))
    per_user = moves.groupBy(F.col("prev_status").alias("from_status"), F.col("status").alias("to_status"), "user_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_user.groupBy("from_status", "to_status").agg(
        F.sum("n").cast("long").alias("transitions"), F.count(F.lit(1)).cast("long").alias("users")
    )


def activity_sessions(valid: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per user, sessions of list updates: a new session starts when more than
    ``gap_minutes`` of event time pass after the previous update (in event_time order,
    ties by event_id). One row per session with its first and last update time, its
    updates and its length in seconds.

    Each update learns its predecessor (``with_previous``), marks a session start when
    the pause is long enough, and takes the latest start at or before it
    (``fill_forward``); both work on one checkpointed range chunking that splits a
    very active user over several tasks. The final
    count per (user, session start) aggregates partially."""
    gap_us = gap_minutes * 60 * 1_000_000
    order = ["user_id", "event_time", "event_id"]
    chunked = range_chunks(valid.select(*order), order)
    paired = with_previous(
        chunked,
        keys=["user_id"],
        order=["event_time", "event_id"],
        values=["event_time"],
    )
    pause = F.unix_micros("event_time") - F.unix_micros("prev_event_time")
    starts = paired.withColumn(
        "start", F.when(F.col("prev_event_time").isNull() | (pause > F.lit(gap_us)), F.col("event_time"))
    )
    filled = fill_forward(starts, ["user_id"], ["event_time", "event_id"], "start", "session_start")
    sessions = filled.drop("__chunk").groupBy("user_id", "session_start").agg(
        F.max("event_time").alias("session_end"), F.count(F.lit(1)).cast("long").alias("updates")
    )
    length = (F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(1_000_000)
    return sessions.select("user_id", "session_start", "session_end", "updates", length.alias("duration_seconds"))


def activity_sessions_by_window(valid: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """The same sessions from Spark's session windows: simpler, but every update of a
    user meets in one task, so it suits feeds without very active users. A session
    window of gap g splits at a pause of g or more; one extra microsecond makes it
    split only at pauses of more than g."""
    gap = f"{gap_minutes} minutes 1 microsecond"
    sessions = valid.groupBy("user_id", F.session_window("event_time", gap).alias("w")).agg(
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count(F.lit(1)).cast("long").alias("updates"),
    )
    length = (F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(1_000_000)
    return sessions.select("user_id", "session_start", "session_end", "updates", length.alias("duration_seconds"))


def drop_progress(state: DataFrame, episodes: DataFrame) -> DataFrame:
    """Per title with users whose current entry is 'dropped': those users, the mean
    number of episodes they had seen, and that mean as a share of the title's episode
    count (NULL when the count is unknown or zero).

    The title's episode count is the same for all its users, so the mean share is the
    mean seen divided by the count: the states aggregate first (partially, so a hot
    title ships one partial row per map partition) and only the per-title result meets
    the one-row-per-title episode table."""
    dropped = state.where(F.col("status") == F.lit("dropped")).groupBy("mal_id").agg(
        F.count(F.lit(1)).cast("long").alias("dropped_users"),
        F.avg("episodes_seen").alias("avg_episodes_seen"),
    )
    joined = dropped.join(episodes.select("mal_id", "episodes"), "mal_id", "left")
    share = F.when(F.col("episodes") > 0, F.col("avg_episodes_seen") / F.col("episodes"))
    return joined.select("mal_id", "episodes", "dropped_users", "avg_episodes_seen", share.alias("avg_share_seen"))


def retention_cohorts(events: DataFrame) -> DataFrame:
    """Per month in which users joined and per month since: how many of them were active.

    Months are UTC calendar months of valid updates, so copies change nothing. A user's months
    are few, whatever their updates; a cohort's size is its activity in month 0."""
    months = events.where(is_valid_status(F.col("status"))).select("user_id", utc_month(F.col("event_time")).alias("month")).distinct()
    users = months.groupBy("user_id").agg(F.min("month").alias("cohort"), F.collect_list("month").alias("months"))
    since = F.months_between("month", "cohort").cast("long")
    active = users.select("cohort", F.explode("months").alias("month")).groupBy("cohort", since.alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_users")
    )
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_users", size).select(
        "cohort", "months_since", "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention")
    )
