"""What users finish, how soon, and how each title's audience develops over time.

All functions take valid list updates (``events.valid_events``). Each user's rows for a title are
first reduced to one row, or one per month, in every task, so a title with a large share of the
feed is never held whole anywhere. Windows only run over such summaries: a title's months or days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinoscope import presets
from kinoscope.operators.events import SECONDS_PER_DAY, utc_day, utc_month


def _first_time(status: str) -> Column:
    return F.min(F.when(F.col("status") == status, F.col("event_time")))


def year_review(valid: DataFrame, titles: DataFrame) -> DataFrame:
    """Per user and UTC year with a finished title: titles finished, hours watched, the genre that
    most of them have (ties: the first by code point), and the share of the year's other users
    with fewer hours.

    A title is finished once, at its earliest completed update. ``titles`` has one row per title
    with ``genres_list`` and ``Total_Watch_Time_Hours``; titles that it lacks count without hours
    or genres. Each title is also counted under the genre NULL, whose row holds the totals."""
    finished = valid.groupBy("user_id", "mal_id").agg(_first_time("completed").alias("t")).where("t IS NOT NULL")
    genres = F.array_append(F.array_distinct(F.coalesce("genres_list", F.array().cast("array<string>"))), F.lit(None))
    hours = F.greatest(F.coalesce("Total_Watch_Time_Hours", F.lit(0.0)), F.lit(0.0))
    watched = finished.join(titles.select("mal_id", "genres_list", "Total_Watch_Time_Hours"), "mal_id", "left").select(
        "user_id", F.year(utc_day(F.col("t"))).alias("year"), hours.alias("hours"), F.explode(genres).alias("genre")
    )
    by_genre = watched.groupBy("user_id", "year", "genre").agg(F.count(F.lit(1)).alias("n"), F.sum("hours").alias("hours"))
    total, top = F.col("genre").isNull(), F.min(F.when(F.col("genre").isNotNull(), F.struct((-F.col("n")).alias("n"), "genre")))
    users = by_genre.groupBy("user_id", "year").agg(
        F.max(F.when(total, F.col("n"))).alias("titles"), F.round(F.max(F.when(total, F.col("hours"))), 2).alias("hours"), top.alias("top")
    )
    # Users with equal hours share a row here, so a year has few rows however many users it has.
    levels = users.groupBy("year", "hours").agg(F.count(F.lit(1)).alias("n"))
    year = Window.partitionBy("year")
    fewer = F.coalesce(F.sum("n").over(year.orderBy("hours").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum("n").over(year) - 1
    levels = levels.select("year", "hours", F.try_divide(fewer, others).alias("more_hours_than"))
    return users.join(levels, ["year", "hours"]).select(
        "user_id", "year", "titles", "hours", F.col("top.genre").alias("top_genre"),
        F.coalesce(-F.col("top.n"), F.lit(0)).alias("top_genre_titles"), "more_hours_than",
    )


def audience_history(valid: DataFrame) -> DataFrame:
    """Per title and UTC month: users in each list state at the month's end, and their shares.

    A title's months run from its first update to the latest update of any title. Each user's
    last update of a month moves them from their previous state to the new one; a title's counts
    are the running totals of these moves."""
    last = valid.groupBy("mal_id", "user_id", utc_month(F.col("event_time")).alias("month")).agg(
        F.max(F.struct("event_time", "event_id", "status"))["status"].alias("status")
    )
    before = F.lag("status").over(Window.partitionBy("mal_id", "user_id").orderBy("month"))
    moves = last.withColumn("before", before).groupBy("mal_id", "month").agg(
        *[(F.count_if(F.col("status") == s) - F.count_if(F.col("before") == s)).alias(s) for s in presets.LIST_STATES]
    ).checkpoint()
    latest = moves.agg(F.max("month")).scalar()
    months = moves.groupBy("mal_id").agg(F.min("month").alias("first")).select(
        "mal_id", F.explode(F.sequence("first", latest, F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    so_far = Window.partitionBy("mal_id").orderBy("month")
    counts = months.join(moves, ["mal_id", "month"], "left").select(
        "mal_id", "month", *[F.coalesce(F.sum(s).over(so_far), F.lit(0)).alias(s) for s in presets.LIST_STATES]
    ).withColumn("total", sum(F.col(s) for s in presets.LIST_STATES))
    shares = {"Completion_Ratio": "completed", "Backlog_Ratio": "plan_to_watch", "Drop_Rate": "dropped"}
    return counts.withColumns({name: F.col(s) / F.col("total") for name, s in shares.items()})


def completion_times(valid: DataFrame) -> DataFrame:
    """Per title and number of days after which someone finished it: viewings that lasted at least
    so long, those finished on that day, and the share finished by then (Kaplan-Meier estimate).

    A viewing runs from a user's first watching update to their first completed one, or, still
    open, to the latest update of all. Users who had completed the title before are left out."""
    latest = valid.agg(F.max("event_time")).scalar()
    viewings = valid.groupBy("user_id", "mal_id").agg(_first_time("watching").alias("start"), _first_time("completed").alias("end"))
    viewings = viewings.where("start IS NOT NULL AND (end IS NULL OR end >= start)")
    length = F.unix_micros(F.coalesce("end", latest)) - F.unix_micros("start")
    by_day = viewings.groupBy("mal_id", F.floor(length / F.lit(SECONDS_PER_DAY * 1_000_000)).alias("days")).agg(
        F.count(F.lit(1)).alias("viewings"), F.count("end").alias("finished")
    )
    title = Window.partitionBy("mal_id")
    at_risk = by_day.withColumn("at_risk", F.sum("viewings").over(title.orderBy(F.col("days").desc()))).where("finished > 0")
    still_open = F.product(1 - F.col("finished") / F.col("at_risk")).over(title.orderBy("days"))
    return at_risk.select("mal_id", "days", "at_risk", "finished", (1 - still_open).alias("finished_share"))
