"""Streaming jobs over the list-update feed: per-user state, per-title counts, daily counts.

All three read the feed with Structured Streaming and append each micro-batch's results to plain
Parquet tables, in a folder named by the batch id. A restart from the checkpoint replays a batch
onto the same folders, so nothing is lost or applied twice. A batch only writes what it changed;
readers take the latest row of each key.

* ``latest_list_state`` keeps each user's current entry per title. The stateful part is an
  ordinary streaming aggregation (max over a struct ordered by event_time, then event_id) in
  update mode: copies and late rows cannot change the winner, and Spark's checkpointed state
  store holds one row per key.
* ``audience_stats_from_events`` rides on the same stream: titles touched by a batch get their
  counts anew from their users' entries, so moves such as watching to completed are exact.
* ``daily_status_changes`` drops rows that arrive after the two-day cutoff and appends the
  counts of each day that has closed, that is, whose cutoff lies behind the latest arrival. The
  last few days, still open, are counted when the result is read.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoscope.operators import events
from kinoscope.session import job_folder
from kinoscope.sources.schemas import LIST_EVENTS

STATE_SCHEMA = (
    "user_id bigint, mal_id bigint, status string, user_score int, episodes_seen int, "
    "is_favorite boolean, event_time timestamp, event_id bigint"
)
COUNT_SCHEMA = (
    "mal_id bigint, watching bigint, completed bigint, on_hold bigint, dropped bigint, "
    "plan_to_watch bigint, total bigint, scored_by bigint, score double, favorites bigint"
)
ACCEPTED_SCHEMA = "day date, status string, event_id bigint, user_id bigint, ingest_time timestamp, month date"
DAILY_SCHEMA = "day date, status string, updates bigint, users bigint"


def list_event_stream(
    spark: SparkSession, root: str, source: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The feed as a stream: a folder of Parquet files (``source``), or the single
    ``list_events.parquet`` file under ``root``."""
    reader = spark.readStream.schema(LIST_EVENTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if source:
        return reader.parquet(source)
    return reader.option("pathGlobFilter", "list_events.parquet").parquet(root)


def _valid(stream: DataFrame) -> DataFrame:
    return stream.where(events.is_valid_status(F.col("status"))).withColumn(
        "status", events.normalized_status(F.col("status"))
    )


def write_batch(rows: DataFrame, table: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Append a micro-batch's rows to a table; a replay of the batch replaces them."""
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(f"{table}/batch={batch_id}")


def read_batches(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """All rows appended to a table, each with its ``batch``; no rows before the first batch."""
    schema = f"{schema}, batch bigint"
    try:
        return spark.read.schema(schema).parquet(table)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def newest_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key the row of its latest batch."""
    values = F.struct(*[c for c in rows.columns if c not in (*keys, "batch")])
    return rows.groupBy(*keys).agg(F.max_by(values, "batch").alias("latest")).select(*keys, "latest.*")


def _run_to_end(stream: DataFrame, mode: str, apply_batch, output: str) -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(apply_batch)
        .option("checkpointLocation", f"{output}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


# ----------------------------------------------------------------------------- latest state and title counts


def run_list_state(
    spark: SparkSession,
    root: str,
    output: str | None = None,
    source: str | None = None,
    with_counts: bool = True,
    max_files_per_trigger: int | None = None,
) -> str:
    """Run the state stream to the end of the available input and return its folder, to be read
    with ``read_state`` and ``read_title_counts``.

    ``output`` holds the checkpoint and the tables; rerunning with the same folder
    resumes from the checkpoint."""
    output = output or job_folder(spark, "list_state")
    stream = _valid(list_event_stream(spark, root, source, max_files_per_trigger))

    def apply_batch(changed: DataFrame, batch_id: int) -> None:
        write_batch(changed, f"{output}/state", batch_id)
        if with_counts:
            rows = read_batches(spark, f"{output}/state", STATE_SCHEMA)
            touched = rows.where(F.col("batch") == batch_id).select("mal_id").distinct()
            current = events.latest_state(rows.join(touched, "mal_id", "left_semi"))
            write_batch(events.audience_counts(current), f"{output}/title_counts", batch_id)

    _run_to_end(events.latest_state(stream), "update", apply_batch, output)
    return output


def read_state(spark: SparkSession, output: str) -> DataFrame:
    """Each user's current entry per title."""
    return events.latest_state(read_batches(spark, f"{output}/state", STATE_SCHEMA))


def read_title_counts(spark: SparkSession, output: str) -> DataFrame:
    """The current audience counts of each title."""
    return newest_rows(read_batches(spark, f"{output}/title_counts", COUNT_SCHEMA), ["mal_id"])


def latest_list_state(spark: SparkSession, root: str, output: str | None = None, source: str | None = None) -> DataFrame:
    """Each user's current list entry per title, maintained from the stream, after all available input."""
    return read_state(spark, run_list_state(spark, root, output, source, with_counts=False))


def audience_stats_from_events(
    spark: SparkSession, root: str, output: str | None = None, source: str | None = None
) -> DataFrame:
    """Per-title audience counts maintained from the stream, after all available input."""
    return read_title_counts(spark, run_list_state(spark, root, output, source))


# ----------------------------------------------------------------------------- daily status counts


def first_open_day(latest_arrival: int, cutoff_days: int) -> date:
    """The first day that has not closed when the latest arrival was at so many microseconds."""
    days = -(-latest_arrival // (events.SECONDS_PER_DAY * 1_000_000))
    return date(1970, 1, 1) + timedelta(days=days - 1 - cutoff_days)


def _open_from(spark: SparkSession, output: str, cutoff_days: int, before: int | None = None) -> date | None:
    """The first open day after all batches, or those before one; None without accepted rows."""
    arrivals = read_batches(spark, f"{output}/arrivals", "latest bigint")
    if before is not None:
        arrivals = arrivals.where(F.col("batch") < before)
    latest = arrivals.agg(F.max("latest")).first()[0]
    return None if latest is None else first_open_day(latest, cutoff_days)


def run_daily_status_changes(
    spark: SparkSession,
    root: str,
    output: str | None = None,
    source: str | None = None,
    cutoff_days: int = 2,
    max_files_per_trigger: int | None = None,
) -> str:
    """Run the daily-count stream over the available input and return its folder, to be read
    with ``read_daily_counts``.

    Accepted rows are appended in month partitions, sorted by day so that Parquet's statistics
    skip other days. A batch counts the days that it closes, and closed days that it has more
    rows for, from all their accepted rows, so copies spread over several batches count once."""
    output = output or job_folder(spark, "daily_status_changes")
    day = events.utc_day(F.col("event_time"))
    stream = _valid(list_event_stream(spark, root, source, max_files_per_trigger)).withColumn("day", day)
    accepted = stream.where(events.on_time_for_day(F.col("day"), cutoff_days)).select(
        "day", "status", "event_id", "user_id", "ingest_time", F.trunc("day", "month").alias("month")
    )

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.sortWithinPartitions("month", "day"), f"{output}/accepted", batch_id, ["month"])
        rows = read_batches(spark, f"{output}/accepted", ACCEPTED_SCHEMA)
        own = rows.where(F.col("batch") == batch_id)
        write_batch(own.agg(F.max(F.unix_micros("ingest_time")).alias("latest")), f"{output}/arrivals", batch_id)
        was_open, now_open = (_open_from(spark, output, cutoff_days, before) for before in (batch_id, batch_id + 1))
        if now_open is None:
            return
        # One row per calendar day, whatever the volume.
        touched = own.where(F.col("day") < F.lit(now_open)).select("month", "day").distinct().collect()
        due = F.col("month").isin([r["month"] for r in touched]) & F.col("day").isin([r["day"] for r in touched])
        if was_open is not None:
            due = due | ((F.col("month") >= F.lit(was_open.replace(day=1))) & (F.col("day") >= F.lit(was_open)))
        closed = rows.where(due & (F.col("day") < F.lit(now_open)))
        write_batch(events.daily_counts_of_accepted(closed), f"{output}/daily", batch_id)

    _run_to_end(accepted, "append", apply_batch, output)
    return output


def read_daily_counts(spark: SparkSession, output: str, cutoff_days: int = 2) -> DataFrame:
    """Updates and users per (day, status): closed days from their table, open ones counted now."""
    closed = newest_rows(read_batches(spark, f"{output}/daily", DAILY_SCHEMA), ["day", "status"])
    is_open = _open_from(spark, output, cutoff_days)
    if is_open is None:
        return closed
    rows = read_batches(spark, f"{output}/accepted", ACCEPTED_SCHEMA)
    rows = rows.where((F.col("month") >= F.lit(is_open.replace(day=1))) & (F.col("day") >= F.lit(is_open)))
    return closed.unionByName(events.daily_counts_of_accepted(rows))


def daily_status_changes(spark: SparkSession, root: str, output: str | None = None, source: str | None = None) -> DataFrame:
    """Streaming count of list updates per UTC day and status with a two-day cutoff, after all input."""
    return read_daily_counts(spark, run_daily_status_changes(spark, root, output, source))
