"""Streaming jobs: the final tables equal the batch answers, also across restarts,
split input files and redelivered copies."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import assert_same, spark_rows
from kinoscope.operators import events
from kinoscope.sources import read_table
from kinoscope.streaming import list_state


def split_feed(spark, root: str, folder: str, parts: int = 4) -> None:
    """Write the feed as several files in arrival order, repeating some rows in a later file
    (copies equal in every column, as redeliveries are)."""
    feed = read_table(spark, root, "list_events").withColumn("__part", F.pmod(F.col("event_id"), F.lit(parts)))
    for p in range(parts):
        chunk = feed.where(F.col("__part") == p).drop("__part")
        if p == parts - 1:
            chunk = chunk.unionByName(feed.where(F.col("__part") == 0).drop("__part").limit(200))
        chunk.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={p}")


def test_state_stream_equals_batch_across_restart(spark, small_root, scratch):
    feed = f"{scratch}/feed"
    split_feed(spark, small_root, feed)
    out = f"{scratch}/state_job"
    files = [f"{feed}/part={p}" for p in range(4)]
    # First run sees two files, the rerun with the same folder resumes and sees the rest.
    src = f"{scratch}/src"
    for p in (0, 1):
        spark.read.parquet(files[p]).write.mode("overwrite").parquet(f"{src}/f{p}")
    list_state.run_list_state(spark, small_root, out, source=f"{src}/*", max_files_per_trigger=1)
    for p in (2, 3):
        spark.read.parquet(files[p]).write.mode("overwrite").parquet(f"{src}/f{p}")
    list_state.run_list_state(spark, small_root, out, source=f"{src}/*", max_files_per_trigger=1)
    state, counts = list_state.read_state(spark, out), list_state.read_title_counts(spark, out)
    valid = events.valid_events(read_table(spark, small_root, "list_events"))
    assert_same(spark_rows(state), spark_rows(events.latest_state(valid)))
    assert_same(spark_rows(counts), spark_rows(events.audience_counts(events.latest_state(valid))))


def test_daily_stream_equals_batch(spark, small_root, scratch):
    feed = f"{scratch}/feed"
    split_feed(spark, small_root, feed, parts=3)
    out = f"{scratch}/daily_job"
    list_state.run_daily_status_changes(spark, small_root, out, source=f"{feed}/*", max_files_per_trigger=1)
    got = list_state.read_daily_counts(spark, out)
    want = events.daily_status_counts(events.valid_events(read_table(spark, small_root, "list_events")))
    assert_same(spark_rows(got), spark_rows(want.select("day", "status", "updates", "users")))


def test_days_close_as_the_feed_advances(spark, small_root, scratch):
    """The feed in order of arrival: a day's counts are appended once its cutoff has passed, also
    when later batches have no rows for it, and only the last days are counted on reading."""
    events_df = read_table(spark, small_root, "list_events")
    for n, months in enumerate([(0, 202409), (202409, 202506), (202506, 209901)]):
        month = F.date_format("ingest_time", "yyyyMM").cast("int")
        part = events_df.where((month >= months[0]) & (month < months[1]))
        part.coalesce(1).write.parquet(f"{scratch}/src/f{n}")
        list_state.run_daily_status_changes(spark, small_root, f"{scratch}/out", source=f"{scratch}/src/*")
    want = events.daily_status_counts(events.valid_events(events_df)).select("day", "status", "updates", "users")
    assert_same(spark_rows(list_state.read_daily_counts(spark, f"{scratch}/out")), spark_rows(want))
    latest = events_df.agg(F.max("ingest_time")).first()[0].date()
    closed = list_state.read_batches(spark, f"{scratch}/out/daily", list_state.DAILY_SCHEMA)
    newest = list_state.newest_rows(closed, ["day", "status"])
    assert_same(spark_rows(newest), spark_rows(want.where(F.col("day") < F.date_sub(F.lit(latest), 2))))


def test_replayed_batch_replaces_its_rows(spark, scratch):
    table = f"{scratch}/t"
    assert list_state.read_batches(spark, table, "k long, v string").isEmpty()
    second = spark.createDataFrame([(2, "c"), (3, None)], "k long, v string")
    list_state.write_batch(spark.createDataFrame([(1, "a"), (2, "b"), (3, "b")], "k long, v string"), table, 0)
    for _ in range(2):
        list_state.write_batch(second, table, 1)
        rows = list_state.read_batches(spark, table, "k long, v string")
        assert rows.count() == 5
        assert sorted(map(tuple, list_state.newest_rows(rows, ["k"]).collect())) == [(1, "a"), (2, "c"), (3, None)]


def test_daily_stream_resumes_and_recounts_open_days(spark, scratch):
    import datetime as dt

    from kinoscope.sources.schemas import LIST_EVENTS

    day = dt.datetime(2024, 1, 10)

    def update(event_id, user_id, hour):
        t = day + dt.timedelta(hours=hour)
        return (event_id, user_id, 7, "watching", None, 1, False, t, t + dt.timedelta(minutes=5), "web")

    src = f"{scratch}/src"
    out = f"{scratch}/daily_resume"
    # The first run ends while the day is still open and closes it with one update; the
    # rerun resumes, sees a second on-time update for the same day and must recount it.
    spark.createDataFrame([update(1, 1, 10)], LIST_EVENTS).write.mode("overwrite").parquet(f"{src}/f0")
    list_state.run_daily_status_changes(spark, scratch, out, source=f"{src}/*")
    spark.createDataFrame([update(2, 2, 12)], LIST_EVENTS).write.mode("overwrite").parquet(f"{src}/f1")
    list_state.run_daily_status_changes(spark, scratch, out, source=f"{src}/*")
    got = sorted(tuple(r) for r in list_state.read_daily_counts(spark, out).select("status", "updates", "users").collect())
    assert got == [("watching", 2, 2)]
