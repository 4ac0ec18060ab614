"""Inputs and restarts that jobs must survive: long lists, one-sided feeds, text numbers."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kinoscope.functions.lists import parse_list_column
from kinoscope.plans import catalog_jobs, event_jobs
from kinoscope.sources.schemas import LIST_EVENTS, REQUIRED_COLUMNS, SCHEMAS
from kinoscope.sources.tables import MissingColumnError, conform
from kinoscope.streaming import list_state


def test_long_lists_and_escaped_quotes(spark):
    long = "[" + ", ".join(f"'g{i}'" for i in range(100_000)) + "]"
    rows = spark.createDataFrame([(1, long), (2, r"['Hell\'s Paradise', 'B']")], "id int, t string")
    got = {r["id"]: r["x"] for r in rows.select("id", parse_list_column(F.col("t")).alias("x")).collect()}
    assert len(got[1]) == 100_000 and got[1][-1] == "g99999"
    assert got[2] == ["Hell's Paradise", "B"]


@pytest.mark.parametrize("missing", ["quarantine", "clean"])
def test_feed_without_valid_or_invalid_rows(spark, medium_root, scratch, missing):
    feed = spark.read.parquet(f"{medium_root}/list_events.parquet").limit(200)
    status = "watching" if missing == "quarantine" else "no such state"
    clean, quarantine = event_jobs.write_validated_events(feed.withColumn("status", F.lit(status)), f"{scratch}/t")
    counts = {"clean": clean.count(), "quarantine": quarantine.count()}
    assert counts.pop(missing) == 0 and all(counts.values())


def test_rerun_leaves_no_old_quarantine(spark, medium_root, scratch):
    feed = spark.read.parquet(f"{medium_root}/list_events.parquet").limit(50)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        event_jobs.write_validated_events(feed.withColumn("status", F.lit("no such state")), f"{scratch}/t")
        _, quarantine = event_jobs.write_validated_events(feed.withColumn("status", F.lit("watching")), f"{scratch}/t")
        assert quarantine.count() == 0
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")


def test_counts_follow_after_a_failure_between_the_writes(spark, scratch, monkeypatch):
    """Made-up update of one user; the job dies after the state is written and runs again."""
    row = "1L event_id, 7L user_id, 5L mal_id, 'watching' status, 8 user_score, 1 episodes_seen, false is_favorite"
    times = "timestamp'2024-02-01' event_time, timestamp'2024-02-01' ingest_time, 'web' platform"
    feed = spark.sql(f"select {row}, {times}")
    feed = feed.select(*[F.col(f.name).cast(f.dataType) for f in LIST_EVENTS.fields])
    Path(f"{scratch}/in").mkdir()
    pq.write_table(feed.toArrow(), f"{scratch}/in/list_events.parquet")
    write = list_state.write_batch

    def dies(rows, table, *rest):
        if table.endswith("title_counts"):
            raise RuntimeError("lost")
        write(rows, table, *rest)

    monkeypatch.setattr(list_state, "write_batch", dies)
    with pytest.raises(Exception, match="lost"):
        list_state.run_list_state(spark, f"{scratch}/in", f"{scratch}/out")
    monkeypatch.setattr(list_state, "write_batch", write)
    list_state.run_list_state(spark, f"{scratch}/in", f"{scratch}/out")
    assert [r["total"] for r in list_state.read_title_counts(spark, f"{scratch}/out").collect()] == [1]


def test_text_numbers_and_missing_columns(spark):
    names = SCHEMAS["stats"].fieldNames()
    texts = [("1", "N/A", "1,000", "?", "5", " 6.5 ", ""), ("9007199254740993", "12d", "0x1p3", "Infinity", "1e2", ".5", "-3."), ("2.0", *"123456"), ("2.5", *"123456")]
    rows = spark.createDataFrame(texts, ", ".join(f"{n} string" for n in names))
    got = conform(rows, SCHEMAS["stats"], REQUIRED_COLUMNS["stats"], "stats").collect()
    assert tuple(got[0]) == (1, None, None, None, 5.0, 6.5, None)
    assert tuple(got[1]) == (2**53 + 1, None, None, None, 100.0, 0.5, -3.0)
    assert got[2]["mal_id"] == 2 and got[3]["mal_id"] is None
    with pytest.raises(MissingColumnError, match="completed"):
        conform(rows.drop("completed"), SCHEMAS["stats"], REQUIRED_COLUMNS["stats"], "stats")


def test_ranking_length_is_checked(spark, small_root):
    with pytest.raises(ValueError, match="5 to 30"):
        catalog_jobs.top_genres(spark, small_root, n=3)
