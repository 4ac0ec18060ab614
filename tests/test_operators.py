"""Table operators on small hand-built tables, checked against brute-force answers."""

from __future__ import annotations

import hashlib
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinoscope.operators import changes, events, features, filters, joins, ranking, sampling, summaries
from kinoscope.operators.filters import Bounds, FilterSpec
from kinoscope.sources import schemas


def test_key_violations_checks_each_side_whole(spark):
    details = spark.createDataFrame([(1,), (2,), (2,), (3,)], "mal_id bigint")
    stats_ = spark.createDataFrame([(1,), (9,), (9,)], "mal_id bigint")
    got = sorted(tuple(r) for r in joins.key_violations(details, stats_).collect())
    assert got == [("details", 2, 2), ("stats", 9, 2)]
    with pytest.raises(joins.KeyViolationError):
        joins.assert_unique_keys(details, stats_)


def test_join_keeps_left_rows_and_suffixes_shared_columns(spark):
    details = spark.createDataFrame([(1, "a"), (2, "b")], "mal_id bigint, c string")
    stats_ = spark.createDataFrame([(1, "x"), (5, "y")], "mal_id bigint, c string")
    got = sorted(tuple(r) for r in joins.join_stats(details, stats_).collect())
    assert got == [(1, "a", "x"), (2, "b", None)]
    assert joins.join_stats(details, stats_).columns == ["mal_id", "c_x", "c_y"]


def _details(spark, rows):
    """Title rows built for the test: (mal_id, score, year text, type, genres text)."""
    full = []
    for mal_id, score, year, type_, genres in rows:
        full.append((mal_id, f"T{mal_id}", type_, "Manga", None, year, score, 10.0, None, 1.0, 100.0, 5.0, "12", genres, "['S']", None, None))
    return spark.createDataFrame(full, schemas.DETAILS)


def test_filter_catalog_bounds_and_facets(spark):
    details = _details(
        spark,
        [
            (1, 1.84, "1960", "TV", "['Action', 'Drama']"),
            (2, 9.24, "2027", "Movie", "['action']"),
            (3, None, "2000", "TV", "['Drama']"),
            (4, 5.0, None, "TV", "['Comedy']"),
            (5, 8.35, "1999", None, "[]"),
        ],
    )
    catalog = features.details_features(details)
    bounds = filters.compute_bounds(catalog)
    assert bounds == Bounds(1.8, 9.2, 1960, 2027)
    default = {r["mal_id"] for r in filters.filter_catalog(catalog, FilterSpec(), bounds).collect()}
    assert default == {1, 5}
    keep_all = FilterSpec(score_range=(0, 10), year_range=(1900, 2100), include_unscored=True, include_unknown_year=True)
    assert filters.filter_catalog(catalog, keep_all).count() == 5
    by_genre = FilterSpec(score_range=(0, 10), year_range=(1900, 2100), genres=("Action",))
    assert {r["mal_id"] for r in filters.filter_catalog(catalog, by_genre).collect()} == {1}
    by_type = FilterSpec(score_range=(0, 10), year_range=(1900, 2100), type="TV")
    assert {r["mal_id"] for r in filters.filter_catalog(catalog, by_type).collect()} == {1}


def test_bounds_fall_back_when_empty(spark):
    empty = spark.createDataFrame([], "score double, year_clean double")
    assert filters.compute_bounds(empty) == Bounds(0.0, 10.0, 1960, 2026)


def test_studio_summary_counts_scored_titles(spark):
    rows = [("A", float(i) if i < 9 else None) for i in range(10)] + [("B", 7.0)] * 10 + [("Unknown", 5.0)] * 12
    view = spark.createDataFrame(rows, "primary_studio string, score double")
    got = {r["primary_studio"]: (r["count"], r["avg_score"]) for r in summaries.studio_summary(view).collect()}
    assert got == {"B": (10, 7.0)}


def test_moving_average_over_rows(spark):
    view = spark.createDataFrame([(1990.0, 6.0), (1991.0, None), (1995.0, 8.0), (1996.0, 7.0)], "year_clean double, score double")
    got = [r["avg_score_ma3"] for r in summaries.yearly_trend(view).orderBy("year_clean").collect()]
    assert got == [6.0, 6.0, 7.0, 7.5]


def test_genre_pairs_match_brute_force(spark):
    lists = [["A", "B", "C"], ["B", "A"], ["C"], [], ["A", "A", "B"], ["D", "C", "B", "A"]]
    view = spark.createDataFrame([(x,) for x in lists], "genres_list array<string>")
    got = {(r[0], r[1]): r[2] for r in summaries.genre_pair_counts(view).collect()}
    want: dict = {}
    for items in lists:
        for a, b in itertools.combinations(sorted(set(items)), 2):
            want[(a, b)] = want.get((a, b), 0) + 1
    assert got == want


def test_position_and_top_k_survive_repartitioning(spark):
    values = [f"g{i % 37:02d}" for i in range(400)]
    base = spark.createDataFrame([(v,) for v in set(values)], "genre string")
    for parts in (1, 3, 11):
        got = [r["genre"] for r in ranking.with_position(base.repartition(parts), ["genre"]).orderBy("position").collect()]
        assert got == sorted(set(values))
        pos = [r["position"] for r in ranking.with_position(base.repartition(parts), ["genre"]).collect()]
        assert sorted(pos) == list(range(1, len(set(values)) + 1))
    counts = spark.createDataFrame([(v,) for v in values], "genre string").groupBy("genre").count()
    top = [tuple(r) for r in summaries.top_items(counts.repartition(7), "genre", 5).collect()]
    assert top == [(1, "g00", 11), (2, "g01", 11), (3, "g02", 11), (4, "g03", 11), (5, "g04", 11)]


def test_sample_is_hash_order_and_partition_independent(spark):
    view = spark.range(1, 5001).select(F.col("id").alias("mal_id"), F.lit(5.0).alias("score"), F.lit(10.0).alias("members"), F.lit("t").alias("title"), F.lit("TV").alias("type"))
    a = {r["mal_id"] for r in sampling.score_vs_members(view.repartition(3)).collect()}
    b = {r["mal_id"] for r in sampling.score_vs_members(view.repartition(17)).collect()}
    want = set(sorted(range(1, 5001), key=lambda k: (hashlib.md5(f"42:{k}".encode()).hexdigest(), k))[:2000])
    assert a == b == want
    few = view.where("mal_id <= 5").withColumn("members", F.when(F.col("mal_id") == 3, 0.0).otherwise(10.0))
    assert sampling.score_vs_members(few).count() == 4


def test_latest_state_breaks_ties_by_event_id(spark):
    ts = "2024-01-01 00:00:00"
    rows = [
        (1, 7, 1, "watching", 0, 1, False, ts, ts, "web"),
        (3, 7, 1, " Completed", 8, 12, True, ts, ts, "web"),
        (2, 7, 1, "dropped", 0, 3, False, ts, ts, "web"),
        (3, 7, 1, " Completed", 8, 12, True, ts, ts, "web"),
        (4, 7, 1, "rewatching", 0, 3, False, "2025-01-01 00:00:00", ts, "web"),
    ]
    df = spark.createDataFrame(rows, "event_id long, user_id long, mal_id long, status string, user_score int, episodes_seen int, is_favorite boolean, event_time string, ingest_time string, platform string")
    df = df.withColumn("event_time", F.to_timestamp("event_time")).withColumn("ingest_time", F.to_timestamp("ingest_time"))
    state = events.latest_state(events.valid_events(df)).collect()
    assert [(r["event_id"], r["status"]) for r in state] == [(3, "completed")]
    q = events.quarantined_events(df).collect()
    assert [(r["event_id"], r["reason"]) for r in q] == [(4, "unknown status")]


def test_catalog_upsert_latest_change_wins(spark):
    details = _details(spark, [(1, 5.0, "2000", "TV", "[]"), (2, 6.0, "2001", "TV", "[]")])
    base = details.select("mal_id", *changes.DETAIL_VALUE_COLUMNS)
    upd = base.where("mal_id = 1").withColumn("title", F.lit("new"))
    new = base.where("mal_id = 2").withColumn("mal_id", F.lit(3).cast("long"))

    def change(cid, df, op, when):
        return df.select(F.lit(cid).cast("long").alias("change_id"), "mal_id", F.lit(op).alias("op"), F.to_timestamp(F.lit(when)).alias("changed_at"), *changes.DETAIL_VALUE_COLUMNS)

    feed = (
        change(10, upd, "upsert", "2024-02-01 00:00:00")
        .unionByName(change(9, base.where("mal_id = 1"), "delete", "2024-01-01 00:00:00"))
        .unionByName(change(11, base.where("mal_id = 2"), "delete", "2024-03-01 00:00:00"))
        .unionByName(change(11, base.where("mal_id = 2"), "delete", "2024-03-01 00:00:00"))
        .unionByName(change(12, new, "upsert", "2024-01-05 00:00:00"))
    )
    got = {r["mal_id"]: r["title"] for r in changes.catalog_upsert(details, feed).collect()}
    assert got == {1: "new", 3: "T2"}


def test_drop_progress_against_brute_force(spark):
    # (user, title, status, episodes_seen): title 3 has no export row, title 4 has zero
    # episodes, one dropped entry has no episode count.
    state = spark.createDataFrame(
        [
            (1, 1, "dropped", 3),
            (2, 1, "dropped", 6),
            (3, 1, "watching", 12),
            (4, 1, "dropped", None),
            (1, 2, "completed", 24),
            (5, 3, "dropped", 2),
            (6, 4, "dropped", 1),
        ],
        "user_id bigint, mal_id bigint, status string, episodes_seen int",
    )
    episodes = spark.createDataFrame([(1, 12.0), (2, 24.0), (4, 0.0)], "mal_id bigint, episodes double")
    got = sorted(tuple(r) for r in events.drop_progress(state, episodes).collect())
    assert got == [(1, 12.0, 3, 4.5, 4.5 / 12.0), (3, None, 1, 2.0, None), (4, 0.0, 1, 1.0, None)]


def test_drop_progress_job_needs_unique_titles(spark, odd_root):
    from kinoscope.plans import event_jobs

    with pytest.raises(joins.KeyViolationError):
        event_jobs.drop_progress(spark, odd_root)
