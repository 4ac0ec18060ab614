"""Predecessor and fill-forward steps over ordered groups, checked against plain Python
on small tables with one very large group that spans many chunks."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from kinoscope.operators import events
from kinoscope.operators.sequences import fill_forward, with_previous


def rows_with_hot_key(n_hot: int = 3000, seed: int = 7):
    """(k, t, id, v): key 1 holds most rows; ties in t, single-row keys and NULL values included."""
    rnd = random.Random(seed)
    out = []
    i = 0
    for _ in range(n_hot):
        i += 1
        out.append((1, rnd.randint(0, 500), i, rnd.choice([None, "a", "b", "c"])))
    for k in range(2, 40):
        for _ in range(rnd.randint(1, 4)):
            i += 1
            out.append((k, rnd.randint(0, 50), i, rnd.choice([None, "x", "y"])))
    return out


def test_with_previous_matches_python(spark):
    data = rows_with_hot_key()
    df = spark.createDataFrame(data, "k long, t long, id long, v string").repartition(5)
    got = {r["id"]: r["prev_v"] for r in with_previous(df, ["k"], ["t", "id"], ["v"]).collect()}
    want = {}
    for k in {r[0] for r in data}:
        seq = sorted((r for r in data if r[0] == k), key=lambda r: (r[1], r[2]))
        for prev, cur in zip([None, *seq[:-1]], seq):
            want[cur[2]] = prev[3] if prev else None
    assert got == want


def test_fill_forward_matches_python(spark):
    data = rows_with_hot_key(seed=11)
    df = spark.createDataFrame(data, "k long, t long, id long, v string").repartition(5)
    got = {r["id"]: r["filled"] for r in fill_forward(df, ["k"], ["t", "id"], "v", "filled").collect()}
    want = {}
    for k in {r[0] for r in data}:
        last = None
        for r in sorted((r for r in data if r[0] == k), key=lambda r: (r[1], r[2])):
            last = r[3] if r[3] is not None else last
            want[r[2]] = last
    assert got == want


def test_sessions_split_only_after_more_than_the_gap(spark):
    base = dt.datetime(2024, 1, 1)
    gap = dt.timedelta(minutes=30)
    times = [
        (1, base),
        (1, base + gap),  # exactly the gap: same session
        (1, base + 2 * gap + dt.timedelta(microseconds=1)),  # one microsecond more: new session
        (1, base + 2 * gap + dt.timedelta(microseconds=1)),  # same instant, larger id
        (2, base),
    ]
    df = spark.createDataFrame(
        [(u, t, i) for i, (u, t) in enumerate(times)], "user_id long, event_time timestamp, event_id long"
    )
    got = sorted(tuple(r) for r in events.activity_sessions(df).select("user_id", "session_start", "updates").collect())
    assert got == [(1, base, 2), (1, base + 2 * gap + dt.timedelta(microseconds=1), 2), (2, base, 1)]


def test_sessions_match_session_windows_with_a_very_active_user(spark):
    base = dt.datetime(2024, 1, 1)
    rnd = random.Random(3)
    rows, t = [], base
    for i in range(4000):
        t += dt.timedelta(minutes=rnd.choice([1, 5, 29, 30, 31, 90]))
        rows.append((1 if i % 10 else 2 + i % 7, t, i))
    df = spark.createDataFrame(rows, "user_id long, event_time timestamp, event_id long").repartition(6)
    ours = events.activity_sessions(df)
    windows = events.activity_sessions_by_window(df)
    assert sorted(map(tuple, ours.collect())) == sorted(map(tuple, windows.collect()))
    assert ours.agg(F.sum("updates")).first()[0] == len(rows)
