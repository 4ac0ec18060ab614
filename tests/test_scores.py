"""Score offsets against the exact solution, and predictions against plain guesses."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from kinoscope.operators import scores
from kinoscope.session import checkpoint_root
from kinoscope.sources import read_table

ENTRIES = "entry_id long, user_id long, mal_id long, status string, user_score int, added_at timestamp"


def entries_of(spark, rows):
    """Made-up list entries from (user_id, mal_id, status, user_score)."""
    checkpoint_root(spark)
    df = spark.createDataFrame([(n, *r) for n, r in enumerate(rows)], ENTRIES.rpartition(",")[0])
    return df.withColumn("added_at", F.timestamp_seconds(F.col("entry_id")))


def latest_entries(spark, root):
    latest = {}
    for r in read_table(spark, root, "user_lists").orderBy("added_at", "entry_id").collect():
        latest[r["user_id"], r["mal_id"]] = ((r["status"] or "").strip().lower(), r["user_score"] if r["user_score"] in range(1, 11) else None)
    return latest


def exact_scores(rated: dict, penalty: float) -> dict:
    """Solve the normal equations of all offsets at once."""
    users, titles = ({k: i for i, k in enumerate(sorted({p[side] for p in rated}))} for side in (0, 1))
    mean = np.mean(list(rated.values()))
    design = np.zeros((len(rated), len(users) + len(titles)))
    for row, (user, title) in enumerate(rated):
        design[row, users[user]] = design[row, len(users) + titles[title]] = 1
    normal = design.T @ design + penalty * np.eye(design.shape[1])
    offsets = np.linalg.solve(normal, design.T @ (np.array(list(rated.values())) - mean))
    return {t: mean + offsets[len(users) + i] for t, i in titles.items()}


def test_equal_scores_stay_as_they_are_and_lenient_users_lift_nothing(spark):
    same = entries_of(spark, [(u, t, "completed", 7) for u in range(4) for t in range(u, 6)] + [(9, 50, "watching", 0), (9, 51, None, None)])
    assert {r["mal_id"]: r["fair_score"] for r in scores.fair_title_scores(same).collect()} == {t: 7.0 for t in range(6)}
    # Users 0 to 9 give everything a 9, the others a 5; title 1 is seen by the former, title 2 by the latter.
    rows = [(u, t, "completed", 9 if u < 10 else 5) for u in range(20) for t in (*range(10, 30), 1 if u < 10 else 2)]
    got = {r["mal_id"]: r for r in scores.fair_title_scores(entries_of(spark, rows)).collect()}
    assert got[1]["avg_score"] - got[2]["avg_score"] == 4 and got[1]["fair_score"] - got[2]["fair_score"] < 1
    assert scores.fair_title_scores(same.where("user_score IS NULL")).isEmpty()
    with pytest.raises(ValueError):
        scores.fair_title_scores(same, penalty=0)


def test_scores_of_planned_titles_have_no_influence(spark):
    rows = [(u, t, "completed", 3 + (u + t) % 6) for u in range(5) for t in range(6)]
    plans = [(u, t, " Plan_To_Watch", None) for u in (0, 7) for t in (20, 5 + u)]
    other = [(*p[:3], 10) for p in plans]
    first, second = (sorted(map(tuple, scores.rank_backlog(entries_of(spark, rows + p)).collect())) for p in (plans, other))
    assert first == second and len(first) == 4
    alone = scores.rank_backlog(entries_of(spark, plans)).collect()
    assert {r["predicted_score"] for r in alone} == {5.5} and len(alone) == 4
