"""Scores corrected for who gave them: how generous each user is and how good each title.

A score is explained as the mean of all scores plus an offset of its user and one of its title.
The offsets minimise the squared error plus ``penalty`` times their squares. Each user's offset
follows from the titles' offsets, so only these are searched for, by conjugate gradients; every
step is one pass over the scores, which meet the offsets in joins and are summed in every task.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinoscope.operators.audiences import current_entries
from kinoscope.operators.events import normalized_status

PENALTY = 5.0
# No title's offset is further than this from the exact solution.
TOLERANCE = 5e-4


class Offsets(NamedTuple):
    """The mean of all scores, and ``(mal_id, scores, avg_score, offset)`` and ``(user_id, offset)``."""

    mean: float
    titles: DataFrame
    users: DataFrame


def _per_user(scores: DataFrame, titles: DataFrame, value: Column, penalty: float) -> DataFrame:
    """Per user the sum of ``value`` over their scored titles, shrunk by the penalty."""
    return scores.join(titles, "mal_id").groupBy("user_id").agg((F.sum(value) / (F.count(F.lit(1)) + penalty)).alias("u"))


def score_offsets(scores: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE) -> Offsets | None:
    """Fit the offsets to ``(user_id, mal_id, score)``, one row per user and title; None without rows.

    In the equations for the titles' offsets each diagonal entry exceeds the sum of the others in its
    row by at least ``penalty``, so the largest error is at most the largest residual over ``penalty``.
    That bound ends the search."""
    if penalty <= 0:
        raise ValueError("penalty must be positive")
    mean = scores.agg(F.avg("score")).first()[0]
    if mean is None:
        return None
    titles = scores.groupBy("mal_id").agg(F.count(F.lit(1)).alias("scores"), F.avg("score").alias("avg_score"))
    above = F.col("score") - F.lit(mean)
    weight = F.col("scores") + F.lit(penalty)

    def through_users(values: DataFrame) -> DataFrame:
        return scores.join(values, "user_id").groupBy("mal_id").agg(F.sum("u").alias("shared"))

    generous = scores.groupBy("user_id").agg((F.sum(above) / (F.count(F.lit(1)) + penalty)).alias("u"))
    residual = F.col("scores") * (F.col("avg_score") - F.lit(mean)) - F.col("shared")
    state = titles.join(through_users(generous), "mal_id").select(
        *titles.columns, F.lit(0.0).alias("offset"), residual.alias("r"), (residual / weight).alias("p")
    ).checkpoint()
    size = F.sum(F.col("r") * F.col("r") / weight)
    rz, worst = state.agg(size, F.max(F.abs("r"))).first()
    while worst > tolerance * penalty:
        shared = through_users(_per_user(scores, state.select("mal_id", "p"), F.col("p"), penalty))
        step = state.join(shared, "mal_id").withColumn("sp", weight * F.col("p") - F.col("shared")).checkpoint()
        alpha = rz / step.agg(F.sum(F.col("p") * F.col("sp"))).first()[0]
        moved = step.withColumns({"offset": F.col("offset") + alpha * F.col("p"), "r": F.col("r") - alpha * F.col("sp")})
        before = rz
        rz, worst = moved.agg(size, F.max(F.abs("r"))).first()
        state = moved.withColumn("p", F.col("r") / weight + (rz / before) * F.col("p")).drop("shared", "sp")
    users = _per_user(scores, state.select("mal_id", "offset"), above - F.col("offset"), penalty)
    return Offsets(mean, state.select(*titles.columns, "offset"), users.withColumnRenamed("u", "offset"))


def fair_title_scores(entries: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Per title with a score: its scores, their mean, and the mean corrected for its users' generosity."""
    columns = "mal_id long, scores long, avg_score double, fair_score double"
    scores = current_entries(entries).where("user_score IS NOT NULL").select("user_id", "mal_id", F.col("user_score").alias("score"))
    fit = score_offsets(scores.checkpoint(), penalty)
    if fit is None:
        return entries.sparkSession.createDataFrame([], columns)
    return fit.titles.select("mal_id", "scores", "avg_score", (F.lit(fit.mean) + F.col("offset")).alias("fair_score"))


def rank_backlog(entries: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Per user their plan-to-watch titles, by the score from 1 to 10 that they are likely to give.

    The prediction is the mean score plus the offsets of user and title, learned from all entries
    that aren't planned; a user or title without any score has offset 0. Dropped titles get low
    scores from anyone, so theirs are first raised by the mean difference. Without scores at all,
    every prediction is the middle of the scale. Ties go to the smaller title id."""
    current = current_entries(entries).withColumn("status", F.coalesce(normalized_status(F.col("status")), F.lit(""))).checkpoint()
    planned = F.col("status") == "plan_to_watch"
    scored, dropped = current.where(~planned & F.col("user_score").isNotNull()), F.col("status") == "dropped"
    gap = scored.agg(F.avg(F.when(~dropped, F.col("user_score"))) - F.avg(F.when(dropped, F.col("user_score")))).first()[0]
    raised = F.col("user_score") + F.when(dropped, F.lit(gap or 0.0)).otherwise(0.0)
    fit = score_offsets(scored.select("user_id", "mal_id", raised.alias("score")).checkpoint(), penalty)
    backlog = current.where(planned).select("user_id", "mal_id")
    if fit is None:
        predicted = backlog.withColumn("predicted_score", F.lit(5.5))
    else:
        titles = fit.titles.select("mal_id", F.col("offset").alias("t"))
        users = fit.users.select("user_id", F.col("offset").alias("u"))
        score = F.lit(fit.mean) + F.coalesce("t", F.lit(0.0)) + F.coalesce("u", F.lit(0.0))
        both = backlog.join(titles, "mal_id", "left").join(users, "user_id", "left")
        predicted = both.select("user_id", "mal_id", F.least(F.greatest(score, F.lit(1.0)), F.lit(10.0)).alias("predicted_score"))
    best = Window.partitionBy("user_id").orderBy(F.col("predicted_score").desc(), "mal_id")
    return predicted.select("user_id", F.row_number().over(best).cast("long").alias("rank"), "mal_id", "predicted_score")
