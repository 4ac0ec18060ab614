"""Audience overlaps, recommendations, tastes and cohorts against plain versions."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from kinoscope.operators import events
from kinoscope.operators.filters import FilterSpec
from kinoscope.plans import catalog_jobs, event_jobs, report_jobs
from kinoscope.sources import read_table


def plain_similar(pairs: set[tuple[int, int]], n: int) -> list[tuple]:
    users = defaultdict(set)
    for user, title in pairs:
        users[title].add(user)
    out = []
    for title, own in users.items():
        shared = [(-len(own & them) / len(own | them), other) for other, them in users.items() if other != title and own & them]
        out += [(title, r + 1, o, len(own & users[o]), -s) for r, (s, o) in enumerate(sorted(shared)[:n])]
    return sorted(out)


def test_retention_laws_and_plain_counts(spark, medium_root):
    got = {(r["cohort"], r["months_since"]): r for r in event_jobs.user_retention_cohorts(spark, medium_root).collect()}
    valid = events.valid_events(read_table(spark, medium_root, "list_events"))
    months = defaultdict(set)
    for r in valid.select("user_id", F.date_format("event_time", "yyyy-MM").alias("m")).distinct().collect():
        months[r["user_id"]].add(int(r["m"][:4]) * 12 + int(r["m"][5:]) - 1)
    want = Counter((min(m), x - min(m)) for m in months.values() for x in m)
    assert {(c.year * 12 + c.month - 1, n): r["active_users"] for (c, n), r in got.items()} == want
    assert all(r["retention"] == 1 for (_, n), r in got.items() if n == 0)
    assert sum(r["cohort_users"] for (_, n), r in got.items() if n == 0) == len(months)


def test_each_section_of_the_filtered_report_is_its_query(spark, medium_root):
    spec = report_jobs.RECENT_SERIES
    report = report_jobs.filtered_view_report(spark, medium_root).collect()
    got = {(r["section"], r["item"], r["metric"]): r["value"] for r in report}
    assert len(got) == len(report)
    kpis = catalog_jobs.summary_kpis(spark, medium_root, spec).first()
    assert {m: v for (s, _, m), v in got.items() if s == "summary_kpis"} == pytest.approx(kpis.asDict())
    for r in catalog_jobs.yearly_trend(spark, medium_root, spec).collect():
        assert got["yearly_trend", str(int(r["year_clean"])), "count"] == r["count"]
    for r in catalog_jobs.correlation_matrix(spark, medium_root, spec).collect():
        assert got["correlation_matrix", f"{r['col_x']}/{r['col_y']}", "r"] == pytest.approx(r["r"])
    assert report_jobs.filtered_view_report(spark, medium_root, FilterSpec(type="no such type")).isEmpty()


def rows_shuffled(plan) -> int:
    """The rows that went through all exchanges of a plan that has run."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return rows_shuffled(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return rows_shuffled(plan.plan())
    own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    children = plan.children()
    return own + sum(rows_shuffled(children.apply(i)) for i in range(children.size()))
