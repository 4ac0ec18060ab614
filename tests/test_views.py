"""Jobs under a user's own filter, and the plans of views that need no audience counts."""

from __future__ import annotations

import json

import pytest

from kinoscope.operators.filters import FilterSpec
from kinoscope.operators.joins import KeyViolationError
from kinoscope.plans import catalog_jobs, report_jobs

SPEC = FilterSpec(type="TV", genres=("Drama",))


@pytest.fixture(scope="module")
def few_titles(spark, tmp_path_factory) -> str:
    """Six titles made up for the test; three are TV dramas with a score."""
    root = str(tmp_path_factory.mktemp("titles"))
    rows = [
        (1, "TV", 8.0, "['Drama', 'Comedy']", "2001"),
        (2, "TV", 6.0, "['Drama']", "2001"),
        (3, "TV", 7.0, "['Action', 'Drama']", "2003"),
        (4, "Movie", 9.0, "['Drama']", "2001"),
        (5, "TV", 5.0, "['Comedy']", "2002"),
        (6, "TV", None, "['Drama']", "2002"),
    ]
    details = spark.createDataFrame(rows, "mal_id long, type string, score double, genres string, year string")
    named = details.selectExpr(
        "*", "concat('t', mal_id) AS title", "'Manga' AS source", "'2001-01-01' AS start_date", "'12' AS episodes",
        "10D AS scored_by", "mal_id AS rank", "mal_id AS popularity", "100D AS members", "1D AS favorites",
        "'[]' AS studios", "'[]' AS themes", "'' AS synopsis",
    )
    named.write.parquet(f"{root}/details.parquet")
    counts = ", ".join(f"10D AS {c}" for c in ("watching", "completed", "on_hold", "dropped", "plan_to_watch"))
    spark.sql(f"SELECT id AS mal_id, {counts}, 50D AS total FROM range(1, 7)").write.parquet(f"{root}/stats.parquet")
    return root


def test_jobs_under_a_filter(spark, few_titles):
    assert [tuple(r)[:2] for r in catalog_jobs.type_counts(spark, few_titles, SPEC).collect()] == [("TV", 3)]
    genres = {r["genre"]: r["count"] for r in catalog_jobs.genre_counts(spark, few_titles, SPEC).collect()}
    assert genres == {"Drama": 3, "Comedy": 1, "Action": 1}
    box = catalog_jobs.score_box_summary(spark, few_titles, SPEC).first()
    assert (box["n"], box["median"]) == (3, 7.0)
    with_unscored = FilterSpec(type="TV", genres=("Drama",), include_unscored=True)
    assert catalog_jobs.type_counts(spark, few_titles, with_unscored).first()["count"] == 4


def test_reports_under_a_filter(spark, few_titles):
    def section(report, name):
        return [json.loads(r["payload"]) for r in report.where(f"section = '{name}'").collect()]

    report = report_jobs.default_view_report(spark, few_titles, spec=SPEC)
    assert [r["count"] for r in section(report, "type_counts")] == [3]
    report = report_jobs.developer_profile_report(spark, few_titles, spec=SPEC)
    assert [r["median"] for r in section(report, "score_box_summary")] == [7.0]
    assert {r["version"] for r in section(report, "feature_histograms")} == {"Original", "Min-Max", "Z-Score"}


def test_title_summaries_join_nothing_and_push_the_score_range(spark, few_titles):
    plan = catalog_jobs.type_counts(spark, few_titles)._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan
    assert "GreaterThanOrEqual(score" in plan and "LessThanOrEqual(score" in plan


def test_repeated_keys_still_fail(spark, odd_root):
    with pytest.raises(KeyViolationError):
        catalog_jobs.type_counts(spark, odd_root)
