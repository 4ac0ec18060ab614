"""Every query with reference SQL gives the same rows in Spark as the SQL gives in DuckDB."""

from __future__ import annotations

import re

import pytest

from compare import assert_same, duck_connection, duck_rows, spark_rows
from kinoscope.plans import catalog_jobs, event_jobs, report_jobs
from kinoscope.plans.reference_sql import SQL_DIR, reference_sql
from kinoscope.streaming import list_state

MODULES = (catalog_jobs, event_jobs, list_state, report_jobs)
SQL = reference_sql()
# Z-scores differ in the last bits between engines, so values on a bin edge may move one bin.
EDGE_SENSITIVE = {"feature_histograms"}
# These need unique keys, which the odd tables deliberately break.
NEEDS_UNIQUE_KEYS = {
    name for name in SQL if re.search(r"\b(enriched|default_view|scaled)\b", (SQL_DIR / f"{name}.sql").read_text())
} | {"catalog_upsert", "stats_drift", "drop_progress", "user_year_review"}


def job(name: str):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


@pytest.fixture(scope="module")
def duck_medium(medium_root):
    return duck_connection(medium_root)


@pytest.fixture(scope="module")
def duck_odd(odd_root):
    return duck_connection(odd_root)


@pytest.mark.parametrize("name", sorted(set(SQL) - EDGE_SENSITIVE))
def test_matches_reference_sql(spark, medium_root, duck_medium, name):
    assert_same(spark_rows(job(name)(spark, medium_root)), duck_rows(duck_medium, SQL[name]))


@pytest.mark.parametrize("name", sorted(set(SQL) - EDGE_SENSITIVE - NEEDS_UNIQUE_KEYS))
def test_matches_reference_sql_on_odd_rows(spark, odd_root, duck_odd, name):
    assert_same(spark_rows(job(name)(spark, odd_root)), duck_rows(duck_odd, SQL[name]))


def test_feature_histograms_match_up_to_edge_values(spark, medium_root, duck_medium):
    cols, rows = spark_rows(job("feature_histograms")(spark, medium_root))
    _, ref = duck_rows(duck_medium, SQL["feature_histograms"])
    ours = {(r[0], r[1]): r[4] for r in rows}
    theirs = {(r[0], r[1]): r[4] for r in ref}
    assert ours.keys() == theirs.keys()
    for version in ("Original", "Min-Max", "Z-Score"):
        a = [ours[k] for k in sorted(ours) if k[0] == version]
        b = [theirs[k] for k in sorted(theirs) if k[0] == version]
        assert sum(a) == sum(b)
        assert sum(abs(x - y) for x, y in zip(a, b)) <= 4
