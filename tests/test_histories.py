"""Catalog history, refresh and facts: laws over the whole tables, and small made-up feeds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kinoscope.operators import changes
from kinoscope.plans import catalog_jobs, event_jobs
from kinoscope.session import checkpoint_root
from kinoscope.sources import read_tables


def same(a, b) -> bool:
    return a.columns == b.columns and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.fixture(scope="module")
def history(spark, medium_root):
    return event_jobs.catalog_history(spark, medium_root)


def test_open_versions_are_the_merged_catalog(spark, medium_root, history):
    merged = event_jobs.catalog_upsert(spark, medium_root)
    assert same(history.where("valid_to IS NULL").select(merged.columns), merged)


def test_spans_never_overlap(history):
    a, b = history.alias("a"), history.alias("b")
    early, late = F.lit("0001-01-01").cast("timestamp"), F.lit("9999-01-01").cast("timestamp")
    clash = (F.coalesce("a.valid_from", early) < F.coalesce("b.valid_to", late)) & (F.coalesce("b.valid_from", early) < F.coalesce("a.valid_to", late))
    other = ~F.col("a.change_id").eqNullSafe(F.col("b.change_id"))
    assert a.join(b, "mal_id").where(clash & other).isEmpty()
    assert history.where("valid_from >= valid_to").isEmpty()


def test_history_ignores_arrival_order_and_copies(spark, medium_root, history):
    checkpoint_root(spark)
    t = read_tables(spark, medium_root, ["details", "detail_changes"])
    feed = t["detail_changes"].unionByName(t["detail_changes"].where("change_id % 3 = 0")).orderBy(F.rand(1))
    assert same(changes.catalog_history(t["details"], feed), history)


def test_refresh_matches_its_parts_and_can_be_repeated(spark, medium_root, scratch):
    first = event_jobs.catalog_refresh(spark, medium_root, f"{scratch}/r")
    assert first.columns == catalog_jobs.enrich_catalog(spark, medium_root).columns
    assert first.select("mal_id").distinct().count() == first.count() == event_jobs.catalog_upsert(spark, medium_root).count()
    counts = event_jobs.audience_stats_batch(spark, medium_root).select("mal_id", F.col("total").alias("n"), F.col("dropped").alias("d"))
    wrong = first.join(counts, "mal_id", "left").where("NOT (total <=> n AND dropped <=> d)")
    assert wrong.isEmpty()
    rows = sorted(map(str, first.collect()))
    assert sorted(map(str, event_jobs.catalog_refresh(spark, medium_root, f"{scratch}/r").collect())) == rows


def test_facts_carry_the_version_of_their_time(spark, medium_root, history):
    facts = event_jobs.list_event_facts(spark, medium_root)
    clean = event_jobs.clean_list_events(spark, medium_root)
    assert same(facts.select("event_id", "user_id", "mal_id", "status", "user_score", "event_time"),
                clean.select("event_id", "user_id", "mal_id", "status", "user_score", "event_time"))
    valid = (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("event_time"))) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col("event_time")))
    plain = clean.select("event_id", "mal_id", "event_time").join(history.withColumnRenamed("change_id", "version"), "mal_id").where(valid)
    plain = plain.select("event_id", F.lit(True).alias("in_catalog"), F.col("version").alias("change_id"))
    assert same(facts.where("in_catalog").select("event_id", "in_catalog", "change_id"), plain)
    absent = facts.where("NOT in_catalog")
    assert absent.where("change_id IS NOT NULL OR genres_list IS NOT NULL OR Release_Era IS NOT NULL").isEmpty()
    exported = catalog_jobs.load_catalog(spark, medium_root).select("mal_id", "type", "year_clean", "genres_list", "primary_studio", "Release_Era", "Source_Material_Encoded")
    of_export = facts.where("in_catalog AND change_id IS NULL").select(exported.columns)
    assert of_export.count() > 0 and of_export.distinct().exceptAll(exported).isEmpty()
