"""The catalog change feed: merged into the title export, as a history, and as of a moment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinoscope.operators.joins import KeyViolationError
from kinoscope.operators.sequences import fill_forward, with_previous

DETAIL_VALUE_COLUMNS = (
    "title",
    "type",
    "source",
    "start_date",
    "year",
    "score",
    "scored_by",
    "rank",
    "popularity",
    "members",
    "favorites",
    "episodes",
    "genres",
    "studios",
    "themes",
    "synopsis",
)


def latest_changes(changes: DataFrame, key: str = "mal_id") -> DataFrame:
    """The winning change per key: latest changed_at, ties by the larger change_id.

    A max over a struct is an ordinary aggregate: it combines on the map side, so a
    title changed many times ships one partial row per map partition, and copies of
    a change (equal change_id) cannot alter the winner."""
    best = F.max(
        F.struct(F.col("changed_at"), F.col("change_id"), F.col("op"), *[F.col(c) for c in DETAIL_VALUE_COLUMNS])
    ).alias("w")
    return changes.groupBy(key).agg(best).select(key, "w.*")


def assert_unique_titles(details: DataFrame, key: str = "mal_id") -> None:
    """Fail when the title export holds a key twice."""
    dup = details.groupBy(key).count().where(F.col("count") > 1).limit(3).collect()
    if dup:
        raise KeyViolationError(f"{key} repeats in details: {', '.join(str(r[key]) for r in dup)}")


def catalog_upsert(details: DataFrame, changes: DataFrame, key: str = "mal_id", check_keys: bool = True) -> DataFrame:
    """Apply the change feed: the latest change per title wins, deletes remove the
    title, upserts replace or add the full row, untouched titles stay as they are.

    One full outer join on the key between the export and the per-title winners;
    the result depends only on the set of changes, not on their arrival order, so
    rerunning it applies nothing twice."""
    if check_keys:
        assert_unique_titles(details, key)
    winners = latest_changes(changes, key)
    d = details.select(key, *DETAIL_VALUE_COLUMNS).withColumn("__in_details", F.lit(True))
    joined = d.alias("d").join(winners.alias("w"), key, "full_outer")
    changed = F.col("w.op").isNotNull()
    keep = F.when(changed, F.col("w.op") == F.lit("upsert")).otherwise(F.col("d.__in_details").isNotNull())
    values = [F.when(changed, F.col(f"w.{c}")).otherwise(F.col(f"d.{c}")).alias(c) for c in DETAIL_VALUE_COLUMNS]
    return joined.where(keep).select(F.col(key), *values)


def counted_changes(changes: DataFrame, key: str = "mal_id") -> DataFrame:
    """One change per title and moment: that with the largest change_id. Copies of a change vanish."""
    best = F.max(F.struct("change_id", "op", *DETAIL_VALUE_COLUMNS)).alias("w")
    return changes.groupBy(key, "changed_at").agg(best).select(key, "changed_at", "w.*")


def catalog_history(details: DataFrame, changes: DataFrame, key: str = "mal_id", check_keys: bool = True) -> DataFrame:
    """Every version of every title with the time span in which it was valid.

    The export's row is the first version (``valid_from`` NULL), each upsert the next; a
    version ends at the title's next change, and a delete only ends one. A title's changes are
    paired with their successors by times alone, a title with very many of them over several
    tasks; the texts only move to meet their end."""
    if check_keys:
        assert_unique_titles(details, key)
    counted = counted_changes(changes, key)
    # The successor is the predecessor in reverse order.
    moments = changes.select(key, "changed_at").distinct().withColumn("back", -F.unix_micros("changed_at"))
    ends = with_previous(moments, [key], ["back"], ["changed_at"], prefix="next_")
    first = changes.groupBy(key).agg(F.min("changed_at").alias("valid_to"))
    columns = [key, "valid_from", "valid_to", "change_id", *DETAIL_VALUE_COLUMNS]
    exported = details.join(first, key, "left").withColumns(
        {"valid_from": F.lit(None).cast("timestamp"), "change_id": F.lit(None).cast("long")}
    )
    later = counted.where(F.col("op") == "upsert").join(
        ends.select(key, "changed_at", F.col("next_changed_at").alias("valid_to")), [key, "changed_at"]
    )
    return exported.select(columns).unionByName(later.withColumnRenamed("changed_at", "valid_from").select(columns))


def as_of_versions(events: DataFrame, changes: DataFrame, details: DataFrame, key: str = "mal_id") -> DataFrame:
    """``events`` with the title's version at each event's time: ``in_catalog`` and ``change_id``
    (NULL for the export's row, and when the title was not in the catalog).

    Events and changes are put in one order of title and time, and each event takes the latest
    change before it, so a popular title's events are spread over several tasks."""
    start = F.lit("0001-01-01 00:00:00").cast("timestamp")
    marks = counted_changes(changes, key).select(key, F.col("changed_at").alias("event_time"), (F.col("op") == "upsert").alias("live"), "change_id")
    exported = details.select(key, start.alias("event_time"), F.lit(True).alias("live"), F.lit(None).cast("long").alias("change_id"))
    marks = exported.unionByName(marks).select(key, "event_time", F.lit(-1).cast("long").alias("event_id"), F.struct("live", "change_id").alias("mark"))
    rows = marks.unionByName(events.select(key, "event_time", "event_id"), allowMissingColumns=True)
    # A change at the very time of an event counts, so changes come first.
    rows = rows.withColumn("turn", (F.col("mark").isNull()).cast("int"))
    filled = fill_forward(rows, [key], ["event_time", "turn", "event_id"], "mark", "version").where("turn = 1")
    live = F.coalesce(F.col("version.live"), F.lit(False))
    versions = filled.select("event_id", live.alias("in_catalog"), F.when(live, F.col("version.change_id")).alias("change_id"))
    return events.join(versions, "event_id")
