"""Declared schemas of the raw input tables, as exports and feeds deliver them."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


_DETAIL_FIELDS = (
    ("title", StringType()),
    ("type", StringType()),
    ("source", StringType()),
    ("start_date", StringType()),
    ("year", StringType()),
    ("score", DoubleType()),
    ("scored_by", DoubleType()),
    ("rank", DoubleType()),
    ("popularity", DoubleType()),
    ("members", DoubleType()),
    ("favorites", DoubleType()),
    ("episodes", StringType()),
    ("genres", StringType()),
    ("studios", StringType()),
    ("themes", StringType()),
    ("synopsis", StringType()),
)

DETAILS = _schema(("mal_id", LongType()), *_DETAIL_FIELDS)

STATS = _schema(
    ("mal_id", LongType()),
    ("watching", DoubleType()),
    ("completed", DoubleType()),
    ("on_hold", DoubleType()),
    ("dropped", DoubleType()),
    ("plan_to_watch", DoubleType()),
    ("total", DoubleType()),
)

LIST_EVENTS = _schema(
    ("event_id", LongType()),
    ("user_id", LongType()),
    ("mal_id", LongType()),
    ("status", StringType()),
    ("user_score", IntegerType()),
    ("episodes_seen", IntegerType()),
    ("is_favorite", BooleanType()),
    ("event_time", TimestampType()),
    ("ingest_time", TimestampType()),
    ("platform", StringType()),
)

DETAIL_CHANGES = _schema(
    ("change_id", LongType()),
    ("mal_id", LongType()),
    ("op", StringType()),
    ("changed_at", TimestampType()),
    *_DETAIL_FIELDS,
)

USER_LISTS = _schema(
    ("entry_id", LongType()),
    ("user_id", LongType()),
    ("mal_id", LongType()),
    ("status", StringType()),
    ("user_score", IntegerType()),
    ("is_favorite", BooleanType()),
    ("added_at", TimestampType()),
)

SCHEMAS = {
    "user_lists": USER_LISTS,
    "details": DETAILS,
    "stats": STATS,
    "list_events": LIST_EVENTS,
    "detail_changes": DETAIL_CHANGES,
}

# Columns that a feature or filter reads; others may be absent and read as NULL.
REQUIRED_COLUMNS = {
    "user_lists": ("entry_id", "user_id", "mal_id", "added_at"),
    "details": tuple(f.name for f in DETAILS.fields if f.name not in ("synopsis", "rank")),
    "stats": tuple(STATS.fieldNames()),
    "list_events": ("event_id", "user_id", "mal_id", "status", "event_time", "ingest_time"),
    "detail_changes": ("change_id", "mal_id", "op", "changed_at"),
}
