"""Column expressions: each takes and returns a Spark Column, so it runs inside whole-stage codegen."""

from kinoscope.functions.categories import (
    age_years,
    categorize_binge,
    categorize_era,
    encode_source,
    first_item,
    label_position,
    list_length,
    lookup_duration,
    membership_flag,
    watch_hours,
)
from kinoscope.functions.dates import parse_year, resolve_year
from kinoscope.functions.lists import parse_list_column
from kinoscope.functions.numeric import finite, parse_number, safe_ratio, to_clean_double
from kinoscope.functions.text import fill_label, matches_pattern, null_if_token, trim_ws

__all__ = [
    "age_years",
    "categorize_binge",
    "categorize_era",
    "encode_source",
    "fill_label",
    "finite",
    "first_item",
    "label_position",
    "list_length",
    "lookup_duration",
    "matches_pattern",
    "membership_flag",
    "null_if_token",
    "parse_list_column",
    "parse_number",
    "parse_year",
    "resolve_year",
    "safe_ratio",
    "to_clean_double",
    "trim_ws",
    "watch_hours",
]
