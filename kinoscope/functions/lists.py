"""List-valued text: turn list literals or comma-separated text into arrays of items."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from kinoscope.functions.text import trim_ws

# One item of a list literal: a single- or double-quoted string, in which a backslash may
# precede a quote or another backslash, or an integer without leading zeros. Repeats are
# possessive (``+`` at the end): the matcher keeps no way back, so its stack does not grow.
_IN_QUOTES = r"""(?:[^{q}\\\r\n]++|\\['"\\])*+"""
LIST_ITEM_PATTERN = (
    "'" + _IN_QUOTES.format(q="'") + "'|" + '"' + _IN_QUOTES.format(q='"') + '"' + r"|[+-]?(?:0|[1-9][0-9]*)"
)
# A whole bracketed literal of such items, comma separated, with an optional trailing comma.
_GAP = r"[ \t\n\x0B\f\r]*"
LIST_LITERAL_PATTERN = (
    rf"^\[{_GAP}(?:(?:{LIST_ITEM_PATTERN})(?:{_GAP},{_GAP}(?:{LIST_ITEM_PATTERN}))*+{_GAP},?)?{_GAP}\]$"
)


def _literal_item_text(item: Column) -> Column:
    """Text of one literal item: a quoted string without its quotes, or an integer as printed."""
    quoted = item.startswith("'") | item.startswith('"')
    integer = F.regexp_replace(item, r"^\+", "")
    integer = F.when(integer == "-0", F.lit("0")).otherwise(integer)
    text = F.regexp_replace(item.substr(F.lit(2), F.length(item) - 2), r"""\\(['"\\])""", "$1")
    return F.when(quoted, text).otherwise(integer)


def parse_list_column(col: Column, data_type: DataType | None = None) -> Column:
    """Normalise list text into an array of trimmed, non-empty items; never NULL.

    NULL or blank text gives an empty array. A bracketed literal of quoted strings
    or integers gives its items; any other text is split on commas. Items keep
    their order and repeats. Array input skips the parsing."""
    if isinstance(data_type, ArrayType):
        items = F.transform(col, lambda x: trim_ws(x.cast("string")))
        return F.coalesce(F.filter(items, lambda x: x != ""), F.array().cast("array<string>"))
    text = trim_ws(col)
    literal_items = F.transform(F.regexp_extract_all(text, F.lit(LIST_ITEM_PATTERN), 0), _literal_item_text)
    raw = (
        F.when(text.isNull() | (text == ""), F.array().cast("array<string>"))
        .when(text.rlike(LIST_LITERAL_PATTERN), literal_items)
        .otherwise(F.split(text, ","))
    )
    return F.filter(F.transform(raw, trim_ws), lambda x: x != "")
