"""String column helpers: missing-token handling, Unicode trimming and title search."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinoscope.presets import MISSING_TOKENS

# White space removed from both ends of text: the ASCII controls tab, line feed,
# vertical tab, form feed and carriage return, next-line (U+0085), and every Unicode
# space separator (U+0020, U+00A0, U+1680, U+2000-U+200A, U+202F, U+205F, U+3000)
# plus the line and paragraph separators (U+2028, U+2029).
WHITESPACE_CHARS = "".join(
    map(chr, [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
# The same set as a Java regular-expression class.
WHITESPACE_CLASS = r"[\s\x0b\x85\p{Z}]"


def trim_ws(col: Column) -> Column:
    """Strip leading and trailing white space, Unicode spaces and tabs included.

    A character-set trim, not a regular expression, so it stays cheap in codegen."""
    return F.btrim(col, F.lit(WHITESPACE_CHARS))


def null_if_token(col: Column, tokens: Iterable[str] = MISSING_TOKENS) -> Column:
    """NULL when the text equals one of the missing-value tokens exactly, else the text."""
    return F.when(~col.isin(list(tokens)), col)


def fill_label(col: Column, label: str = "Unknown") -> Column:
    """Replace a missing category with a label."""
    return F.coalesce(col, F.lit(label))


def matches_pattern(col: Column, pattern: str, literal: bool = False) -> Column:
    """True where the text contains a match of a Java regular expression, ignoring case
    for all Unicode letters; NULL text never matches. With ``literal`` the pattern is
    taken as plain text."""
    if literal:
        pattern = r"\Q" + pattern.replace(r"\E", r"\E\\E\Q") + r"\E"
    return F.coalesce(col.rlike("(?iU)" + pattern), F.lit(False))
