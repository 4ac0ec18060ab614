"""Date helpers: the year of a date string, and the resolved release year."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kinoscope.functions.text import trim_ws

# yyyy, yyyy-mm or yyyy-mm-dd, optionally followed by 'T' or a space and a time
# with an optional UTC offset.
DATE_PREFIX_PATTERN = (
    r"^([0-9]{4})(?:-([0-9]{2})(?:-([0-9]{2}))?)?"
    r"(?:[T ][0-9]{2}(?::[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)?)?$"
)


def parse_year(col: Column) -> Column:
    """Year of a date string as written (never shifted by an offset), as a double.

    NULL unless the trimmed text is a valid calendar date in one of the accepted
    forms; impossible dates such as 1999-02-30 give NULL. One match test and one
    rewrite to yyyy-mm-dd (missing month or day become 01), then a strict parse."""
    text = trim_ws(col)
    ymd = F.regexp_replace(F.regexp_replace(text, DATE_PREFIX_PATTERN, "$1-$2-$3"), "-(?=-|$)", "-01")
    return F.when(text.rlike(DATE_PREFIX_PATTERN), F.year(F.try_to_date(ymd, "yyyy-MM-dd")).cast("double"))


def resolve_year(year: Column, start_date: Column) -> Column:
    """The explicit year when present, else the year of the start date."""
    return F.coalesce(year, parse_year(start_date))
