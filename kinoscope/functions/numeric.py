"""Numeric column helpers: strict number parsing and division that never raises."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from kinoscope.functions.text import trim_ws

# A number as text: optional sign, digits with optional fraction (or a fraction
# alone) and an optional exponent. Thousands separators, hex and type suffixes fail.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def finite(col: Column) -> Column:
    """The value when it is a finite number; NULL for NaN, infinities and NULL."""
    return F.when(F.abs(col) < F.lit(float("inf")), col)


def parse_number(col: Column) -> Column:
    """Parse trimmed text as a double; anything that is not plainly a number is NULL."""
    text = trim_ws(col)
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def to_clean_double(col: Column, data_type: DataType) -> Column:
    """Clean number of a column of any type: text is parsed, numbers lose NaN and infinities."""
    if isinstance(data_type, StringType):
        return parse_number(col)
    if isinstance(data_type, NumericType):
        return finite(col.cast("double"))
    return parse_number(col.cast("string"))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL for a zero denominator, a missing operand or a
    non-finite result. Not clamped."""
    return finite(F.try_divide(numerator.cast("double"), denominator.cast("double")))
