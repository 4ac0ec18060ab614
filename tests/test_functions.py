"""Column expressions on small hand-built rows, including odd values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kinoscope.functions import (
    age_years,
    categorize_binge,
    categorize_era,
    encode_source,
    first_item,
    lookup_duration,
    matches_pattern,
    membership_flag,
    parse_list_column,
    parse_number,
    parse_year,
    resolve_year,
    safe_ratio,
    watch_hours,
)


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_number(spark):
    values = ["12", "12.0", " 12 ", "1e3", ".5", "-3", "1,000", "twelve", "12d", "0x1p3", "NaN", "", "?", None, "\t7　"]
    got = one_col(spark, values, parse_number)
    assert got == [12.0, 12.0, 12.0, 1000.0, 0.5, -3.0, None, None, None, None, None, None, None, None, 7.0]


def test_parse_year(spark):
    values = [
        "2001-01-01",
        "2000-12-31T23:00:00-05:00",
        "1999-02-30",
        "2000-02-29",
        "1900-02-29",
        "Apr 3, 2005",
        "2005",
        "2005-04",
        "2005-13",
        " 2010-05-06 10:00 ",
        "not available",
        None,
    ]
    got = one_col(spark, values, parse_year)
    assert got == [2001.0, 2000.0, None, 2000.0, None, None, 2005.0, 2005.0, None, 2010.0, None, None]


def test_resolve_year_prefers_explicit_year(spark):
    df = spark.createDataFrame([(1998.0, "2001-01-01"), (None, "2000-12-31T23:00:00-05:00"), (None, "1999-02-30")], "y double, d string")
    got = [r[0] for r in df.select(resolve_year(F.col("y"), F.col("d"))).collect()]
    assert got == [1998.0, 2000.0, None]


@pytest.mark.parametrize(
    "text, items",
    [
        (None, []),
        ("", []),
        ("   ", []),
        ("[]", []),
        ("['A', ' B ', '']", ["A", "B"]),
        ("[\"It's\", 'x, y']", ["It's", "x, y"]),
        ("A, ,B", ["A", "B"]),
        ("[A, B]", ["[A", "B]"]),
        ("['A', 'A']", ["A", "A"]),
        ("[1, 2]", ["1", "2"]),
        ("['Comedy',]", ["Comedy"]),
        ("Comedy, ,Slice of Life ", ["Comedy", "Slice of Life"]),
        ("[　'Drama'\t]", ["[　'Drama'\t]"]),
        ("[' Drama ']", ["Drama"]),
    ],
)
def test_parse_list_column(spark, text, items):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(parse_list_column(F.col("v"))).first()[0] == items


def test_parse_list_column_accepts_arrays(spark):
    df = spark.createDataFrame([([" A ", "", "B"],), (None,)], "v array<string>")
    got = [r[0] for r in df.select(parse_list_column(F.col("v"), df.schema["v"].dataType)).collect()]
    assert got == [["A", "B"], []]


def test_safe_ratio(spark):
    rows = [(1.0, 4.0), (0.0, 4.0), (1.0, 0.0), (0.0, 0.0), (None, 4.0), (float("inf"), 4.0), (4.0, float("inf"))]
    df = spark.createDataFrame(rows, "a double, b double")
    got = [r[0] for r in df.select(safe_ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [0.25, 0.0, None, None, None, None, 0.0]


def test_categorize_era(spark):
    got = one_col(spark, [1999.0, 2000.0, 2010.0, 2011.0, 2020.0, 2021.0, None], categorize_era, "double")
    assert got == [
        "Classic (Pre-2000)",
        "Golden Age (2000-2010)",
        "Golden Age (2000-2010)",
        "Modern (2011-2020)",
        "Modern (2011-2020)",
        "Current (2021+)",
        "Unknown",
    ]


def test_age_years(spark):
    assert one_col(spark, [2025.0, 2026.0, 2027.0, None], age_years, "double") == [1.0, None, None, None]


def test_encode_source(spark):
    got = one_col(spark, ["Visual novel", "Picture book", "Card game", "Radio", "Unknown", None, "Original", "Web manga"], encode_source)
    assert got == ["Printed Text", "Printed Text", "Digital/Game", "Other Media", "Other", "Unknown", "Original", "Printed Text"]


def test_studio_helpers(spark):
    df = spark.createDataFrame([(["X", "BONES"],), (["Bones Inc"],), ([],)], "s array<string>")
    got = df.select(first_item(F.col("s")), membership_flag(F.col("s"))).collect()
    assert [tuple(r) for r in got] == [("X", 1), ("Bones Inc", 0), ("Unknown", 0)]


def test_watch_time(spark):
    df = spark.createDataFrame([(5.0, "TV"), (12.0, "OVA"), (5.0, "tv"), (5.0, None), (None, "TV")], "e double, t string")
    got = [r[0] for r in df.select(watch_hours(F.col("e"), lookup_duration(F.col("t")))).collect()]
    assert got == [2.0, 5.0, 2.0, 2.0, None]


def test_categorize_binge(spark):
    got = one_col(spark, [None, 0.0, -1.0, 2.0, 5.0, 13.0, 50.0, 50.01], categorize_binge, "double")
    assert got == [
        "Unknown",
        "Unknown",
        "Unknown",
        "Quick Watch (< 2h)",
        "Weekend Watch (2-5h)",
        "Week Binge (5-13h)",
        "Standard Series (13-50h)",
        "Long Commitment (50+ h)",
    ]


def test_title_search_pattern(spark):
    got = one_col(spark, ["ABC", "ÉCOLE de nuit", None, "xyz"], lambda c: matches_pattern(c, "a.c"))
    assert got == [True, False, False, False]
    assert one_col(spark, ["ÉCOLE"], lambda c: matches_pattern(c, "école")) == [True]
    assert one_col(spark, ["a.c", "abc"], lambda c: matches_pattern(c, "a.c", literal=True)) == [True, False]
