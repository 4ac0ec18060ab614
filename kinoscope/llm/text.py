"""Shared text conventions: a word is a run of characters other than ASCII white space.

White space is the blank and U+0009 to U+000D, so ``bytes.split()`` and the column
expressions below cut a text at the same places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kinoscope.session import find_package

WHITE_SPACE = " \t\n\x0b\f\r"


def words(text: Column) -> Column:
    """The words of a text, in order; NULL and empty texts have none.

    All white space becomes blanks first: splitting at one plain character is faster than
    at a pattern."""
    text = F.coalesce(text, F.lit(""))
    for c in WHITE_SPACE[1:]:
        text = F.replace(text, F.lit(c), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a data folder."""
    find_package(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return read_table(spark, root, "documents")
