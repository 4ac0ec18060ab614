"""Readers for the raw tables: declared schemas, up-front checks, Parquet or CSV."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StringType, StructField, StructType

from kinoscope.functions import parse_number, trim_ws
from kinoscope.sources.schemas import REQUIRED_COLUMNS, SCHEMAS


class MissingInputError(FileNotFoundError):
    """Raised when input tables are absent; names every missing one."""


class MissingColumnError(ValueError):
    """Raised when an input table lacks a required column."""


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of a table under a data folder: ``<root>/<name>.<fmt>``."""
    return f"{root.rstrip('/')}/{name}.{fmt}"


def _open(spark: SparkSession, path: str, fmt: str, multi_line: bool = True) -> DataFrame:
    if fmt == "parquet":
        return spark.read.parquet(path)
    if fmt == "csv":
        # Every column is read as text by header name; casts happen in conform().
        return (
            spark.read.option("header", True)
            .option("multiLine", multi_line)
            .option("escape", '"')
            .option("inferSchema", False)
            .csv(path)
        )
    raise ValueError(f"unsupported format: {fmt}")


def _as_type(df: DataFrame, field: StructField) -> Column:
    """A column in its declared type. Text that is not plainly a number, such as ``N/A``,
    ``1,000`` or ``12d``, becomes NULL in a numeric column."""
    col = F.col(f"`{field.name}`")
    if not isinstance(df.schema[field.name].dataType, StringType) or isinstance(field.dataType, StringType):
        return col.cast(field.dataType)
    if isinstance(field.dataType, IntegralType):
        # Directly, where possible: a double would round ids of more than 15 digits.
        exact = F.when(trim_ws(col).rlike("^[+-]?[0-9]+$"), trim_ws(col).try_cast(field.dataType))
        number = parse_number(col)
        return F.coalesce(exact, F.when(number == F.floor(number), number.try_cast(field.dataType)))
    if isinstance(field.dataType, NumericType):
        return parse_number(col).cast(field.dataType)
    return col.try_cast(field.dataType)


def _column_gaps(df: DataFrame, required: Sequence[str], name: str) -> str | None:
    missing = [c for c in required if c not in df.columns]
    return f"table {name} lacks required column(s): {', '.join(missing)}" if missing else None


def conform(df: DataFrame, schema: StructType, required: Sequence[str], name: str) -> DataFrame:
    """Project a raw read onto a declared schema.

    Required columns must exist; other declared columns that are absent become NULL,
    columns not declared pass through unchanged after the declared ones."""
    if gaps := _column_gaps(df, required, name):
        raise MissingColumnError(gaps)
    present = set(df.columns)
    declared = []
    for field in schema.fields:
        if field.name in present:
            declared.append(_as_type(df, field).alias(field.name))
        else:
            declared.append(F.lit(None).cast(field.dataType).alias(field.name))
    extra = [F.col(f"`{c}`") for c in df.columns if c not in {f.name for f in schema.fields}]
    return df.select(*declared, *extra)


def read_tables(
    spark: SparkSession, root: str, names: Iterable[str], fmt: str = "parquet", multi_line: bool = True
) -> dict[str, DataFrame]:
    """Read several raw tables with their declared schemas.

    Fails before any work if an input or a required column is absent; the error names
    every gap of every table.

    ``<name>.csv`` may be one headed export or a folder of them. In quoted fields, commas,
    doubled quotes, backslashes and line breaks survive. Since a quoted field may hold a
    line break, one task reads each file whole: deliver a large export as many files, or
    pass ``multi_line=False`` if no field has line breaks, so that Spark can split files."""
    names = list(names)
    raw: dict[str, DataFrame] = {}
    absent = []
    for name in names:
        path = table_path(root, name, fmt)
        try:
            raw[name] = _open(spark, path, fmt, multi_line)
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                absent.append(path)
            else:
                raise
    gaps = [g for name, df in raw.items() if (g := _column_gaps(df, REQUIRED_COLUMNS[name], name))]
    if absent:
        raise MissingInputError("; ".join([f"missing input table(s): {', '.join(absent)}", *gaps]))
    if gaps:
        raise MissingColumnError("; ".join(gaps))
    return {name: conform(raw[name], SCHEMAS[name], REQUIRED_COLUMNS[name], name) for name in names}


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw table with its declared schema."""
    return read_tables(spark, root, [name], fmt)[name]
