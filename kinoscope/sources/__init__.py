"""Input tables: declared schemas and checked readers."""

from kinoscope.sources.schemas import REQUIRED_COLUMNS, SCHEMAS
from kinoscope.sources.tables import (
    MissingColumnError,
    MissingInputError,
    conform,
    read_table,
    read_tables,
    table_path,
)

__all__ = [
    "REQUIRED_COLUMNS",
    "SCHEMAS",
    "MissingColumnError",
    "MissingInputError",
    "conform",
    "read_table",
    "read_tables",
    "table_path",
]
