"""Reference SQL (DuckDB dialect) that states the result of queries whose output is exact.

Each ``sql/<query>.sql`` file holds the query body; files that start with
``-- uses: catalog`` are prefixed with the shared common-table expressions of
``sql/catalog_prefix.sql`` (the enriched catalog and the default view), written
once so every query states the same cleaning rules; such a body is a final
SELECT, optionally preceded by further CTEs that start with a comma.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
PREFIX_MARK = "-- uses: catalog"


def _prefix() -> str:
    return (SQL_DIR / "catalog_prefix.sql").read_text()


def query_sql(name: str) -> str:
    """The complete SQL text of one query."""
    body = (SQL_DIR / f"{name}.sql").read_text()
    if body.startswith(PREFIX_MARK):
        return _prefix().rstrip() + "\n" + body[len(PREFIX_MARK):].lstrip("\n")
    return body


def reference_sql() -> dict[str, str]:
    """All reference queries by name."""
    return {p.stem: query_sql(p.stem) for p in sorted(SQL_DIR.glob("*.sql")) if p.stem != "catalog_prefix"}
