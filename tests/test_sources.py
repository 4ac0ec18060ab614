"""Readers: declared schemas, checks before any work, CSV with awkward text."""

from __future__ import annotations

import csv
from pathlib import Path

import pytest

from kinoscope.operators.joins import KeyViolationError
from kinoscope.plans import catalog_jobs
from kinoscope.sources import MissingColumnError, MissingInputError, read_table, read_tables
from kinoscope.sources.schemas import SCHEMAS

# Made-up titles for the test: a comma, doubled quotes, line breaks, backslashes, blanks and odd numbers.
TITLES = [
    {"mal_id": "1", "title": "Hello, world", "type": "TV", "score": "7.5", "genres": "['A', 'B']", "year": "2005.0"},
    {"mal_id": "2", "title": 'Say "hi"', "type": "N/A", "score": "7,5", "genres": "A, B", "year": "?"},
    {"mal_id": "3", "title": "two\nlines\r\nand\rthree", "type": "Movie", "score": "NaN", "genres": "", "members": "1,000"},
    {"mal_id": "4", "title": " \tpadded\\ ", "type": "Movie ", "score": "12d", "genres": "[]", "episodes": "1,100"},
]
COUNTS = [{"mal_id": "1", "completed": "5", "total": "10"}, {"mal_id": "4", "completed": "", "total": "?"}]


def write_csv(folder: str, name: str, rows: list[dict], without: tuple[str, ...] = ()) -> None:
    """An export with its columns in another order than declared."""
    columns = [c for c in reversed(SCHEMAS[name].fieldNames()) if c not in without]
    with open(f"{folder}/{name}.csv", "w", encoding="utf-8", newline="") as fh:
        out = csv.DictWriter(fh, columns, restval="N/A", extrasaction="ignore", lineterminator="\n")
        out.writeheader()
        out.writerows(rows)


def test_missing_inputs_are_all_named(spark, scratch):
    with pytest.raises(MissingInputError) as err:
        read_tables(spark, scratch, ["details", "stats"])
    assert "details" in str(err.value) and "stats" in str(err.value)


def test_missing_required_column(spark, scratch):
    spark.createDataFrame([(1,)], "x long").write.parquet(f"{scratch}/details.parquet")
    with pytest.raises(MissingColumnError):
        read_tables(spark, scratch, ["details"])


def test_gaps_of_all_tables_are_named_at_once(spark, scratch):
    write_csv(scratch, "details", TITLES, without=("score", "genres"))
    with pytest.raises(MissingInputError) as err:
        catalog_jobs.csv_catalog_load(spark, scratch)
    assert all(word in str(err.value) for word in ("stats.csv", "score", "genres"))
    write_csv(scratch, "stats", COUNTS, without=("total",))
    with pytest.raises(MissingColumnError) as err:
        catalog_jobs.csv_catalog_load(spark, scratch)
    assert all(word in str(err.value) for word in ("score", "genres", "total"))


def test_csv_keeps_text_and_invents_no_numbers(spark, scratch):
    write_csv(scratch, "details", TITLES)
    write_csv(scratch, "stats", COUNTS)
    rows = {r["mal_id"]: r for r in catalog_jobs.csv_catalog_load(spark, scratch).collect()}
    assert [rows[int(t["mal_id"])]["title"] for t in TITLES] == [t["title"] for t in TITLES]
    assert [rows[i]["score"] for i in (1, 2, 3, 4)] == [7.5, None, None, None]
    assert rows[1]["genres_list"] == rows[2]["genres_list"] == ["A", "B"] and rows[3]["genres_list"] == []
    assert rows[2]["type"] is None and rows[4]["type"] == "Movie "
    assert rows[3]["members"] is None and rows[4]["episodes"] is None and rows[1]["year_clean"] == 2005
    assert rows[1]["Completion_Ratio"] == 0.5 and rows[4]["total"] is None and rows[2]["total"] is None


def test_csv_with_a_repeated_key_fails(spark, scratch):
    write_csv(scratch, "details", TITLES)
    write_csv(scratch, "stats", COUNTS + COUNTS[:1])
    with pytest.raises(KeyViolationError, match="stats:1"):
        catalog_jobs.csv_catalog_load(spark, scratch)


def test_a_folder_of_exports_is_one_table(spark, scratch):
    folder = Path(scratch) / "stats.csv"
    folder.mkdir()
    for n in range(3):
        write_csv(str(folder), "stats", [{"mal_id": str(n), "total": str(n)}])
        (folder / "stats.csv").rename(folder / f"part-{n}.csv")
    assert sorted(r["mal_id"] for r in read_table(spark, scratch, "stats", "csv").collect()) == [0, 1, 2]
