"""Helpers for comparing query results."""

from __future__ import annotations

from collections import Counter

import duckdb

TABLES = [
    "school_registry", "book_adoptions", "enrolment_counts", "source_files", "tracked_books",
    "isbn_fixes", "kept_subjects", "grade_enrolment",
]


def normalise(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def bag(rows) -> Counter:
    """Rows as a multiset of normalised tuples."""
    return Counter(tuple(normalise(v) for v in r) for r in rows)


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per extract table of ``data_dir``."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con
