"""Cleaned inputs shared by the queries, each a lazy DataFrame over the extract tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from classlens.config import EDITION_2024, EDITION_2025
from classlens.operators.cleaning import align_registry, correct_isbns, decode_enrolment
from classlens.sources.tables import Tables

REPORT_YEAR = EDITION_2024.year
NEXT_YEAR = EDITION_2025.year


def corrected_adoptions(t: Tables) -> DataFrame:
    """All adoption rows with known ISBN errors corrected."""
    return correct_isbns(t.book_adoptions, t.isbn_fixes)


def edition_registry(t: Tables, year: int = REPORT_YEAR) -> DataFrame:
    """The aligned registry an edition loads (all its school years)."""
    edition = EDITION_2024 if year == EDITION_2024.year else EDITION_2025
    sectors = None if edition is EDITION_2024 else edition.sectors
    return align_registry(t.school_registry, t.source_files, year, sectors)


def decoded_enrolment(t: Tables) -> DataFrame:
    """All enrolment rows with counts decoded and censoring flagged."""
    return decode_enrolment(t.enrolment_counts)
