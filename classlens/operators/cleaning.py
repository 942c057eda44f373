"""Cleaning steps: aligning registry layouts, ISBN corrections, subject selection and the
decoding, validation and restatement merge of enrolment counts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classlens.config import (
    ADOPTION_COLUMNS,
    DATASET_REGISTRY,
    ENROLMENT_COLUMNS,
    OPTIONAL_REGISTRY_COLUMNS,
    PRIVATE_INSTITUTE_PLACEHOLDER,
    PRIVATE_SECTOR,
    REGISTRY_COLUMNS,
)
from classlens.functions.counts import (
    censoring_flag,
    decoded_participants,
    decoded_students,
    is_count_text,
    is_digits,
    digits_value,
)


def edition_files(
    source_files: DataFrame,
    edition: int,
    dataset: str,
    sectors: Iterable[str] | None = None,
) -> DataFrame:
    """The listed files of one dataset loaded by an edition, optionally of some sectors."""
    files = source_files.where((F.col("edition") == edition) & (F.col("dataset") == dataset))
    if sectors is not None:
        files = files.where(F.col("sector").isin(list(sectors)))
    return files.select("source_file", "sector", "school_year", "published_at")


def align_registry(
    raw_registry: DataFrame,
    source_files: DataFrame,
    edition: int,
    sectors: Iterable[str] | None = None,
    keep_source_file: bool = False,
) -> DataFrame:
    """Align registry extracts of one edition into the 16-column registry.

    Rows of the edition's files are kept one for one, copies included. The file's sector is
    attached, private-school files get the institute placeholder, and the optional layout
    columns and load columns are dropped. Text is copied unchanged.
    """
    files = edition_files(source_files, edition, DATASET_REGISTRY, sectors)
    rows = raw_registry.drop(*OPTIONAL_REGISTRY_COLUMNS, "sector").join(
        files.select("source_file", "sector"), "source_file", "inner"
    )
    rows = rows.withColumn(
        "institute_code",
        F.when(F.col("sector") == PRIVATE_SECTOR, F.lit(PRIVATE_INSTITUTE_PLACEHOLDER)).otherwise(
            F.col("institute_code")
        ),
    )
    columns = REGISTRY_COLUMNS + (["source_file"] if keep_source_file else [])
    return rows.select(*columns)


def correct_isbns(adoptions: DataFrame, isbn_fixes: DataFrame) -> DataFrame:
    """Replace known wrong ISBNs of an edition by the right ones; nothing else changes.

    Fixes equal in (edition, wrong ISBN) are copies, so they are deduplicated before the
    join and the row count is kept. Applying the step twice gives the same rows.
    """
    fixes = (
        isbn_fixes.select(
            F.col("edition").alias("_fix_edition"),
            F.col("wrong_isbn").alias("_wrong_isbn"),
            F.col("right_isbn").alias("_right_isbn"),
        ).dropDuplicates(["_fix_edition", "_wrong_isbn"])
    )
    joined = adoptions.join(
        fixes,
        (adoptions["edition"] == fixes["_fix_edition"]) & (adoptions["isbn"] == fixes["_wrong_isbn"]),
        "left",
    )
    return joined.withColumn("isbn", F.coalesce(F.col("_right_isbn"), F.col("isbn"))).select(
        *adoptions.columns
    )


def keep_subjects(adoptions: DataFrame, kept_subjects: DataFrame) -> DataFrame:
    """Keep adoption rows whose subject is a kept label of their edition, or NULL.

    Labels compare as exact text, trailing spaces included; empty text is not NULL.
    """
    kept = (
        kept_subjects.select(
            F.col("edition").alias("_kept_edition"),
            F.col("subject").alias("_kept_subject"),
            F.lit(True).alias("_kept"),
        ).distinct()
    )
    # One pass over the adoptions: kept labels are distinct, so the left join adds no rows.
    joined = adoptions.join(
        kept,
        (adoptions["edition"] == kept["_kept_edition"])
        & (adoptions["subject"] == kept["_kept_subject"]),
        "left",
    )
    return joined.where(F.col("_kept").isNotNull() | F.col("subject").isNull()).select(
        *adoptions.columns
    )


def filter_isbns(adoptions: DataFrame, tracked_books: DataFrame, edition: int) -> DataFrame:
    """Adoption rows of one edition whose ISBN is a tracked ISBN of that edition."""
    tracked = tracked_books.where(F.col("edition") == edition).select("isbn")
    rows = adoptions.where(F.col("edition") == edition)
    return rows.join(tracked, "isbn", "left_semi").select(*adoptions.columns)


def corrected_tracked_rows(
    adoptions: DataFrame, tracked_books: DataFrame, isbn_fixes: DataFrame, edition: int
) -> DataFrame:
    """Corrected adoption rows of an edition whose (corrected) ISBN is tracked."""
    rows = adoptions.where(F.col("edition") == edition)
    return filter_isbns(correct_isbns(rows, isbn_fixes), tracked_books, edition)


def decode_enrolment(enrolment_counts: DataFrame) -> DataFrame:
    """Decode raw enrolment counts into numbers with a quality flag; no row is dropped."""
    s, p = F.col("students"), F.col("participants")
    return enrolment_counts.select(
        F.col("school_year"),
        F.col("school_code"),
        decoded_students(s).alias("students"),
        decoded_participants(s, p).alias("participants"),
        censoring_flag(s, p).alias("quality_flag"),
        F.col("source_file"),
    ).select(*ENROLMENT_COLUMNS)


def validate_enrolment(enrolment_counts: DataFrame) -> DataFrame:
    """Rows whose raw counts cannot be decoded or contradict each other, with a reason.

    The first failing check names the row: an invalid students text, an invalid participants
    text, or more participants than students (both plain digits).
    """
    s, p = F.col("students"), F.col("participants")
    reason = (
        F.when(~is_count_text(s), F.lit("BAD_STUDENTS"))
        .when(~is_count_text(p), F.lit("BAD_PARTICIPANTS"))
        .when(
            is_digits(s) & is_digits(p) & (digits_value(p) > digits_value(s)),
            F.lit("PARTICIPANTS_GT_STUDENTS"),
        )
    )
    return (
        enrolment_counts.select(
            "school_year", "school_code", "students", "participants", "source_file",
            reason.alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def latest_revisions(enrolment_rows: DataFrame) -> DataFrame:
    """Per school and year, the rows of the latest publication; exact copies collapse.

    Restated files published later replace earlier ones. The latest publication per key is
    a map-side combined maximum; rows are kept by a semi join on (year, school, time), which
    adaptive execution can split for a key holding many rows. The result does not depend on
    the order in which rows arrive, so merging again gives the same rows.
    """
    cols = ["school_year", "school_code", "students", "participants", "source_file", "published_at"]
    rows = enrolment_rows.select(*cols)
    latest = rows.groupBy("school_year", "school_code").agg(
        F.max("published_at").alias("published_at")
    )
    return rows.join(
        latest, ["school_year", "school_code", "published_at"], "left_semi"
    ).select(*cols).distinct()


def adoption_columns(df: DataFrame) -> DataFrame:
    """Select the adoption columns in their canonical order."""
    return df.select(*ADOPTION_COLUMNS)
