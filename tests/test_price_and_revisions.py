"""Hand-worked cases for price quality, restated counts, invalid counts and listed files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from classlens.config import EDITION_2024
from classlens.operators import audits
from classlens.operators.cleaning import validate_enrolment
from classlens.plans.editions import edition_rows
from classlens.sources.tables import Tables


def test_prices_are_counted_by_kind(spark):
    prices = [None, "", "  ", "0,00", "0", " € 0.0", "€ 12,40", "10,00", "00", "0,"]
    rows = [(202425, "EE", p) for p in prices] + [(202425, None, "5,00")]
    found = audits.adoption_price_summary(
        spark.createDataFrame(rows, "edition int, school_level string, price string")).collect()
    assert {tuple(r) for r in found} == {(202425, "EE", 10, 3, 4, 2), (202425, None, 1, 0, 0, 0)}


def test_first_and_latest_counts_of_restated_schools(spark):
    rows = [
        (202122, "A", "2022-09-01", 10, 5), (202122, "A", "2023-09-01", 99, 99),
        (202122, "A", "2024-09-01", 12, None), (202122, "A", "2024-09-01", 11, 7),
        (202122, "B", "2022-09-01", 8, 4), (202122, "B", "2022-09-01", 8, 4),
        (202223, "A", "2022-09-01", None, 1), (202223, "A", "2023-09-01", 3, 1),
    ]
    df = spark.createDataFrame(
        rows, "school_year int, school_code string, day string, students long, participants long"
    ).withColumn("published_at", F.to_timestamp("day"))
    found = {(r.school_year, r.school_code): tuple(r)[4:]
             for r in audits.enrolment_revision_deltas(df).collect()}
    assert found == {(202122, "A"): (10, 12, 2, 5, None, None),
                     (202223, "A"): (None, 3, None, 1, 1, 0)}


def test_counts_too_long_for_an_integer_are_compared(spark):
    big = "1" + "0" * 30
    rows = [(202122, "A", "5", big, "f"), (202122, "B", big, "5", "f"), (202122, "C", "07", "7", "f")]
    found = validate_enrolment(spark.createDataFrame(
        rows, "school_year int, school_code string, students string, participants string, "
        "source_file string")).collect()
    assert [(r.school_code, r.reason) for r in found] == [("A", "PARTICIPANTS_GT_STUDENTS")]


def test_an_edition_takes_only_its_listed_files(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "odd"))
    _, adoptions = edition_rows(
        t.school_registry, t.book_adoptions, t.source_files, t.isbn_fixes, EDITION_2024)
    listed = {r.source_file for r in t.source_files.collect() if r.edition == EDITION_2024.year}
    assert {r.source_file for r in adoptions.select("source_file").distinct().collect()} <= listed
