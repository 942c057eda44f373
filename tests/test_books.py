"""Reports on missed, misprinted and dear books, on rows worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from classlens.operators import books

BOOKS = ("edition int, school_code string, grade int, section string, track string, subject string, "
         "isbn string, title string, authors string, volume string, publisher string, price string, "
         "to_buy string")


def row(school="S", isbn="1", subject="ALT ", title="T", price="", to_buy="Si", grade=1, section="A",
        edition=1, authors="A", publisher="P"):
    return (edition, school, grade, section, "T", subject, isbn, title, authors, "U", publisher, price, to_buy)


def adoptions(spark, *rows):
    return spark.createDataFrame(list(rows), BOOKS)


def test_untracked_books_keep_to_exact_subjects(spark):
    rows = adoptions(
        spark, row("S1", "1", title="b"), row("S1", "1", title="a"), row("S2", "1", title=None), row("S2", "2"),
        row("S3", None), row("S3", "3", subject="ALT"), row("S3", "4", subject=None), row("S3", "5", title=None),
        row("S1", "1", edition=2))
    kept = spark.createDataFrame([(1, "ALT "), (1, "ALT "), (2, "OTHER")], "edition int, subject string")
    tracked = spark.createDataFrame([(1, "2"), (2, "1")], "edition int, isbn string")
    assert sorted(map(tuple, books.untracked_books(rows, kept, tracked).collect())) == [
        (1, "1", "a", 3, 2), (1, "5", None, 1, 1)]


def test_a_misprinted_isbn_gets_its_best_twin(spark):
    good, other, bad = "9788842632900", "9788809971035", "9788867227991"
    rows = adoptions(
        spark, row(isbn=good), row(isbn=other), row(isbn=other), row(isbn=bad), row(isbn=bad), row(isbn=bad),
        row(isbn="x", title="V"), row(isbn="y", title="V"), row(isbn="z", title=None), row(isbn="w", title=None),
        row(isbn=""), row(isbn=None), row(isbn=bad, edition=2))
    fixes = spark.createDataFrame([(1, bad, other)], "edition int, wrong_isbn string, right_isbn string")
    assert sorted(map(tuple, books.isbn_proposals(rows, fixes).collect())) == [
        (1, good, other, 1, 2, True, False), (1, bad, other, 3, 2, False, True), (1, "y", "x", 1, 1, False, False)]


@pytest.mark.parametrize("text,value", [
    ("12,40", "12.40"), (" € 12.4 ", "12.40"), ("€7", "7.00"), ("0,00", "0.00"), ("", None), (None, None),
    ("1.234,00", None), ("12,405", None), ("1234567", None), ("7 €", None), ("-3", None), ("7\n", None)])
def test_prices(spark, text, value):
    found = spark.range(1).select(books.price_value(F.lit(text).cast("string"))).first()[0]
    assert found == (None if value is None else Decimal(value))


def test_a_class_pays_each_book_once(spark):
    rows = adoptions(
        spark, row(isbn="1", price="10,00"), row(isbn="1", price="€ 12,50"), row(isbn="2", price=""),
        row(isbn=None, price="1"), row(isbn="3", price="99", to_buy="No"), row(isbn="4", price="0,00"),
        row(isbn="1", price="5", to_buy=None, section=None))
    found = {r.section: (r.n_books, r.n_unpriced, r.cost) for r in books.class_book_costs(rows).collect()}
    assert found == {"A": (4, 2, Decimal("13.50")), None: (0, 0, Decimal("0.00"))}


def test_demand_stands_beside_the_classes_of_its_grade(spark):
    counts = spark.createDataFrame(
        [(1, "S", 1, "20", "15", "2024-01-01"), (1, "S", 1, "20", "<=3", "2025-01-01"),
         (1, "S", 1, "20", "", "2025-01-01"), (1, "S", 2, "", "5", "2024-01-01"), (2, "S", 3, "9", "9", "2024-01-01")],
        "school_year int, school_code string, grade int, students string, participants string, published_at string")
    rows = adoptions(
        spark, row(), row(subject="X"), row(section="B", subject=None), row(grade=None), row("R", grade=5, subject="ALT"))
    kept = spark.createDataFrame([(1, "ALT ")], "edition int, subject string")
    assert sorted(map(tuple, books.demand_by_grade(counts, rows, kept, 1).collect()), key=str) == sorted([
        ("S", 1, 20, 3, 17, 2, 1), ("S", 2, None, 5, None, 0, 0), ("S", None, None, None, None, 1, 1),
        ("R", 5, None, None, None, 1, 0)], key=str)
