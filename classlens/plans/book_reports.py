"""Queries on missed, misprinted and dear books and on the demand for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classlens.operators import books
from classlens.plans.expected_sql import CORRECTED, with_ctes
from classlens.plans.inputs import REPORT_YEAR, corrected_adoptions
from classlens.sources.tables import Tables


def untracked_alternative_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books adopted for the alternative activity that the tracked list misses."""
    t = Tables(spark, data_dir)
    return books.untracked_books(corrected_adoptions(t), t.kept_subjects, t.tracked_books)


def propose_isbn_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Misprinted ISBNs that carry another ISBN's book data, with the right one."""
    t = Tables(spark, data_dir)
    return books.isbn_proposals(t.book_adoptions, t.isbn_fixes)


def class_book_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the books that each class must buy cost."""
    return books.class_book_costs(corrected_adoptions(Tables(spark, data_dir)))


def alternative_demand_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """2024/25 students outside religious instruction beside classes with books for the
    alternative activity, per school and grade."""
    t = Tables(spark, data_dir)
    return books.demand_by_grade(t.grade_enrolment, t.book_adoptions, t.kept_subjects, REPORT_YEAR)


UNTRACKED_ALTERNATIVE_BOOKS_SQL = with_ctes(CORRECTED) + """
SELECT edition, isbn, min(title) AS title, count(*) AS n_rows, count(DISTINCT school_code) AS n_schools
FROM ca
WHERE isbn IS NOT NULL AND (edition, subject) IN (SELECT (edition, subject) FROM kept_subjects)
  AND (edition, isbn) NOT IN (SELECT (edition, isbn) FROM tracked_books)
GROUP BY edition, isbn"""

PROPOSE_ISBN_FIXES_SQL = """
WITH filled AS (SELECT * FROM book_adoptions WHERE isbn <> ''),
isbns AS (
  SELECT edition, isbn, count(*) AS n_rows,
         regexp_full_match(isbn, '[0-9]{13}') AND coalesce(list_sum([
           TRY_CAST(isbn[i] AS INT) * (CASE WHEN i % 2 = 0 THEN 3 ELSE 1 END)
           FOR i IN range(1, 14)]) % 10 = 0, false) AS isbn_valid
  FROM filled GROUP BY edition, isbn
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY edition ORDER BY isbn_valid DESC, n_rows DESC, isbn) AS r
           FROM isbns),
data AS (SELECT DISTINCT edition, isbn, title, authors, volume, publisher FROM filled
         WHERE title <> '' AND authors <> '' AND volume <> '' AND publisher <> ''),
twins AS (SELECT DISTINCT a.edition, a.isbn, b.isbn AS twin
          FROM data a JOIN data b USING (edition, title, authors, volume, publisher) WHERE a.isbn <> b.isbn)
SELECT a.edition, a.isbn, b.isbn AS proposed_isbn, a.n_rows, b.n_rows AS proposed_rows, a.isbn_valid,
       (a.edition, a.isbn, b.isbn) IN (SELECT (edition, wrong_isbn, right_isbn) FROM isbn_fixes) AS known
FROM ranked a JOIN twins t ON t.edition = a.edition AND t.isbn = a.isbn
JOIN ranked b ON b.edition = t.edition AND b.isbn = t.twin AND b.r < a.r
QUALIFY row_number() OVER (PARTITION BY a.edition, a.isbn ORDER BY b.r) = 1"""

CLASS_BOOK_COSTS_SQL = with_ctes(CORRECTED) + """
, priced AS (
  SELECT edition, school_code, grade, section, track, isbn, coalesce(to_buy = 'Si', false) AS bought,
         regexp_replace(trim(price, ' '), '^€ *', '') AS bare
  FROM ca
),
books AS (
  SELECT edition, school_code, grade, section, track, isbn, bought,
         max(CASE WHEN bought AND regexp_full_match(bare, '[0-9]{1,6}([,.][0-9]{1,2})?')
                  THEN CAST(replace(bare, ',', '.') AS DECIMAL(18, 2)) END) AS price
  FROM priced GROUP BY ALL
)
SELECT edition, school_code, grade, section, track, count(*) FILTER (bought) AS n_books,
       count(*) FILTER (bought AND coalesce(price, 0) = 0) AS n_unpriced,
       CAST(coalesce(sum(price), 0) AS DECIMAL(18, 2)) AS cost
FROM books GROUP BY ALL"""

_COUNT = "CASE WHEN regexp_full_match({c}, '[0-9]+') THEN TRY_CAST({c} AS BIGINT) END"
_LATEST = f"""
SELECT school_code, grade,
       CASE WHEN students = '<=3' THEN 3 ELSE {_COUNT.format(c='students')} END AS s,
       CASE WHEN participants = '<=3' AND students IS DISTINCT FROM '<=3' THEN 3
            ELSE {_COUNT.format(c='participants')} END AS p
FROM grade_enrolment WHERE school_year = 202425
QUALIFY rank() OVER (PARTITION BY school_code, grade ORDER BY published_at DESC) = 1"""

ALTERNATIVE_DEMAND_BY_GRADE_SQL = f"""
WITH latest AS ({_LATEST}),
counts AS (SELECT * FROM latest QUALIFY row_number() OVER (
             PARTITION BY school_code, grade ORDER BY s DESC NULLS LAST, p DESC NULLS LAST) = 1),
classes AS (
  SELECT school_code, grade, section, track,
         bool_or(coalesce(subject IN (SELECT subject FROM kept_subjects WHERE edition = 202425), false)) AS alt
  FROM book_adoptions WHERE edition = 202425 GROUP BY ALL),
grades AS (SELECT school_code, grade, count(*) AS n, count(*) FILTER (alt) AS a FROM classes GROUP BY ALL)
SELECT coalesce(c.school_code, g.school_code) AS school_code, coalesce(c.grade, g.grade) AS grade,
       s AS students, p AS participants, s - coalesce(p, 0) AS non_participants,
       coalesce(n, 0) AS n_classes, coalesce(a, 0) AS n_alternative_classes
FROM counts c FULL JOIN grades g
  ON c.school_code = g.school_code AND c.grade IS NOT DISTINCT FROM g.grade"""
