"""Queries reporting textbook adoptions, mainly those of the alternative activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classlens.operators import audits, reports, rollups
from classlens.operators.cleaning import corrected_tracked_rows, filter_isbns
from classlens.operators.cleaning import keep_subjects as keep_subject_rows
from classlens.operators.reports import primary_schools, registry_of_year
from classlens.plans.expected_sql import CORRECTED, REGISTRY_2024, REGISTRY_2025, with_ctes
from classlens.plans.inputs import NEXT_YEAR, REPORT_YEAR, corrected_adoptions, edition_registry
from classlens.sources.tables import Tables


def tracked_rows(t: Tables, year: int = REPORT_YEAR) -> DataFrame:
    """Corrected adoption rows of the tracked ISBNs of an edition."""
    return corrected_tracked_rows(t.book_adoptions, t.tracked_books, t.isbn_fixes, year)


def selected_adoptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship report: classes adopting the tracked books per title and school, 2024/25."""
    t = Tables(spark, data_dir)
    return reports.selected_adoptions(tracked_rows(t), edition_registry(t), REPORT_YEAR)


def selected_adoptions_2025(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship report for 2025/26, against that year's public registry (no correction)."""
    t = Tables(spark, data_dir)
    rows = filter_isbns(t.book_adoptions, t.tracked_books, NEXT_YEAR)
    return reports.selected_adoptions(rows, edition_registry(t, NEXT_YEAR), NEXT_YEAR)


def primary_adoptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes per title and primary school over all adopted books, 2024/25."""
    t = Tables(spark, data_dir)
    return reports.primary_adoptions(corrected_adoptions(t), edition_registry(t), REPORT_YEAR)


def classes_per_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each primary school's classes, estimated as its largest per-title class count."""
    return reports.classes_per_school(primary_adoptions(spark, data_dir))


def adoptions_with_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every 2024/25 adoption row with its registry entry, unregistered schools kept."""
    t = Tables(spark, data_dir)
    return reports.adoptions_with_school(corrected_adoptions(t), edition_registry(t), REPORT_YEAR)


def adoptions_with_institute(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship report with the parent institute's registry rows of any year."""
    t = Tables(spark, data_dir)
    registry = edition_registry(t)
    report = reports.selected_adoptions(tracked_rows(t), registry, REPORT_YEAR)
    return reports.adoptions_with_institute(report, registry)


def correct_isbns(spark: SparkSession, data_dir: str) -> DataFrame:
    """All adoption rows with known wrong ISBNs replaced by the right ones."""
    return corrected_adoptions(Tables(spark, data_dir))


def tracked_adoption_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adoption rows of the tracked ISBNs of 2024/25, after ISBN correction."""
    return tracked_rows(Tables(spark, data_dir))


def primary_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2024/25 registry rows of primary schools, by exact school type."""
    return primary_schools(edition_registry(Tables(spark, data_dir)), REPORT_YEAR)


def keep_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adoption rows of the alternative-activity subjects of their edition, or no subject."""
    t = Tables(spark, data_dir)
    return keep_subject_rows(t.book_adoptions, t.kept_subjects)


def adoptions_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked-book classes and schools per region and title, 2024/25."""
    t = Tables(spark, data_dir)
    return rollups.adoptions_by_region(tracked_rows(t), edition_registry(t), REPORT_YEAR)


def tracked_adoptions_by_grade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tracked-book classes and schools per title, grade and region, 2024/25."""
    t = Tables(spark, data_dir)
    return rollups.tracked_adoptions_by_grade(tracked_rows(t), edition_registry(t), REPORT_YEAR)


def tracked_share_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province, the share of adopting schools with a tracked book, 2024/25."""
    t = Tables(spark, data_dir)
    return rollups.tracked_share_by_province(
        corrected_adoptions(t), t.tracked_books, edition_registry(t), REPORT_YEAR
    )


def edition_adoption_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books each school added or dropped between 2024/25 and 2025/26."""
    t = Tables(spark, data_dir)
    return audits.edition_adoption_changes(corrected_adoptions(t), REPORT_YEAR, NEXT_YEAR)


def title_isbn_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct ISBNs, rows and schools that each title text gathers per edition."""
    return audits.title_isbn_groups(corrected_adoptions(Tables(spark, data_dir)))


def distinct_classes_per_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each school's actual classes per edition, to check the per-title estimate."""
    return audits.distinct_classes_per_school(Tables(spark, data_dir).book_adoptions)


def isbn_title_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """ISBNs that appear under more than one title text."""
    return audits.isbn_title_conflicts(corrected_adoptions(Tables(spark, data_dir)))


def subject_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subject label per edition with its counts and whether it is kept."""
    t = Tables(spark, data_dir)
    return audits.subject_inventory(t.book_adoptions, t.kept_subjects)


def adoption_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adoption rows with an empty, zero or currency-prefixed price per edition and level."""
    return audits.adoption_price_summary(Tables(spark, data_dir).book_adoptions)


def orphan_adoptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adoption rows per edition and file whose school is missing from that year's registry."""
    t = Tables(spark, data_dir)
    return audits.orphan_adoptions(t.book_adoptions, t.school_registry)


_TRACKED = """
tracked AS (SELECT * FROM ca WHERE edition = 202425
            AND isbn IN (SELECT isbn FROM tracked_books WHERE edition = 202425))"""

_REPORT = """
SELECT count(*) AS classes, a.title, r.school_code, min(r.institute_code) AS institute_code,
       r.school_name, r.school_type, r.municipality, min(r.province) AS province, r.region
FROM {rows} a LEFT JOIN (SELECT * FROM {reg} WHERE school_year = {year}) r
  ON a.school_code = r.school_code
GROUP BY a.title, r.school_code, r.school_name, r.school_type, r.municipality, r.region"""

SELECTED_ADOPTIONS_SQL = with_ctes(CORRECTED, REGISTRY_2024, _TRACKED) + _REPORT.format(
    rows="tracked", reg="reg202425", year=202425
)

SELECTED_ADOPTIONS_2025_SQL = with_ctes(
    REGISTRY_2025,
    """
tracked AS (SELECT * FROM book_adoptions WHERE edition = 202526
            AND isbn IN (SELECT isbn FROM tracked_books WHERE edition = 202526))""",
) + _REPORT.format(rows="tracked", reg="reg202526", year=202526)

PRIMARY_ADOPTIONS_SQL = with_ctes(CORRECTED, REGISTRY_2024) + """
SELECT count(*) AS classes, a.title, r.school_code, r.school_name, r.school_type,
       r.municipality, min(r.province) AS province, r.region
FROM ca a JOIN reg202425 r ON a.school_code = r.school_code
WHERE a.edition = 202425 AND r.school_year = 202425 AND r.school_type = 'SCUOLA PRIMARIA'
GROUP BY a.title, r.school_code, r.school_name, r.school_type, r.municipality, r.region"""

CLASSES_PER_SCHOOL_SQL = (
    "SELECT max(classes) AS n_classes, school_code FROM ("
    + PRIMARY_ADOPTIONS_SQL
    + ") p GROUP BY school_code"
)

ADOPTIONS_WITH_SCHOOL_SQL = with_ctes(CORRECTED, REGISTRY_2024) + """
SELECT a.*, r.school_code AS reg_school_code, r.institute_code, r.school_name, r.school_type,
       r.municipality, r.province, r.region, r.sector
FROM (SELECT * FROM ca WHERE edition = 202425) a
LEFT JOIN (SELECT * FROM reg202425 WHERE school_year = 202425) r
  ON a.school_code = r.school_code"""

ADOPTIONS_WITH_INSTITUTE_SQL = with_ctes(
    CORRECTED, REGISTRY_2024, _TRACKED,
    "\nreport AS (" + _REPORT.format(rows="tracked", reg="reg202425", year=202425) + ")",
) + """
SELECT rp.*, p.school_year AS parent_school_year, p.geo_area AS parent_geo_area,
       p.region AS parent_region, p.province AS parent_province,
       p.institute_code AS parent_institute_code, p.school_code AS parent_school_code,
       p.school_name AS parent_school_name, p.address AS parent_address,
       p.postcode AS parent_postcode, p.municipality_code AS parent_municipality_code,
       p.municipality AS parent_municipality, p.school_type AS parent_school_type,
       p.email AS parent_email, p.certified_email AS parent_certified_email,
       p.website AS parent_website, p.sector AS parent_sector
FROM report rp LEFT JOIN reg202425 p ON rp.institute_code = p.school_code"""

CORRECT_ISBNS_SQL = with_ctes(CORRECTED) + "SELECT * FROM ca"

TRACKED_ADOPTION_ROWS_SQL = with_ctes(CORRECTED, _TRACKED) + "SELECT * FROM tracked"

PRIMARY_REGISTRY_SQL = with_ctes(REGISTRY_2024) + """
SELECT * FROM reg202425 WHERE school_year = 202425 AND school_type = 'SCUOLA PRIMARIA'"""

KEEP_SUBJECTS_SQL = """
SELECT a.* FROM book_adoptions a
WHERE a.subject IS NULL
   OR EXISTS (SELECT 1 FROM kept_subjects k WHERE k.edition = a.edition AND k.subject = a.subject)"""

ADOPTIONS_BY_REGION_SQL = with_ctes(CORRECTED, REGISTRY_2024, _TRACKED) + """
SELECT r.region, a.title, count(*) AS classes, count(DISTINCT r.school_code) AS schools
FROM tracked a LEFT JOIN (SELECT * FROM reg202425 WHERE school_year = 202425) r
  ON a.school_code = r.school_code
GROUP BY r.region, a.title"""

TRACKED_ADOPTIONS_BY_GRADE_SQL = with_ctes(CORRECTED, REGISTRY_2024, _TRACKED) + """
SELECT a.title, a.grade, r.region, count(*) AS classes, count(DISTINCT r.school_code) AS schools
FROM tracked a LEFT JOIN (SELECT * FROM reg202425 WHERE school_year = 202425) r
  ON a.school_code = r.school_code
GROUP BY a.title, a.grade, r.region"""

TRACKED_SHARE_BY_PROVINCE_SQL = with_ctes(CORRECTED, REGISTRY_2024) + """
, adopters AS (
  SELECT school_code,
         bool_or(isbn IN (SELECT isbn FROM tracked_books WHERE edition = 202425)) AS tracked
  FROM ca WHERE edition = 202425 GROUP BY school_code
)
SELECT r.province, count(DISTINCT r.school_code) AS n_schools,
       count(DISTINCT CASE WHEN a.tracked THEN r.school_code END) AS n_tracked,
       count(DISTINCT CASE WHEN a.tracked THEN r.school_code END)::DOUBLE
         / count(DISTINCT r.school_code) AS share
FROM reg202425 r JOIN adopters a ON r.school_code = a.school_code
WHERE r.school_year = 202425
GROUP BY r.province"""

EDITION_ADOPTION_CHANGES_SQL = with_ctes(CORRECTED) + """
SELECT school_code, isbn,
       CASE WHEN count(*) FILTER (WHERE edition = 202526) = 0 THEN 'DROPPED' ELSE 'ADDED' END
         AS change,
       count(*) FILTER (WHERE edition = 202425) AS classes_before,
       count(*) FILTER (WHERE edition = 202526) AS classes_after
FROM ca WHERE edition IN (202425, 202526)
GROUP BY school_code, isbn
HAVING (count(*) FILTER (WHERE edition = 202425) = 0)
     <> (count(*) FILTER (WHERE edition = 202526) = 0)"""

TITLE_ISBN_GROUPS_SQL = with_ctes(CORRECTED) + """
SELECT edition, title, count(DISTINCT isbn) AS n_isbns, count(*) AS n_rows,
       count(DISTINCT school_code) AS n_schools
FROM ca GROUP BY edition, title"""

DISTINCT_CLASSES_PER_SCHOOL_SQL = """
SELECT edition, school_code,
       count(DISTINCT (coalesce(CAST(grade AS VARCHAR), chr(1)) || chr(0)
                       || coalesce(section, chr(1)) || chr(0) || coalesce(track, chr(1))))
         AS n_classes,
       count(*) AS n_rows
FROM book_adoptions GROUP BY edition, school_code"""

ISBN_TITLE_CONFLICTS_SQL = with_ctes(CORRECTED) + """
SELECT isbn, count(DISTINCT title) AS n_titles, list_sort(list(DISTINCT title)) AS titles
FROM ca WHERE title IS NOT NULL
GROUP BY isbn HAVING count(DISTINCT title) > 1"""

SUBJECT_INVENTORY_SQL = """
SELECT a.edition, a.subject, count(*) AS n_rows, count(DISTINCT a.school_code) AS n_schools,
       coalesce(bool_or(k.subject IS NOT NULL), false) AS kept
FROM book_adoptions a
LEFT JOIN (SELECT DISTINCT edition, subject FROM kept_subjects) k
  ON a.edition = k.edition AND a.subject = k.subject
GROUP BY a.edition, a.subject"""

ORPHAN_ADOPTIONS_SQL = """
SELECT a.edition, a.source_file, count(*) AS n_rows, count(DISTINCT a.school_code) AS n_schools
FROM book_adoptions a
WHERE NOT EXISTS (SELECT 1 FROM school_registry r
                  WHERE r.school_year = a.edition AND r.school_code = a.school_code)
GROUP BY a.edition, a.source_file"""
