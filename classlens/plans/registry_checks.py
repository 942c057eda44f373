"""Queries checking the registry extracts and the load of every extract file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classlens.operators import audits
from classlens.plans.expected_sql import REGISTRY_2024, with_ctes
from classlens.plans.inputs import edition_registry
from classlens.sources.tables import Tables


def load_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2024/25 edition's registry extracts aligned into the 16-column registry."""
    return edition_registry(Tables(spark, data_dir))


def rows_per_source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per listed extract file in the table its dataset names."""
    t = Tables(spark, data_dir)
    return audits.rows_per_source_file(
        t.source_files, t.school_registry, t.book_adoptions, t.enrolment_counts
    )


def dangling_institute_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry rows whose parent institute is not registered in the same year."""
    return audits.dangling_institute_codes(Tables(spark, data_dir).school_registry)


def duplicate_registry_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schools registered more than once in a year, copies told from conflicting versions."""
    return audits.duplicate_registry_keys(Tables(spark, data_dir).school_registry)


def school_type_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schools whose type differs from a type of their previous registry year."""
    return audits.school_type_changes(Tables(spark, data_dir).school_registry)


def registry_year_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schools registered, new and gone from one registry year to the next."""
    return audits.registry_year_churn(Tables(spark, data_dir).school_registry)


def institute_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Schools each parent institute heads per registry year, and how many are primary."""
    return audits.institute_children(Tables(spark, data_dir).school_registry)


LOAD_REGISTRY_SQL = with_ctes(REGISTRY_2024) + "SELECT * FROM reg202425"

ROWS_PER_SOURCE_FILE_SQL = """
WITH counts AS (
  SELECT 'registry' AS dataset, source_file, count(*) AS n FROM school_registry GROUP BY 2
  UNION ALL
  SELECT 'adoptions', source_file, count(*) FROM book_adoptions GROUP BY 2
  UNION ALL
  SELECT 'enrolment', source_file, count(*) FROM enrolment_counts GROUP BY 2
)
SELECT s.source_file, s.dataset, coalesce(c.n, 0) AS n_rows
FROM source_files s LEFT JOIN counts c ON s.source_file = c.source_file AND s.dataset = c.dataset"""

DANGLING_INSTITUTE_CODES_SQL = """
SELECT DISTINCT r.school_year, r.school_code, r.institute_code FROM school_registry r
WHERE r.institute_code IS NOT NULL AND r.institute_code <> ''
  AND NOT EXISTS (SELECT 1 FROM school_registry p
                  WHERE p.school_year = r.school_year AND p.school_code = r.institute_code)"""

DUPLICATE_REGISTRY_KEYS_SQL = """
WITH versions AS (
  SELECT school_year, school_code, count(*) AS copies FROM school_registry
  GROUP BY school_year, geo_area, region, province, institute_code, school_code, school_name,
           address, postcode, municipality_code, municipality, school_type, email,
           certified_email, website, site_flag, institute_name, school_feature,
           head_office_flag, omni_flag
)
SELECT school_year, school_code, sum(copies)::BIGINT AS n_rows, count(*) AS n_variants
FROM versions GROUP BY school_year, school_code HAVING sum(copies) > 1"""

SCHOOL_TYPE_CHANGES_SQL = """
WITH t AS (SELECT DISTINCT school_code, school_year, school_type FROM school_registry),
y AS (SELECT DISTINCT school_code, school_year FROM t),
steps AS (
  SELECT school_code, school_year,
         lag(school_year) OVER (PARTITION BY school_code ORDER BY school_year) AS prev_school_year
  FROM y
)
SELECT s.school_code, s.school_year, s.prev_school_year, b.school_type AS prev_type,
       n.school_type
FROM steps s
JOIN t n ON n.school_code = s.school_code AND n.school_year = s.school_year
JOIN t b ON b.school_code = s.school_code AND b.school_year = s.prev_school_year
WHERE n.school_type IS DISTINCT FROM b.school_type"""

REGISTRY_YEAR_CHURN_SQL = """
WITH p AS (SELECT DISTINCT school_year, school_code FROM school_registry),
y AS (SELECT school_year, lag(school_year) OVER (ORDER BY school_year) AS prev
      FROM (SELECT DISTINCT school_year FROM p))
SELECT y.school_year, y.prev AS prev_school_year,
       (SELECT count(*) FROM p WHERE p.school_year = y.school_year) AS n_schools,
       (SELECT count(*) FROM p WHERE p.school_year = y.school_year
          AND p.school_code NOT IN (SELECT school_code FROM p q WHERE q.school_year = y.prev))
         AS n_new,
       (SELECT count(*) FROM p WHERE p.school_year = y.prev
          AND p.school_code NOT IN (SELECT school_code FROM p q WHERE q.school_year = y.school_year))
         AS n_gone
FROM y WHERE y.prev IS NOT NULL"""

INSTITUTE_CHILDREN_SQL = """
WITH h AS (
  SELECT DISTINCT school_year, institute_code, school_code FROM school_registry
  WHERE institute_code IS NOT NULL AND institute_code <> ''
),
pr AS (SELECT DISTINCT school_year, school_code FROM school_registry
       WHERE school_type = 'SCUOLA PRIMARIA')
SELECT h.school_year, h.institute_code,
       count(DISTINCT CASE WHEN h.school_code <> h.institute_code THEN h.school_code END)
         AS n_schools,
       count(DISTINCT CASE WHEN h.school_code <> h.institute_code AND pr.school_code IS NOT NULL
                           THEN h.school_code END) AS n_primary
FROM h LEFT JOIN pr ON h.school_year = pr.school_year AND h.school_code = pr.school_code
GROUP BY h.school_year, h.institute_code"""
