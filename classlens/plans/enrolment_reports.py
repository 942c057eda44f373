"""Queries over decoded enrolment counts and their match with the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classlens.functions.counts import decoded_participants, decoded_students
from classlens.operators import anomalies, audits, reports, rollups
from classlens.operators.cleaning import validate_enrolment
from classlens.plans.expected_sql import (
    DECODED,
    RATIOS,
    REGISTRY_2024,
    SUMMARY,
    with_ctes,
)
from classlens.plans.inputs import REPORT_YEAR, decoded_enrolment, edition_registry
from classlens.sources.tables import Tables


def _summary(t: Tables) -> DataFrame:
    return reports.enrolment_summary(decoded_enrolment(t), edition_registry(t))


def enrolment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded enrolment with the registry of the same school and year, and non-participants."""
    return _summary(Tables(spark, data_dir))


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per school year, enrolment rows with and without a registry area, and in total."""
    return reports.coverage_report(_summary(Tables(spark, data_dir)))


def participation_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """The share of students taking religious instruction for every usable enrolment row."""
    return anomalies.participation_ratios(decoded_enrolment(Tables(spark, data_dir)))


def mean_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean participants per school over all its enrolment rows."""
    return anomalies.mean_participants(decoded_enrolment(Tables(spark, data_dir)))


def non_participants_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Students, participants and non-participants per school year and region."""
    return rollups.non_participants_by_region(_summary(Tables(spark, data_dir)))


def censoring_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Censored enrolment rows per school year and region, by kind."""
    return rollups.censoring_by_region(_summary(Tables(spark, data_dir)))


def ratio_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and pooled participation share per school year and region."""
    t = Tables(spark, data_dir)
    return rollups.ratio_by_region(
        anomalies.participation_ratios(decoded_enrolment(t)), edition_registry(t)
    )


def _demand(t: Tables) -> DataFrame:
    return rollups.demand_and_books(
        edition_registry(t), decoded_enrolment(t), t.book_adoptions, t.kept_subjects, REPORT_YEAR
    )


def schools_without_alternative_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """2024/25 primary schools with non-participating students but no alternative textbook."""
    return rollups.schools_without_alternative_books(_demand(Tables(spark, data_dir)))


def alternative_coverage_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, 2024/25 primary schools with demand, with books, and with demand but none."""
    return rollups.alternative_coverage_by_region(_demand(Tables(spark, data_dir)))


def enrolment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per enrolment file: rows, censored rows, students, students in participant-censored rows."""
    t = Tables(spark, data_dir)
    return audits.enrolment_audit(decoded_enrolment(t), t.source_files)


def orphan_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolment rows per year whose school has no registry row for that year."""
    t = Tables(spark, data_dir)
    return audits.orphan_enrolment(t.enrolment_counts, t.school_registry)


def duplicate_enrolment_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """School and year pairs with several enrolment rows."""
    return audits.duplicate_enrolment_keys(Tables(spark, data_dir).enrolment_counts)


def enrolment_revision_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the counts of restated schools changed from the first to the latest publication."""
    raw = Tables(spark, data_dir).enrolment_counts
    return audits.enrolment_revision_deltas(raw.select(
        "school_year", "school_code", "published_at",
        decoded_students(F.col("students")).alias("students"),
        decoded_participants(F.col("students"), F.col("participants")).alias("participants"),
    ))


def invalid_enrolment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolment rows whose counts cannot be decoded or contradict each other, with a reason."""
    return validate_enrolment(Tables(spark, data_dir).enrolment_counts)


ENROLMENT_SUMMARY_SQL = with_ctes(REGISTRY_2024, DECODED, SUMMARY) + "SELECT * FROM summary"

COVERAGE_REPORT_SQL = with_ctes(REGISTRY_2024, DECODED, SUMMARY) + """
SELECT 'SÌ' AS label, school_year, count(*) AS n_rows FROM summary
WHERE geo_area IS NOT NULL GROUP BY school_year
UNION ALL
SELECT 'NO', school_year, count(*) FROM summary WHERE geo_area IS NULL GROUP BY school_year
UNION ALL
SELECT 'TOTALE', school_year, count(*) FROM summary GROUP BY school_year"""

INGESTED_ENROLMENT_SQL = with_ctes(DECODED) + "SELECT * FROM enr"

PARTICIPATION_RATIOS_SQL = with_ctes(DECODED, RATIOS) + "SELECT * FROM ratios"

MEAN_PARTICIPANTS_SQL = with_ctes(DECODED) + """
SELECT school_code, avg(coalesce(participants, 0))::DOUBLE AS mean_participants
FROM enr GROUP BY school_code"""

NON_PARTICIPANTS_BY_REGION_SQL = with_ctes(REGISTRY_2024, DECODED, SUMMARY) + """
SELECT school_year, region, count(*) AS n_rows,
       coalesce(sum(students), 0)::BIGINT AS students,
       coalesce(sum(coalesce(participants, 0)), 0)::BIGINT AS participants,
       coalesce(sum(non_participants), 0)::BIGINT AS non_participants
FROM summary GROUP BY school_year, region"""

CENSORING_BY_REGION_SQL = with_ctes(REGISTRY_2024, DECODED, SUMMARY) + """
SELECT school_year, region, count(*) AS n_rows,
       count(*) FILTER (WHERE quality_flag = 'NUMEROSTUDENTI<=3') AS n_students_censored,
       count(*) FILTER (WHERE quality_flag = 'STUDENTIIRC<=3') AS n_participants_censored
FROM summary GROUP BY school_year, region"""

_RATIO_PAIRS = """
pairs AS (
  SELECT x.*, r.region FROM ratios x LEFT JOIN reg202425 r
    ON x.school_code = r.school_code AND x.school_year = r.school_year
)"""

RATIO_BY_REGION_SQL = with_ctes(REGISTRY_2024, DECODED, RATIOS, _RATIO_PAIRS) + """
SELECT school_year, region, count(*) AS n_rows, avg(ratio) AS mean_ratio,
       sum(participants)::DOUBLE / sum(students) AS pooled_ratio
FROM pairs GROUP BY school_year, region"""

APPROX_RATIO_QUANTILES_SQL = with_ctes(REGISTRY_2024, DECODED, RATIOS, _RATIO_PAIRS) + """
SELECT school_year, region,
       quantile_disc(ratio, 0.5) AS median_ratio, quantile_disc(ratio, 0.9) AS p90_ratio
FROM pairs GROUP BY school_year, region"""

_DEMAND = """
prim AS (SELECT DISTINCT school_code, region FROM reg202425
         WHERE school_year = 202425 AND school_type = 'SCUOLA PRIMARIA'),
dem AS (SELECT school_code, max(students - coalesce(participants, 0)) AS max_np
        FROM enr WHERE school_year = 202425 GROUP BY school_code),
books AS (SELECT DISTINCT school_code FROM book_adoptions a
          WHERE edition = 202425
            AND subject IN (SELECT subject FROM kept_subjects WHERE edition = 202425)),
flags AS (
  SELECT p.school_code, p.region, d.max_np, coalesce(d.max_np > 0, false) AS demand,
         b.school_code IS NOT NULL AS has_books
  FROM prim p LEFT JOIN dem d ON p.school_code = d.school_code
  LEFT JOIN books b ON p.school_code = b.school_code
)"""

SCHOOLS_WITHOUT_ALTERNATIVE_BOOKS_SQL = with_ctes(REGISTRY_2024, DECODED, _DEMAND) + """
SELECT DISTINCT school_code, max_np AS max_non_participants FROM flags
WHERE demand AND NOT has_books"""

ALTERNATIVE_COVERAGE_BY_REGION_SQL = with_ctes(REGISTRY_2024, DECODED, _DEMAND) + """
SELECT region, count(DISTINCT school_code) AS n_schools,
       count(DISTINCT CASE WHEN demand THEN school_code END) AS n_demand,
       count(DISTINCT CASE WHEN has_books THEN school_code END) AS n_books,
       count(DISTINCT CASE WHEN demand AND NOT has_books THEN school_code END)
         AS n_demand_without_books
FROM flags GROUP BY region"""

ENROLMENT_AUDIT_SQL = with_ctes(DECODED) + """
SELECT e.source_file, s.school_year, count(*) AS n_rows, count(e.quality_flag) AS n_censored,
       coalesce(sum(e.students), 0)::BIGINT AS students,
       coalesce(sum(CASE WHEN e.quality_flag = 'STUDENTIIRC<=3' THEN e.students END), 0)::BIGINT
         AS students_participant_censored
FROM enr e LEFT JOIN source_files s ON e.source_file = s.source_file
GROUP BY e.source_file, s.school_year"""

ORPHAN_ENROLMENT_SQL = """
SELECT e.school_year, count(*) AS n_rows, count(DISTINCT e.school_code) AS n_schools
FROM enrolment_counts e
WHERE NOT EXISTS (SELECT 1 FROM school_registry r
                  WHERE r.school_year = e.school_year AND r.school_code = e.school_code)
GROUP BY e.school_year"""

DUPLICATE_ENROLMENT_KEYS_SQL = """
SELECT school_year, school_code, count(*) AS n_rows, count(DISTINCT source_file) AS n_files,
       count(DISTINCT coalesce(students, chr(1)) || chr(0) || coalesce(participants, chr(1)))
         AS n_variants
FROM enrolment_counts GROUP BY school_year, school_code HAVING count(*) > 1"""

INVALID_ENROLMENT_ROWS_SQL = """
WITH v AS (
  SELECT *, coalesce(students = '<=3' OR regexp_full_match(students, '[0-9]+'), false) AS s_ok,
         coalesce(participants = '<=3' OR regexp_full_match(participants, '[0-9]+'), false)
           AS p_ok
  FROM enrolment_counts
)
SELECT school_year, school_code, students, participants, source_file,
       CASE WHEN NOT s_ok THEN 'BAD_STUDENTS'
            WHEN NOT p_ok THEN 'BAD_PARTICIPANTS'
            ELSE 'PARTICIPANTS_GT_STUDENTS' END AS reason
FROM v
WHERE NOT s_ok OR NOT p_ok
   OR (regexp_full_match(students, '[0-9]+') AND regexp_full_match(participants, '[0-9]+')
       AND TRY_CAST(participants AS HUGEINT) > TRY_CAST(students AS HUGEINT))"""

