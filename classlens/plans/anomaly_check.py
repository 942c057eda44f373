"""Queries of the anomaly check on participation shares of the cohort schools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classlens.config import COHORT_YEARS
from classlens.operators import anomalies, rollups
from classlens.plans.expected_sql import CHANGES, COHORT, DECODED, RATIOS, with_ctes
from classlens.plans.inputs import decoded_enrolment
from classlens.sources.tables import Tables


def _ratios(t: Tables) -> DataFrame:
    return anomalies.participation_ratios(decoded_enrolment(t))


def _changes(t: Tables) -> DataFrame:
    return anomalies.ratio_changes(_ratios(t), anomalies.cohort_codes(t.school_registry))


def school_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct school and type pairs registered in 2021/22 or 2022/23, by school code."""
    return anomalies.school_cohort(Tables(spark, data_dir).school_registry).orderBy(
        "school_code", "school_type"
    )


def cohort_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    """All unflagged enrolment rows, of every year, of the cohort schools."""
    t = Tables(spark, data_dir)
    return anomalies.cohort_enrolment(decoded_enrolment(t), anomalies.cohort_codes(t.school_registry))


def ratio_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symmetric relative change between consecutive usable shares of each cohort school."""
    return _changes(Tables(spark, data_dir))


def ratio_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The later year of every pair whose share jumps past the threshold."""
    return anomalies.ratio_jumps(_changes(Tables(spark, data_dir)))


def flagged_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort schools with at least one implausible jump."""
    return anomalies.flagged_schools(_changes(Tables(spark, data_dir)))


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort schools examined and flagged, and pairs that jumped."""
    t = Tables(spark, data_dir)
    cohort = anomalies.cohort_codes(t.school_registry)
    changes = anomalies.ratio_changes(_ratios(t), cohort)
    return anomalies.anomaly_summary(decoded_enrolment(t), cohort, changes)


def school_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort school's usable years, shares and counts as ordered lists."""
    t = Tables(spark, data_dir)
    return anomalies.school_series(_ratios(t), anomalies.cohort_codes(t.school_registry))


def flagged_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flagged school's usable history, one line per year."""
    t = Tables(spark, data_dir)
    cohort = anomalies.cohort_codes(t.school_registry)
    ratios = _ratios(t)
    flagged = anomalies.flagged_schools(anomalies.ratio_changes(ratios, cohort))
    return anomalies.flagged_history(anomalies.school_series(ratios, cohort), flagged)


def mean_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean usable yearly share of each flagged school."""
    t = Tables(spark, data_dir)
    cohort = anomalies.cohort_codes(t.school_registry)
    ratios = _ratios(t)
    flagged = anomalies.flagged_schools(anomalies.ratio_changes(ratios, cohort))
    return anomalies.mean_ratio(ratios, flagged)


def cycle_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each cohort school and type with the length of its school cycle."""
    return anomalies.cycle_length(anomalies.school_cohort(Tables(spark, data_dir).school_registry))


def flagged_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded enrolment rows with every row of inconsistent cohort schools flagged."""
    t = Tables(spark, data_dir)
    return anomalies.find_anomalies(decoded_enrolment(t), t.school_registry)


def flagged_schools_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cohort schools examined and flagged by the anomaly check, per region."""
    t = Tables(spark, data_dir)
    cohort = anomalies.cohort_codes(t.school_registry)
    decoded = decoded_enrolment(t)
    examined = anomalies.cohort_enrolment(decoded, cohort)
    flagged = anomalies.flagged_schools(anomalies.ratio_changes(_ratios(t), cohort))
    return rollups.flagged_schools_by_region(
        t.school_registry, examined, flagged, list(COHORT_YEARS)
    )


def lasting_ratio_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jumps in participation shares, lasting shifts told apart from single odd years."""
    t = Tables(spark, data_dir)
    return anomalies.lasting_shifts(
        anomalies.participation_ratios(decoded_enrolment(t)), anomalies.cohort_codes(t.school_registry))


def flag_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolment rows and schools per year and quality flag after the anomaly check."""
    return anomalies.flag_reason_counts(flagged_enrolment(spark, data_dir))


_BASE = with_ctes(DECODED, RATIOS, COHORT, CHANGES)

SCHOOL_COHORT_SQL = """
SELECT DISTINCT school_code, school_type FROM school_registry
WHERE school_year IN (202122, 202223)"""

COHORT_ENROLMENT_SQL = with_ctes(DECODED, COHORT) + """
SELECT school_year, school_code, students, participants FROM enr
WHERE quality_flag IS NULL AND school_code IN (SELECT school_code FROM cohort)"""

RATIO_CHANGES_SQL = _BASE + """
SELECT school_code, CAST(pos AS INTEGER) AS pos, school_year, prev_school_year, ratio,
       prev_ratio, change, jump FROM jumps"""

RATIO_JUMPS_SQL = _BASE + "SELECT DISTINCT school_code, school_year FROM jumps WHERE jump"

FLAGGED_SCHOOLS_SQL = _BASE + "SELECT DISTINCT school_code FROM jumps WHERE jump"

ANOMALY_SUMMARY_SQL = _BASE + """
SELECT (SELECT count(DISTINCT school_code) FROM enr
        WHERE quality_flag IS NULL AND school_code IN (SELECT school_code FROM cohort))
         AS schools_examined,
       (SELECT count(DISTINCT school_code) FROM jumps WHERE jump) AS schools_flagged,
       (SELECT count(*) FROM jumps WHERE jump) AS pairs_flagged"""

MEAN_RATIO_SQL = _BASE + """
SELECT school_code, avg(ratio) AS mean_ratio FROM ratios
WHERE school_code IN (SELECT school_code FROM jumps WHERE jump)
GROUP BY school_code"""


FLAGGED_HISTORY_SQL = _BASE + """
SELECT school_code,
       string_agg(CAST(school_year AS VARCHAR) || ': ' || CAST(participants AS VARCHAR) || '/'
                  || CAST(students AS VARCHAR), chr(10)
                  ORDER BY school_year, students, participants) AS history
FROM ratios WHERE school_code IN (SELECT school_code FROM jumps WHERE jump)
GROUP BY school_code"""

CYCLE_LENGTH_SQL = """
SELECT DISTINCT school_code, school_type,
       CASE WHEN contains(school_type, 'primo grado') OR contains(school_type, 'infanzia')
            THEN 3 ELSE 5 END AS cycle_years
FROM school_registry WHERE school_year IN (202122, 202223)"""

_FLAGGED = """
flagged AS (SELECT DISTINCT school_code FROM jumps WHERE jump),
checked AS (
  SELECT e.school_year, e.school_code, e.students, e.participants,
         CASE WHEN f.school_code IS NOT NULL THEN 'INCOERENZE TEMPORALI'
              ELSE e.quality_flag END AS quality_flag,
         e.source_file
  FROM enr e LEFT JOIN flagged f ON e.school_code = f.school_code
)"""

FIND_ANOMALIES_SQL = with_ctes(DECODED, RATIOS, COHORT, CHANGES, _FLAGGED) + "SELECT * FROM checked"

FLAG_REASON_COUNTS_SQL = with_ctes(DECODED, RATIOS, COHORT, CHANGES, _FLAGGED) + """
SELECT school_year, quality_flag, count(*) AS n_rows, count(DISTINCT school_code) AS n_schools
FROM checked GROUP BY school_year, quality_flag"""

SCHOOL_SERIES_SQL = _BASE + """
SELECT school_code,
       list(school_year ORDER BY school_year, students, participants) AS years,
       list(ratio ORDER BY school_year, students, participants) AS ratios,
       list(students ORDER BY school_year, students, participants) AS students,
       list(participants ORDER BY school_year, students, participants) AS participants
FROM ratios WHERE school_code IN (SELECT school_code FROM cohort)
GROUP BY school_code"""

FLAGGED_SCHOOLS_BY_REGION_SQL = _BASE + """
, places AS (SELECT DISTINCT school_code, region FROM school_registry
             WHERE school_year IN (202122, 202223)),
examined AS (SELECT DISTINCT school_code FROM enr
             WHERE quality_flag IS NULL AND school_code IN (SELECT school_code FROM cohort)),
flagged AS (SELECT DISTINCT school_code FROM jumps WHERE jump)
SELECT p.region, count(DISTINCT e.school_code) AS n_examined,
       count(DISTINCT f.school_code) AS n_flagged,
       count(DISTINCT f.school_code)::DOUBLE / count(DISTINCT e.school_code) AS flagged_share
FROM places p JOIN examined e ON p.school_code = e.school_code
LEFT JOIN flagged f ON e.school_code = f.school_code
GROUP BY p.region"""


_DIFFER = """(({p} = 0) <> ({q} = 0) OR ({p} > 0 AND {q} > 0
  AND greatest(abs({p} - {q}) / {q}, abs({q} - {p}) / {p}) > 0.75))"""

LASTING_RATIO_SHIFTS_SQL = with_ctes(DECODED, RATIOS, COHORT, CHANGES) + f"""
, odd AS (
  SELECT x.school_code, x.pos FROM series x
  JOIN series a ON a.school_code = x.school_code AND a.pos = x.pos - 1
  JOIN series b ON b.school_code = x.school_code AND b.pos = x.pos + 1
  WHERE {_DIFFER.format(p='x.ratio', q='a.ratio')} AND {_DIFFER.format(p='x.ratio', q='b.ratio')}
    AND NOT {_DIFFER.format(p='a.ratio', q='b.ratio')}
)
SELECT j.school_code, CAST(j.pos AS INTEGER) AS pos, j.school_year, j.prev_school_year,
       CASE WHEN EXISTS (SELECT 1 FROM odd o WHERE o.school_code = j.school_code
                           AND o.pos IN (j.pos, j.pos - 1)) THEN 'ODD_YEAR'
            WHEN j.pos >= 3
              AND j.pos < (SELECT max(pos) FROM series s WHERE s.school_code = j.school_code)
              AND NOT EXISTS (SELECT 1 FROM jumps n WHERE n.school_code = j.school_code AND n.jump
                                AND n.pos IN (j.pos - 1, j.pos + 1)) THEN 'SHIFT'
            ELSE 'UNCLEAR' END AS kind
FROM jumps j WHERE j.jump"""
