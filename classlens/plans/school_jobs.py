"""Queries and jobs that follow schools over codes and years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classlens.operators import anomalies, school_codes
from classlens.operators.books import classes, latest_counts
from classlens.operators.cleaning import decode_enrolment
from classlens.operators.reports import count_if, primary_schools
from classlens.plans.expected_sql import CHANGES, COHORT, DECODED, RATIOS, REGISTRY_2024, with_ctes
from classlens.plans.inputs import REPORT_YEAR, edition_registry
from classlens.schemas import ADOPTION_TABLE
from classlens.sources.buckets import bucketed
from classlens.sources.storage import job_dir
from classlens.sources.tables import Tables
from classlens.sources.versions import read_current, write_version

REPAIRED_TABLE = T.StructType(
    [*ADOPTION_TABLE, T.StructField("original_code", T.StringType())])

HISTORY_TABLE = T.StructType(
    [T.StructField(c, T.StringType()) for c in school_codes.VERSION_COLUMNS]
    + [T.StructField(c, T.IntegerType()) for c in ("from_year", "to_year", "n_years")])


DATASET_TABLE = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("school_code", "region", "province")]
    + [T.StructField(c, T.LongType()) for c in ("students", "participants", "non_participants")]
    + [T.StructField("inconsistent", T.BooleanType())]
    + [T.StructField(c, T.LongType()) for c in ("n_classes", "n_alternative_classes")])


def match_unregistered_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered schools that each adoption code missing from the registry may mistype."""
    t = Tables(spark, data_dir)
    return school_codes.unregistered_matches(t.book_adoptions, t.school_registry)


def repair_adoptions(
    spark: SparkSession, adoptions: DataFrame, registry: DataFrame, warehouse: str
) -> DataFrame:
    """Write ``adoptions`` with mistyped school codes repaired as a new version of
    ``<warehouse>/adoptions_repaired``, and read it back."""
    matches = school_codes.unregistered_matches(adoptions, registry)
    table = f"{warehouse}/adoptions_repaired"
    write_version(spark, school_codes.repair_codes(adoptions, matches), table)
    return read_current(spark, table, REPAIRED_TABLE)


def repair_school_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give adoption rows with a mistyped school code that of the school they must mean."""
    t = Tables(spark, data_dir)
    return repair_adoptions(
        spark, t.book_adoptions, t.school_registry, job_dir(spark, data_dir, "repairs"))


def match_school_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """New school codes that may continue each code that left the registry."""
    return school_codes.school_successors(Tables(spark, data_dir).school_registry)


def write_history(spark: SparkSession, registry: DataFrame, warehouse: str) -> DataFrame:
    """Write the schools' history as a new version of ``<warehouse>/school_history``, and read
    it back."""
    table = f"{warehouse}/school_history"
    write_version(spark, school_codes.school_history(registry), table)
    return read_current(spark, table, HISTORY_TABLE)


def build_school_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the yearly registries into one table of what each school was from when to when."""
    return write_history(
        spark, Tables(spark, data_dir).school_registry, job_dir(spark, data_dir, "schools"))


def school_dataset(stored: dict[str, DataFrame], year: int) -> DataFrame:
    """One row per primary school: its students, whether its series is consistent, its classes.

    ``stored`` holds ``primary`` (registry rows), ``cohort`` (codes the anomaly check covers),
    ``enrolment`` (raw counts) and ``classes``. Everything is grouped and joined by school code.
    """
    schools = stored["primary"].groupBy("school_code").agg(
        F.min("region").alias("region"), F.min("province").alias("province"))
    enrolment = stored["enrolment"]
    counts = latest_counts(enrolment.where(F.col("school_year") == year), "school_code")
    changes = anomalies.ratio_changes(
        anomalies.participation_ratios(decode_enrolment(enrolment)), stored["cohort"])
    flagged = changes.groupBy("school_code").agg(F.bool_or("jump").alias("inconsistent"))
    classes = stored["classes"].groupBy("school_code").agg(
        F.count(F.lit(1)).alias("n_classes"),
        count_if(F.col("alternative")).alias("n_alternative_classes"))
    joined = schools.join(counts, "school_code", "left").join(
        flagged, "school_code", "left").join(classes, "school_code", "left")
    return joined.withColumns({
        "inconsistent": F.coalesce("inconsistent", F.lit(False)),
        "n_classes": F.coalesce("n_classes", F.lit(0)).cast("bigint"),
        "n_alternative_classes": F.coalesce("n_alternative_classes", F.lit(0)).cast("bigint"),
    }).select(*DATASET_TABLE.fieldNames())


def write_school_dataset(
    spark: SparkSession,
    aligned_registry: DataFrame,
    raw_registry: DataFrame,
    raw_enrolment: DataFrame,
    adoptions: DataFrame,
    kept_subjects: DataFrame,
    warehouse: str,
    year: int,
) -> DataFrame:
    """Write the per-school study table as a new version of ``<warehouse>/school_dataset``.

    What it needs of each table is first stored in buckets by school code: of the adoptions only
    the distinct classes, counted before they are dealt out. The four groupings, the anomaly
    check's windows and the joins then run bucket by bucket without a shuffle.
    """
    rows = {
        "primary": primary_schools(aligned_registry, year).select("school_code", "region", "province"),
        "cohort": anomalies.cohort_codes(raw_registry),
        "enrolment": raw_enrolment,
        "classes": classes(adoptions, kept_subjects, year),
    }
    table = f"{warehouse}/school_dataset"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with bucketed(rows, f"{warehouse}/by_school", "school_code", buckets) as stored:
        write_version(spark, school_dataset(stored, year), table)
    return read_current(spark, table, DATASET_TABLE)


def build_school_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 2024/25 table of primary schools: demand for the alternative activity beside
    the classes that adopted its books."""
    t = Tables(spark, data_dir)
    return write_school_dataset(
        spark, edition_registry(t), t.school_registry, t.enrolment_counts, t.book_adoptions,
        t.kept_subjects, job_dir(spark, data_dir, "schools"), REPORT_YEAR)


_MATCHES = """
codes AS (SELECT edition, school_code, count(*) AS n_rows FROM book_adoptions GROUP BY ALL),
registered AS (SELECT DISTINCT school_year, school_code FROM school_registry),
orphans AS (SELECT c.* FROM codes c ANTI JOIN registered r
            ON r.school_year = c.edition AND r.school_code = c.school_code),
matches AS (
  SELECT o.edition, o.school_code, r.school_code AS candidate_code, o.n_rows,
         CASE WHEN r.school_code IS NOT NULL THEN coalesce(c.n_rows, 0) END AS candidate_rows
  FROM orphans o
  LEFT JOIN registered r ON r.school_year = o.edition AND levenshtein(r.school_code, o.school_code) = 1
  LEFT JOIN codes c ON c.edition = o.edition AND c.school_code = r.school_code
)"""

# Every unregistered code compared with every registered one.
MATCH_UNREGISTERED_SCHOOLS_SQL = f"WITH {_MATCHES} SELECT * FROM matches"

REPAIR_SCHOOL_CODES_SQL = f"""
WITH {_MATCHES},
repairs AS (SELECT edition, school_code, min(candidate_code) AS right_code FROM matches
            WHERE candidate_rows = 0 GROUP BY ALL HAVING count(*) = 1)
SELECT a.* REPLACE (coalesce(r.right_code, a.school_code) AS school_code),
       a.school_code AS original_code
FROM book_adoptions a LEFT JOIN repairs r ON a.edition = r.edition AND a.school_code = r.school_code"""

MATCH_SCHOOL_SUCCESSORS_SQL = """
WITH years AS (SELECT school_year, lag(school_year) OVER (ORDER BY school_year) AS prev
               FROM (SELECT DISTINCT school_year FROM school_registry)),
old AS (SELECT y.school_year AS year, r.* FROM years y JOIN school_registry r ON r.school_year = y.prev
        WHERE r.school_code NOT IN (SELECT school_code FROM school_registry n WHERE n.school_year = y.school_year)),
new AS (SELECT y.school_year AS year, r.* FROM years y JOIN school_registry r ON r.school_year = y.school_year
        WHERE y.prev IS NOT NULL
          AND r.school_code NOT IN (SELECT school_code FROM school_registry p WHERE p.school_year = y.prev)),
pairs AS (
  SELECT o.year, o.school_code AS old_code, n.school_code AS new_code,
         coalesce(o.institute_code = n.institute_code AND n.institute_code <> '', false) AS i,
         coalesce(o.municipality_code = n.municipality_code AND n.municipality_code <> ''
                  AND o.address = n.address AND n.address <> '', false) AS a
  FROM old o JOIN new n ON o.year = n.year AND o.school_type = n.school_type AND n.school_type <> ''
),
found AS (SELECT year, old_code, new_code, bool_or(i) AS same_institute, bool_or(a) AS same_address
          FROM pairs WHERE i OR a GROUP BY ALL)
SELECT g.year AS school_year, g.school_code AS old_code, f.new_code, f.same_institute, f.same_address
FROM (SELECT DISTINCT year, school_code FROM old) g
LEFT JOIN found f ON f.year = g.year AND f.old_code = g.school_code"""

BUILD_SCHOOL_HISTORY_SQL = """
WITH years AS (SELECT school_year, row_number() OVER (ORDER BY school_year) AS place
               FROM (SELECT DISTINCT school_year FROM school_registry)),
versions AS (SELECT DISTINCT school_code, institute_code, school_name, school_type, municipality,
                    province, region, school_year, place
             FROM school_registry JOIN years USING (school_year)),
runs AS (SELECT *, place - row_number() OVER (
           PARTITION BY school_code, institute_code, school_name, school_type, municipality,
                        province, region ORDER BY place) AS run FROM versions)
SELECT school_code, institute_code, school_name, school_type, municipality, province, region,
       min(school_year) AS from_year, max(school_year) AS to_year, count(*)::INT AS n_years
FROM runs GROUP BY school_code, institute_code, school_name, school_type, municipality, province,
                   region, run"""

BUILD_SCHOOL_DATASET_SQL = with_ctes(REGISTRY_2024, DECODED, RATIOS, COHORT, CHANGES) + """
, schools AS (SELECT school_code, min(region) AS region, min(province) AS province FROM reg202425
              WHERE school_year = 202425 AND school_type = 'SCUOLA PRIMARIA' GROUP BY school_code),
latest AS (SELECT DISTINCT school_code, source_file, students, participants FROM enrolment_counts
           WHERE school_year = 202425
           QUALIFY rank() OVER (PARTITION BY school_code ORDER BY published_at DESC) = 1),
counts AS (SELECT e.school_code, e.students, e.participants
           FROM enr e SEMI JOIN latest l ON e.school_code = l.school_code AND e.source_file = l.source_file
           WHERE e.school_year = 202425
           QUALIFY row_number() OVER (PARTITION BY e.school_code ORDER BY
             e.students DESC NULLS LAST, e.participants DESC NULLS LAST) = 1),
classes AS (
  SELECT school_code, grade, section, track,
         bool_or(coalesce(subject IN (SELECT subject FROM kept_subjects WHERE edition = 202425), false)) AS alt
  FROM book_adoptions WHERE edition = 202425 GROUP BY ALL),
per_school AS (SELECT school_code, count(*) AS n, count(*) FILTER (alt) AS a FROM classes GROUP BY ALL)
SELECT s.school_code, s.region, s.province, c.students, c.participants,
       c.students - coalesce(c.participants, 0) AS non_participants,
       s.school_code IN (SELECT school_code FROM jumps WHERE jump) AS inconsistent,
       coalesce(n, 0) AS n_classes, coalesce(a, 0) AS n_alternative_classes
FROM schools s LEFT JOIN counts c ON c.school_code = s.school_code
LEFT JOIN per_school p ON p.school_code = s.school_code"""
