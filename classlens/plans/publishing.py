"""Publish the stored tables and the reports over them for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classlens.config import EDITION_2024
from classlens.plans import adoption_reports, editions, enrolment_jobs, enrolment_reports, registry_checks
from classlens.plans.report_views import relation_sizes
from classlens.sources.storage import job_dir
from classlens.sources.tables import Tables


def publish_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 2024/25 tables, name them and their reports for SQL, and list their sizes."""
    t = Tables(spark, data_dir)
    enrolment_jobs.ingest(
        spark, t.enrolment_counts, t.source_files, job_dir(spark, data_dir, "enrolment"))
    editions.build_edition(
        spark, t.school_registry, t.book_adoptions, t.source_files, t.isbn_fixes,
        job_dir(spark, data_dir, "editions"), EDITION_2024, t.tracked_books)
    return relation_sizes(spark, EDITION_2024.year)


_RELATIONS = {
    "enrolment": enrolment_reports.INGESTED_ENROLMENT_SQL,
    "schools": registry_checks.LOAD_REGISTRY_SQL,
    "adoptions": "SELECT * FROM book_adoptions",
    "enrolment_summary": enrolment_reports.ENROLMENT_SUMMARY_SQL,
    "coverage_report": enrolment_reports.COVERAGE_REPORT_SQL,
    "selected_adoptions": adoption_reports.SELECTED_ADOPTIONS_SQL,
    "adoptions_with_institute": adoption_reports.ADOPTIONS_WITH_INSTITUTE_SQL,
    "primary_adoptions": adoption_reports.PRIMARY_ADOPTIONS_SQL,
    "classes_per_school": adoption_reports.CLASSES_PER_SCHOOL_SQL,
}

# The size of each relation, over the adoption rows of the edition's listed files only.
PUBLISH_REPORT_VIEWS_SQL = """
WITH book_adoptions AS (
  SELECT * FROM main.book_adoptions WHERE edition = 202425 AND source_file IN (
    SELECT source_file FROM source_files WHERE edition = 202425 AND dataset = 'adoptions'))
""" + " UNION ALL ".join(
    f"SELECT '{name}' AS relation, count(*) AS n_rows FROM ({sql})" for name, sql in _RELATIONS.items())
