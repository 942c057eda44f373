"""Enrolment jobs: load and decode the yearly extracts, audit the load, quarantine invalid
rows, merge restatements and write the table with the anomaly check applied.

Every job writes its result as a new version of its table (see
``classlens.sources.versions``) and reads it back, so a rerun replaces rather than appends,
readers never see a half-written table, and nothing is overwritten or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classlens.config import COHORT_YEARS, ENROLMENT_COLUMNS, JUMP_THRESHOLD
from classlens.operators import anomalies, audits
from classlens.operators.cleaning import decode_enrolment, latest_revisions
from classlens.operators.cleaning import validate_enrolment as invalid_rows
from pyspark.sql import types as T

from classlens.plans.report_views import publish_table
from classlens.schemas import ENROLMENT_TABLE, RAW_ENROLMENT, require_schema
from classlens.sources.sinks import append_rows, read_stored
from classlens.sources.versions import read_current, write_version
from classlens.sources.storage import job_dir
from classlens.sources.tables import Tables

REVISION_COLUMNS = [
    "school_year", "school_code", "students", "participants", "source_file", "published_at",
]


ENROLMENT_AUDIT = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("school_year", T.IntegerType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_censored", T.LongType()),
        T.StructField("students", T.LongType()),
        T.StructField("students_participant_censored", T.LongType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("school_year", T.IntegerType()),
        T.StructField("school_code", T.StringType()),
        T.StructField("students", T.StringType()),
        T.StructField("participants", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


YEARS = T.StructType([T.StructField("school_year", T.IntegerType())])


def enrolment_table(warehouse: str) -> str:
    return f"{warehouse}/enrolment"


def read_enrolment(spark: SparkSession, table: str) -> DataFrame:
    """The current version of a decoded enrolment table."""
    return read_current(spark, table, ENROLMENT_TABLE).select(*ENROLMENT_COLUMNS)


def ingest(
    spark: SparkSession, raw_enrolment: DataFrame, source_files: DataFrame, warehouse: str
) -> DataFrame:
    """Decode raw enrolment rows into a new version of ``<warehouse>/enrolment``.

    The table is partitioned by school year; each run writes a whole new version, so a rerun
    replaces the table and never doubles rows. The per-file audit, taken on the decoded rows
    before any anomaly flag, becomes a new version of ``<warehouse>/enrolment_audit``. The table
    is named ``enrolment`` for SQL. Extracts with a missing, unknown or wrongly typed column
    raise ValueError, before anything is written.
    """
    require_schema(raw_enrolment, RAW_ENROLMENT, "enrolment extracts")
    table = enrolment_table(warehouse)
    write_version(spark, decode_enrolment(raw_enrolment), table, ["school_year"])
    stored = read_enrolment(spark, table)
    write_version(spark, audits.enrolment_audit(stored, source_files), f"{warehouse}/enrolment_audit")
    publish_table(stored, "enrolment")
    return stored


def check_anomalies(
    spark: SparkSession,
    warehouse: str,
    registry: DataFrame,
    years=COHORT_YEARS,
    threshold: float = JUMP_THRESHOLD,
) -> DataFrame:
    """Write the anomaly-checked enrolment rows as a new version of a separate table.

    The checked rows go to ``<warehouse>/enrolment_checked``; the loaded table and its audit
    stay as they were, and running the check again gives the same rows.
    """
    loaded = read_enrolment(spark, enrolment_table(warehouse))
    checked = f"{warehouse}/enrolment_checked"
    write_version(spark, anomalies.find_anomalies(loaded, registry, years, threshold), checked, ["school_year"])
    return read_enrolment(spark, checked)


def quarantine(spark: SparkSession, raw_enrolment: DataFrame, warehouse: str) -> DataFrame:
    """Write invalid enrolment rows with their reason, and their counts per file."""
    table = f"{warehouse}/enrolment_quarantine"
    write_version(spark, invalid_rows(raw_enrolment), table)
    rows = read_current(spark, table, QUARANTINE)
    counts = rows.groupBy("source_file", "reason").agg(F.count(F.lit(1)).alias("n_rows"))
    write_version(spark, counts, f"{warehouse}/enrolment_quarantine_counts")
    return rows.select(*QUARANTINE.fieldNames())


def _stored_years(spark: SparkSession, table: str) -> list[int | None]:
    """The school years a latest-counts table holds, a few in all."""
    return [row[0] for row in read_stored(spark, f"{table}/_years", YEARS).distinct().collect()]


def read_revisions(spark: SparkSession, table: str) -> DataFrame:
    """The current latest-counts table (empty before the first merge)."""
    rows = spark.createDataFrame([], RAW_ENROLMENT)
    for year in _stored_years(spark, table):
        rows = rows.unionByName(read_current(spark, f"{table}/{year}", RAW_ENROLMENT))
    return rows.select(*REVISION_COLUMNS)


def merge_revisions(spark: SparkSession, incoming: DataFrame, table: str) -> DataFrame:
    """Merge enrolment rows into the stored table so each school and year keeps its latest
    published counts.

    Every school year is a versioned table of its own, and only the years among the incoming
    rows are rewritten. A stop before a year's commit leaves its previous version current.
    Merging the same rows again, or in another order, gives the same rows.
    """
    known = _stored_years(spark, table)
    # Kept, so that the extracts are read once and not for every year.
    incoming = incoming.select(*REVISION_COLUMNS).persist()
    try:
        for (year,) in incoming.select("school_year").distinct().collect():
            stored = read_current(spark, f"{table}/{year}", RAW_ENROLMENT)
            arrived = incoming.where(F.col("school_year").eqNullSafe(year))
            write_version(spark, latest_revisions(stored.unionByName(arrived)), f"{table}/{year}")
            if year not in known:
                append_rows(spark.createDataFrame([(year,)], YEARS), f"{table}/_years")
    finally:
        incoming.unpersist()
    return read_revisions(spark, table)


def ingest_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, decode and audit every enrolment extract, and return the written table."""
    t = Tables(spark, data_dir)
    return ingest(spark, t.enrolment_counts, t.source_files, job_dir(spark, data_dir, "enrolment"))


def find_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load enrolment, then write and return it with inconsistent cohort schools flagged."""
    t = Tables(spark, data_dir)
    warehouse = job_dir(spark, data_dir, "enrolment")
    ingest(spark, t.enrolment_counts, t.source_files, warehouse)
    return check_anomalies(spark, warehouse, t.school_registry)


def validate_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine enrolment rows that cannot be decoded or are inconsistent."""
    t = Tables(spark, data_dir)
    return quarantine(spark, t.enrolment_counts, job_dir(spark, data_dir, "enrolment"))


def apply_enrolment_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all enrolment extracts, restatements included, into the latest counts."""
    t = Tables(spark, data_dir)
    table = f"{job_dir(spark, data_dir, 'revisions')}/enrolment_latest"
    return merge_revisions(spark, t.enrolment_counts, table)


# What the jobs return, stated over the extract tables.
APPLY_ENROLMENT_REVISIONS_SQL = """
SELECT DISTINCT e.school_year, e.school_code, e.students, e.participants, e.source_file,
       e.published_at
FROM enrolment_counts e
JOIN (SELECT school_year, school_code, max(published_at) AS latest FROM enrolment_counts
      GROUP BY school_year, school_code) l
  ON e.school_year = l.school_year AND e.school_code = l.school_code
 AND e.published_at = l.latest"""
