"""Yearly edition builds: load registry and adoption extracts, clean them, write the tables.

Each edition has its own registry and adoption table, partitioned by ``source_file``. A build
writes a new version of both, so a rerun leaves one copy of each file's rows, none of a file
that has left the edition, and never touches another edition. The incremental refresh adds
the files not yet stored to the current version and keeps a durable log of loaded files, so
restarts neither skip nor double a file.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classlens.config import (
    ADOPTION_COLUMNS,
    DATASET_ADOPTIONS,
    DATASET_REGISTRY,
    EDITION_2024,
    EDITION_2025,
    EDITIONS,
    Edition,
)
from classlens.operators import reports
from classlens.operators.cleaning import (
    align_registry,
    correct_isbns,
    decode_enrolment,
    edition_files,
    keep_subjects,
)
from classlens.plans.expected_sql import CORRECTED, REGISTRY_2024, with_ctes
from classlens.plans.report_views import publish_reports, publish_table
from classlens.schemas import (
    ADOPTION_TABLE,
    LOAD_LOG,
    RAW_ADOPTIONS,
    RAW_REGISTRY,
    REGISTRY_TABLE,
    require_schema,
)
from classlens.sources.csv import (
    read_adoptions_csv,
    read_fixes_csv,
    read_listing_csv,
    read_registry_csv,
)
from classlens.sources.sinks import append_rows, read_stored, write_partitions
from classlens.sources.storage import job_dir
from classlens.sources.tables import Tables
from classlens.sources.versions import current, read_current, write_version, write_versions

PARTITIONS = ["source_file"]


def registry_table(warehouse: str, year: int) -> str:
    return f"{warehouse}/registry/{year}"


def adoptions_table(warehouse: str, year: int) -> str:
    return f"{warehouse}/adoptions/{year}"


def load_log_path(warehouse: str) -> str:
    return f"{warehouse}/_loaded_files"


def edition_file_list(source_files: DataFrame, edition: Edition) -> DataFrame:
    """The files an edition loads: registry files of its sectors and its adoption files."""
    reg = edition_files(source_files, edition.year, DATASET_REGISTRY, edition.sectors)
    ado = edition_files(source_files, edition.year, DATASET_ADOPTIONS)
    return reg.select("source_file", F.lit(DATASET_REGISTRY).alias("dataset")).unionByName(
        ado.select("source_file", F.lit(DATASET_ADOPTIONS).alias("dataset"))
    )


def edition_rows(
    raw_registry: DataFrame,
    raw_adoptions: DataFrame,
    source_files: DataFrame,
    isbn_fixes: DataFrame,
    edition: Edition,
    kept_subjects: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """The cleaned registry and adoption rows an edition writes.

    Extracts with a missing, unknown or wrongly typed column raise ValueError, before anything
    is written.
    """
    require_schema(raw_registry, RAW_REGISTRY, "registry extracts")
    require_schema(raw_adoptions, RAW_ADOPTIONS, "adoption extracts")
    registry = align_registry(
        raw_registry, source_files, edition.year, edition.sectors, keep_source_file=True
    ).withColumn("edition", F.lit(edition.year))
    listed = edition_files(source_files, edition.year, DATASET_ADOPTIONS).select("source_file")
    adoptions = raw_adoptions.where(F.col("edition") == edition.year).join(
        listed, "source_file", "left_semi")
    if edition.correct_isbns:
        adoptions = correct_isbns(adoptions, isbn_fixes)
    if edition.only_kept_subjects:
        if kept_subjects is None:
            raise ValueError("an edition of kept subjects only needs their list")
        adoptions = keep_subjects(adoptions, kept_subjects)
    return registry, adoptions.select(*ADOPTION_COLUMNS)


def stored_registry(spark: SparkSession, warehouse: str, year: int) -> DataFrame:
    return read_current(spark, registry_table(warehouse, year), REGISTRY_TABLE)


def stored_adoptions(spark: SparkSession, warehouse: str, year: int) -> DataFrame:
    return read_current(spark, adoptions_table(warehouse, year), ADOPTION_TABLE)


def add_files(spark: SparkSession, rows: DataFrame, table: str) -> None:
    """Add the files whose rows are given to the current version of ``table``."""
    found = current(spark, table)
    if found is None:
        write_version(spark, rows, table, PARTITIONS)
    else:
        write_partitions(rows, found[1], PARTITIONS)


def stored_file_counts(spark: SparkSession, warehouse: str, year: int) -> DataFrame:
    """Rows per file of an edition in the stored tables (source_file, dataset, n_rows)."""
    reg = stored_registry(spark, warehouse, year).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows")
    ).withColumn("dataset", F.lit(DATASET_REGISTRY))
    ado = stored_adoptions(spark, warehouse, year).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows")
    ).withColumn("dataset", F.lit(DATASET_ADOPTIONS))
    return reg.unionByName(ado)


def file_counts(files: DataFrame, stored: DataFrame) -> DataFrame:
    """Rows per listed file in the stored tables, 0 for files without rows."""
    return files.join(stored, ["source_file", "dataset"], "left").select(
        "source_file", "dataset", F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows")
    )


def publish_edition(
    spark: SparkSession, warehouse: str, year: int, tracked_books: DataFrame | None = None
) -> None:
    """Name an edition's stored tables and its reports for SQL (``classlens.plans.report_views``)."""
    publish_table(stored_registry(spark, warehouse, year).drop("edition", "source_file"), "schools")
    publish_table(stored_adoptions(spark, warehouse, year), "adoptions")
    publish_reports(spark, year, tracked_books)


def build_edition(
    spark: SparkSession,
    raw_registry: DataFrame,
    raw_adoptions: DataFrame,
    source_files: DataFrame,
    isbn_fixes: DataFrame,
    warehouse: str,
    edition: Edition,
    tracked_books: DataFrame | None = None,
    enrolment: DataFrame | None = None,
    kept_subjects: DataFrame | None = None,
    gather: bool = True,
) -> DataFrame:
    """Build one edition into ``warehouse`` and return the rows stored per loaded file.

    Pass ``gather=False`` where each task reads rows of one extract only, as from CSV files.
    """
    registry, adoptions = edition_rows(
        raw_registry, raw_adoptions, source_files, isbn_fixes, edition, kept_subjects)
    write_versions(spark, {registry_table(warehouse, edition.year): registry,
                           adoptions_table(warehouse, edition.year): adoptions}, PARTITIONS,
                   gather)
    if edition.publish_views:
        if enrolment is not None:
            publish_table(enrolment, "enrolment")
        publish_edition(spark, warehouse, edition.year, tracked_books)
    files = edition_file_list(source_files, edition)
    return file_counts(files, stored_file_counts(spark, warehouse, edition.year))


def refresh_edition(
    spark: SparkSession,
    raw_registry: DataFrame,
    raw_adoptions: DataFrame,
    source_files: DataFrame,
    isbn_fixes: DataFrame,
    warehouse: str,
    edition: Edition,
    available: DataFrame | None = None,
) -> DataFrame:
    """Load the edition's files that are available but not yet stored.

    ``available`` lists the files that have arrived (a ``source_file`` column); by default
    every listed file of the edition is taken as arrived. A file is stored once its rows are
    in the table, or once the log records it as empty; only the other files are read. Each
    pending file is written by replacing its own partition, so a stop during the write is
    repaired by the next run. The log then records every stored file it lacks.
    """
    year = edition.year
    files = edition_file_list(source_files, edition)
    if available is not None:
        files = files.join(available.select("source_file").distinct(), "source_file", "left_semi")
    log = read_stored(spark, load_log_path(warehouse), LOAD_LOG).where(F.col("edition") == year)
    stored = stored_file_counts(spark, warehouse, year)
    done = stored.select("source_file", "dataset").unionByName(
        log.where(F.col("n_rows") == 0).select("source_file", "dataset")
    )
    # Materialised before the writes below change what "stored" means.
    pending = files.join(done, ["source_file", "dataset"], "left_anti").checkpoint()
    # The listing names a few dozen files, so their names go to the scan as a filter.
    names = [row["source_file"] for row in pending.select("source_file").collect()]
    if names:
        registry, adoptions = edition_rows(
            raw_registry.where(F.col("source_file").isin(names)),
            raw_adoptions.where(F.col("source_file").isin(names)),
            source_files,
            isbn_fixes,
            edition,
        )
        add_files(spark, registry, registry_table(warehouse, year))
        add_files(spark, adoptions, adoptions_table(warehouse, year))
    if edition.publish_views:
        publish_edition(spark, warehouse, year)
    stored_now = stored_file_counts(spark, warehouse, year)
    counts = file_counts(files, stored_now)
    # Files now stored, or just loaded (an empty file stores no rows), that the log lacks.
    present = counts.join(stored_now.select("source_file", "dataset"), ["source_file", "dataset"], "left_semi")
    newly = present.unionByName(counts.join(pending, ["source_file", "dataset"], "left_semi")).distinct()
    unlogged = newly.join(log, ["source_file", "dataset"], "left_anti").select(
        F.lit(year).alias("edition"), "dataset", "source_file", "n_rows",
        F.current_timestamp().alias("loaded_at"),
    ).checkpoint()
    append_rows(unlogged, load_log_path(warehouse))
    logged = read_stored(spark, load_log_path(warehouse), LOAD_LOG).where(F.col("edition") == year)
    return counts.join(logged.select("source_file", "dataset").distinct(), ["source_file", "dataset"], "left_semi")


def build_from_csv(
    spark: SparkSession, folder: str, warehouse: str, year: int, multiline: bool = True
) -> DataFrame:
    """Build an edition from a folder of published CSV extracts; returns its stored adoptions.

    The folder holds the extract files, ``source_files.csv`` (which lists them with dataset,
    sector, edition, school year and publication time) and ``isbn_fixes.csv`` (edition, wrong
    and right ISBN). Registry layouts may differ. A listed file that is missing, and a row with
    a wrong number of fields, fail the build and leave the stored edition as it was.
    """
    edition = EDITIONS[year]
    listing = read_listing_csv(spark, f"{folder}/source_files.csv")
    fixes = read_fixes_csv(spark, f"{folder}/isbn_fixes.csv")
    # A few dozen files.
    files = edition_file_list(listing, edition).collect()
    paths = {dataset: [f"{folder}/{f.source_file}" for f in files if f.dataset == dataset]
             for dataset in (DATASET_REGISTRY, DATASET_ADOPTIONS)}
    build_edition(
        spark, read_registry_csv(spark, paths[DATASET_REGISTRY], listing, multiline),
        read_adoptions_csv(spark, paths[DATASET_ADOPTIONS], year, listing, multiline),
        listing, fixes, warehouse, edition, gather=False)
    return stored_adoptions(spark, warehouse, year).drop("published_at")


def compact_edition(
    spark: SparkSession, source: DataFrame, destination: str, year: int, n_files: int
) -> DataFrame:
    """Write one edition's adoption rows as at most ``n_files`` files and read them back.

    The rows become a new version of ``<destination>/<year>``: until the rewrite has fully
    succeeded the old one stays readable, and other editions are untouched.

    Each file is written by one task. So that it reads little, the edition is first set apart
    in Parquet files, as many as the source is read in, and each task joins an equal part of
    them. A shuffle of single rows would hand it many times the bytes.
    """
    if n_files < 1:
        raise ValueError("n_files must be at least 1")
    rows = source.where(F.col("edition") == year).select(*ADOPTION_COLUMNS)
    table = f"{destination}/{year}"
    apart = f"{table}/apart-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(apart)
    write_version(spark, spark.read.schema(rows.schema).parquet(apart).coalesce(n_files), table)
    return read_current(spark, table, ADOPTION_TABLE).select(*ADOPTION_COLUMNS)


def _build(spark: SparkSession, data_dir: str, edition: Edition, views: bool) -> DataFrame:
    t = Tables(spark, data_dir)
    return build_edition(
        spark, t.school_registry, t.book_adoptions, t.source_files, t.isbn_fixes,
        job_dir(spark, data_dir, "editions"), edition, t.tracked_books if views else None,
        decode_enrolment(t.enrolment_counts) if views else None,
    )


def build_edition_2024(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 2024/25 edition (both sectors, ISBN correction, report views)."""
    return _build(spark, data_dir, EDITION_2024, views=True)


def build_edition_2025(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 2025/26 edition (public registry only, no correction, no views)."""
    return _build(spark, data_dir, EDITION_2025, views=False)


def refresh_edition_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load into the 2024/25 edition every arrived file not yet loaded, and list loaded files."""
    t = Tables(spark, data_dir)
    return refresh_edition(
        spark, t.school_registry, t.book_adoptions, t.source_files, t.isbn_fixes,
        job_dir(spark, data_dir, "editions"), EDITION_2024,
    )


def compact_adoptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the 2024/25 adoption rows as four files and read them back."""
    t = Tables(spark, data_dir)
    destination = f"{job_dir(spark, data_dir, 'compacted')}/adoptions"
    return compact_edition(spark, t.book_adoptions, destination, EDITION_2024.year, n_files=4)


def build_edition_from_csv(
    spark: SparkSession, folder: str, year: int = EDITION_2024.year
) -> DataFrame:
    """Build an edition from a folder of published CSV extracts and return its adoptions."""
    return build_from_csv(spark, folder, job_dir(spark, folder, "editions"), year)


def build_alternative_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 2024/25 edition without the ordinary subjects, and count classes per title
    and primary school over what is left."""
    t = Tables(spark, data_dir)
    warehouse = job_dir(spark, data_dir, "alternative_edition")
    edition = replace(EDITION_2024, only_kept_subjects=True, publish_views=False)
    build_edition(spark, t.school_registry, t.book_adoptions, t.source_files, t.isbn_fixes,
                  warehouse, edition, kept_subjects=t.kept_subjects)
    return reports.primary_adoptions(
        stored_adoptions(spark, warehouse, edition.year),
        stored_registry(spark, warehouse, edition.year), edition.year)


_FILE_COUNTS = """
WITH files AS (
  SELECT source_file, dataset FROM source_files
  WHERE edition = {edition}
    AND (dataset = 'adoptions' OR (dataset = 'registry'{sector_filter}))
),
counts AS (
  SELECT 'registry' AS dataset, source_file, count(*) AS n FROM school_registry GROUP BY 2
  UNION ALL
  SELECT 'adoptions', source_file, count(*) FROM book_adoptions WHERE edition = {edition} GROUP BY 2
)
SELECT f.source_file, f.dataset, coalesce(c.n, 0) AS n_rows
FROM files f LEFT JOIN counts c ON f.source_file = c.source_file AND f.dataset = c.dataset"""

# Rows stored per loaded file after each build.
BUILD_EDITION_2024_SQL = _FILE_COUNTS.format(edition=202425, sector_filter="")
BUILD_EDITION_2025_SQL = _FILE_COUNTS.format(
    edition=202526, sector_filter=" AND sector = 'PUBBLICA'"
)

# A compacted edition holds exactly the edition's rows.
COMPACT_ADOPTIONS_SQL = "SELECT * FROM book_adoptions WHERE edition = 202425"

BUILD_ALTERNATIVE_EDITION_SQL = with_ctes(CORRECTED, REGISTRY_2024) + """
SELECT count(*) AS classes, a.title, r.school_code, r.school_name, r.school_type, r.municipality,
       min(r.province) AS province, r.region
FROM ca a JOIN reg202425 r ON a.school_code = r.school_code AND r.school_year = 202425
WHERE a.edition = 202425 AND r.school_type = 'SCUOLA PRIMARIA'
  AND a.source_file IN (SELECT source_file FROM source_files
                        WHERE edition = 202425 AND dataset = 'adoptions')
  AND (a.subject IS NULL OR a.subject IN (SELECT subject FROM kept_subjects WHERE edition = 202425))
GROUP BY a.title, r.school_code, r.school_name, r.school_type, r.municipality, r.region"""
