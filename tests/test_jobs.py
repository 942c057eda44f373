"""Edition builds, incremental refresh, compaction and the enrolment jobs over the
smallest table set, each writing into a fresh temporary folder."""

from __future__ import annotations

import glob
import os

from pyspark.sql import functions as F

from classlens.config import ADOPTION_COLUMNS, EDITION_2024, EDITION_2025
from classlens.operators.cleaning import (
    align_registry,
    correct_isbns,
    decode_enrolment,
    latest_revisions,
)
from classlens.plans import editions, enrolment_jobs
from classlens.schemas import ADOPTION_TABLE
from classlens.sources.tables import Tables
from classlens.sources.versions import read_current
from tests.helpers import bag


def build(spark, t, warehouse, edition):
    return editions.build_edition(
        spark, t.school_registry, t.book_adoptions, t.source_files, t.isbn_fixes, warehouse,
        edition, t.tracked_books, decode_enrolment(t.enrolment_counts),
    )


def test_build_rerun_keeps_one_copy_and_other_editions(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    wh = str(tmp_path / "wh")
    first = bag(build(spark, t, wh, EDITION_2024).collect())
    build(spark, t, wh, EDITION_2025)
    again = bag(build(spark, t, wh, EDITION_2024).collect())
    assert first == again
    stored = editions.stored_adoptions(spark, wh, 202425).select(*ADOPTION_COLUMNS)
    expected = correct_isbns(t.book_adoptions, t.isbn_fixes).where("edition = 202425")
    assert bag(stored.collect()) == bag(expected.collect())
    reg = editions.stored_registry(spark, wh, 202526).drop("edition", "source_file")
    assert reg.where("sector <> 'PUBBLICA'").count() == 0
    expected_2025 = align_registry(t.school_registry, t.source_files, 202526, ["PUBBLICA"])
    assert bag(reg.collect()) == bag(expected_2025.collect())
    assert editions.stored_adoptions(spark, wh, 202425).count() == expected.count()


def test_build_publishes_report_views(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    build(spark, t, str(tmp_path / "wh"), EDITION_2024)
    n = spark.sql("SELECT sum(classes) AS n FROM selected_adoptions").first().n
    assert n and n > 0
    for view in ("schools", "adoptions", "primary_adoptions", "classes_per_school", "enrolment",
                 "adoptions_with_institute", "enrolment_summary", "coverage_report"):
        assert spark.sql(f"SELECT count(*) AS n FROM {view}").first().n > 0, view


def test_refresh_in_pieces_equals_full_build(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    full_wh, inc_wh = str(tmp_path / "full"), str(tmp_path / "inc")
    full = bag(build(spark, t, full_wh, EDITION_2024).collect())
    files = [r.source_file for r in editions.edition_file_list(t.source_files, EDITION_2024).collect()]
    first_half = spark.createDataFrame([(f,) for f in files[::2]], "source_file string")

    def refresh(available=None):
        return editions.refresh_edition(
            spark, t.school_registry, t.book_adoptions, t.source_files, t.isbn_fixes, inc_wh,
            EDITION_2024, available,
        )

    partial = refresh(first_half).collect()
    assert {r.source_file for r in partial} == set(files[::2])
    assert bag(refresh().collect()) == full
    # Nothing is loaded twice on a further run.
    assert bag(refresh().collect()) == full
    for stored in (editions.stored_registry, editions.stored_adoptions):
        a, b = stored(spark, full_wh, 202425), stored(spark, inc_wh, 202425)
        assert bag(a.collect()) == bag(b.collect())


def test_rebuild_drops_a_file_that_left_the_edition(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    wh = str(tmp_path / "wh")
    build(spark, t, wh, EDITION_2024)
    gone = editions.stored_adoptions(spark, wh, 202425).select("source_file").first()[0]
    t.source_files = t.source_files.where(F.col("source_file") != gone)
    build(spark, t, wh, EDITION_2024)
    stored = editions.stored_adoptions(spark, wh, 202425)
    assert stored.count() > 0
    assert stored.where(F.col("source_file") == gone).count() == 0


def test_compaction_keeps_rows_and_bounds_files(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    dst = str(tmp_path / "adoptions")
    other = editions.compact_edition(spark, t.book_adoptions, dst, 202526, 3)
    rows = editions.compact_edition(spark, t.book_adoptions, dst, 202425, 2)
    assert 1 <= len(glob.glob(os.path.join(dst, "202425", "v*", "*.parquet"))) <= 2
    assert bag(rows.unionByName(other).collect()) == bag(t.book_adoptions.collect())


def test_compaction_keeps_like_rows_together_in_even_files(spark, tmp_path):
    """Files stay as compact as the source, also where one edition follows the other in it."""
    n = 80_000
    typed = {"edition": F.when(F.col("id") < n // 2, 202425).otherwise(202526),
             "grade": F.lit(1), "published_at": F.lit("2024-09-10").cast("timestamp")}
    # Made up for the test: one long text for every 100 neighbouring rows.
    text = F.sha2((F.col("id") / 100).cast("int").cast("string"), 512)
    rows = spark.range(0, n, 1, 8).select(
        *[typed.get(c, text).cast(f).alias(c) for c, f in (
            (f.name, f.dataType) for f in ADOPTION_TABLE.fields) if c in ADOPTION_COLUMNS])
    rows.where("edition = 202425").write.parquet(str(tmp_path / "source"))
    got = editions.compact_edition(spark, rows, str(tmp_path / "adoptions"), 202425, 2)
    assert bag(got.collect()) == bag(rows.where("edition = 202425").select(*ADOPTION_COLUMNS).collect())

    def sizes(pattern):
        return [os.path.getsize(f) for f in glob.glob(str(tmp_path / pattern))]

    files = sizes("adoptions/202425/v*/*.parquet")
    assert len(files) == 2 and max(files) < 2 * min(files)
    assert sum(files) < 1.5 * sum(sizes("source/*.parquet"))


def test_ingest_rerun_replaces_table(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    wh = str(tmp_path / "enr")
    n = t.enrolment_counts.count()
    assert enrolment_jobs.ingest(spark, t.enrolment_counts, t.source_files, wh).count() == n
    assert enrolment_jobs.ingest(spark, t.enrolment_counts, t.source_files, wh).count() == n
    checked = bag(enrolment_jobs.check_anomalies(spark, wh, t.school_registry).collect())
    assert sum(checked.values()) == n
    assert bag(enrolment_jobs.check_anomalies(spark, wh, t.school_registry).collect()) == checked
    audit = read_current(spark, f"{wh}/enrolment_audit", enrolment_jobs.ENROLMENT_AUDIT)
    assert audit.agg(F.sum("n_rows")).first()[0] == n


def test_revision_merge_is_order_free_and_idempotent(spark, sf001, tmp_path):
    raw = Tables(spark, sf001).enrolment_counts
    expected = bag(latest_revisions(raw).collect())
    late = raw.where(F.col("source_file").contains("rettifiche"))
    early = raw.where(~F.col("source_file").contains("rettifiche"))
    table = str(tmp_path / "latest")
    enrolment_jobs.merge_revisions(spark, late, table)
    merged = enrolment_jobs.merge_revisions(spark, early, table)
    assert bag(merged.collect()) == expected
    assert bag(enrolment_jobs.merge_revisions(spark, raw, table).collect()) == expected
    # A batch of one school year rewrites that year alone.
    before = set(glob.glob(f"{table}/*/v*"))
    enrolment_jobs.merge_revisions(spark, raw.where("school_year = 202223"), table)
    new = set(glob.glob(f"{table}/*/v*")) - before
    assert {os.path.basename(os.path.dirname(path)) for path in new} == {"202223"}


def test_refresh_repairs_a_run_stopped_before_logging(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    full = bag(build(spark, t, str(tmp_path / "full"), EDITION_2024).collect())
    wh = str(tmp_path / "stopped")
    # A run that wrote some files' partitions and stopped before recording them.
    registry, adoptions = editions.edition_rows(
        t.school_registry, t.book_adoptions, t.source_files, t.isbn_fixes, EDITION_2024
    )
    some = adoptions.where(F.col("source_file").contains("montalba"))
    editions.add_files(spark, some, editions.adoptions_table(wh, 202425))
    result = editions.refresh_edition(
        spark, t.school_registry, t.book_adoptions, t.source_files, t.isbn_fixes, wh, EDITION_2024
    )
    assert bag(result.collect()) == full
    log = spark.read.parquet(editions.load_log_path(wh))
    assert log.count() == log.select("source_file").distinct().count() == len(full)


def test_uncommitted_version_is_never_read(spark, tmp_path):
    from classlens.sources import versions

    table = str(tmp_path / "t")
    schema = "n long"
    assert versions.read_current(spark, table, spark.range(0).schema).count() == 0
    versions.write_version(spark, spark.range(3).toDF("n"), table)
    # A write that stopped before its commit: rows on disk, no log entry.
    spark.range(100).toDF("n").write.parquet(f"{table}/v000001-stopped")
    current = versions.read_current(spark, table, spark.createDataFrame([], schema).schema)
    assert sorted(r.n for r in current.collect()) == [0, 1, 2]
    versions.write_version(spark, spark.range(5).toDF("n"), table)
    assert versions.read_current(spark, table, current.schema).count() == 5
    assert versions.current(spark, table)[0] == 1
