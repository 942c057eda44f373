"""Streaming jobs over files that arrive in batches, with a restart in between."""

from __future__ import annotations

from classlens.operators import reports
from classlens.operators.cleaning import latest_revisions
from classlens.operators.audits import enrolment_audit
from classlens.operators.cleaning import decode_enrolment
from classlens.plans import enrolment_jobs
from classlens.plans.adoption_reports import tracked_rows
from classlens.plans.inputs import edition_registry
from classlens.sources.tables import Tables
from classlens.sources.versions import read_current
from classlens.streaming import jobs
from tests.helpers import bag


def land(df, folder, parts: int, seed: int = 7):
    """Write ``df`` as ``parts`` Parquet files of random slices into ``folder``."""
    slices = df.randomSplit([1.0] * parts, seed)
    for i, part in enumerate(slices):
        part.coalesce(1).write.mode("overwrite").parquet(f"{folder}/batch-{i:02d}")


def test_report_survives_restart(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    landing = str(tmp_path / "landing")
    rows = t.book_adoptions.where("edition = 202425")
    halves = rows.randomSplit([1.0, 1.0], 3)
    land(halves[0], landing + "/a", 2)
    out, ck = str(tmp_path / "report"), str(tmp_path / "ck")

    def run():
        stream = jobs.file_stream(spark, landing + "/*/*", t.book_adoptions.schema, 1)
        jobs.selected_adoptions_stream(
            stream, edition_registry(t), t.tracked_books, t.isbn_fixes, 202425, out, ck
        )

    run()
    land(halves[1], landing + "/b", 3)
    run()
    run()
    expected = reports.selected_adoptions(tracked_rows(t), edition_registry(t), 202425)
    got = read_current(spark, out, jobs.REPORT).select(*reports.SELECTED_COLUMNS)
    assert bag(got.collect()) == bag(expected.collect())


def test_audit_and_revisions_streams(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    landing = str(tmp_path / "landing")
    # Restatements arrive first, the yearly files after them.
    raw = t.enrolment_counts
    land(raw.where("source_file LIKE '%rettifiche%'"), landing + "/a", 2)
    audit_out, latest = str(tmp_path / "audit"), str(tmp_path / "latest")

    def run():
        jobs.enrolment_audit_stream(
            jobs.file_stream(spark, landing + "/*/*", raw.schema, 1), t.source_files,
            audit_out, str(tmp_path / "ck-audit"),
        )
        jobs.enrolment_revisions_stream(
            jobs.file_stream(spark, landing + "/*/*", raw.schema, 1), latest,
            str(tmp_path / "ck-rev"),
        )

    run()
    land(raw.where("source_file NOT LIKE '%rettifiche%'"), landing + "/b", 3)
    run()
    expected_audit = enrolment_audit(decode_enrolment(raw), t.source_files)
    got_audit = read_current(spark, audit_out, enrolment_jobs.ENROLMENT_AUDIT).select(
        *expected_audit.columns
    )
    assert bag(got_audit.collect()) == bag(expected_audit.collect())
    current = enrolment_jobs.read_revisions(spark, latest)
    assert bag(current.collect()) == bag(latest_revisions(raw).collect())
