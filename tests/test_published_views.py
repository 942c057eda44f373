"""SQL names that follow the stored tables, and extracts refused before anything is written."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from classlens.config import EDITION_2024
from classlens.operators import reports
from classlens.operators.cleaning import decode_enrolment, filter_isbns
from classlens.plans import editions, enrolment_jobs
from classlens.plans.report_views import TABLES, relation_sizes, report_sql
from classlens.sources.tables import Tables
from tests.helpers import bag


def build(spark, t, warehouse, registry=None, adoptions=None):
    return editions.build_edition(
        spark, registry or t.school_registry, adoptions or t.book_adoptions, t.source_files,
        t.isbn_fixes, warehouse, EDITION_2024, t.tracked_books)


def sizes(spark) -> dict[str, int]:
    return {r.relation: r.n_rows for r in relation_sizes(spark, 202425).collect()}


def test_all_names_follow_builds_and_refreshes(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    wh = str(tmp_path / "wh")
    files = sorted(r[0] for r in editions.edition_file_list(t.source_files, EDITION_2024)
                   .select("source_file").collect())
    half = F.col("source_file").isin(files[::2])
    enrolment_jobs.ingest(spark, t.enrolment_counts.where("school_year = 202223"), t.source_files, wh)
    build(spark, t, wh, t.school_registry.where(half), t.book_adoptions.where(half))
    before = sizes(spark)
    assert set(before) == {*TABLES, *report_sql(202425)} and len(before) == 9

    enrolment_jobs.ingest(spark, t.enrolment_counts, t.source_files, wh)
    editions.refresh_edition(spark, t.school_registry, t.book_adoptions, t.source_files,
                             t.isbn_fixes, wh, EDITION_2024)
    refreshed = sizes(spark)
    assert refreshed["adoptions"] == editions.stored_adoptions(spark, wh, 202425).count()
    assert all(refreshed[name] > before[name] for name in before if name != "coverage_report")
    assert refreshed["coverage_report"] >= before["coverage_report"]

    build(spark, t, wh, adoptions=t.book_adoptions.where("false"))
    assert {k: v for k, v in sizes(spark).items() if "adoptions" in k} == dict.fromkeys(
        ("adoptions", "selected_adoptions", "adoptions_with_institute", "primary_adoptions"), 0)
    build(spark, t, wh)
    assert sizes(spark) == refreshed


def test_views_show_what_the_reports_compute(spark, sf01, tmp_path):
    t = Tables(spark, sf01)
    wh = str(tmp_path / "wh")
    enrolment_jobs.ingest(spark, t.enrolment_counts, t.source_files, wh)
    build(spark, t, wh)
    schools = editions.stored_registry(spark, wh, 202425).drop("edition", "source_file")
    adoptions = editions.stored_adoptions(spark, wh, 202425)
    summary = reports.enrolment_summary(decode_enrolment(t.enrolment_counts), schools)
    selected = reports.selected_adoptions(filter_isbns(adoptions, t.tracked_books, 202425), schools, 202425)
    primary = reports.primary_adoptions(adoptions, schools, 202425)
    expected = {
        "enrolment_summary": summary, "coverage_report": reports.coverage_report(summary),
        "selected_adoptions": selected, "primary_adoptions": primary,
        "adoptions_with_institute": reports.adoptions_with_institute(selected, schools),
        "classes_per_school": reports.classes_per_school(primary),
    }
    for name, report in expected.items():
        shown = spark.table(name)
        assert shown.columns == report.columns, name
        assert bag(shown.collect()) == bag(report.collect()), name


@pytest.mark.parametrize("change", [
    lambda df: df.withColumn("grade", F.col("grade").cast("string")),
    lambda df: df.drop("title"),
    lambda df: df.withColumn("colour", F.lit("red")),
])
def test_a_wrong_extract_leaves_the_old_edition(spark, sf001, tmp_path, change):
    t = Tables(spark, sf001)
    wh = str(tmp_path / "wh")
    build(spark, t, wh)
    stored = bag(editions.stored_adoptions(spark, wh, 202425).collect())
    files = set(glob.glob(f"{wh}/**", recursive=True))
    with pytest.raises(ValueError, match="grade is string|title is missing|colour is unknown"):
        build(spark, t, wh, adoptions=change(t.book_adoptions))
    assert set(glob.glob(f"{wh}/**", recursive=True)) == files
    assert bag(editions.stored_adoptions(spark, wh, 202425).collect()) == stored


def test_a_wrong_enrolment_extract_is_refused(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    with pytest.raises(ValueError, match="students is bigint instead of string"):
        enrolment_jobs.ingest(spark, t.enrolment_counts.withColumn("students", F.lit(3).cast("long")),
                              t.source_files, str(tmp_path / "wh"))
    assert not (tmp_path / "wh").exists()


def test_files_follow_the_size_of_the_data(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    n = {}
    for tasks in (2, 30):
        wh = str(tmp_path / str(tasks))
        build(spark, t, wh, adoptions=t.book_adoptions.repartition(tasks))
        n[tasks] = len(glob.glob(f"{wh}/adoptions/202425/v*/*/*.parquet"))
    listed = editions.edition_file_list(t.source_files, EDITION_2024).where("dataset = 'adoptions'")
    assert n[2] == n[30] <= listed.count()
