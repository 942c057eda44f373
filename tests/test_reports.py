"""Hand-worked adoption report cases: grouping by title, pooling unregistered schools,
ISBN correction, the parent-institute fan-out and the per-school class estimate."""

from __future__ import annotations

from classlens.config import ADOPTION_FIELDS, REGISTRY_COLUMNS
from classlens.operators import reports
from classlens.operators.cleaning import correct_isbns, filter_isbns, keep_subjects

YEAR = 202425


def registry_frame(spark, rows):
    """Registry rows from (year, code, institute, type); other columns are constant."""
    full = []
    for year, code, institute, school_type in rows:
        values = {c: f"{c}-{code}" for c in REGISTRY_COLUMNS}
        values.update(
            school_year=year, school_code=code, institute_code=institute,
            school_type=school_type, sector="PUBBLICA", region="NORD", province="PR",
        )
        full.append(tuple(values[c] for c in REGISTRY_COLUMNS))
    schema = ", ".join(
        f"{c} {'int' if c == 'school_year' else 'string'}" for c in REGISTRY_COLUMNS
    )
    return spark.createDataFrame(full, schema)


def adoption_frame(spark, rows, edition=YEAR):
    """Adoption rows from (code, isbn, title, copies)."""
    out = []
    for code, isbn, title, copies in rows:
        values = {c: "" for c in ADOPTION_FIELDS}
        values.update(school_code=code, grade=1, isbn=isbn, title=title, subject="S")
        for _ in range(copies):
            out.append(tuple(values[c] for c in ADOPTION_FIELDS) + (edition, "f.csv", None))
    schema = ", ".join(
        f"{c} {'int' if c == 'grade' else 'string'}" for c in ADOPTION_FIELDS
    ) + ", edition int, source_file string, published_at timestamp"
    return spark.createDataFrame(out, schema)


def example(spark):
    """Made-up registry and adoption rows: one institute, three primary schools and an
    unregistered code; a wrong ISBN fixed to a tracked one."""
    registry = registry_frame(
        spark,
        [
            (202223, "I1", "I1", "ISTITUTO COMPRENSIVO"),
            (202425, "I1", "I1", "ISTITUTO COMPRENSIVO"),
            (202425, "P1", "I1", "SCUOLA PRIMARIA"),
            (202425, "P2", "§", "SCUOLA PRIMARIA"),
            (202223, "P3", "I1", "SCUOLA PRIMARIA"),
        ],
    )
    adoptions = adoption_frame(
        spark,
        [
            ("P1", "W1", "ALFA", 2),
            ("P1", "W2", "ALFA", 1),
            ("P1", "BAD", "BETA", 1),
            ("P1", "N1", "MATH", 4),
            ("P2", "W1", "ALFA", 1),
            ("P3", "W1", "ALFA", 1),
            ("X9", "W1", "ALFA", 1),
        ],
    )
    tracked = spark.createDataFrame([(YEAR, "W1"), (YEAR, "W2")], "edition int, isbn string")
    fixes = spark.createDataFrame([(YEAR, "BAD", "W1")], "edition int, wrong_isbn string, right_isbn string")
    corrected = correct_isbns(adoptions, fixes)
    return registry, corrected, filter_isbns(corrected, tracked, YEAR)


def test_selected_adoptions_pools_unknown_schools_and_merges_titles(spark):
    registry, _, tracked = example(spark)
    report = reports.selected_adoptions(tracked, registry, YEAR)
    got = sorted((r.school_code or "", r.title, r.classes) for r in report.collect())
    assert got == [("", "ALFA", 2), ("P1", "ALFA", 3), ("P1", "BETA", 1), ("P2", "ALFA", 1)]
    assert report.columns == reports.SELECTED_COLUMNS
    # Classes sum to the number of tracked rows when the registry key is unique.
    assert sum(r.classes for r in report.collect()) == tracked.count()


def test_selected_adoptions_is_ordered_by_classes(spark):
    registry, _, tracked = example(spark)
    classes = [r.classes for r in reports.selected_adoptions(tracked, registry, YEAR).collect()]
    assert classes == sorted(classes, reverse=True)


def test_adoptions_with_institute_fans_out_over_parent_years(spark):
    registry, _, tracked = example(spark)
    report = reports.selected_adoptions(tracked, registry, YEAR)
    joined = reports.adoptions_with_institute(report, registry)
    assert joined.count() == 6
    unmatched = joined.where("parent_school_code IS NULL").collect()
    assert sorted(r.institute_code or "" for r in unmatched) == ["", "§"]


def test_primary_adoptions_drop_unregistered_schools(spark):
    registry, corrected, _ = example(spark)
    report = reports.primary_adoptions(corrected, registry, YEAR)
    got = sorted((r.school_code, r.title, r.classes) for r in report.collect())
    assert got == [("P1", "ALFA", 3), ("P1", "BETA", 1), ("P1", "MATH", 4), ("P2", "ALFA", 1)]
    per_school = sorted(
        (r.school_code, r.n_classes) for r in reports.classes_per_school(report).collect()
    )
    assert per_school == [("P1", 4), ("P2", 1)]


def test_correct_isbns_keeps_rows_and_is_idempotent(spark):
    _, corrected, _ = example(spark)
    fixes = spark.createDataFrame([(YEAR, "BAD", "W1")], "edition int, wrong_isbn string, right_isbn string")
    assert corrected.count() == 11
    assert corrected.where("isbn = 'BAD'").count() == 0
    assert corrected.where("title = 'BETA'").first().isbn == "W1"
    twice = correct_isbns(corrected, fixes)
    assert sorted(twice.collect()) == sorted(corrected.collect())


def test_keep_subjects_keeps_null_and_exact_labels(spark):
    kept = spark.createDataFrame([(YEAR, "ALT ")], "edition int, subject string")
    base = adoption_frame(spark, [("P1", "W1", "ALFA", 1)])
    rows = (
        base.withColumn("subject", base.subject.substr(0, 0))
        .unionByName(base.selectExpr(*[c if c != "subject" else "'ALT ' AS subject" for c in base.columns]))
        .unionByName(base.selectExpr(*[c if c != "subject" else "'ALT' AS subject" for c in base.columns]))
        .unionByName(base.selectExpr(*[c if c != "subject" else "CAST(NULL AS STRING) AS subject" for c in base.columns]))
    )
    result = keep_subjects(rows, kept)
    assert sorted(str(r.subject) for r in result.collect()) == ["ALT ", "None"]
    assert keep_subjects(result, kept).count() == result.count()


def test_adoptions_with_institute_can_pin_the_parent_year(spark):
    registry, _, tracked = example(spark)
    report = reports.selected_adoptions(tracked, registry, YEAR)
    pinned = reports.adoptions_with_institute(report, registry, year=YEAR)
    assert pinned.count() == report.count()
    assert pinned.where("parent_school_code = 'I1'").count() == 2
