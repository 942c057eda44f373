"""Hand-worked censoring and anomaly cases.

Cells are raw ``students / participants`` texts. Every school except F is registered in
2021/22 only; F is not registered. The threshold is 0.75.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from classlens.config import REGISTRY_COLUMNS
from classlens.operators import anomalies, audits, reports
from classlens.operators.cleaning import decode_enrolment

# Made-up enrolment counts per school and year.
RAW = [
    ("A", 202122, "100", "90"), ("A", 202223, "100", "88"),
    ("B", 202122, "100", "80"), ("B", 202223, "100", "40"), ("B", 202324, "50", "<=3"),
    ("C", 202122, "8", "4"), ("C", 202223, "8", "7"),
    ("D", 202021, "100", "80"), ("D", 202122, "<=3", "<=3"), ("D", 202223, "100", "40"),
    ("E", 202122, "0", "0"),
    ("F", 202122, "100", "80"), ("F", 202223, "100", "40"),
    ("G", 202122, "<=3", "<=3"),
]


def enrolment(spark, raw=RAW):
    rows = [(y, c, s, p, f"studenti_{y}.csv", None) for c, y, s, p in raw]
    return spark.createDataFrame(
        rows,
        "school_year int, school_code string, students string, participants string, "
        "source_file string, published_at timestamp",
    )


def registry(spark, codes="ABCDEG", year=202122):
    rows = []
    for code in codes:
        values = {c: f"{c}-{code}" for c in REGISTRY_COLUMNS}
        values.update(school_year=year, school_code=code, school_type="SCUOLA PRIMARIA")
        rows.append(tuple(values[c] for c in REGISTRY_COLUMNS))
    schema = ", ".join(f"{c} {'int' if c == 'school_year' else 'string'}" for c in REGISTRY_COLUMNS)
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def decoded(spark):
    return decode_enrolment(enrolment(spark)).cache()


def flags_by_school(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.school_code, []).append(r.quality_flag)
    return out


def test_decoding_flags_one_count_per_row(decoded):
    rows = {(r.school_code, r.school_year): r for r in decoded.collect()}
    b = rows[("B", 202324)]
    assert (b.students, b.participants, b.quality_flag) == (50, 3, "STUDENTIIRC<=3")
    d = rows[("D", 202122)]
    assert (d.students, d.participants, d.quality_flag) == (3, None, "NUMEROSTUDENTI<=3")
    assert decoded.count() == len(RAW)


def test_load_audit(spark, decoded):
    files = spark.createDataFrame(
        [(f"studenti_{y}.csv", y) for y in (202021, 202122, 202223, 202324)],
        "source_file string, school_year int",
    )
    audit = audits.enrolment_audit(decoded, files).agg(
        F.sum("n_rows"), F.sum("n_censored"), F.sum("students"),
        F.sum("students_participant_censored"),
    ).first()
    assert tuple(audit) == (14, 3, 872, 50)


def test_find_anomalies_flags_whole_schools(spark, decoded):
    checked = anomalies.find_anomalies(decoded, registry(spark))
    flags = flags_by_school(checked)
    temporal = "INCOERENZE TEMPORALI"
    assert flags["B"] == [temporal] * 3
    assert flags["D"] == [temporal] * 3
    assert flags["A"] == [None, None]
    assert flags["C"] == [None, None]
    assert flags["F"] == [None, None]
    assert flags["G"] == ["NUMEROSTUDENTI<=3"]
    assert checked.count() == decoded.count()
    # Checking the checked table again changes nothing.
    again = anomalies.find_anomalies(checked, registry(spark))
    assert sorted(map(tuple, again.collect()), key=str) == sorted(map(tuple, checked.collect()), key=str)


def test_ratio_changes_step_over_unusable_years_and_use_strict_threshold(spark, decoded):
    cohort = anomalies.cohort_codes(registry(spark))
    changes = anomalies.ratio_changes(anomalies.participation_ratios(decoded), cohort)
    by_school = {r.school_code: r for r in changes.collect()}
    assert by_school["C"].change == 0.75 and by_school["C"].jump is False
    assert by_school["B"].change == 1.0 and by_school["B"].jump is True
    assert (by_school["D"].prev_school_year, by_school["D"].school_year) == (202021, 202223)
    assert sorted(r.school_code for r in anomalies.flagged_schools(changes).collect()) == ["B", "D"]


def test_summary_and_history(spark, decoded):
    cohort = anomalies.cohort_codes(registry(spark))
    ratios = anomalies.participation_ratios(decoded)
    changes = anomalies.ratio_changes(ratios, cohort)
    summary = anomalies.anomaly_summary(decoded, cohort, changes).first()
    assert (summary.schools_examined, summary.schools_flagged, summary.pairs_flagged) == (5, 2, 2)
    flagged = anomalies.flagged_schools(changes)
    history = {
        r.school_code: r.history
        for r in anomalies.flagged_history(anomalies.school_series(ratios, cohort), flagged).collect()
    }
    assert history["B"] == "202122: 80/100\n202223: 40/100"


def test_summary_counts_a_school_with_two_types_once(spark, decoded):
    two_types = registry(spark, "A").unionByName(
        registry(spark, "A").withColumn("school_type", F.lit("SCUOLA INFANZIA"))
    )
    cohort = anomalies.cohort_codes(two_types)
    changes = anomalies.ratio_changes(anomalies.participation_ratios(decoded), cohort)
    assert anomalies.anomaly_summary(decoded, cohort, changes).first().schools_examined == 1


def test_a_share_moving_from_zero_is_a_jump(spark):
    raw = [("Z", 202122, "100", "0"), ("Z", 202223, "100", "50"),
           ("Y", 202122, "100", "0"), ("Y", 202223, "100", "0")]
    decoded = decode_enrolment(enrolment(spark, raw))
    checked = flags_by_school(anomalies.find_anomalies(decoded, registry(spark, "ZY")))
    assert checked["Z"] == ["INCOERENZE TEMPORALI"] * 2
    assert checked["Y"] == [None, None]
    changes = anomalies.ratio_changes(
        anomalies.participation_ratios(decoded), anomalies.cohort_codes(registry(spark, "ZY"))
    )
    rows = {r.school_code: r for r in changes.collect()}
    assert rows["Z"].change is None and rows["Z"].jump
    assert rows["Y"].change == 0.0 and not rows["Y"].jump


def test_summary_non_participants_and_coverage(spark, decoded):
    reg = registry(spark).withColumn("geo_area", F.lit("NORD"))
    summary = reports.enrolment_summary(decoded, reg)
    rows = {(r.school_code, r.school_year): r for r in summary.collect()}
    assert rows[("B", 202324)].non_participants == 47
    assert rows[("G", 202122)].non_participants == 3
    coverage = {(r.label, r.school_year): r.n_rows for r in reports.coverage_report(summary).collect()}
    assert coverage[("SÌ", 202122)] == 6
    assert coverage[("NO", 202122)] == 1
    assert coverage[("TOTALE", 202122)] == 7
    assert not any(label == "SÌ" and year != 202122 for label, year in coverage)


def test_cycle_length_is_case_sensitive(spark):
    cohort = spark.createDataFrame(
        [("A", "scuola primo grado"), ("B", "SCUOLA INFANZIA"), ("C", None), ("D", "infanzia")],
        "school_code string, school_type string",
    )
    got = {r.school_code: r.cycle_years for r in anomalies.cycle_length(cohort).collect()}
    assert got == {"A": 3, "B": 5, "C": 5, "D": 3}


def test_cycle_length_can_ignore_case(spark):
    cohort = spark.createDataFrame(
        [("B", "SCUOLA INFANZIA"), ("E", "SCUOLA SECONDARIA DI PRIMO GRADO"), ("L", "LICEO")],
        "school_code string, school_type string",
    )
    got = {r.school_code: r.cycle_years for r in anomalies.cycle_length(cohort, ignore_case=True).collect()}
    assert got == {"B": 3, "E": 3, "L": 5}


def test_one_jump_in_a_long_series_flags_the_school(spark):
    # Made-up enrolment: H has many rows with the share 1/2 and one that jumps; J is steady.
    rows = [("H", 202122 + (i % 3) * 101, str(20 + 2 * i), str(10 + i)) for i in range(3000)]
    rows += [("H", 202223, "2000", "1990"), ("J", 202122, "100", "50"),
             ("J", 202223, "100", "52"), ("J", 202223, "100", "52")]
    checked = anomalies.find_anomalies(decode_enrolment(enrolment(spark, rows)), registry(spark, "HJ"))
    flags = flags_by_school(checked)
    assert set(flags["H"]) == {"INCOERENZE TEMPORALI"} and len(flags["H"]) == 3001
    assert flags["J"] == [None] * 3
