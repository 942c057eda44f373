"""The per-school study table, lasting shifts and the streaming anomaly check."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from classlens.operators import anomalies
from classlens.operators.books import classes
from classlens.operators.reports import primary_schools
from classlens.plans.inputs import edition_registry
from classlens.plans.school_jobs import school_dataset
from classlens.sources.buckets import bucketed
from classlens.sources.tables import Tables
from classlens.streaming import jobs
from tests.helpers import bag
from tests.test_streaming import land


def stored_classes(spark):
    """The stored tables of classes; a published report view may have a like name."""
    return [n.name for n in spark.catalog.listTables()
            if n.name.startswith("classes_") and not n.isTemporary]


def test_stored_tables_are_joined_without_a_shuffle(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    rows = {
        "primary": primary_schools(edition_registry(t), 202425),
        "cohort": anomalies.cohort_codes(t.school_registry), "enrolment": t.enrolment_counts,
        "classes": classes(t.book_adoptions, t.kept_subjects, 202425)}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        with bucketed(rows, str(tmp_path), "school_code", 4) as stored:
            table = school_dataset(stored, 202425)
            assert table.count() > 0
            plan = table._jdf.queryExecution().executedPlan().toString()
            assert "SortMergeJoin" in plan and "Exchange" not in plan
            assert any(stored_classes(spark))
        assert not any(stored_classes(spark))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


@pytest.mark.parametrize("shares,kinds", [
    ([90, 90, 20, 20], {3: "SHIFT"}),
    ([90, 90, 20, 90, 90], {3: "ODD_YEAR", 4: "ODD_YEAR"}),
    ([90, 20, 20], {2: "UNCLEAR"}),
    ([90, 90, 20], {3: "UNCLEAR"}),
    ([90, 90, 40, 10, 10], {3: "UNCLEAR", 4: "UNCLEAR"}),
    ([0, 0, 50, 50], {3: "SHIFT"}),
    ([90, 90, 90], {}),
])
def test_lasting_shifts_and_odd_years(spark, shares, kinds):
    cohort = spark.createDataFrame([("S",)], "school_code string")

    def found(values):
        rows = [(2000 + i, "S", 100, v, v / 100) for i, v in enumerate(values)]
        ratios = spark.createDataFrame(
            rows, "school_year int, school_code string, students long, participants long, ratio double")
        return {r.pos: r.kind for r in anomalies.lasting_shifts(ratios, cohort).collect()}

    assert found(shares) == kinds
    assert found(shares[::-1]) == {len(shares) + 2 - pos: kind for pos, kind in kinds.items()}


def test_flags_follow_late_years_and_restarts(spark, tmp_path):
    schema = ("school_year int, school_code string, students string, participants string, "
              "source_file string, published_at timestamp")
    registry = spark.createDataFrame([(202122, "A"), (202122, "B")], "school_year int, school_code string")

    def rows(*of):
        return spark.createDataFrame(
            [(year, code, "100", str(n), "f", None) for year, code, n in of], schema)

    landing, out, ck = (str(tmp_path / name) for name in ("landing", "out", "ck"))
    arrived = rows()

    def arrive(name: str, *of) -> dict:
        nonlocal arrived
        land(rows(*of), f"{landing}/{name}", 2)
        arrived = arrived.unionByName(rows(*of))
        jobs.anomaly_streams(jobs.file_stream(spark, landing + "/*/*", arrived.schema, 1), registry, out, ck)
        stored = jobs.flagged_rows(spark, out)
        expected = anomalies.find_anomalies(jobs.decode_enrolment(arrived), registry)
        assert bag(stored.collect()) == bag(expected.collect())
        flagged = stored.where(F.col("quality_flag").isNotNull())
        return {r.school_code for r in flagged.select("school_code").distinct().collect()}

    assert arrive("a", (202223, "A", 50), (202425, "A", 90), (202223, "B", 80), (202223, "C", 80)) == {"A"}
    # The missing year makes two small steps of the jump; another school's earlier year is one.
    assert arrive("b", (202324, "A", 70), (202122, "B", 10), (202122, "C", 10), (202122, "B", 10)) == {"B"}
    assert arrive("c") == {"B"}
