"""Hand-worked cases of the registry, edition and coverage roll-ups, with NULLs and copies."""

from __future__ import annotations

from classlens.operators import audits, rollups
from classlens.plans import editions
from tests.helpers import bag

PRIMARY = "SCUOLA PRIMARIA"


def test_schools_that_come_go_and_return_are_counted_per_year(spark):
    # No registry exists for 202324, so 202425 follows 202223.
    rows = [(202122, "A"), (202122, "B"), (202122, "B"), (202223, "A"), (202223, "C"),
            (202425, "B"), (202425, "C"), (202425, "c")]
    registry = spark.createDataFrame(rows, "school_year int, school_code string")
    assert bag(audits.registry_year_churn(registry).collect()) == bag([
        (202223, 202122, 2, 1, 1), (202425, 202223, 3, 2, 1)])


def test_types_are_compared_with_the_school_s_own_previous_year(spark):
    rows = [
        (202122, "A", PRIMARY), (202122, "A", PRIMARY), (202425, "A", "Scuola Primaria"),
        (202122, "B", None), (202223, "B", PRIMARY), (202324, "B", None), (202425, "B", None),
        # Two types in one year: each differs from the other year's one type, or not.
        (202122, "C", PRIMARY), (202223, "C", PRIMARY), (202223, "C", "LICEO"),
        (202223, "D", "LICEO"),
    ]
    registry = spark.createDataFrame(rows, "school_year int, school_code string, school_type string")
    assert bag(audits.school_type_changes(registry).collect()) == bag([
        ("A", 202425, 202122, PRIMARY, "Scuola Primaria"), ("B", 202223, 202122, None, PRIMARY),
        ("B", 202324, 202223, PRIMARY, None), ("C", 202223, 202122, PRIMARY, "LICEO")])


def test_institutes_do_not_count_themselves(spark):
    rows = [
        (202425, "I", "I", "ISTITUTO COMPRENSIVO"), (202425, "I", "A", PRIMARY),
        (202425, "I", "A", PRIMARY), (202425, "I", "B", "Scuola Primaria"), (202425, "I", "C", None),
        (202324, "I", "I", PRIMARY), (202425, None, "X", PRIMARY), (202425, "", "Y", PRIMARY),
        # Primary by another row of the same year, which names no institute.
        (202425, "J", "X", "LICEO"),
    ]
    registry = spark.createDataFrame(
        rows, "school_year int, institute_code string, school_code string, school_type string")
    assert bag(audits.institute_children(registry).collect()) == bag([
        (202425, "I", 3, 1), (202324, "I", 0, 0), (202425, "J", 1, 1)])


def test_books_of_one_edition_only_are_added_or_dropped(spark):
    rows = [("A", "1", 202425), ("A", "1", 202425), ("A", "2", 202425), ("A", "2", 202526),
            ("A", None, 202526), ("B", "1", 202526), ("B", "1", 202324), ("B", "3", 202324)]
    adoptions = spark.createDataFrame(rows, "school_code string, isbn string, edition int")
    assert bag(audits.edition_adoption_changes(adoptions, 202425, 202526).collect()) == bag([
        ("A", "1", "DROPPED", 2, 0), ("A", None, "ADDED", 0, 1), ("B", "1", "ADDED", 0, 1)])


def test_titles_count_their_books_copies_and_schools(spark):
    rows = [(202425, "T", "1", "A"), (202425, "T", "1", "A"), (202425, "T", "2", "A"),
            (202425, "T", None, "B"), (202526, "T", "1", "A"), (202425, "T ", "1", "A"),
            (202425, None, None, "A")]
    adoptions = spark.createDataFrame(
        rows, "edition int, title string, isbn string, school_code string")
    assert bag(audits.title_isbn_groups(adoptions).collect()) == bag([
        (202425, "T", 2, 4, 2), (202526, "T", 1, 1, 1), (202425, "T ", 1, 1, 1),
        (202425, None, 0, 1, 1)])


def test_only_registered_adopters_share_in_a_province(spark):
    adoptions = spark.createDataFrame(
        [("A", "1", 202425), ("A", "9", 202425), ("B", "9", 202425), ("B", "1", 202526),
         ("C", None, 202425), ("Z", "1", 202425), ("E", "1", 202526)],
        "school_code string, isbn string, edition int")
    tracked = spark.createDataFrame(
        [(202425, "1"), (202425, "1"), (202526, "9")], "edition int, isbn string")
    registry = spark.createDataFrame(
        [(202425, "A", "Alba"), (202425, "A", "Alba"), (202425, "A", "Bosco"),
         (202425, "B", "Alba"), (202425, "C", None), (202425, "D", "Bosco"),
         (202425, "E", "Alba"), (202324, "Z", "Alba")],
        "school_year int, school_code string, province string")
    found = rollups.tracked_share_by_province(adoptions, tracked, registry, 202425)
    assert bag(found.collect()) == bag([("Alba", 2, 1, 0.5), ("Bosco", 1, 1, 1.0), (None, 1, 0, 0.0)])


def test_regions_count_each_school_once(spark):
    schools = spark.createDataFrame(
        [("Nord", "A", True, False), ("Nord", "A", True, False), ("Sud", "A", True, False),
         ("Nord", "B", True, True), ("Nord", "C", None, True), (None, "D", None, False)],
        "region string, school_code string, has_demand boolean, has_books boolean")
    assert bag(rollups.alternative_coverage_by_region(schools).collect()) == bag([
        ("Nord", 3, 2, 2, 1), ("Sud", 1, 1, 0, 1), (None, 1, 0, 0, 0)])


def test_counting_a_stored_edition_reads_no_column(spark, tmp_path):
    """Counts come from the row counts that Parquet files keep, by file of origin."""
    adoptions = spark.createDataFrame(
        [("a.csv", "X"), ("a.csv", "Y"), ("b.csv", "X")], "source_file string, school_code string")
    table = editions.adoptions_table(str(tmp_path), 202425)
    editions.write_version(spark, adoptions, table, editions.PARTITIONS)
    counts = editions.stored_file_counts(spark, str(tmp_path), 202425)
    assert bag(counts.collect()) == bag([("a.csv", 2, "adoptions"), ("b.csv", 1, "adoptions")])
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<>" in plan
