"""Tables and reports by name, for people who query with SQL.

``schools``, ``adoptions`` and ``enrolment`` name the current versions of the stored tables.
Every job that writes one of them names it anew. The six reports are SQL views over these
names, so they always show the tables' present rows and need no renewal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from classlens.config import (
    COVERAGE_NO,
    COVERAGE_TOTAL,
    COVERAGE_YES,
    PRIMARY_SCHOOL_TYPE,
    REGISTRY_COLUMNS,
)

TABLES = ("enrolment", "schools", "adoptions")

_TITLES = """
SELECT sum(n) AS classes, title, school_code, {institute}school_name, school_type, municipality,
       min(province) AS province, region
FROM (SELECT count(*) AS n, a.title, s.school_code, s.institute_code, s.school_name,
             s.school_type, s.municipality, s.province, s.region
      FROM adoptions a {join} schools s
        ON a.school_code = s.school_code AND s.school_year = {year}{condition}
      GROUP BY ALL)
GROUP BY title, school_code, school_name, school_type, municipality, region
ORDER BY classes DESC, title, school_code"""


def report_sql(year: int) -> dict[str, str]:
    """The reports' SQL by name, each after those it reads. ``tracked_books`` names the list
    of followed ISBNs."""
    return {
        "enrolment_summary": """
            SELECT e.school_year, e.school_code, e.students, e.participants,
                   e.students - coalesce(e.participants, 0) AS non_participants, s.geo_area,
                   s.region, s.province, s.postcode, s.municipality_code, s.municipality,
                   s.school_name, s.school_type, s.sector, e.quality_flag
            FROM enrolment e LEFT JOIN schools s
              ON e.school_code = s.school_code AND e.school_year = s.school_year""",
        "coverage_report": f"""
            SELECT label, school_year, count(*) AS n_rows
            FROM (SELECT school_year, explode(array(
                    if(geo_area IS NULL, '{COVERAGE_NO}', '{COVERAGE_YES}'), '{COVERAGE_TOTAL}'
                  )) AS label FROM enrolment_summary)
            GROUP BY label, school_year ORDER BY school_year, label""",
        "selected_adoptions": _TITLES.format(
            institute="min(institute_code) AS institute_code, ", join="LEFT JOIN", year=year,
            condition=f"\n      WHERE a.isbn IN (SELECT isbn FROM tracked_books WHERE edition = {year})"),
        "adoptions_with_institute": f"""
            SELECT r.*, {", ".join(f"p.{c} AS parent_{c}" for c in REGISTRY_COLUMNS)}
            FROM selected_adoptions r LEFT JOIN schools p ON r.institute_code = p.school_code""",
        "primary_adoptions": _TITLES.format(
            institute="", join="JOIN", year=year,
            condition=f" AND s.school_type = '{PRIMARY_SCHOOL_TYPE}'"),
        "classes_per_school": """
            SELECT max(classes) AS n_classes, school_code FROM primary_adoptions
            GROUP BY school_code""",
    }


def publish_table(rows: DataFrame, name: str) -> None:
    """Name the present rows of a stored table for SQL."""
    rows.createOrReplaceTempView(name)


def publish_reports(spark: SparkSession, year: int, tracked_books: DataFrame | None = None) -> None:
    """Create the report views of an edition whose tables have been named.

    Reports over a name that is not there yet (``enrolment``, or ``tracked_books`` if no list
    is given) are left out.
    """
    if tracked_books is not None:
        publish_table(tracked_books, "tracked_books")
    needs = {"enrolment_summary": "enrolment", "coverage_report": "enrolment",
             "selected_adoptions": "tracked_books", "adoptions_with_institute": "tracked_books"}
    for name, sql in report_sql(year).items():
        if name not in needs or spark.catalog.tableExists(needs[name]):
            spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {sql}")


def relation_sizes(spark: SparkSession, year: int) -> DataFrame:
    """How many rows each published table and report has (``relation``, ``n_rows``)."""
    return spark.sql("\nUNION ALL\n".join(
        f"SELECT '{name}' AS relation, count(*) AS n_rows FROM {name}"
        for name in (*TABLES, *report_sql(year))))
