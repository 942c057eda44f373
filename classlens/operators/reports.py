"""Adoption and enrolment reports joined to the yearly registry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classlens.config import (
    COVERAGE_NO,
    COVERAGE_TOTAL,
    COVERAGE_YES,
    PRIMARY_SCHOOL_TYPE,
    REGISTRY_COLUMNS,
)
from classlens.operators.common import prefixed

# Registry columns attached to each adoption row.
SCHOOL_COLUMNS = [
    "institute_code", "school_name", "school_type", "municipality", "province", "region",
    "sector",
]

# Grouping keys of the per-title reports (the school code is the registry's).
REPORT_KEYS = ["title", "school_code", "school_name", "school_type", "municipality", "region"]

SELECTED_COLUMNS = [
    "classes", "title", "school_code", "institute_code", "school_name", "school_type",
    "municipality", "province", "region",
]
PRIMARY_COLUMNS = [c for c in SELECTED_COLUMNS if c != "institute_code"]


def registry_of_year(registry: DataFrame, year: int) -> DataFrame:
    """Registry rows of one school year."""
    return registry.where(F.col("school_year") == year)


def primary_schools(registry: DataFrame, year: int) -> DataFrame:
    """Registry rows of one year whose type is exactly the primary-school type."""
    return registry_of_year(registry, year).where(F.col("school_type") == PRIMARY_SCHOOL_TYPE)


def attach_school(adoptions: DataFrame, schools: DataFrame, how: str = "left") -> DataFrame:
    """Attach registry columns to adoption rows by school code.

    ``schools`` should already be pinned to one year. The registry's code comes back as
    ``reg_school_code``: with a left join it is NULL for unregistered schools, which is what
    the reports group by. Several registry rows of a school multiply its adoption rows.
    Catalyst broadcasts the registry when its measured size is small and shuffles both sides
    otherwise; adaptive execution splits a skewed school across tasks.
    """
    r = schools.select(F.col("school_code").alias("reg_school_code"), *SCHOOL_COLUMNS)
    return adoptions.join(r, adoptions["school_code"] == r["reg_school_code"], how)


def _classes_report(pairs: DataFrame, with_institute: bool) -> DataFrame:
    """Count pairs per report key; non-key columns take their smallest value.

    Counting first by the keys plus the non-key columns runs as a hash aggregation combined
    map-side, so a hot title or school costs one partial row per task. The string minimum,
    which Spark can only compute with a sort-based aggregation, then runs over those distinct
    groups instead of over every adoption row.
    """
    keyed = pairs.drop("school_code").withColumnRenamed("reg_school_code", "school_code")
    extra = ["province"] + (["institute_code"] if with_institute else [])
    counted = keyed.groupBy(*REPORT_KEYS, *extra).agg(F.count(F.lit(1)).alias("_n"))
    columns = SELECTED_COLUMNS if with_institute else PRIMARY_COLUMNS
    return (
        counted.groupBy(*REPORT_KEYS)
        .agg(F.sum("_n").alias("classes"), *[F.min(c).alias(c) for c in extra])
        .select(*columns)
    )


def order_by_classes(report: DataFrame) -> DataFrame:
    """Largest class counts first; title and school break ties for a stable output."""
    return report.orderBy(F.desc("classes"), F.asc("title"), F.asc("school_code"))


def selected_adoptions(tracked_rows: DataFrame, registry: DataFrame, year: int) -> DataFrame:
    """Classes adopting tracked books per title and registered school, largest first.

    Unregistered schools (closed or mistyped codes) pool into one NULL-school row per title.
    ``classes`` counts adoption rows, copies included. The institute code and province,
    which are not grouping keys, take the smallest value in the group.
    """
    pairs = attach_school(tracked_rows, registry_of_year(registry, year))
    return order_by_classes(_classes_report(pairs, with_institute=True))


def primary_adoptions(adoptions: DataFrame, registry: DataFrame, year: int) -> DataFrame:
    """Classes per title and primary school over every adopted book of the edition."""
    rows = adoptions.where(F.col("edition") == year)
    pairs = attach_school(rows, primary_schools(registry, year), how="inner")
    return order_by_classes(_classes_report(pairs, with_institute=False))


def classes_per_school(primary_report: DataFrame) -> DataFrame:
    """A primary school's classes, estimated as its largest per-title class count."""
    return primary_report.groupBy("school_code").agg(F.max("classes").alias("n_classes")).select(
        "n_classes", "school_code"
    )


def adoptions_with_school(adoptions: DataFrame, registry: DataFrame, year: int) -> DataFrame:
    """Every adoption row of an edition with its registry entry of that year, if any."""
    rows = adoptions.where(F.col("edition") == year)
    return attach_school(rows, registry_of_year(registry, year))


def adoptions_with_institute(
    report: DataFrame, registry: DataFrame, year: int | None = None
) -> DataFrame:
    """Attach the parent institute's registry rows to each report row.

    By default there is no year condition, so a parent registered in several years (or
    twice in one) multiplies the report row; ``year`` keeps only the parent's rows of that
    school year. Report rows without a parent match are kept once.
    """
    parent_rows = registry if year is None else registry_of_year(registry, year)
    parents = prefixed(parent_rows.select(*REGISTRY_COLUMNS), "parent_")
    return report.join(
        parents, report["institute_code"] == parents["parent_school_code"], "left"
    ).select(*report.columns, *parents.columns)


def enrolment_summary(enrolment: DataFrame, registry: DataFrame) -> DataFrame:
    """Decoded enrolment rows with their registry entry of the same school and year.

    ``non_participants`` counts students not taking religious instruction; undecoded
    participants count as 0.
    """
    r = registry.select(
        F.col("school_code").alias("_r_code"),
        F.col("school_year").alias("_r_year"),
        "geo_area", "region", "province", "postcode", "municipality_code", "municipality",
        "school_name", "school_type", "sector",
    )
    joined = enrolment.join(
        r,
        (enrolment["school_code"] == r["_r_code"]) & (enrolment["school_year"] == r["_r_year"]),
        "left",
    )
    return joined.select(
        "school_year", "school_code", "students", "participants",
        (F.col("students") - F.coalesce(F.col("participants"), F.lit(0))).alias(
            "non_participants"
        ),
        "geo_area", "region", "province", "postcode", "municipality_code", "municipality",
        "school_name", "school_type", "sector", "quality_flag",
    )


def coverage_report(summary: DataFrame) -> DataFrame:
    """Per school year, summary rows with a geographic area, without one, and in total.

    One aggregation labels each row twice (its own label and the total), so the three
    counts come from a single scan; empty buckets do not appear.
    """
    label = F.when(F.col("geo_area").isNotNull(), F.lit(COVERAGE_YES)).otherwise(
        F.lit(COVERAGE_NO)
    )
    return (
        summary.select(
            "school_year", F.explode(F.array(label, F.lit(COVERAGE_TOTAL))).alias("label")
        )
        .groupBy("label", "school_year")
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .select("label", "school_year", "n_rows")
        .orderBy("school_year", "label")
    )


def count_if(cond: Column) -> Column:
    """Number of rows where the condition holds, as a bigint."""
    return F.count(F.when(cond, F.lit(1)))
