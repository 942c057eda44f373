"""Regional and provincial roll-ups, demand for the alternative activity, and estimates.

Roll-ups aggregate after joining the (small, per-year) registry; every aggregation is
combined map-side before its shuffle, so a hot title or ISBN only adds rows to one partial
aggregate per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classlens.config import FLAG_PARTICIPANTS_CENSORED, FLAG_STUDENTS_CENSORED
from classlens.operators.reports import (
    attach_school,
    count_if,
    primary_schools,
    registry_of_year,
)

# Accuracy of the quantile sketches (rank error 1/accuracy).
QUANTILE_ACCURACY = 10_000


def adoptions_by_region(tracked_rows: DataFrame, registry: DataFrame, year: int) -> DataFrame:
    """Tracked-book classes and schools per region and title; unregistered schools form
    the NULL region."""
    pairs = attach_school(tracked_rows, registry_of_year(registry, year))
    return pairs.groupBy("region", "title").agg(
        F.count(F.lit(1)).alias("classes"),
        F.count_distinct("reg_school_code").alias("schools"),
    )


def tracked_adoptions_by_grade(
    tracked_rows: DataFrame, registry: DataFrame, year: int
) -> DataFrame:
    """Tracked-book classes and registered schools per title, grade and region."""
    pairs = attach_school(tracked_rows, registry_of_year(registry, year))
    return pairs.groupBy("title", "grade", "region").agg(
        F.count(F.lit(1)).alias("classes"),
        F.count_distinct("reg_school_code").alias("schools"),
    )


def flagged_schools_by_region(
    registry: DataFrame, examined: DataFrame, flagged: DataFrame, years: list[int]
) -> DataFrame:
    """Cohort schools examined and flagged per region of their cohort-year registry rows.

    A school registered under two regions counts in both; the NULL region is its own group.
    """
    places = (
        registry.where(F.col("school_year").isin(years))
        .select("school_code", "region")
        .distinct()
    )
    marks = examined.select("school_code").distinct().join(
        flagged.select("school_code").distinct().withColumn("_flagged", F.lit(True)),
        "school_code",
        "left",
    )
    joined = places.join(marks, "school_code")
    code = F.col("school_code")
    return (
        joined.groupBy("region")
        .agg(
            F.count_distinct(code).alias("n_examined"),
            F.count_distinct(F.when(F.col("_flagged"), code)).alias("n_flagged"),
        )
        .withColumn("flagged_share", F.col("n_flagged") / F.col("n_examined"))
    )


def tracked_share_by_province(
    adoptions: DataFrame, tracked_books: DataFrame, registry: DataFrame, year: int
) -> DataFrame:
    """Per province, the share of registered adopting schools with a tracked book."""
    tracked = (
        tracked_books.where(F.col("edition") == year)
        .select("isbn", F.lit(True).alias("_tracked"))
        .distinct()
    )
    rows = adoptions.where(F.col("edition") == year).join(tracked, "isbn", "left")
    per_school = rows.groupBy("school_code").agg(
        F.max(F.col("_tracked").isNotNull()).alias("_has_tracked")
    )
    places = registry_of_year(registry, year).select("school_code", "province").distinct()
    adopters = places.join(per_school, "school_code")
    return (
        adopters.groupBy("province")
        .agg(
            F.count_distinct("school_code").alias("n_schools"),
            F.count_distinct(F.when(F.col("_has_tracked"), F.col("school_code"))).alias(
                "n_tracked"
            ),
        )
        .withColumn("share", F.col("n_tracked") / F.col("n_schools"))
    )


def non_participants_by_region(summary: DataFrame) -> DataFrame:
    """Students, participants and non-participants per school year and region."""
    return summary.groupBy("school_year", "region").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum("students"), F.lit(0)).alias("students"),
        F.coalesce(F.sum(F.coalesce(F.col("participants"), F.lit(0))), F.lit(0)).alias(
            "participants"
        ),
        F.coalesce(F.sum("non_participants"), F.lit(0)).alias("non_participants"),
    )


def censoring_by_region(summary: DataFrame) -> DataFrame:
    """Censored enrolment rows per school year and region, by kind of censoring."""
    return summary.groupBy("school_year", "region").agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_if(F.col("quality_flag") == FLAG_STUDENTS_CENSORED).alias("n_students_censored"),
        count_if(F.col("quality_flag") == FLAG_PARTICIPANTS_CENSORED).alias(
            "n_participants_censored"
        ),
    )


def ratios_with_region(ratios: DataFrame, registry: DataFrame) -> DataFrame:
    """Participation shares paired with every registry row of the same school and year."""
    r = registry.select(
        F.col("school_code").alias("_r_code"), F.col("school_year").alias("_r_year"), "region"
    )
    return ratios.join(
        r,
        (ratios["school_code"] == r["_r_code"]) & (ratios["school_year"] == r["_r_year"]),
        "left",
    ).drop("_r_code", "_r_year")


def ratio_by_region(ratios: DataFrame, registry: DataFrame) -> DataFrame:
    """Mean and pooled participation share per school year and region."""
    pairs = ratios_with_region(ratios, registry)
    return pairs.groupBy("school_year", "region").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("ratio").alias("mean_ratio"),
        (F.sum("participants") / F.sum("students")).alias("pooled_ratio"),
    )


def demand_and_books(
    registry: DataFrame,
    enrolment: DataFrame,
    adoptions: DataFrame,
    kept_subjects: DataFrame,
    year: int,
) -> DataFrame:
    """Primary schools of a year (code, region) with their demand and alternative books.

    ``max_non_participants`` is the largest count of students outside religious
    instruction over the school's enrolment rows of the year; ``has_books`` tells whether
    the school adopted a book under a kept alternative-activity subject.
    """
    schools = primary_schools(registry, year).select("school_code", "region").distinct()
    outside = F.col("students") - F.coalesce(F.col("participants"), F.lit(0))
    demand = (
        enrolment.where(F.col("school_year") == year)
        .groupBy("school_code")
        .agg(F.max(outside).alias("max_non_participants"))
    )
    kept = (
        kept_subjects.where(F.col("edition") == year).select("subject").distinct()
    )
    books = (
        adoptions.where(F.col("edition") == year)
        .join(kept, "subject", "left_semi")
        .select("school_code")
        .distinct()
        .withColumn("has_books", F.lit(True))
    )
    return (
        schools.join(demand, "school_code", "left")
        .join(books, "school_code", "left")
        .select(
            "school_code", "region", "max_non_participants",
            (F.col("max_non_participants") > 0).alias("has_demand"),
            F.coalesce(F.col("has_books"), F.lit(False)).alias("has_books"),
        )
    )


def schools_without_alternative_books(schools: DataFrame) -> DataFrame:
    """Primary schools with demand for the alternative activity but none of its books."""
    return (
        schools.where(F.coalesce(F.col("has_demand"), F.lit(False)) & ~F.col("has_books"))
        .select("school_code", "max_non_participants")
        .distinct()
    )


def alternative_coverage_by_region(schools: DataFrame) -> DataFrame:
    """Per region: primary schools, with demand, with books, with demand but no books."""
    demand = F.coalesce(F.col("has_demand"), F.lit(False))
    code = F.col("school_code")
    return schools.groupBy("region").agg(
        F.count_distinct(code).alias("n_schools"),
        F.count_distinct(F.when(demand, code)).alias("n_demand"),
        F.count_distinct(F.when(F.col("has_books"), code)).alias("n_books"),
        F.count_distinct(F.when(demand & ~F.col("has_books"), code)).alias(
            "n_demand_without_books"
        ),
    )


def distinct_per_group(df: DataFrame, keys: list[str], column: str, alias: str) -> DataFrame:
    """Exact distinct non-NULL values per group, in two map-side combined aggregations.

    The right plan for many groups of modest cardinality (schools per ISBN): the first
    aggregation sends at most one row per distinct (group, value) and task, so a hot group
    costs no more than its distinct values, and no per-group sketch has to be kept in
    memory. Groups whose values are all NULL count 0.
    """
    return (
        df.select(*keys, column)
        .distinct()
        .groupBy(*keys)
        .agg(F.count(column).cast("double").alias(alias))
    )


def approx_schools_per_isbn(adoptions: DataFrame) -> DataFrame:
    """Distinct schools per edition and ISBN.

    ISBN groups are many and each holds at most one row per school, so the exact two-level
    count is cheaper than a sketch per group; its values are within any estimate's error.
    """
    return distinct_per_group(adoptions, ["edition", "isbn"], "school_code", "approx_schools")


def approx_ratio_quantiles(ratios: DataFrame, registry: DataFrame) -> DataFrame:
    """Estimated median and 90th percentile of participation shares per year and region."""
    pairs = ratios_with_region(ratios, registry)
    q = F.percentile_approx("ratio", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        pairs.groupBy("school_year", "region")
        .agg(q.alias("_q"))
        .select(
            "school_year", "region",
            F.col("_q")[0].alias("median_ratio"),
            F.col("_q")[1].alias("p90_ratio"),
        )
    )


def approx_distinct_titles_by_region(adoptions: DataFrame, registry: DataFrame) -> DataFrame:
    """Distinct titles per edition and region of the school that year.

    Registry rows are reduced to distinct (year, school, region) first: repeated registry
    rows would only repeat titles, which a distinct count ignores. The places are the side that
    is held in memory, a share per task; adoptions stream past it and are never sorted.
    """
    places = registry.select(
        F.col("school_year").alias("_r_year"), F.col("school_code").alias("_r_code"), "region"
    ).distinct()
    pairs = adoptions.select("edition", "school_code", "title").join(
        places.hint("shuffle_hash"),
        (F.col("edition") == F.col("_r_year")) & (F.col("school_code") == F.col("_r_code")),
        "left",
    ).select("edition", "region", "title")
    return distinct_per_group(pairs, ["edition", "region"], "title", "approx_titles")
