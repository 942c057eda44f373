"""The anomaly check on yearly participation shares.

A cohort school's usable enrolment rows form a series ordered by year. Consecutive usable
rows are compared with a symmetric relative change; a change past the threshold, or a share
moving to or from zero, is a jump, and a school with any jump has every one of its rows
flagged as temporally inconsistent. Windows and groups are by school, which has a few rows a year.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from classlens.config import COHORT_YEARS, FLAG_TEMPORAL_INCONSISTENCY, JUMP_THRESHOLD
from classlens.functions.series import cycle_years, history_line, jump, symmetric_change

SERIES_ORDER = ["school_year", "students", "participants"]


def school_cohort(registry: DataFrame, years: Iterable[int] = COHORT_YEARS) -> DataFrame:
    """Distinct (school, type) pairs registered in any of the cohort years."""
    return (
        registry.where(F.col("school_year").isin(list(years)))
        .select("school_code", "school_type")
        .distinct()
    )


def cohort_codes(registry: DataFrame, years: Iterable[int] = COHORT_YEARS) -> DataFrame:
    """Distinct school codes registered in any of the cohort years."""
    return registry.where(F.col("school_year").isin(list(years))).select("school_code").distinct()


def cohort_enrolment(enrolment: DataFrame, cohort: DataFrame) -> DataFrame:
    """Unflagged enrolment rows, of every year, of the cohort's schools."""
    return (
        enrolment.where(F.col("quality_flag").isNull())
        .join(cohort.select("school_code").distinct(), "school_code", "left_semi")
        .select("school_year", "school_code", "students", "participants")
    )


def usable(enrolment: DataFrame) -> Column:
    """Rows that give a share: unflagged, with students and decoded participants."""
    return (
        F.col("quality_flag").isNull()
        & (F.col("students") > 0)
        & F.col("participants").isNotNull()
    )


def participation_ratios(enrolment: DataFrame) -> DataFrame:
    """The share of students taking religious instruction for every usable row."""
    return enrolment.where(usable(enrolment)).select(
        "school_year", "school_code", "students", "participants",
        (F.col("participants") / F.col("students")).alias("ratio"),
    )


def ratio_changes(
    ratios: DataFrame, cohort: DataFrame, threshold: float = JUMP_THRESHOLD
) -> DataFrame:
    """Change between consecutive usable shares of each cohort school.

    Pairs are consecutive usable rows, not consecutive years: unusable years are stepped
    over because only usable rows enter the series. Rows tied in year are ordered by
    students, then participants.
    """
    series = ratios.join(cohort.select("school_code").distinct(), "school_code", "left_semi")
    w = Window.partitionBy("school_code").orderBy(*SERIES_ORDER)
    paired = (
        series.withColumn("pos", F.row_number().over(w))
        .withColumn("prev_ratio", F.lag("ratio").over(w))
        .withColumn("prev_school_year", F.lag("school_year").over(w))
        .where(F.col("pos") >= 2)
    )
    change = symmetric_change(F.col("ratio"), F.col("prev_ratio"))
    return paired.select(
        "school_code", "pos", "school_year", "prev_school_year", "ratio", "prev_ratio",
        change.alias("change"),
    ).withColumn("jump", jump(F.col("change"), threshold))


def lasting_shifts(
    ratios: DataFrame, cohort: DataFrame, threshold: float = JUMP_THRESHOLD
) -> DataFrame:
    """Every jump of a cohort school's share, told apart by what follows it.

    A usable row is odd if it differs from both its neighbours while these do not differ from
    each other; the jumps to and from it are an ``ODD_YEAR``. A jump between two stretches of at
    least two rows without jumps is a ``SHIFT``, any other ``UNCLEAR``. Two rows differ where
    ``jump`` holds for their change, so a series read backwards gives the same kinds.
    """
    series = ratios.join(cohort.select("school_code").distinct(), "school_code", "left_semi")
    w = Window.partitionBy("school_code").orderBy(*SERIES_ORDER)
    placed = series.select(
        "school_code", F.row_number().over(w).alias("pos"), "school_year",
        F.lag("school_year").over(w).alias("prev_school_year"),
        F.lag("ratio", 2).over(w).alias("a"), F.lag("ratio").over(w).alias("b"),
        F.col("ratio").alias("c"), F.lead("ratio").over(w).alias("d"))

    def differ(p: str, q: str) -> Column:
        both = F.col(p).isNotNull() & F.col(q).isNotNull()
        return both & jump(symmetric_change(F.col(p), F.col(q)), threshold)

    before, after = F.col("a").isNotNull(), F.col("d").isNotNull()
    odd = (before & differ("a", "b") & ~differ("a", "c")) | (after & differ("c", "d") & ~differ("b", "d"))
    kind = F.when(odd, F.lit("ODD_YEAR")).when(
        before & after & ~differ("a", "b") & ~differ("c", "d"), F.lit("SHIFT")
    ).otherwise(F.lit("UNCLEAR"))
    return placed.where(differ("b", "c")).select(
        "school_code", "pos", "school_year", "prev_school_year", kind.alias("kind"))


def ratio_jumps(changes: DataFrame) -> DataFrame:
    """The later year of every jumping pair."""
    return changes.where(F.col("jump")).select("school_code", "school_year").distinct()


def flagged_schools(changes: DataFrame) -> DataFrame:
    """Cohort schools with at least one jumping pair."""
    return changes.where(F.col("jump")).select("school_code").distinct()


def anomaly_summary(
    enrolment: DataFrame, cohort: DataFrame, changes: DataFrame
) -> DataFrame:
    """Schools examined (cohort schools with an unflagged row), schools flagged, pairs jumped.

    Both inputs are stacked into one frame, so the three figures come from a single
    distributed aggregation.
    """
    examined = cohort_enrolment(enrolment, cohort).select(
        F.col("school_code").alias("_examined"),
        F.lit(None).cast("string").alias("_flagged"),
        F.lit(0).alias("_pair"),
    )
    jumped = changes.where(F.col("jump")).select(
        F.lit(None).cast("string").alias("_examined"),
        F.col("school_code").alias("_flagged"),
        F.lit(1).alias("_pair"),
    )
    return examined.unionByName(jumped).agg(
        F.count_distinct("_examined").alias("schools_examined"),
        F.count_distinct("_flagged").alias("schools_flagged"),
        F.coalesce(F.sum("_pair"), F.lit(0)).cast("bigint").alias("pairs_flagged"),
    )


def school_series(ratios: DataFrame, cohort: DataFrame) -> DataFrame:
    """Each cohort school's usable years, shares and counts as aligned, ordered arrays.

    A school's series holds one entry per usable row, so its size is bounded by the number of
    years times the files published per year.
    """
    series = ratios.join(cohort.select("school_code").distinct(), "school_code", "left_semi")
    entries = F.sort_array(
        F.collect_list(F.struct(*SERIES_ORDER, F.col("ratio")))
    )
    return (
        series.groupBy("school_code")
        .agg(entries.alias("_e"))
        .select(
            "school_code",
            F.col("_e.school_year").alias("years"),
            F.col("_e.ratio").alias("ratios"),
            F.col("_e.students").alias("students"),
            F.col("_e.participants").alias("participants"),
        )
    )


def flagged_history(series: DataFrame, flagged: DataFrame) -> DataFrame:
    """Each flagged school's history, one ``year: participants/students`` line per entry."""
    rows = series.join(flagged, "school_code", "left_semi")
    lines = F.transform(
        F.arrays_zip("years", "participants", "students"),
        lambda e: history_line(e["years"], e["participants"], e["students"]),
    )
    return rows.select("school_code", F.array_join(lines, "\n").alias("history"))


def mean_ratio(ratios: DataFrame, flagged: DataFrame) -> DataFrame:
    """Unweighted mean of each flagged school's usable yearly shares."""
    return (
        ratios.join(flagged, "school_code", "left_semi")
        .groupBy("school_code")
        .agg(F.avg("ratio").alias("mean_ratio"))
    )


def mean_participants(enrolment: DataFrame) -> DataFrame:
    """Mean participants per school over all its rows; undecoded counts as 0."""
    return enrolment.groupBy("school_code").agg(
        F.avg(F.coalesce(F.col("participants"), F.lit(0))).cast("double").alias(
            "mean_participants"
        )
    )


def cycle_length(cohort: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Each cohort pair with the length of its school cycle."""
    return cohort.select(
        "school_code", "school_type",
        cycle_years(F.col("school_type"), ignore_case).alias("cycle_years"),
    )


def find_anomalies(
    enrolment: DataFrame,
    registry: DataFrame,
    years: Iterable[int] = COHORT_YEARS,
    threshold: float = JUMP_THRESHOLD,
) -> DataFrame:
    """Flag every row of cohort schools whose usable share jumps between consecutive rows.

    Exact copies are dropped before rows are paired, since equal shares never jump. Every
    enrolment row of a flagged school gets the temporal-inconsistency flag (replacing a censoring flag). Other rows, including
    those of schools outside the cohort, keep their flag; no row is added or dropped.
    Running it on its own output gives the same rows, since flagged rows are no longer
    usable and their schools stay flagged.
    """
    shares = participation_ratios(enrolment).distinct()
    changes = ratio_changes(shares, cohort_codes(registry, years), threshold)
    return mark_schools(enrolment, flagged_schools(changes).withColumn("_flagged", F.lit(True)))


def mark_schools(enrolment: DataFrame, flagged: DataFrame) -> DataFrame:
    """Enrolment rows with the temporal-inconsistency flag on all rows of flagged schools.

    ``flagged`` has one row per such school, with a true column ``_flagged``.
    """
    marked = enrolment.join(flagged, "school_code", "left")
    return marked.select(
        "school_year", "school_code", "students", "participants",
        F.when(F.col("_flagged"), F.lit(FLAG_TEMPORAL_INCONSISTENCY))
        .otherwise(F.col("quality_flag"))
        .alias("quality_flag"),
        "source_file",
    )


def flag_reason_counts(checked: DataFrame) -> DataFrame:
    """Rows and schools per year and quality flag after the anomaly check."""
    return checked.groupBy("school_year", "quality_flag").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("school_code").alias("n_schools")
    )
