"""Load audits and data-quality checks over the extracts.

Each check is a distributed aggregation, or an anti join followed by one, whose output is
small: one row per file, year, key conflict or label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from classlens.config import (
    DATASET_ADOPTIONS,
    DATASET_ENROLMENT,
    DATASET_REGISTRY,
    FLAG_PARTICIPANTS_CENSORED,
    PRIMARY_SCHOOL_TYPE,
)
from classlens.operators.reports import count_if


def enrolment_audit(decoded: DataFrame, source_files: DataFrame) -> DataFrame:
    """Per enrolment file: rows, censored rows, students taken in (imputed 3s included) and
    students in rows whose participants were censored."""
    per_file = decoded.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("quality_flag").alias("n_censored"),
        F.coalesce(F.sum("students"), F.lit(0)).alias("students"),
        F.coalesce(
            F.sum(F.when(F.col("quality_flag") == FLAG_PARTICIPANTS_CENSORED, F.col("students"))),
            F.lit(0),
        ).alias("students_participant_censored"),
    )
    years = source_files.select("source_file", "school_year")
    return per_file.join(years, "source_file", "left").select(
        "source_file", "school_year", "n_rows", "n_censored", "students",
        "students_participant_censored",
    )


def rows_per_source_file(
    source_files: DataFrame,
    registry: DataFrame,
    adoptions: DataFrame,
    enrolment: DataFrame,
) -> DataFrame:
    """Rows loaded per listed file, from the table its dataset names; 0 for empty files."""
    counted = [
        table.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows")).withColumn(
            "dataset", F.lit(name)
        )
        for name, table in (
            (DATASET_REGISTRY, registry),
            (DATASET_ADOPTIONS, adoptions),
            (DATASET_ENROLMENT, enrolment),
        )
    ]
    counts = counted[0].unionByName(counted[1]).unionByName(counted[2])
    listed = source_files.select("source_file", "dataset")
    return listed.join(counts, ["source_file", "dataset"], "left").select(
        "source_file", "dataset", F.coalesce(F.col("n_rows"), F.lit(0)).alias("n_rows")
    )


def registry_keys(registry: DataFrame) -> DataFrame:
    """Distinct (school_year, school_code) pairs of the registry."""
    return registry.select("school_year", "school_code").distinct()


def orphan_adoptions(adoptions: DataFrame, registry: DataFrame) -> DataFrame:
    """Per edition and file, adoption rows whose school is not registered in that year."""
    keys = registry_keys(registry).select(
        F.col("school_year").alias("edition"), "school_code"
    )
    orphans = adoptions.join(keys, ["edition", "school_code"], "left_anti")
    return orphans.groupBy("edition", "source_file").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("school_code").alias("n_schools")
    )


def orphan_enrolment(enrolment_counts: DataFrame, registry: DataFrame) -> DataFrame:
    """Per year, enrolment rows whose school has no registry row for that year."""
    orphans = enrolment_counts.join(
        registry_keys(registry), ["school_year", "school_code"], "left_anti"
    )
    return orphans.groupBy("school_year").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("school_code").alias("n_schools")
    )


def dangling_institute_codes(registry: DataFrame) -> DataFrame:
    """Registry rows naming a parent institute that is not registered in the same year."""
    parents = registry_keys(registry).select(
        "school_year", F.col("school_code").alias("institute_code")
    )
    named = registry.where(
        F.col("institute_code").isNotNull() & (F.col("institute_code") != "")
    ).select("school_year", "school_code", "institute_code")
    return named.join(parents, ["school_year", "institute_code"], "left_anti").select(
        "school_year", "school_code", "institute_code"
    ).distinct()


def duplicate_registry_keys(registry: DataFrame) -> DataFrame:
    """Schools registered more than once in a year: rows, and distinct versions of the row.

    Versions compare every column but the load columns, NULL equal to NULL. Rows are first
    counted per distinct version (a map-side combined aggregation), then per key.
    """
    content = [c for c in registry.columns if c not in ("source_file", "published_at")]
    versions = registry.groupBy(*content).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy("school_year", "school_code")
        .agg(
            F.sum("_copies").alias("n_rows"),
            F.count(F.lit(1)).alias("n_variants"),
        )
        .where(F.col("n_rows") > 1)
    )


def duplicate_enrolment_keys(enrolment_counts: DataFrame) -> DataFrame:
    """School and year pairs with several enrolment rows: rows, files and count versions."""
    versions = enrolment_counts.groupBy(
        "school_year", "school_code", "source_file", "students", "participants"
    ).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        versions.groupBy("school_year", "school_code")
        .agg(
            F.sum("_copies").alias("n_rows"),
            F.count_distinct("source_file").alias("n_files"),
            F.count_distinct(F.struct("students", "participants")).alias("n_variants"),
        )
        .where(F.col("n_rows") > 1)
    )


def isbn_title_conflicts(adoptions: DataFrame) -> DataFrame:
    """ISBNs appearing under more than one title text, with those titles sorted."""
    pairs = adoptions.where(F.col("title").isNotNull()).select("isbn", "title").distinct()
    return (
        pairs.groupBy("isbn")
        .agg(
            F.count(F.lit(1)).alias("n_titles"),
            F.sort_array(F.collect_list("title")).alias("titles"),
        )
        .where(F.col("n_titles") > 1)
    )


def subject_inventory(adoptions: DataFrame, kept_subjects: DataFrame) -> DataFrame:
    """Every subject label per edition with row and school counts and whether it is kept."""
    counts = adoptions.groupBy("edition", "subject").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("school_code").alias("n_schools")
    )
    kept = (
        kept_subjects.select(
            F.col("edition").alias("_k_edition"),
            F.col("subject").alias("_k_subject"),
            F.lit(True).alias("_kept"),
        ).distinct()
    )
    joined = counts.join(
        kept,
        (counts["edition"] == kept["_k_edition"]) & (counts["subject"] == kept["_k_subject"]),
        "left",
    )
    return joined.select(
        "edition", "subject", "n_rows", "n_schools",
        F.coalesce(F.col("_kept"), F.lit(False)).alias("kept"),
    )


def school_type_changes(registry: DataFrame) -> DataFrame:
    """Schools whose type differs from a type of their previous registry year.

    A school's previous year comes from a window over its own distinct years; the types of
    both years are then paired by equi joins on (school, year).
    """
    triples = registry.select("school_code", "school_year", "school_type").distinct()
    years = triples.select("school_code", "school_year").distinct()
    w = Window.partitionBy("school_code").orderBy("school_year")
    steps = years.withColumn("prev_school_year", F.lag("school_year").over(w)).where(
        F.col("prev_school_year").isNotNull()
    )
    now = steps.join(triples, ["school_code", "school_year"])
    before = triples.select(
        "school_code",
        F.col("school_year").alias("prev_school_year"),
        F.col("school_type").alias("prev_type"),
    )
    pairs = now.join(before, ["school_code", "prev_school_year"])
    return pairs.where(~F.col("school_type").eqNullSafe(F.col("prev_type"))).select(
        "school_code", "school_year", "prev_school_year", "prev_type", "school_type"
    )


def year_steps(years: DataFrame, column: str = "school_year") -> DataFrame:
    """Each year of a small year list with the year before it (``prev``) and after (``next``).

    The distinct years are gathered by one partial aggregation into a sorted array, whose
    size is the number of years, and unpacked with their neighbours.
    """
    sorted_years = years.agg(F.sort_array(F.collect_set(column)).alias("_y"))
    return sorted_years.select(
        F.posexplode("_y").alias("_i", "year"), "_y"
    ).select(
        "year",
        F.when(F.col("_i") > 0, F.try_element_at("_y", F.col("_i"))).alias("prev"),
        F.try_element_at("_y", F.col("_i") + 2).alias("next"),
    )


def registry_year_churn(registry: DataFrame) -> DataFrame:
    """Per registry year after the first: schools registered, new and gone since the year before."""
    presence = registry_keys(registry)
    steps = F.broadcast(year_steps(presence))
    tagged = presence.join(steps, presence["school_year"] == steps["year"]).drop("year")
    listed = presence.withColumnRenamed("school_year", "_other")
    # New: registered now, absent from the previous year.
    new = tagged.where(F.col("prev").isNotNull()).join(
        listed,
        (tagged["school_code"] == listed["school_code"]) & (tagged["prev"] == listed["_other"]),
        "left_anti",
    ).select(F.col("school_year").alias("y"), F.lit("new").alias("kind"))
    # Gone: registered in a year, absent from the next one; counted in the next year.
    gone = tagged.where(F.col("next").isNotNull()).join(
        listed,
        (tagged["school_code"] == listed["school_code"]) & (tagged["next"] == listed["_other"]),
        "left_anti",
    ).select(F.col("next").alias("y"), F.lit("gone").alias("kind"))
    present = tagged.where(F.col("prev").isNotNull()).select(
        F.col("school_year").alias("y"), F.lit("all").alias("kind")
    )
    counts = present.unionByName(new).unionByName(gone).groupBy("y").agg(
        count_if(F.col("kind") == "all").alias("n_schools"),
        count_if(F.col("kind") == "new").alias("n_new"),
        count_if(F.col("kind") == "gone").alias("n_gone"),
    )
    years_after_first = steps.where(F.col("prev").isNotNull()).select(
        F.col("year").alias("y"), F.col("prev").alias("prev_school_year")
    )
    return years_after_first.join(counts, "y", "left").select(
        F.col("y").alias("school_year"),
        "prev_school_year",
        F.coalesce(F.col("n_schools"), F.lit(0)).alias("n_schools"),
        F.coalesce(F.col("n_new"), F.lit(0)).alias("n_new"),
        F.coalesce(F.col("n_gone"), F.lit(0)).alias("n_gone"),
    )


def institute_children(registry: DataFrame) -> DataFrame:
    """Schools each parent institute heads per registry year, and how many are primary."""
    heads = registry.where(
        F.col("institute_code").isNotNull() & (F.col("institute_code") != "")
    ).select("school_year", "institute_code", "school_code").distinct()
    primary = (
        registry.where(F.col("school_type") == PRIMARY_SCHOOL_TYPE)
        .select("school_year", "school_code", F.lit(True).alias("_primary"))
        .distinct()
    )
    joined = heads.join(primary, ["school_year", "school_code"], "left")
    child = F.col("school_code") != F.col("institute_code")
    return joined.groupBy("school_year", "institute_code").agg(
        F.count_distinct(F.when(child, F.col("school_code"))).alias("n_schools"),
        F.count_distinct(
            F.when(child & F.col("_primary").isNotNull(), F.col("school_code"))
        ).alias("n_primary"),
    )


def distinct_classes_per_school(adoptions: DataFrame) -> DataFrame:
    """Per edition and school: distinct (grade, section, track) classes and rows."""
    return adoptions.groupBy("edition", "school_code").agg(
        F.count_distinct(F.struct("grade", "section", "track")).alias("n_classes"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def title_isbn_groups(adoptions: DataFrame) -> DataFrame:
    """Per edition and title text: distinct ISBNs, rows and schools.

    Rows are first counted per book and school, since counting two columns' distinct values
    at once multiplies the rows it reads.
    """
    books = adoptions.groupBy("edition", "title", "isbn", "school_code").agg(
        F.count(F.lit(1)).alias("_rows"))
    return books.groupBy("edition", "title").agg(
        F.count_distinct("isbn").alias("n_isbns"),
        F.sum("_rows").alias("n_rows"),
        F.count_distinct("school_code").alias("n_schools"),
    )


def edition_adoption_changes(adoptions: DataFrame, before: int, after: int) -> DataFrame:
    """Books a school adopted in only one of two editions, with class counts in each."""
    rows = adoptions.where(F.col("edition").isin(before, after))
    counts = rows.groupBy("school_code", "isbn").agg(
        count_if(F.col("edition") == before).alias("classes_before"),
        count_if(F.col("edition") == after).alias("classes_after"),
    )
    only_one = (F.col("classes_before") == 0) != (F.col("classes_after") == 0)
    return counts.where(only_one).select(
        "school_code", "isbn",
        F.when(F.col("classes_after") == 0, F.lit("DROPPED")).otherwise(F.lit("ADDED")).alias(
            "change"
        ),
        "classes_before", "classes_after",
    )


def adoption_price_summary(adoptions: DataFrame) -> DataFrame:
    """Per edition and school level: rows whose price is empty, zero or starts with a euro
    sign. A price such as ``€ 0,00`` is both prefixed and zero; an empty one is not zero."""
    price = F.trim("price")
    return adoptions.groupBy("edition", "school_level").agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_if(F.coalesce(price, F.lit("")) == "").alias("n_empty"),
        count_if(price.rlike(r"\A(€ *)?0+([,.]0+)?\z")).alias("n_zero"),
        count_if(price.startswith("€")).alias("n_prefixed"),
    )


def enrolment_revision_deltas(decoded: DataFrame) -> DataFrame:
    """Per restated school and year, the counts of the first and the latest publication.

    ``decoded`` has ``published_at``. Where a publication holds several rows for a school and
    year, the one with the most students, then participants, counts.
    """
    counts = F.struct("students", "participants")
    ends = decoded.groupBy("school_year", "school_code", "published_at").agg(
        F.max(counts).alias("counts")
    ).groupBy("school_year", "school_code").agg(
        F.min("published_at").alias("first_published_at"),
        F.max("published_at").alias("last_published_at"),
        F.min_by("counts", "published_at").alias("_first"),
        F.max_by("counts", "published_at").alias("_last"),
    ).where("first_published_at <> last_published_at")
    columns = []
    for name in ("students", "participants"):
        first, last = F.col(f"_first.{name}"), F.col(f"_last.{name}")
        columns += [first.alias(f"first_{name}"), last.alias(f"last_{name}"),
                    (last - first).alias(f"{name}_change")]
    return ends.select(
        "school_year", "school_code", "first_published_at", "last_published_at", *columns
    )
