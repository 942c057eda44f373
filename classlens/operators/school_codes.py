"""School codes that don't stand in the registry: which schools they may mean.

Mistyped codes are matched to registered ones a single character away, codes that leave the
registry to new ones with the same institute or address. All matches are joins on equal keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _shortened(code: Column) -> Column:
    """The code itself and the code with each of its characters left out."""
    size = F.length(code)
    cuts = F.when(size > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(size, F.lit(1))),
        lambda i: F.concat(F.substring(code, F.lit(1), i - 1), F.substring(code, i + 1, size))))
    return F.array_distinct(F.concat(F.array(code), F.coalesce(cuts, F.expr("array()"))))


def near_codes(codes: DataFrame, registered: DataFrame) -> DataFrame:
    """Pairs of a code and a registered code of the same year that differ in one character.

    Both inputs have distinct rows of ``school_year`` and ``school_code``; the result adds
    ``candidate_code``. Two codes one replacement, insertion or deletion apart become equal
    once at most one character is left out of each, so they meet in a join on the shortened
    codes. What meets there is then measured exactly. No pair of codes is tried otherwise.
    """
    def indexed(df: DataFrame, name: str) -> DataFrame:
        cut = df.withColumn("shortened", F.explode(_shortened(F.col("school_code"))))
        return cut.withColumnRenamed("school_code", name)

    years = codes.select("school_year").distinct()
    own = registered.join(years, "school_year", "left_semi")
    met = indexed(codes, "school_code").join(
        indexed(own, "candidate_code"), ["school_year", "shortened"])
    return met.where(F.levenshtein("school_code", "candidate_code") == 1).select(
        "school_year", "school_code", "candidate_code").distinct()


def unregistered_matches(adoptions: DataFrame, registry: DataFrame) -> DataFrame:
    """The registered schools that each unregistered adoption code may mistype.

    One row per edition, unregistered code and candidate, with the adoption rows of each in
    that edition; a code without candidates has one row without them.
    """
    rows = adoptions.groupBy("edition", "school_code").agg(F.count(F.lit(1)).alias("n_rows"))
    registered = registry.select("school_year", "school_code").distinct()
    codes = rows.withColumnRenamed("edition", "school_year")
    orphans = codes.join(registered, ["school_year", "school_code"], "left_anti")
    near = near_codes(orphans.select("school_year", "school_code"), registered)
    own = codes.select("school_year", F.col("school_code").alias("candidate_code"),
                       F.col("n_rows").alias("own_rows"))
    near = near.join(own, ["school_year", "candidate_code"], "left").select(
        "school_year", "school_code", "candidate_code",
        F.coalesce("own_rows", F.lit(0)).cast("bigint").alias("candidate_rows"))
    return orphans.join(near, ["school_year", "school_code"], "left").select(
        F.col("school_year").alias("edition"), "school_code", "candidate_code", "n_rows",
        "candidate_rows")


def repair_codes(adoptions: DataFrame, matches: DataFrame) -> DataFrame:
    """Adoption rows with mistyped school codes replaced where only one school can be meant.

    That is the case if exactly one of a code's candidates has no adoptions of its own.
    ``original_code`` keeps the code as delivered; no other column changes.
    """
    silent = F.when(F.col("candidate_rows") == 0, F.col("candidate_code"))
    repairs = matches.groupBy(
        F.col("edition").alias("_edition"), F.col("school_code").alias("_code")
    ).agg(F.count(silent).alias("_n"), F.min(silent).alias("_right")).where("_n = 1")
    joined = adoptions.join(
        repairs, (F.col("edition") == F.col("_edition")) & (F.col("school_code") == F.col("_code")),
        "left")
    return joined.withColumn("original_code", F.col("school_code")).withColumn(
        "school_code", F.coalesce("_right", "school_code")
    ).select(*adoptions.columns, "original_code")


def _years(registry: DataFrame) -> list[int]:
    """The school years of a registry in order, a few dozen at most."""
    return sorted(r[0] for r in registry.select("school_year").distinct().collect())


def school_successors(registry: DataFrame) -> DataFrame:
    """New codes that may continue the schools whose codes left the registry.

    A code that is gone in a year and one that is new in it match if some of their rows have
    the same type and institute, or the same type, municipality and address; NULL and empty
    text equal nothing. A gone code without a match has one row without a new code.
    """
    years = _years(registry)
    codes = registry.select("school_year", "school_code").distinct()
    keys = ["school_year", "school_code"]

    def shifted(df: DataFrame, to: list[int], of: list[int]) -> DataFrame:
        """Rows of the years ``of``, stamped with the year beside them in ``to``."""
        if not to:
            return df.limit(0)
        moved = F.create_map(*[F.lit(y) for pair in zip(of, to, strict=True) for y in pair])
        return df.where(F.col("school_year").isin(of)).withColumn(
            "school_year", moved[F.col("school_year")])

    before = shifted(codes, years[1:], years[:-1])
    gone = before.join(codes, keys, "left_anti")
    new = codes.where(F.col("school_year").isin(years[1:])).join(before, keys, "left_anti")
    old_rows = shifted(registry, years[1:], years[:-1]).join(gone, keys, "left_semi")
    new_rows = registry.join(new, keys, "left_semi")

    def matched(*columns: str) -> DataFrame:
        def side(df: DataFrame, name: str) -> DataFrame:
            filled = [F.col(c) != "" for c in columns]
            for condition in filled:
                df = df.where(condition)
            return df.select("school_year", F.col("school_code").alias(name), *columns).distinct()

        return side(old_rows, "old_code").join(
            side(new_rows, "new_code"), ["school_year", *columns]
        ).select("school_year", "old_code", "new_code")

    no = F.lit(False)
    found = matched("school_type", "institute_code").select(
        "*", F.lit(True).alias("i"), no.alias("a")
    ).unionByName(matched("school_type", "municipality_code", "address").select(
        "*", no.alias("i"), F.lit(True).alias("a")))
    pairs = found.groupBy("school_year", "old_code", "new_code").agg(
        F.bool_or("i").alias("same_institute"), F.bool_or("a").alias("same_address"))
    return gone.withColumnRenamed("school_code", "old_code").join(
        pairs, ["school_year", "old_code"], "left"
    ).select("school_year", "old_code", "new_code", "same_institute", "same_address")


VERSION_COLUMNS = [
    "school_code", "institute_code", "school_name", "school_type", "municipality", "province",
    "region",
]


def school_history(registry: DataFrame) -> DataFrame:
    """Unbroken runs of registry years in which a school carried the same particulars.

    A version of a school is a distinct combination of ``VERSION_COLUMNS``. Its years, a few
    dozen at most, are gathered once and cut wherever the year before or after is missing.
    """
    years = F.array(*[F.lit(y) for y in _years(registry)], F.lit(None).cast("int"))
    place = F.array_position(years, F.col("school_year")).cast("int")
    versions = registry.groupBy(*VERSION_COLUMNS).agg(F.sort_array(F.collect_set(place)).alias("at"))
    runs = F.arrays_zip(
        F.filter("at", lambda y: ~F.array_contains("at", y - 1)).alias("first"),
        F.filter("at", lambda y: ~F.array_contains("at", y + 1)).alias("last"))
    return versions.select(*VERSION_COLUMNS, F.explode(runs).alias("run")).select(
        *VERSION_COLUMNS,
        F.element_at(years, F.col("run.first")).alias("from_year"),
        F.element_at(years, F.col("run.last")).alias("to_year"),
        (F.col("run.last") - F.col("run.first") + 1).alias("n_years"))
