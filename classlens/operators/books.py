"""Reports on the books themselves: which are missed, misprinted or dear, and who needs them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from classlens.functions.counts import decoded_participants, decoded_students
from classlens.operators.cleaning import keep_subjects
from classlens.operators.reports import count_if

CLASS = ["grade", "section", "track"]


def alternative_rows(adoptions: DataFrame, kept_subjects: DataFrame) -> DataFrame:
    """Adoption rows of the alternative activity, those without a subject left out."""
    return keep_subjects(adoptions.where(F.col("subject").isNotNull()), kept_subjects)


def untracked_books(corrected: DataFrame, kept_subjects: DataFrame, tracked_books: DataFrame) -> DataFrame:
    """Books adopted for the alternative activity that the tracked list of their edition misses."""
    rows = alternative_rows(corrected, kept_subjects).where(F.col("isbn").isNotNull())
    # Per school first: a book that every school adopts sends one row per school at most.
    schools = rows.join(tracked_books, ["edition", "isbn"], "left_anti").groupBy(
        "edition", "isbn", "school_code", "title").agg(F.count(F.lit(1)).alias("n"))
    per_school = schools.groupBy("edition", "isbn", "school_code").agg(
        F.min("title").alias("title"), F.sum("n").alias("n"))
    return per_school.groupBy("edition", "isbn").agg(
        F.min("title").alias("title"), F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_schools"))


def valid_isbn(isbn: Column) -> Column:
    """Whether an ISBN has 13 digits and the right check digit."""
    digit = [F.substring(isbn, i + 1, 1).try_cast("int") * (3 if i % 2 else 1) for i in range(13)]
    return F.coalesce(isbn.rlike(r"\A[0-9]{13}\z") & (sum(digit[1:], digit[0]) % 10 == 0), F.lit(False))


def isbn_proposals(adoptions: DataFrame, isbn_fixes: DataFrame) -> DataFrame:
    """ISBNs that carry the title, authors, volume and publisher of a better attested ISBN.

    An ISBN ranks by being valid, then by its rows, then by its text. Each group of equal book
    data names its highest ISBN, and each ISBN takes the highest of its groups, so the ISBNs of
    a common title are never paired with each other.
    """
    data = ["title", "authors", "volume", "publisher"]
    rows = adoptions.where(F.col("isbn") != "").groupBy("edition", "isbn", *data).agg(
        F.count(F.lit(1)).alias("n"))
    sizes = rows.groupBy("edition", "isbn").agg(F.sum("n").alias("n_rows")).withColumn(
        "rank", F.struct((~valid_isbn(F.col("isbn"))).alias("invalid"), (-F.col("n_rows")).alias("fewer"),
                         F.col("isbn").alias("isbn")))
    described = rows
    for column in data:
        described = described.where(F.col(column) != "")
    ranked = described.select("edition", "isbn", *data).join(sizes, ["edition", "isbn"])
    best = ranked.groupBy("edition", *data).agg(F.min("rank").alias("best"))
    found = ranked.join(best, ["edition", *data]).groupBy("edition", "isbn", "n_rows").agg(
        F.min("best").alias("best")).where("best.isbn <> isbn")
    known = isbn_fixes.select(
        "edition", F.col("wrong_isbn").alias("isbn"), F.col("right_isbn").alias("proposed_isbn"),
        F.lit(True).alias("known")).distinct()
    return found.select(
        "edition", "isbn", F.col("best.isbn").alias("proposed_isbn"), "n_rows",
        (-F.col("best.fewer")).alias("proposed_rows"), valid_isbn(F.col("isbn")).alias("isbn_valid"),
    ).join(known, ["edition", "isbn", "proposed_isbn"], "left").select(
        "edition", "isbn", "proposed_isbn", "n_rows", "proposed_rows", "isbn_valid",
        F.coalesce("known", F.lit(False)).alias("known"))


def price_value(price: Column) -> Column:
    """A price text such as ``€ 12,40`` as a number; NULL if it isn't one."""
    bare = F.regexp_replace(F.trim(price), r"\A€\x20*", "")
    number = F.when(bare.rlike(r"\A[0-9]{1,6}([,.][0-9]{1,2})?\z"), F.replace(bare, F.lit(","), F.lit(".")))
    return number.cast("decimal(18,2)")


def class_book_costs(corrected: DataFrame) -> DataFrame:
    """What the books that each class must buy cost, each book at its highest price."""
    key = ["edition", "school_code", *CLASS]
    bought = F.coalesce(F.col("to_buy") == "Si", F.lit(False))
    books = corrected.select(
        *key, bought.alias("bought"), F.when(bought, F.col("isbn")).alias("isbn"),
        F.when(bought, price_value(F.col("price"))).alias("price"),
    ).groupBy(*key, "bought", "isbn").agg(F.max("price").alias("price"))
    zero = F.lit(0).cast("decimal(18,2)")
    return books.groupBy(*key).agg(
        count_if(F.col("bought")).alias("n_books"),
        count_if(F.col("bought") & (F.coalesce("price", zero) == 0)).alias("n_unpriced"),
        F.coalesce(F.sum("price"), zero).cast("decimal(18,2)").alias("cost"))


def classes(adoptions: DataFrame, kept_subjects: DataFrame, edition: int) -> DataFrame:
    """An edition's classes, each with whether it adopted a book for the alternative activity."""
    kept = kept_subjects.where(F.col("edition") == edition).select(
        F.col("subject"), F.lit(True).alias("kept")).distinct()
    return adoptions.where(F.col("edition") == edition).join(kept, "subject", "left").groupBy(
        "school_code", *CLASS).agg(F.coalesce(F.bool_or("kept"), F.lit(False)).alias("alternative"))


def latest_counts(raw_counts: DataFrame, *key: str) -> DataFrame:
    """The last published student counts of each key, decoded.

    Of several rows published at that time, the one with the most students, then participants,
    counts.
    """
    s, p = F.col("students"), F.col("participants")
    decoded = raw_counts.select(
        *key, "published_at", decoded_students(s).alias("students"),
        decoded_participants(s, p).alias("participants"))
    last = F.max(F.struct("published_at", "students", "participants")).alias("last")
    return decoded.groupBy(*key).agg(last).select(
        *key, "last.students", "last.participants",
        (F.col("last.students") - F.coalesce("last.participants", F.lit(0))).alias("non_participants"))


def demand_by_grade(
    grade_enrolment: DataFrame, adoptions: DataFrame, kept_subjects: DataFrame, year: int
) -> DataFrame:
    """Students outside religious instruction beside classes with alternative-activity books,
    per school and grade."""
    counts = latest_counts(grade_enrolment.where(F.col("school_year") == year), "school_code", "grade")
    per_grade = classes(adoptions, kept_subjects, year).groupBy("school_code", "grade").agg(
        F.count(F.lit(1)).alias("n_classes"), count_if(F.col("alternative")).alias("n_alternative_classes"))
    right = per_grade.withColumnsRenamed({"school_code": "_code", "grade": "_grade"})
    none = F.lit(0).cast("bigint")
    return counts.join(
        right, (F.col("school_code") == F.col("_code")) & F.col("grade").eqNullSafe(F.col("_grade")),
        "full",
    ).select(
        F.coalesce("school_code", "_code").alias("school_code"), F.coalesce("grade", "_grade").alias("grade"),
        "students", "participants", "non_participants", F.coalesce("n_classes", none).alias("n_classes"),
        F.coalesce("n_alternative_classes", none).alias("n_alternative_classes"))
