"""Reading the published CSV extracts.

Every value is read as text with a fixed schema: ``escape='"'`` keeps doubled quotes inside
a field, ``multiLine`` keeps quoted newlines in one row, leading and trailing spaces are
kept (they distinguish labels), and ``FAILFAST`` rejects rows with too few or too many
fields. Empty fields read as ``''``, as the extracts mean them. Files
ending in ``.gz`` are decompressed by suffix. Multi-line parsing reads each file in one
task; callers with large single-line files can turn it off to split files across tasks.

Registry extracts differ in layout (optional columns at varying positions, no institute
column in private-school files), and a multi-file read binds columns by position. Registry
files are therefore grouped by their header, each group is read at once, and the groups are
aligned by name.

An extract may also be a folder of that name with part files, which are read in parallel.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classlens.config import (
    ADOPTION_FIELDS,
    OPTIONAL_REGISTRY_COLUMNS,
    REGISTRY_COLUMNS,
    REGISTRY_HEADER_NAMES,
)


def text_schema(names: Sequence[str]) -> T.StructType:
    """A schema of nullable string columns."""
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


def read_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType | None = None,
    multiline: bool = True,
    encoding: str = "UTF-8",
    check_header: bool = False,
) -> DataFrame:
    """Read comma-separated files with a header; all values are strings, empty fields ''.

    Without a schema the names come from the header (all columns as strings); with
    ``check_header`` every file's header must match the schema.
    """
    reader = spark.read.options(
        header=True,
        escape='"',
        multiLine=multiline,
        mode="FAILFAST",
        encoding=encoding,
        inferSchema=False,
        enforceSchema=not check_header,
        # Else rows are not checked for fields that a query doesn't use.
        columnPruning=False,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    if schema is not None:
        reader = reader.schema(schema)
    paths = [paths] if isinstance(paths, str) else list(paths)
    return reader.csv(paths).na.fill("")


def scan_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    schema: T.StructType | None = None,
    multiline: bool = True,
    encoding: str = "UTF-8",
    check_header: bool = False,
) -> DataFrame:
    """Read extract files (see ``read_csv``), keeping the name of each row's file, or of the
    folder that holds its parts, in ``source_file``.

    Each extract is a scan of its own, so no task reads rows of two extracts, and a table
    partitioned by ``source_file`` can be written without a shuffle.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    scans = [read_csv(spark, path, schema, multiline, encoding, check_header)
             for path in paths or [[]]]
    return reduce(DataFrame.unionByName, map(_with_source_file, scans))


def _with_source_file(df: DataFrame) -> DataFrame:
    name = F.col("_metadata.file_name")
    folder = F.url_decode(F.element_at(F.split("_metadata.file_path", "/"), -2))
    return df.withColumn("source_file", F.when(name.startswith("part-"), folder).otherwise(name))


def _stamp_listing(df: DataFrame, source_files: DataFrame | None, year_column: bool) -> DataFrame:
    """Attach the file's publication time (and school year) from the source-file listing."""
    if source_files is None:
        df = df.withColumn("published_at", F.lit(None).cast("timestamp"))
        if year_column:
            df = df.withColumn("school_year", F.lit(None).cast("int"))
        return df
    cols = ["source_file", "published_at"] + (["school_year"] if year_column else [])
    return df.join(source_files.select(*cols), "source_file", "left")


def read_registry_csv(
    spark: SparkSession,
    paths: Iterable[str],
    source_files: DataFrame | None = None,
    multiline: bool = True,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Registry extracts of any layout as raw registry rows.

    Header names are ours or the published ones; a missing institute column (private schools) and
    missing optional columns become NULL; unknown header names fail the load. The school
    year is the file's own column, parsed as an integer.
    """
    wanted = REGISTRY_COLUMNS[:-1] + OPTIONAL_REGISTRY_COLUMNS
    layouts: dict[tuple[str, ...], list[str]] = {}
    for path in paths:
        header = spark.read.csv(path, header=True, encoding=encoding).columns
        names = tuple(REGISTRY_HEADER_NAMES.get(c, c) for c in header)
        unknown = [c for c in names if c not in wanted]
        if unknown or len(set(names)) < len(names):
            raise ValueError(f"{path}: unknown or repeated registry columns in {header}")
        layouts.setdefault(tuple(header), []).append(path)
    parts = []
    for header, files in layouts.items():
        raw = scan_csv(spark, files, text_schema(header), multiline, encoding, check_header=True)
        named = raw.withColumnsRenamed({c: REGISTRY_HEADER_NAMES.get(c, c) for c in header})
        parts.append(named.select(
            *[F.col(c) if c in named.columns else F.lit(None).cast("string").alias(c)
              for c in wanted], "source_file"))
    if not parts:
        raise ValueError("no registry files given")
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    rows = rows.withColumn("school_year", F.col("school_year").try_cast("int"))
    return _stamp_listing(rows, source_files, year_column=False)


def read_adoptions_csv(
    spark: SparkSession,
    paths: Sequence[str],
    edition: int,
    source_files: DataFrame | None = None,
    multiline: bool = True,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Adoption extracts (16 fields bound by position) as raw adoption rows of an edition."""
    rows = scan_csv(spark, paths, text_schema(ADOPTION_FIELDS), multiline, encoding)
    rows = rows.withColumn("grade", F.col("grade").try_cast("int")).withColumn(
        "edition", F.lit(edition)
    )
    return _stamp_listing(rows, source_files, year_column=False)


def read_enrolment_csv(
    spark: SparkSession,
    paths: Sequence[str],
    source_files: DataFrame,
    multiline: bool = True,
    encoding: str = "UTF-8",
) -> DataFrame:
    """Enrolment extracts (school code, students, participants) as raw enrolment rows.

    The files carry no year; each file's school year is stamped from the listing.
    """
    rows = scan_csv(
        spark, paths, text_schema(["school_code", "students", "participants"]), multiline,
        encoding,
    )
    rows = _stamp_listing(rows, source_files, year_column=True)
    return rows.select(
        "school_year", "school_code", "students", "participants", "source_file", "published_at"
    )


def read_listing_csv(spark: SparkSession, path: str) -> DataFrame:
    """The listing of extract files: name, dataset, sector, edition, school year, publication."""
    rows = read_csv(spark, path, text_schema(
        ["source_file", "dataset", "sector", "edition", "school_year", "published_at"]),
        check_header=True)
    return rows.select(
        "source_file", "dataset", "sector", F.col("edition").try_cast("int"),
        F.col("school_year").try_cast("int"), F.col("published_at").try_cast("timestamp"))


def read_fixes_csv(spark: SparkSession, path: str) -> DataFrame:
    """Known wrong ISBNs by edition, with the right ones."""
    rows = read_csv(
        spark, path, text_schema(["edition", "wrong_isbn", "right_isbn"]), check_header=True)
    return rows.select(F.col("edition").try_cast("int"), "wrong_isbn", "right_isbn")
