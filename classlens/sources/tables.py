"""Access to the extract tables kept as Parquet, one ``<name>.parquet`` per table.

The tables hold the extracts as the loading jobs receive them: every value as published,
each row naming its source file. ``Tables`` reads each table lazily and prunes columns and
filters at the scan through Catalyst.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """The extract tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.data_dir}/{name}.parquet"

    def _read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def school_registry(self) -> DataFrame:
        return self._read("school_registry")

    @cached_property
    def book_adoptions(self) -> DataFrame:
        return self._read("book_adoptions")

    @cached_property
    def enrolment_counts(self) -> DataFrame:
        return self._read("enrolment_counts")

    @cached_property
    def grade_enrolment(self) -> DataFrame:
        return self._read("grade_enrolment")

    @cached_property
    def source_files(self) -> DataFrame:
        return self._read("source_files")

    @cached_property
    def tracked_books(self) -> DataFrame:
        return self._read("tracked_books")

    @cached_property
    def isbn_fixes(self) -> DataFrame:
        return self._read("isbn_fixes")

    @cached_property
    def kept_subjects(self) -> DataFrame:
        return self._read("kept_subjects")
