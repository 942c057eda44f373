"""Writing and reading back the yearly tables.

Tables are Parquet folders partitioned by their load keys. Whole-table results are
written as versions (``classlens.sources.versions``). Partition rewrites use dynamic
partition overwrite, so a job replaces exactly the partitions it produces and commits them only when
all its tasks have succeeded: a rerun after a failure at any point leaves one copy of each
partition, and partitions of other editions or files are never touched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """``df`` with the rows of each table partition brought together, and large partitions
    split by size, so that the number of files written follows the size of the data."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Replace the partitions ``df`` holds, leaving all others in place."""
    (
        by_partition(df, partition_by).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a small log table."""
    df.write.mode("append").parquet(path)


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a stored table with a fixed schema (partition columns typed by it); an absent
    table reads as empty."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
        return spark.createDataFrame([], schema)
