"""Versioned tables: every write is a new version, committed by a log entry.

A version is written to a folder that did not exist before (its number and a random
suffix), and becomes current only when its entry is appended to ``<table>/_versions``
after the write succeeded. Readers read the latest committed version, so they never see a
half-written table; a write that stops before its commit leaves the previous version
current, and its folder is simply never read. Nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classlens.sources.sinks import append_rows, by_partition, read_stored

VERSION_LOG = T.StructType(
    [
        T.StructField("version", T.IntegerType()),
        T.StructField("path", T.StringType()),
        T.StructField("committed_at", T.TimestampType()),
    ]
)


def _log(table: str) -> str:
    return f"{table}/_versions"


def current(spark: SparkSession, table: str) -> tuple[int, str] | None:
    """The latest committed (version, folder) of a table, or None before the first."""
    log = read_stored(spark, _log(table), VERSION_LOG)
    latest = F.struct("version", "committed_at")
    row = log.agg(
        F.max("version").alias("version"), F.max_by("path", latest).alias("path")
    ).first()
    return None if row is None or row["version"] is None else (row["version"], row["path"])


def read_current(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The rows of the current version (empty, with ``schema``, before the first)."""
    found = current(spark, table)
    if found is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(found[1])


def write_version(
    spark: SparkSession, df: DataFrame, table: str, partition_by: Sequence[str] = ()
) -> str:
    """Write ``df`` as the next version of ``table`` and commit it; returns its folder."""
    return write_versions(spark, {table: df}, partition_by)[0]


def write_versions(
    spark: SparkSession, rows: dict[str, DataFrame], partition_by: Sequence[str] = (),
    gather: bool = True,
) -> list[str]:
    """Write the next version of several tables, and commit them once all are written.

    ``gather=False`` is for rows whose tasks hold few table partitions each: they are written
    where they are, without the shuffle that brings each partition's rows together.
    """
    written = []
    for table, df in rows.items():
        found = current(spark, table)
        version = 0 if found is None else found[0] + 1
        path = f"{table}/v{version:06d}-{uuid.uuid4().hex[:12]}"
        writer = (by_partition(df, partition_by) if gather else df).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        written.append((table, version, path))
    for table, version, path in written:
        entry = spark.range(1).select(
            F.lit(version).alias("version"), F.lit(path).alias("path"),
            F.current_timestamp().alias("committed_at"),
        )
        append_rows(entry, _log(table))
    return [path for _, _, path in written]
