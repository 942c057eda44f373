"""Input tables and intermediate results shared by the corpus operators."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classlens.sources.storage import shared_dir

BITMAP_WORDS = 1 << 19


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared job storage and read it back.

    Cuts the lineage, so a lost executor never recomputes what came before, and gives the
    planner real sizes. The folder may be removed once the final result is stored.
    """
    path = f"{shared_dir(df.sparkSession)}/classlens/intermediate/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fifth of all ids kept away from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def hash_bitmap(keys: DataFrame) -> np.ndarray:
    """A four-megabyte bitmap of the 64-bit integers in the only column of ``keys``.

    Its size is fixed whatever ``keys`` holds, so it can always be sent to every task; a
    fuller bitmap lets more rows through to the exact join behind it, and never drops one.
    """
    key = F.col(keys.columns[0])
    slot = F.shiftrightunsigned(key, 6).bitwiseAND(F.lit(BITMAP_WORDS - 1))
    bit = F.expr(f"shiftleft(1L, cast({keys.columns[0]} & 63 as int))")
    rows = keys.dropna().groupBy(slot.cast("long").alias("slot")).agg(
        F.bit_or(bit).alias("bits")).toArrow()
    bitmap = np.zeros(BITMAP_WORDS, dtype=np.int64)
    bitmap[rows.column("slot").to_numpy()] = rows.column("bits").to_numpy()
    return bitmap.view(np.uint64)


def in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of ``keys`` (unsigned 64-bit) may be in the bitmap."""
    slot = (keys >> np.uint64(6)) & np.uint64(BITMAP_WORDS - 1)
    return ((bitmap[slot] >> (keys & np.uint64(63))) & np.uint64(1)).astype(bool)
