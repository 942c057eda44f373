"""Helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prefixed(df: DataFrame, prefix: str) -> DataFrame:
    """Rename every column with a prefix."""
    return df.select([F.col(c).alias(prefix + c) for c in df.columns])
