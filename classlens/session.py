"""A Spark session configured for the school-data jobs.

Adaptive execution re-plans each stage from measured sizes: it broadcasts a registry side
that turns out small, coalesces small shuffle partitions, and splits a skewed school or ISBN
partition of a sort-merge join across tasks. ``shuffle_partitions`` is the initial
(maximum) number of shuffle partitions, which adaptive execution coalesces down to about
``advisory_partition_bytes`` each; for very large inputs raise it so that no partition
exceeds executor memory before coalescing.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(
    app: str = "classlens",
    master: str | None = None,
    shuffle_partitions: int = 200,
    advisory_partition_bytes: str = "128m",
    checkpoint_dir: str | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session; ``checkpoint_dir`` must be shared by all
    executors. Jobs find their stored tables there again in a later session."""
    builder = (
        SparkSession.builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", advisory_partition_bytes)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    if master:
        builder = builder.master(master)
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
