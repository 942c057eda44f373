"""Where jobs keep their tables.

Jobs write below the shared folder named by the session's checkpoint directory
(``spark.checkpoint.dir`` / ``SparkContext.setCheckpointDir``), which a cluster points at
storage every executor reaches; without one, a folder below the SQL warehouse directory is
used. Each input folder gets its own subfolder, so runs over
different data never mix.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder jobs write below.

    This is the configured ``spark.checkpoint.dir`` itself (not the per-context folder
    Spark creates inside it), so a restarted application finds its load logs, versions and
    stream checkpoints again. Without that setting the context's checkpoint directory is
    used, and without either a ``_checkpoints`` folder below the SQL warehouse directory
    becomes the checkpoint directory.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = f"{warehouse.rstrip('/')}/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """A folder for ``job``'s tables over the extracts in ``data_dir``.

    The path stays the same between sessions and releases, so stored tables and logs are
    found again.
    """
    key = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/classlens/tables/{key}/{job}"
