"""Tables stored in buckets by a key, so that joins and groups by it need no shuffle.

Rows are dealt into buckets once, when the table is written. Tables with the same key and number
of buckets are then joined bucket by bucket.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame


@contextmanager
def bucketed(rows: dict[str, DataFrame], folder: str, key: str, n: int) -> Iterator[dict[str, DataFrame]]:
    """Write each table in ``n`` buckets by ``key`` below ``folder``, and read them back.

    Spark keeps track of buckets in its catalog, so each table is named there until the block
    ends; write what is computed from them before. The files stay.
    """
    run = uuid.uuid4().hex[:12]
    names = {name: f"{name}_{run}" for name in rows}
    spark = next(iter(rows.values())).sparkSession
    try:
        for name, df in rows.items():
            (df.repartition(n, key).write.format("parquet").bucketBy(n, key).sortBy(key)
             .option("path", f"{folder}/{name}-{run}").saveAsTable(names[name]))
        yield {name: spark.table(table) for name, table in names.items()}
    finally:
        for table in names.values():
            spark.sql(f"DROP TABLE IF EXISTS {table}")
