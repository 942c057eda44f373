"""Deal documents into shards of bounded size by extendible hashing.

A directory maps the leading bits of a hash to shards. It starts with few bits, and only a
shard over its byte limit splits on the next bit, so the directory stays as small as the data
allows and a new document finds its shard by its hash alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from classlens.llm.inputs import materialize, read_table

SHARD_BYTES = 16 << 20
MAX_BITS = 62


def _prefix(bits: int) -> Column:
    """The first ``bits`` bits of the hash as a number."""
    if bits == 0:
        return F.lit(0).cast("long")
    return F.shiftrightunsigned(F.col("hash"), 64 - bits)


def assign_shards(documents: DataFrame, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """A shard for every document, none over ``shard_bytes`` of text.

    Returns ``doc_id``, ``n_bytes``, ``bits`` (the shard's depth), ``prefix`` (its leading
    hash bits), ``page`` and ``shard`` (their text). Rows that no bit can part (the same id
    and text repeated) fill further pages of their shard; one text over the limit has a page
    alone. A null text has no bytes; null ids are hashed by their text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    doc_id = F.col("doc_id").cast("long")
    rows = materialize(documents.select(
        doc_id.alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
        F.when(doc_id.isNull(), F.xxhash64(text)).otherwise(F.xxhash64(doc_id)).alias("hash"),
    ), "shard-rows")

    total = rows.agg(F.sum("n_bytes")).first()[0] or 0
    bits = max(0, (total // shard_bytes).bit_length() - 1)
    open_rows = rows
    directory = None
    while True:
        sums = open_rows.groupBy(_prefix(bits).alias("prefix")).agg(
            F.sum("n_bytes").alias("bytes"),
            (F.min("hash") == F.max("hash")).alias("whole"))
        level = materialize(sums.select(
            F.lit(bits).alias("bits"), "prefix",
            ((F.col("bytes") <= shard_bytes) | F.col("whole") | F.lit(bits >= MAX_BITS))
            .alias("final")), "shard-level")
        done = level.filter("final").select("bits", "prefix")
        directory = done if directory is None else directory.unionByName(done)
        split = level.filter("not final").select("prefix")
        if split.isEmpty():
            break
        open_rows = open_rows.join(
            split.withColumnRenamed("prefix", "oversized"),
            _prefix(bits) == F.col("oversized"), "left_semi")
        bits += 1

    directory = materialize(directory, "shard-directory")
    depths = [r["bits"] for r in directory.select("bits").distinct().collect()] or [0]
    keyed = rows.withColumn("depth", F.explode(F.array(*[F.lit(d) for d in sorted(depths)])))
    slot = F.coalesce(*[F.when(F.col("depth") == d, _prefix(d)) for d in sorted(depths)])
    placed = keyed.withColumn("slot", slot).join(
        directory, (F.col("depth") == F.col("bits")) & (F.col("slot") == F.col("prefix")))
    # Only rows with one hash can still exceed a shard: they fill pages up to half the limit,
    # so that the last row of a page fits too; a row over half the limit takes a page alone.
    same = W.partitionBy("hash").orderBy("n_bytes")
    before = F.coalesce(
        F.sum("n_bytes").over(same.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    half = max(1, shard_bytes // 2)
    alone = ((F.col("n_bytes") > half) & (before > 0)).cast("int")
    over = F.sum("n_bytes").over(W.partitionBy("hash")) > shard_bytes
    page = F.when(over, F.floor(before / half) + alone).otherwise(F.lit(0))
    return placed.withColumn("page", page.cast("int")).select(
        "doc_id", "n_bytes", "bits", "prefix", "page",
        F.concat_ws("-", F.lpad(F.conv(F.col("prefix").cast("string"), 10, 2),
                                F.greatest("bits", F.lit(1)), F.lit("0")), "page").alias("shard"))


def write_shards(documents: DataFrame, path: str, shard_bytes: int = SHARD_BYTES) -> None:
    """Write the documents as one folder per shard. Documents need ids without repeats."""
    shards = assign_shards(documents, shard_bytes).select("doc_id", "shard")
    documents.join(shards, "doc_id").repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document of ``documents``."""
    return assign_shards(read_table(spark, data_dir, "documents"))
