"""A Merkle tree over a table's rows, with a witness for every row.

The rows of each group (a language) are the leaves of one tree, and the groups' roots those
of a tree on top. Trees are built from aligned blocks of leaves. A block appends its leaves
one after the other: open subtrees wait for their right-hand sibling, and once it is complete,
the witnesses of both sides grow by each other's digest. Block roots are appended in the same
way to the tree above them, and what their witnesses gain there completes those of the leaves.
No task holds more than one block, whatever the size of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classlens.llm.inputs import materialize, read_table

#: Leaves in a block; a power of two.
BLOCK_BITS = 12
BLOCK = 1 << BLOCK_BITS

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def joined(*digests: bytes) -> bytes:
    """The digest of digests written one after the other in hexadecimal."""
    return sha256("".join(d.hex() for d in digests).encode()).digest()


def row_digest(*values: Column) -> Column:
    """The digest of a row: each value with its length in bytes before it, null as ``-``."""
    texts = [v.cast("string") for v in values]
    return F.unhex(F.sha2(F.concat(*[
        F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t), F.lit(":"), t))
        for t in texts
    ]), 256))


def append_leaves(leaves: list[bytes], levels: int) -> tuple[bytes, list[bytearray]]:
    """Append ``leaves`` to an empty subtree of ``levels`` levels.

    Returns its root and each leaf's witness: the digests of its siblings from the bottom up.
    """
    witnesses = [bytearray() for _ in leaves]
    # Complete subtrees without a right-hand sibling yet: level, digest, first leaf.
    open_: list[tuple[int, bytes, int]] = []

    def pair(left: tuple[int, bytes, int], right: tuple[int, bytes, int], end: int):
        for i in range(left[2], right[2]):
            witnesses[i] += right[1]
        for i in range(right[2], end):
            witnesses[i] += left[1]
        return left[0] + 1, joined(left[1], right[1]), left[2]

    for i, leaf in enumerate(leaves):
        node = (0, leaf, i)
        while open_ and open_[-1][0] == node[0]:
            node = pair(open_.pop(), node, i + 1)
        open_.append(node)
    # No more leaves: what is open pairs with what stands left of it, or rises alone.
    node = open_.pop()
    while node[0] < levels:
        if open_ and open_[-1][0] == node[0]:
            node = pair(open_.pop(), node, len(leaves))
        else:
            node = (node[0] + 1, joined(node[1]), node[2])
    return node[1], witnesses


def fold(leaf: bytes, index: int, n: int, witness: bytes) -> bytes:
    """The root that follows from a leaf at ``index`` of ``n`` and its witness."""
    at = 0
    while n > 1:
        if index ^ 1 < n:
            sibling = witness[at : at + 32]
            at += 32
            leaf = joined(sibling, leaf) if index & 1 else joined(leaf, sibling)
        else:
            leaf = joined(leaf)
        index, n = index >> 1, (n + 1) >> 1
    return leaf


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """The rows with ``place``, their number from 0 in the given order (nulls first).

    Rows are dealt out by ranges of the order and counted in their partitions; the partitions'
    sizes then give each its start. Equal rows can fall into different partitions.
    """
    spark = rows.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    kind = T.StructType([*rows.schema, T.StructField("_part", T.IntegerType()),
                         T.StructField("_at", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([part] * batch.num_rows, pa.int32()),
                 pa.array(range(at, at + batch.num_rows), pa.int64())],
                names=kind.fieldNames())
            at += batch.num_rows

    spread = rows.withColumn("_copy", F.monotonically_increasing_id())
    counted = materialize(
        spread.repartitionByRange(n, *order, "_copy").sortWithinPartitions(*order, "_copy")
        .drop("_copy").mapInArrow(count, kind), "numbered")
    # One row for each partition.
    sizes = counted.groupBy("_part").agg(F.count("*").alias("size"))
    before = W.orderBy("_part").rowsBetween(W.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    return counted.join(starts, "_part").withColumn(
        "place", F.col("start") + F.col("_at")).drop("_part", "_at", "start")


def witnessed(nodes: DataFrame) -> DataFrame:
    """``nodes`` with each one's ``witness`` and the ``root`` of its tree.

    A node has its ``tree``, its ``index`` there, ``n`` (the tree's nodes) and its ``digest``;
    other columns stay.
    """

    def block(table: pa.Table) -> pa.Table:
        table = table.sort_by("index")
        levels = min(BLOCK_BITS, (table.column("n")[0].as_py() - 1).bit_length())
        root, witnesses = append_leaves(table.column("digest").to_pylist(), levels)
        return table.append_column("witness", pa.array(map(bytes, witnesses), pa.binary())
                                   ).append_column("root", pa.array([root] * len(table), pa.binary()))

    above = F.shiftright("index", BLOCK_BITS)
    found = materialize(nodes.groupBy("tree", above).applyInArrow(block, T.StructType([
        *nodes.schema, T.StructField("witness", T.BinaryType()),
        T.StructField("root", T.BinaryType())])), "witnesses")
    roots = found.filter((F.col("n") > BLOCK) & (F.col("index") % BLOCK == 0)).select(
        "tree", above.alias("index"), F.ceil(F.col("n") / BLOCK).cast("long").alias("n"),
        F.col("root").alias("digest"))
    if roots.isEmpty():
        return found
    upper = witnessed(roots).select(
        F.col("tree").alias("_tree"), F.col("index").alias("_index"),
        F.col("witness").alias("_witness"), F.col("root").alias("_root"))
    return found.join(
        upper, (F.col("tree") == F.col("_tree")) & (above == F.col("_index")), "left",
    ).withColumn("witness", F.concat("witness", F.coalesce("_witness", F.lit(b"")))
                 ).withColumn("root", F.coalesce("_root", "root")).select(*found.columns)


def _check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            witness = r["witness"] + r["top_witness"]
            own = fold(r["received"], r["index"], r["n"], r["witness"])
            folded = fold(own, r["top_index"], r["trees"], r["top_witness"])
            out.append({
                "doc_id": r["doc_id"], "leaf": r["leaf"].hex(), "subroot": r["subroot"].hex(),
                "root": r["root"].hex(), "proof_sha256": sha256(witness.hex().encode()).hexdigest(),
                "folded_root": folded.hex(), "verified": folded == r["root"]})
        yield pa.RecordBatch.from_pylist(out, _CHECKED)


_CHECKED = pa.schema([
    ("doc_id", pa.int64()), ("leaf", pa.string()), ("subroot", pa.string()),
    ("root", pa.string()), ("proof_sha256", pa.string()), ("folded_root", pa.string()),
    ("verified", pa.bool_())])


def manifest(documents: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """The place and witness of every document in the tree over all of them.

    Returns ``doc_id``, the ``carried`` columns, ``leaf`` (the document's digest), ``tree`` (a
    number for its language), ``index`` and ``n`` (its place among that language's documents,
    and their number), ``witness`` and ``subroot``, then ``top_index``, ``trees``,
    ``top_witness`` and ``root`` for the tree over all languages. Digests are binary.

    Leaves ascend by ``doc_id``, null first, and by digest where ids repeat; repeated rows are
    leaves of their own. Null is a language of its own and comes first. A null value differs
    from an empty one. An empty table gives an empty result. Columns other than ``COLUMNS``
    don't count; those carried along must not be named like columns of the result.
    """
    leaves = materialize(documents.select(
        F.col("doc_id").cast("long"), F.col("lang").cast("string"), *carried,
        row_digest(*[F.col(c) for c in COLUMNS]).alias("leaf")), "leaves")
    placed = numbered(leaves, "lang", "doc_id", "leaf")
    # A language is known by the place of its first document.
    trees = placed.groupBy("lang").agg(F.min("place").alias("tree"), F.count("*").alias("n"))
    trees = materialize(numbered(trees.withColumnRenamed("lang", "of"), "tree")
                        .withColumnRenamed("place", "top_index"), "trees")
    below = witnessed(
        placed.join(trees, F.col("lang").eqNullSafe(F.col("of"))).select(
            "doc_id", *carried, "tree", (F.col("place") - F.col("tree")).alias("index"), "n",
            "top_index", F.col("leaf").alias("digest"))
    ).withColumnsRenamed({"digest": "leaf", "root": "subroot"})
    count = F.lit(trees.count()).cast("long")
    top = witnessed(below.filter("index = 0").select(
        F.lit(0).cast("long").alias("tree"), F.col("top_index").alias("index"),
        count.alias("n"), F.col("subroot").alias("digest")))
    top = top.select(F.col("index").alias("top_index"), F.col("witness").alias("top_witness"), "root")
    return below.join(top, "top_index").select(
        "doc_id", *carried, "leaf", "tree", "index", "n", "witness", "subroot", "top_index",
        count.alias("trees"), "top_witness", "root")


def verify(entries: DataFrame, received: str) -> DataFrame:
    """Whether the digests that were received lead to the stored root by the stored witnesses.

    ``entries`` is a result of ``manifest`` that carries the column ``received``: the digest of
    each document as it arrived, or null where it arrived unchanged. Digests are returned in
    hexadecimal, with that of each document's siblings written one after the other.
    """
    return entries.withColumn("received", F.coalesce(received, "leaf")).mapInArrow(
        _check, "doc_id long, leaf string, subroot string, root string, proof_sha256 string, "
                "folded_root string, verified boolean")


def manifest_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of ``documents``, and whether it tells which ones were tampered with.

    To try it, one is added to ``n_chars`` of a seventh of the documents after the manifest is
    made; each of those must fail, and only those.
    """
    docs = read_table(spark, data_dir, "documents")
    tampered = row_digest(*[F.col(c) + 1 if c == "n_chars" else F.col(c) for c in COLUMNS])
    chosen = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    docs = docs.withColumn("arrived", F.when(chosen, tampered))
    return verify(manifest(docs, ("arrived",)), "arrived")
