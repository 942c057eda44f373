"""Compress vectors to short codes: one codebook entry for each part of a vector.

The codebooks are learnt by Lloyd's rounds over resident members. Every part of every vector
lives with an owner: one partition out of those set aside for its position and codebook entry.
In a round each owner assigns its residents to their nearest entries. Only the parts whose
entry changes travel, in the next shuffle; the others stay where they are. Owners then add up
their residents, and the sums of all owners give the next codebooks. An entry has as many
owners as its share of all parts calls for, so a very common vector does not fill one task.

Lost partitions are computed again from the rounds before, back to the input table.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classlens.llm.inputs import materialize, read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Components are counted in steps of 1 / SCALE.
SCALE = 1024
#: Larger scaled components count as this much, so that squared distances fit in 64 bits.
LARGEST = 1 << 27
#: Below this size 64-bit floats hold every squared distance exactly.
_EXACT = 1 << 21
_ROWS = 1 << 13

#: Parts of one position: the position, the entry of each part, and the parts' components.
Block = tuple[int, np.ndarray, np.ndarray]


def _whole_vectors(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows can be coded, and the scaled integer components of those."""
    lists = column.cast(pa.large_list(pa.float64()))
    lengths = lists.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    fits = lengths == width
    values = lists.filter(pa.array(fits)).flatten().to_numpy(zero_copy_only=False)
    values = values.reshape(-1, width)
    finite = np.isfinite(values).all(axis=1)
    fits[np.flatnonzero(fits)[~finite]] = False
    return fits, np.clip(np.floor(values[finite] * SCALE), -LARGEST, LARGEST).astype(np.int64)


def nearest(parts: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part (the first of equal ones) and its squared distance."""
    found, errors = [], []
    for at in range(0, len(parts), _ROWS):
        rows = parts[at : at + _ROWS].astype(np.int64)
        size = max(np.abs(rows).max(initial=0), np.abs(codebook).max(initial=0))
        kind = np.float64 if size < _EXACT else np.int64
        a, b = rows.astype(kind), codebook.astype(kind)
        distance = (b * b).sum(axis=1) - 2 * (a @ b.T)
        best = distance.argmin(axis=1)
        found.append(best)
        errors.append((distance[np.arange(len(a)), best] + (a * a).sum(axis=1)).astype(np.int64))
    return np.concatenate([*found, np.zeros(0, np.int64)]), np.concatenate(
        [*errors, np.zeros(0, np.int64)])


def _first_vectors(vectors: DataFrame, width: int) -> np.ndarray:
    """The scaled vectors with the smallest ids, at most one for each codebook entry."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, values = np.zeros(0, np.int64), np.zeros((0, width), np.int64)
        for batch in batches:
            fits, whole = _whole_vectors(batch.column("embedding"), width)
            ids = np.concatenate([ids, batch.column("vec_id").to_numpy(zero_copy_only=False)[fits]])
            values = np.concatenate([values, whole])
            first = np.lexsort((*values.T[::-1], ids))[:ENTRIES]
            ids, values = ids[first], values[first]
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(values.tolist(), pa.list_(pa.int64()))],
            names=["vec_id", "scaled"])

    first = vectors.filter("vec_id is not null").mapInArrow(rows, "vec_id long, scaled array<long>")
    found = first.orderBy("vec_id", "scaled").limit(ENTRIES).collect()
    return np.array([r["scaled"] for r in found], np.int64).reshape(-1, width)


def _blocks(vectors: DataFrame, width: int) -> RDD:
    """All parts of all vectors as blocks, none with an entry yet."""
    size = width // PARTS

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, values = _whole_vectors(batch.column("embedding"), width)
            values = values.astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(PARTS), pa.int32()),
                 pa.array([values[:, p * size : (p + 1) * size].tobytes() for p in range(PARTS)],
                          pa.binary())], names=["position", "parts"])

    def unpack(row) -> tuple[int, Block]:
        parts = np.frombuffer(bytes(row["parts"]), np.int32).reshape(-1, size)
        return 0, (row["position"], np.full(len(parts), -1, np.int16), parts)

    return vectors.select("embedding").mapInArrow(rows, "position int, parts binary").rdd.map(unpack)


def _together(blocks: Iterator[tuple[int, Block]]) -> Iterator[Block]:
    """Small blocks of one position joined to larger ones of bounded size."""
    held: dict[int, list[Block]] = {}
    for _, block in blocks:
        own = held.setdefault(block[0], [])
        own.append(block)
        if sum(len(b[1]) for b in own) >= _ROWS:
            yield block[0], np.concatenate([b[1] for b in own]), np.concatenate([b[2] for b in own])
            own.clear()
    for position, own in held.items():
        if own:
            yield position, np.concatenate([b[1] for b in own]), np.concatenate([b[2] for b in own])


def _totals(blocks: RDD, size: int) -> np.ndarray:
    """For each position and entry, the sums of its parts' components and their number."""

    def add_up(rows: Iterator[tuple[int, Block]]) -> Iterator[np.ndarray]:
        total = np.zeros((PARTS, ENTRIES, size + 1), np.int64)
        for _, (position, entries, parts) in rows:
            order = np.argsort(entries, kind="stable")
            own, first = np.unique(entries[order], return_index=True)
            if len(own):
                total[position, own, :size] += np.add.reduceat(
                    parts[order].astype(np.int64), first, axis=0)
                total[position, own, size] += np.diff([*first, len(entries)])
        yield total

    return blocks.mapPartitions(add_up).treeReduce(np.add, depth=3)


def _owners(counts: np.ndarray, partitions: int) -> np.ndarray:
    """Where the owners of each position and entry begin, as fractions of a partition: all
    parts laid out by position and entry and cut into ``partitions`` equal pieces."""
    ends = np.cumsum(counts.reshape(-1), dtype=np.float64)
    return np.concatenate([[0.0], ends / max(ends[-1], 1) * partitions])


def _owner(key: int) -> int:
    return key


def learn_codebooks(vectors: DataFrame, width: int, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks for vectors of ``width`` components: position, entry, component."""
    size = width // PARTS
    first = _first_vectors(vectors, width)
    books = first.reshape(len(first), PARTS, size).transpose(1, 0, 2)
    if not len(first):
        return books
    spark = vectors.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    residents = _blocks(vectors, width)
    before = None
    for turn in range(rounds):
        current = spark.sparkContext.broadcast(books)

        def assign(rows: Iterator[tuple[int, Block]], current=current):
            for position, entries, parts in _together(rows):
                near = nearest(parts, current.value[position])[0].astype(np.int16)
                stay = near == entries
                yield True, (position, near[stay], parts[stay])
                yield False, (position, near[~stay], parts[~stay])

        assigned = residents.mapPartitions(assign, preservesPartitioning=True).persist(
            StorageLevel.MEMORY_AND_DISK)
        owners = _owners(_totals(assigned, size)[:, :, size], partitions)

        def send(row: tuple[bool, Block], owners=owners, turn=turn) -> Iterator[tuple[int, Block]]:
            position, entries, parts = row[1]
            slot = position * ENTRIES + entries.astype(np.int64)
            # The salt deals an entry's new members evenly over its owners.
            salt = (np.arange(len(slot)) * 0.6180339887498949 + turn * 0.31) % 1
            to = np.floor(owners[slot] + salt * (owners[slot + 1] - owners[slot]))
            to = np.minimum(to.astype(np.int64), partitions - 1)
            order = np.argsort(to, kind="stable")
            own, at = np.unique(to[order], return_index=True)
            for key, rows in zip(own, np.split(order, at[1:]), strict=True):
                yield int(key), (position, entries[rows], parts[rows])

        moved = assigned.filter(lambda row: not row[0] and len(row[1][1]) > 0).flatMap(
            send).partitionBy(partitions, _owner)
        if turn == 0:
            residents = moved
        else:
            stayed = assigned.mapPartitions(
                lambda rows: (row for row in rows if row[0] and len(row[1][1])),
                preservesPartitioning=True)
            residents = stayed.union(moved)
        totals = _totals(residents, size)
        sums, counts = totals[:, : len(first), :size], totals[:, : len(first), size:]
        books = np.where(counts > 0, sums // np.maximum(counts, 1), books)
        if before is not None:
            before.unpersist()
        before = assigned
    before.unpersist()
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """Each vector's code and error under the codebooks: ``vec_id``, ``label``, ``code`` (the
    entry of each part, two hex digits each) and ``error`` (squared distances added up)."""
    width = books.shape[0] * books.shape[2]
    kind = vectors.schema["label"].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits, values = _whole_vectors(batch.column("embedding"), width)
            kept = batch.filter(pa.array(fits))
            coded = [nearest(part, book) for part, book in zip(
                np.split(values, PARTS, axis=1), books, strict=True)]
            codes = np.stack([c for c, _ in coded], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [kept.column("vec_id"), kept.column("label"),
                 pa.array([bytes(c).hex() for c in codes], pa.string()),
                 pa.array(sum(e for _, e in coded), pa.int64())],
                names=["vec_id", "label", "code", "error"])

    return vectors.mapInArrow(rows, f"vec_id long, label {kind}, code string, error long")


def compress(embeddings: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """The codes of ``embeddings`` (``vec_id``, ``embedding``, ``label``) and the codebooks.

    Rows whose vector is null, holds null or non-finite components or has another length than
    most vectors are dropped; that length must be a multiple of ``PARTS``. A codebook starts as
    the parts of the vectors with the smallest ids (equal ids in the order of their vectors);
    with fewer vectors than entries it has one entry for each. Rows without id are coded, but
    start no codebook; a table with no other rows gives an empty result, as an empty one does.
    Repeated rows are coded each time. Other columns are not read.
    """
    vectors = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), F.col("label"))
    widths = vectors.filter("embedding is not null").groupBy(F.size("embedding").alias("width"))
    usual = widths.count().orderBy(F.desc("count"), F.desc("width")).first()
    width = usual["width"] if usual else 0
    if width % PARTS:
        raise ValueError(f"vectors of {width} components can't be cut into {PARTS} equal parts")
    books = learn_codebooks(vectors, width) if width else np.zeros((PARTS, 0, 0), np.int64)
    if not books.size:
        return encode(vectors.limit(0), np.zeros((PARTS, 1, 1), np.int64)), books
    return encode(vectors, books), books


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all ``embeddings``, with the error of each and of all with the same label, and
    the digest of the codebooks."""
    codes, books = compress(read_table(spark, data_dir, "embeddings"))
    codes = materialize(codes, "vector-codes")
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
