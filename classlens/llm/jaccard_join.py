"""Link documents whose sets of word shingles are similar, without comparing all pairs.

Texts with equal sets form one class. Small and large sets are joined in different ways, with
the boundary where enumerating subsets costs more than scanning inverted lists:

- Small sets enumerate the subsets that a similar set must share. All sets with a subset in
  common are linked outright, so each links to the smallest one.
- Large sets are listed under their smallest shingle hashes, as many as leave no room for a
  similar set to avoid them. Shingles of one class only, and classes that share too few, drop
  out. What is left is listed under its rarest shared shingles. Every list links its members
  to a leader by exact comparison. Members that stay apart are compared with those others
  that they can still be similar to, judged by what each lacks of one set near them all.

Both ways are exact: every pair at or above the threshold ends in one component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from classlens.llm.components import connected
from classlens.llm.inputs import hash_bitmap, in_bitmap, materialize, read_table
from classlens.llm.words import NOT_SPACE, chunks, mix, shingle_set, word_hashes

SHINGLE = 5
#: Similar sets share at least this many percent of their union.
PERCENT = 75
#: Reading one inverted list costs about as much as this many subsets.
LIST_COST = 10


def _least_shared(n: int) -> int:
    """How many of its shingles a set of ``n`` shares with any similar set at least."""
    return -(-PERCENT * n // 100)


def _spare(n: int) -> int:
    """How many shingles in common large sets are asked for in their lists."""
    return max(1, n // 20)


def _subsets(n: int) -> int:
    return sum(math.comb(n, k) for k in range(n - _least_shared(n) + 1))


#: The largest set whose subsets cost less than its inverted lists.
SMALL = next(n for n in range(1, 100)
             if _subsets(n + 1) > LIST_COST * (n + 2 - _least_shared(n + 1)))


#: Words of the bitmap of what a set lacks of another; a power of two.
_LACKS = tuple(f"lacks_{k}" for k in range(8))


def _text_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list]]:
    for batch in chunks(batches):
        words, at = word_hashes(batch.column("text"), NOT_SPACE)
        yield batch, [shingle_set(words[a:b], SHINGLE)
                      for a, b in zip(at[:-1], at[1:], strict=True)]


def _class_of(shingles: np.ndarray) -> int:
    """A number that stands for a whole set."""
    with np.errstate(over="ignore"):
        total = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total]))[0].view(np.int64))


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, sets in _text_sets(batches):
        subsets = [
            [{"common": int(mix(np.array([sum(map(int, c)) % (1 << 64)], np.uint64))[0]
                            .view(np.int64)), "size": size}
             for size in range(_least_shared(len(s)), len(s) + 1)
             for c in combinations(s, size)] if 0 < len(s) <= SMALL else []
            for s in sets
        ]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([_class_of(s) if len(s) else None for s in sets], pa.int64()),
             pa.array(subsets, pa.list_(pa.struct([("common", pa.int64()), ("size", pa.int64())])))],
            names=["doc_id", "n", "class", "subsets"])


def _listed(only: np.ndarray | None = None):
    """Rows of shingle and class under which large sets are listed; ``only`` is a bitmap."""
    from_size = _least_shared(SMALL + 1)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _text_sets(batches):
            large = [s[: len(s) - _least_shared(len(s)) + _spare(len(s))]
                     for s in sets if len(s) >= from_size]
            names = np.array([_class_of(s) for s in sets if len(s) >= from_size], np.int64)
            names = np.repeat(names, [len(s) for s in large])
            keys = np.concatenate([*large, np.zeros(0, np.uint64)])
            if only is not None:
                kept = in_bitmap(only, keys)
                keys, names = keys[kept], names[kept]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.view(np.int64)), pa.array(names)], names=["shingle", "class"])

    return rows


def _whole_sets(ids: np.ndarray):
    """The whole sets of the documents in a bitmap of ids."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("doc_id").fill_null(-1).to_numpy(zero_copy_only=False)
            wanted = batch.filter(pa.array(in_bitmap(ids, own.astype(np.int64).view(np.uint64))))
            for part, sets in _text_sets(iter([wanted])):
                ends = np.cumsum([0, *map(len, sets)])
                values = np.concatenate([*sets, np.zeros(0, np.uint64)]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))],
                    names=["doc_id", "shingles"])

    return rows


def _similar(common: Column, a: Column, b: Column) -> Column:
    return 100 * common >= PERCENT * (a + b - common)


def _small_links(described: DataFrame) -> DataFrame:
    """Links between small sets: each subset's sets to the smallest of them."""
    rows = described.select("class", "n", F.explode("subsets").alias("s")).select(
        "s.common", "s.size", "n", "class").distinct()
    least = rows.groupBy("common", "size").agg(F.min(F.struct("n", "class")).alias("least"))
    return rows.join(least, ["common", "size"]).filter(
        _similar(F.col("size"), F.col("n"), F.col("least.n"))
    ).select(F.col("class").alias("a"), F.col("least.class").alias("b")).filter("a <> b")


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The similarity of pairs of classes ``a`` and ``b``, by their whole sets."""
    left = sets.select(F.col("class").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("class").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - common
    return pairs.join(left, "a").join(right, "b").select(
        "a", "b", (common / union).alias("likeness"),
        (100 * common >= PERCENT * union).alias("linked"))


def _against_centres(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """For pairs of ``class`` and ``centre``: how many shingles they share (``in_centre``), the
    centre's number (``centre_n``), and a bitmap of those that the class lacks (``_LACKS``),
    where several can fall on one bit."""
    found = pairs.join(sets.select("class", F.col("shingles").alias("own")), "class").join(
        sets.select(F.col("class").alias("centre"), F.col("shingles").alias("of")), "centre")
    found = found.withColumn("lacks", F.array_except("of", "own"))
    bits = [F.expr(f"""aggregate(lacks, 0L, (bits, s) ->
        if((s >> 6 & {len(_LACKS) - 1}) = {k}, bits | shiftleft(1L, cast(s & 63 as int)), bits))""").alias(name)
            for k, name in enumerate(_LACKS)]
    return found.select("class", "centre", F.size("of").alias("centre_n"),
                        (F.size("of") - F.size("lacks")).alias("in_centre"), *bits)


def _large_links(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """Links between large sets, enough to connect every component."""
    spark = docs.sparkSession
    listed = "shingle long, class long"
    shared = materialize(
        docs.mapInArrow(_listed(), listed).groupBy("shingle")
        .agg(F.min("class").alias("low"), F.max("class").alias("high"))
        .filter("low <> high").select("shingle"), "shared-shingles")
    rows = materialize(docs.mapInArrow(_listed(hash_bitmap(shared)), listed)
                       .join(shared, "shingle").distinct(), "shared-rows")
    counted = rows.groupBy("class").agg(F.count("*").alias("n_shared")).join(classes, "class")
    # The smallest similar set asks for the fewest shingles in common.
    least = F.ceil(PERCENT * F.col("n") / 100)
    near = materialize(
        counted.filter(F.col("n_shared") >= F.greatest(F.lit(1), F.floor(least / 20)))
        .select("class", "n", "doc_id"), "near-classes")
    sets = materialize(
        docs.mapInArrow(_whole_sets(hash_bitmap(near.select("doc_id"))),
                        "doc_id long, shingles array<long>")
        .join(near, "doc_id").select("class", "n", "shingles"), "sets")

    # Of the shingles that several classes have, the rarest are enough for the lists: a similar
    # set can't avoid them all. Those of one class only come first and take up places.
    rows = sets.select("class", "n", F.explode("shingles").alias("shingle"))
    spread = rows.groupBy("shingle").agg(F.count("*").alias("spread")).filter("spread > 1")
    own = W.partitionBy("class")
    lists = materialize(
        rows.join(spread, "shingle")
        .withColumn("n_shared", F.count("*").over(own))
        .withColumn("rank", F.row_number().over(own.orderBy("spread", "shingle")))
        .filter(F.col("rank") <= F.col("n_shared") - least + 1)
        .select("shingle", "class", "n", "n_shared"), "lists")

    # A pair has at most as much in common as either class shares with anyone.
    common = F.least("n_shared", "other_n_shared", "n", "other_n")
    fits = _similar(common, F.col("n"), F.col("other_n"))
    # The class with the fewest shingles of its own is the likeliest to be near all others.
    leaders = lists.groupBy("shingle").agg(
        F.max(F.struct(F.col("n_shared") / F.col("n"), "class", "n", "n_shared")).alias("leader"),
        F.min("n").alias("least_n"))
    led = lists.join(leaders, "shingle").select(
        F.col("class").alias("a"), F.col("leader.class").alias("b"), "n", "n_shared",
        F.col("leader.n").alias("other_n"), F.col("leader.n_shared").alias("other_n_shared"),
    ).filter("a <> b").filter(fits).select("a", "b").distinct()
    judged = materialize(_compare(led, sets), "led-pairs")

    # Members that their leader did not join are compared with all others of their lists, but
    # for those that a set near the whole list, its centre, already tells apart.
    groups = connected(judged.filter("linked").select("a", "b"))
    members = lists.join(groups, F.col("class") == F.col("vertex"), "left").select(
        "shingle", "class", "n", "n_shared", F.coalesce("component", "class").alias("group"))
    mixed = members.groupBy("shingle").agg(
        F.min("group").alias("first"), F.max("group").alias("last")).filter("first <> last")
    # Of the leaders that a class was compared with, the one compared with the most classes.
    led_by = judged.groupBy("b").agg(F.count("*").alias("follow"))
    pivots = judged.join(led_by, "b").groupBy(F.col("a").alias("class")).agg(
        F.max(F.struct("follow", "b")).alias("pivot"))
    members = materialize(
        members.join(mixed.select("shingle"), "shingle").join(leaders.select(
            "shingle", "least_n", F.col("leader.class").alias("leader")), "shingle")
        .join(pivots, "class", "left"), "mixed-lists")
    centres = members.groupBy("shingle").agg(
        F.coalesce(F.max("pivot")["b"], F.min("leader")).alias("centre"),
        F.min(F.when(F.col("class") == F.col("leader"), F.col("group"))).alias("led_group"))
    members = members.drop("pivot").join(centres, "shingle")
    placed = materialize(_against_centres(members.select("class", "centre").distinct(), sets), "centres")
    members = members.join(placed, ["class", "centre"])
    apart = members.filter(
        (F.col("group") != F.col("led_group"))
        & _similar(F.col("n_shared"), F.col("n"), F.greatest("least_n", least)))
    own_columns = ["class", "n", "n_shared", "group", "in_centre", *_LACKS]
    other = members.select("shingle", *[F.col(c).alias(f"other_{c}") for c in own_columns])
    # What two sets have in common lies in the centre, but for what neither lacks there, or is
    # among what each shares with anyone outside it.
    lacking = sum((F.bit_count(F.col(c).bitwiseOR(F.col(f"other_{c}"))) for c in _LACKS[1:]),
                  F.bit_count(F.col(_LACKS[0]).bitwiseOR(F.col(f"other_{_LACKS[0]}"))))
    inside = F.least("in_centre", "other_in_centre", F.col("centre_n") - lacking)
    outside = F.greatest(F.lit(0), F.least(
        F.col("n_shared") - F.col("in_centre"), F.col("other_n_shared") - F.col("other_in_centre")))
    pairs = apart.join(other, "shingle").filter(
        (F.col("group") != F.col("other_group")) & fits
        & _similar(inside + outside, F.col("n"), F.col("other_n"))
    ).select(F.least("class", "other_class").alias("a"), F.greatest("class", "other_class")
             .alias("b")).distinct()
    crossed = _compare(pairs, sets)
    return judged.unionByName(crossed).filter("linked").select("a", "b")


def similar_documents(documents: DataFrame) -> DataFrame:
    """The component of every document over links between similar texts.

    Returns ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id it reaches), one
    row per input row. Words are parted by ASCII white space and compared with A-Z in lower
    case; fewer than five words are one shingle. Texts without words link to nothing. A
    document without id links like any other but never names a component.
    """
    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    described = materialize(docs.mapInArrow(
        _describe, "doc_id long, n long, class long, subsets array<struct<common: long, size: long>>"
    ), "described")
    classes = materialize(
        described.filter("class is not null").groupBy("class")
        .agg(F.first("n").alias("n"), F.min("doc_id").alias("doc_id")), "classes")
    links = _small_links(described).unionByName(_large_links(docs, classes))
    groups = connected(links)
    reach = classes.join(groups, F.col("class") == F.col("vertex"), "left").select(
        "class", "doc_id", F.coalesce("component", "class").alias("component"))
    smallest = reach.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = reach.join(smallest, "component").select("class", "component_id")
    # Texts without words have no class; keys of their own keep them out of one task.
    key = F.coalesce("class", "doc_id")
    return described.withColumn("key", key).join(
        named.withColumnRenamed("class", "key"), "key", "left"
    ).select("doc_id", F.col("n").alias("n_shingles"),
             F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
             .alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of similar texts in ``documents``."""
    return similar_documents(read_table(spark, data_dir, "documents"))
