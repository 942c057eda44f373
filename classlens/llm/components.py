"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from classlens.llm.inputs import materialize


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """One step for edges in both directions: larger neighbours move to the smallest one, then
    smaller ones do. Minimums are combined before the shuffle, so no vertex's edges meet in one
    place."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    large = large.filter("a <> b").distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a")
    return small.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(
        least.select("a", F.col("m").alias("b"))).filter("a <> b").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """The smallest vertex that each vertex reaches: ``vertex``, ``component``.

    ``edges`` has two integer columns, ``a`` and ``b``. Only vertices with an edge to another
    one that are not themselves the smallest are listed.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    current = materialize(
        edges.select(high.alias("a"), low.alias("b")).filter("a <> b").distinct(), "edges")
    state = None
    while True:
        sums = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.count_distinct("a"))
        n, mark, vertices = sums.first()
        if n == 0 or (state == (n, mark) and n == vertices):
            return current.select(F.col("a").alias("vertex"), F.col("b").alias("component"))
        state = (n, mark)
        current = materialize(_towards_smallest(current), "edges")
