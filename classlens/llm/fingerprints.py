"""Fingerprints of weighted terms by consistent weighted sampling.

For each of many samples, every term of a text draws gamma-distributed values that depend on
the term alone, and the term with the smallest value given its weight is kept. Two texts keep
the same one with a probability equal to their generalised Jaccard similarity (the sum of the
smaller weights over the sum of the larger ones), so the share of equal components estimates
it. Everything is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from classlens.llm.inputs import materialize, read_table

SAMPLES = 64
#: Rows of the table of random draws; a term combines three of them.
DRAWS = 4096
#: Documents that are put beside each other at a time, about.
NEIGHBOURS_TOGETHER = 512
QUANTILES = 64


def _uniform(*parts: Column) -> Column:
    """A number strictly between 0 and 1 that depends on ``parts`` alone."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 11) + F.lit(0.5)) / F.lit(float(1 << 53))


def _draws(spark: SparkSession) -> DataFrame:
    """For each slot and sample: ``r`` and the logarithm of ``c``, both gamma(2, 1), and a
    uniform ``b``. Its size is fixed."""
    def each(name: str, value) -> Column:
        return F.transform(F.sequence(F.lit(1), F.lit(SAMPLES)), value).alias(name)

    def gamma(i: Column, name: str) -> Column:
        return -F.ln(_uniform(F.col("id"), i, F.lit(name + "1"))
                     * _uniform(F.col("id"), i, F.lit(name + "2")))

    return spark.range(0, DRAWS, 1, 1).select(
        F.col("id").alias("slot"),
        each("r", lambda i: gamma(i, "r")),
        each("log_c", lambda i: F.ln(gamma(i, "c"))),
        each("b", lambda i: _uniform(F.col("id"), i, F.lit("b"))),
    )


def _words(text: Column) -> Column:
    return F.split(text, r"[^\p{L}\p{N}]+")


def _term(word: Column) -> Column:
    return F.xxhash64(F.lower(word))


def _smallest_draws(counted: DataFrame, keys: list[str]) -> DataFrame:
    """For each ``keys``, the smallest value of every sample over its ``term`` and ``n`` rows.

    A term weighs 1 + ln(n). The empty term has no weight: it only keeps texts without words.
    """
    draws = _draws(counted.sparkSession)
    weight = F.when(F.col("term") != _term(F.lit("")), F.ln(1 + F.ln("n")))
    drawn = counted.select(*keys, "term", weight.alias("log_weight"))
    for part, name in ((0, "r"), (12, "log_c"), (24, "b")):
        slot = F.shiftrightunsigned("term", part).bitwiseAND(F.lit(DRAWS - 1))
        drawn = drawn.withColumn("slot", slot).join(
            F.broadcast(draws.select("slot", name)), "slot").drop("slot")

    def smallest(i: int) -> Column:
        r, b = F.col("r")[i], F.col("b")[i]
        t = F.floor(F.col("log_weight") / r + b)
        return F.min(F.col("log_c")[i] - r * (t - b + 1)).alias(f"s{i}")

    mins = drawn.groupBy(*keys).agg(*[smallest(i) for i in range(SAMPLES)])
    return mins.select(*keys, F.array(*[f"s{i}" for i in range(SAMPLES)]).alias("least"))


def _short(least: Column) -> Column:
    """The smallest values as short hashes. A value names its term and level, so comparing
    values compares them."""
    return F.transform(least, lambda v: F.xxhash64(v).bitwiseAND(F.lit(0xFFFF)))


def sample_terms(texts: DataFrame, keys: list[str]) -> DataFrame:
    """One row per ``keys`` with ``samples``, the text's fingerprint as short hashes.

    Terms are the lower-cased words, weighted 1 + ln(count); all texts without words have the
    same fingerprint. If ``texts`` is already partitioned by one of the keys, nothing is
    shuffled.
    """
    words = texts.select(*keys, F.explode(_words(F.coalesce("text", F.lit("")))).alias("word"))
    counted = words.groupBy(*keys, _term(F.col("word")).alias("term")).agg(
        F.count("*").alias("n"))
    return _smallest_draws(counted, keys).select(*keys, _short(F.col("least")).alias("samples"))


def sample_edits(edits: DataFrame, keys: list[str]) -> DataFrame:
    """Fingerprints of texts and of their edited forms, which share their ``start``.

    ``edits`` has ``start``, ``end`` and ``new_end``. Returns ``own`` and ``edited``, equal to
    what ``sample_terms`` finds for ``start || end`` and ``start || new_end``; terms that
    occur equally often in both are drawn once.
    """
    # The last word of the start may go on in either end.
    split = edits.select(*keys, _words(F.col("start")).alias("words"), "end", "new_end")
    last = F.element_at("words", -1)

    def group(in_own: int, in_edited: int, words: Column) -> Column:
        return F.struct(F.lit(in_own).alias("in_own"), F.lit(in_edited).alias("in_edited"),
                        words.alias("words"))

    groups = split.select(*keys, F.inline(F.array(
        group(1, 1, F.slice("words", F.lit(1), F.size("words") - 1)),
        group(1, 0, _words(F.concat(last, "end"))),
        group(0, 1, _words(F.concat(last, "new_end"))))))
    words = groups.select(*keys, "in_own", "in_edited", F.explode("words").alias("word"))
    counted = words.groupBy(*keys, _term(F.col("word")).alias("term")).agg(
        F.sum("in_own").alias("n_own"), F.sum("in_edited").alias("n_edited"))
    same = F.col("n_own") == F.col("n_edited")

    def count(side: Column, n: Column) -> Column:
        return F.struct(side.alias("side"), n.alias("n"))

    rows = counted.select(*keys, "term", F.inline(F.array(
        count(F.when(same, "both").otherwise("own"), F.col("n_own")),
        count(F.lit("edited"), F.when(same, 0).otherwise(F.col("n_edited")))))).filter("n > 0")
    least = _smallest_draws(rows, [*keys, "side"]).groupBy(*keys).agg(*[
        F.max(F.when(F.col("side") == side, F.col("least"))).alias(side)
        for side in ("own", "edited", "both")])

    def joined(side: str) -> Column:
        return _short(F.zip_with(F.coalesce(side, "both"), F.coalesce("both", side),
                                 lambda x, y: F.least(x, y)))

    return least.select(*keys, joined("own").alias("own"), joined("edited").alias("edited"))


def likeness(a: Column, b: Column) -> Column:
    """The share of equal components of two fingerprints."""
    same = F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda equal: equal)
    return F.size(same) / F.lit(float(SAMPLES))


def as_text(samples: Column) -> Column:
    """A fingerprint as hexadecimal text, four digits a component."""
    return F.array_join(F.transform(samples, lambda x: F.lpad(F.lower(F.hex(x)), 4, "0")), "")


def with_next(documents: DataFrame) -> DataFrame:
    """Each document beside the one with the next smaller id (after the last, the first).

    Returns ``part``, ``place`` (unique within ``part``), ``guest``, ``doc_id``, ``text`` and
    ``next_text``, partitioned by ``part``. Ids are cut into ranges of a few hundred rows;
    the largest document of each range is a guest at the end of the range above, where it
    follows the smallest. Null ids come last; texts of equal ids are ordered by their hash.
    """
    docs = documents.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias(
            "text"))
    # Ranges are equally wide between neighbouring quantiles, so that ids far from all others
    # don't widen the rest.
    shares = [i / QUANTILES for i in range(QUANTILES + 1)]
    ids = docs.agg(F.percentile_approx("doc_id", shares, 100 * QUANTILES).alias("cuts"),
                   F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n")).first()
    low = (ids["low"] or 0) - 1
    cuts = sorted({low, *(ids["cuts"] or []), (ids["high"] or 0) + 1})
    ranges = max(1, -(-ids["n"] // (QUANTILES * NEIGHBOURS_TOGETHER)))
    own_id = F.coalesce("doc_id", F.lit(low))
    between = F.size(F.filter(F.array(*map(F.lit, cuts[1:-1]), F.lit(None).cast("long")), lambda cut: cut <= own_id))
    start = F.element_at(F.array(*map(F.lit, cuts)), between + 1)
    width = F.element_at(F.array(*[F.lit(-(-(b - a) // ranges)) for a, b in zip(cuts, cuts[1:], strict=False)]),
                         between + 1)
    part = between.cast("long") * ranges + F.floor((own_id - start) / width)
    order = F.struct(F.coalesce("doc_id", F.lit(low)), F.xxhash64("text"))
    keyed = docs.select(part.alias("own"), order.alias("key"), "doc_id", "text")

    tops = keyed.groupBy("own").agg(F.max("key").alias("top"))
    above = F.lead("own").over(W.orderBy("own"))
    hosts = materialize(tops.select(
        F.col("own").alias("from_part"), "top",
        F.coalesce(above, F.min("own").over(W.partitionBy())).alias("host")), "range-tops")
    placed = keyed.join(
        hosts, (F.col("own") == F.col("from_part")) & (F.col("key") == F.col("top")), "left")
    rows = placed.select(
        "doc_id", "text", "key", F.explode(F.array_compact(F.array(
            F.struct(F.col("own").alias("part"), F.lit(False).alias("guest")),
            F.when(F.col("host").isNotNull(),
                   F.struct(F.col("host").alias("part"), F.lit(True).alias("guest")))))).alias("at"))
    line = W.partitionBy("part").orderBy("guest", F.desc("key"))
    return rows.select("at.part", "at.guest", "doc_id", "key", "text").select(
        "part", F.row_number().over(line).alias("place"), "guest", "doc_id", "text",
        F.lead("text").over(line).alias("next_text"))


def fingerprint_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document of ``documents`` and of its edited text (the last third
    replaced by the start of the next document), and how alike they are."""
    line = with_next(read_table(spark, data_dir, "documents"))
    n, taken = F.length("text"), F.floor(F.length("text") / 3).cast("int")
    lines = line.select(
        "part", "place", "guest", "doc_id", n.cast("long").alias("n_chars"),
        F.substring("text", F.lit(1), n - taken).alias("start"),
        F.substring("text", n - taken + 1, taken).alias("end"),
        F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), taken).alias("new_end"))
    facts = lines.filter("not guest").select(
        "part", "place", "doc_id", "n_chars",
        F.sha2(F.concat("start", "new_end"), 256).alias("edited_sha256"))
    # With the same columns as above, the shuffle of all texts serves both.
    both = sample_edits(lines, ["part", "place", "doc_id"]).drop("doc_id")
    after = F.lead("own").over(W.partitionBy("part").orderBy("place"))
    return facts.join(both.withColumn("after", after), ["part", "place"]).select(
        "doc_id", "n_chars", "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        likeness(F.col("own"), F.col("after")).alias("near_next"))
