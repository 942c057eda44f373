"""Find benchmark passages inside documents with winnowed fingerprints.

Every window of ten words keeps the smallest hash of its five-word runs. Two equal windows
keep the same one, so joining the distinct fingerprints of documents and benchmark items finds
every shared passage of ten words or more. Each hit is then extended over the words before and
after it that are alike on both sides, and counts if it grows to a whole window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from classlens.llm.inputs import hash_bitmap, in_bitmap, read_table
from classlens.llm.words import ALPHANUMERIC, chunks, gram_hashes, word_hashes

WINDOW = 10
GRAM = 5
_FINGERPRINT = "size long, finger long, start long, before array<long>, after array<long>"


def _run(size: int) -> int:
    """Words in the fingerprint of a window: a short item's window is its own fingerprint."""
    return GRAM if size == WINDOW else size


def _fingerprints(
    words: np.ndarray, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Places of the runs that windows of ``size`` words keep, and their hashes."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    if len(words) < size:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.flatnonzero(text[: len(text) - size + 1] == text[size - 1 :])
    runs = gram_hashes(words, _run(size))
    if _run(size) < size:
        inside = np.lib.stride_tricks.sliding_window_view(runs, size - _run(size) + 1)
        at = np.unique(at + inside.argmin(axis=1)[at])
    return at, runs[at]


def _neighbours(words: np.ndarray, places: np.ndarray, low: np.ndarray, high: np.ndarray):
    """The words at each row of ``places``, null outside the text from ``low`` to ``high``."""
    outside = (places < low[:, None]) | (places >= high[:, None])
    found = words[np.where(outside, 0, places)].view(np.int64) if len(words) else places
    return pa.ListArray.from_arrays(
        pa.array(np.arange(len(places) + 1) * places.shape[1], pa.int32()),
        pa.array(found.ravel(), pa.int64(), mask=outside.ravel()))


def _described(
    words: np.ndarray, offsets: np.ndarray, found: list[tuple[int, np.ndarray, np.ndarray]]
) -> tuple[np.ndarray, list[pa.Array]]:
    """The text of each fingerprint, given as size, places and hashes, and its columns."""
    at = np.concatenate([a for _, a, _ in found] or [np.zeros(0, np.int64)])
    size = np.repeat([s for s, _, _ in found], [len(a) for _, a, _ in found]).astype(np.int64)
    finger = np.concatenate([f for _, _, f in found] or [np.zeros(0, np.uint64)])
    text = np.searchsorted(offsets, at, side="right") - 1
    low, high = offsets[text], offsets[text + 1]
    reach = np.arange(WINDOW - GRAM)
    after = at + np.where(size == WINDOW, GRAM, size)
    return text, [
        pa.array(size), pa.array(finger.view(np.int64)), pa.array(at - low),
        _neighbours(words, at[:, None] - 1 - reach, low, high),
        _neighbours(words, after[:, None] + reach, low, high)]


def _item_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        words, offsets = word_hashes(batch.column("text"), ALPHANUMERIC)
        lengths = np.diff(offsets)
        found = []
        for size in np.unique(np.minimum(lengths[lengths > 0], WINDOW)).tolist():
            at, finger = _fingerprints(words, offsets, size)
            own = lengths[np.searchsorted(offsets, at, side="right") - 1]
            own = (own == size) | (size == WINDOW)
            found.append((size, at[own], finger[own]))
        text, columns = _described(words, offsets, found)
        yield pa.RecordBatch.from_arrays(
            [batch.column("item_id").take(pa.array(text)), *columns],
            names=["item_id", "size", "finger", "start", "before", "after"])


def _alike(side: str) -> Column:
    """How many words on one side of a hit are alike, counted from the hit."""
    same = F.zip_with(side, f"item_{side}", lambda a, b: F.coalesce(a == b, F.lit(False)))
    other = F.array_position(same, False)
    return F.when(other > 0, other - 1).otherwise(F.lit(WINDOW - GRAM))


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark passages in each document.

    Returns, per document, ``doc_id``, ``n_words``, ``spans`` (word ranges ``start``,
    ``end`` covered by windows of some item, united) and ``item_ids`` (sorted strings).
    An item shorter than ten words is one window of its own length; one without words
    matches nothing. A null or empty text has no words. Repeated rows (same id and same
    words) are reported once; hits of an item without id count, but it is not listed.
    """
    items = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    prints = items.mapInArrow(_item_fingerprints, f"item_id string, {_FINGERPRINT}").select(
        "item_id", "size", "finger", F.col("before").alias("item_before"),
        F.col("after").alias("item_after")).distinct()
    bitmap = hash_bitmap(prints.select("finger"))
    sizes = sorted(r["size"] for r in prints.select("size").distinct().collect())

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            words, offsets = word_hashes(batch.column("text"), ALPHANUMERIC)
            found = []
            for size in sizes:
                at, finger = _fingerprints(words, offsets, size)
                known = in_bitmap(bitmap, finger)
                found.append((size, at[known], finger[known]))
            text, columns = _described(words, offsets, found)
            sums = np.zeros(len(words) + 1, np.uint64)
            np.cumsum(words * (np.arange(len(words), dtype=np.uint64) * np.uint64(2)
                               + np.uint64(1)), out=sums[1:])
            place = np.uint64(2) * offsets[:-1].astype(np.uint64)
            plain = np.zeros(len(words) + 1, np.uint64)
            np.cumsum(words, out=plain[1:])
            digest = (sums[offsets[1:]] - sums[offsets[:-1]]
                      - place * (plain[offsets[1:]] - plain[offsets[:-1]])).view(np.int64)
            # Every text has a row of its own, under a key of its own, beside its fingerprints.
            n = batch.num_rows
            whole = [pa.array(np.zeros(n, np.int64)), pa.array(digest),
                     *[pa.nulls(n, c.type) for c in columns[2:]]]
            text = np.concatenate([np.arange(n), text])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text)), pa.array(np.diff(offsets)[text]),
                 pa.array(digest[text]),
                 *[pa.concat_arrays(pair) for pair in zip(whole, columns, strict=True)]],
                names=["doc_id", "n_words", "digest", "size", "finger", "start", "before",
                       "after"])

    docs = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    scanned = docs.mapInArrow(candidates, f"doc_id long, n_words long, digest long, {_FINGERPRINT}")
    run = F.when(scanned["size"] == WINDOW, GRAM).otherwise(scanned["size"])
    hits = scanned.join(
        prints.withColumnsRenamed({"size": "item_size", "finger": "item_finger"}),
        (F.col("size") == F.col("item_size")) & (F.col("finger") == F.col("item_finger"))
        & ((F.col("size") < WINDOW) | (_alike("before") + GRAM + _alike("after") >= WINDOW)),
        "left")
    hit = F.col("item_size").isNotNull()
    per_doc = hits.groupBy("doc_id", "n_words", "digest").agg(
        F.array_sort(F.collect_set(F.when(hit, F.struct(
            (F.col("start") - _alike("before")).alias("start"),
            (F.col("start") + run + _alike("after")).alias("end"))))).alias("windows"),
        F.array_sort(F.collect_set(F.when(hit, F.col("item_id")))).alias("item_ids"),
    )
    united = F.expr("""
        aggregate(windows, cast(array() as array<struct<start: bigint, end: bigint>>), (s, w) ->
          if(size(s) > 0 and w.start <= element_at(s, -1).end,
             concat(slice(s, 1, size(s) - 1), array(named_struct(
               'start', element_at(s, -1).start,
               'end', greatest(element_at(s, -1).end, w.end)))),
             concat(s, array(w))))""")
    return per_doc.select("doc_id", "n_words", united.alias("spans"), "item_ids")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document of ``documents``: its words, those in passages of ``benchmark``, and
    the digest of the items found."""
    found = find_passages(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    n_hit = F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
