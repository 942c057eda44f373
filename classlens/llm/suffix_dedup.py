"""Remove byte strings that occur earlier in the corpus, by column-wise suffix ordering.

A suffix order of many documents can be built column by column: each round puts one symbol in
front of every document's suffix, sorts by it, and updates the common prefixes of neighbours.
Over whole documents that takes as many rounds as the longest has bytes, so the corpus is
first cut into short segments that line up:

- Every string of ``LENGTH`` bytes has an anchor, the run of bytes within it whose hash is
  smallest. Equal strings have equal anchors at the same place, wherever they stand.
- Anchors that occur once are dropped. Strings that share an anchor occurrence form a segment
  of at most ``WIDTH`` bytes around it; equal segments are reduced to the first one.
- Segments that share an anchor but differ are ordered column by column, from the right. After
  each round, neighbours with a common prefix of ``LENGTH`` bytes hold equal strings, and all
  but the earliest are repeats.
- An anchor with more than ``CROWD`` unlike segments, such as a passage that very many documents
  put between words of their own, would fill one task. Its segments are split further, by each
  string of ``LENGTH`` bytes in them, and the earliest of equal strings is found by grouping.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classlens.llm.inputs import hash_bitmap, in_bitmap, materialize, read_table
from classlens.llm.words import BYTE_VALUES, chunks, mix, power_tables, text_bytes

LENGTH = 100
ANCHOR = 32
_STARTS = LENGTH - ANCHOR + 1
WIDTH = _STARTS - 1 + LENGTH
#: Segments ordered together at least, where a task has as many.
TOGETHER = 20_000
#: Unlike segments of one anchor ordered in one task at most.
CROWD = 20_000
_PLACE = np.uint64((1 << 30) - 1)
_ODD = np.uint64(0xC2B2AE3D27D4EB4F)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _segments(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The segments of a batch of texts: their text, first and last start, anchor place, and
    hashes of the anchor and of the whole segment."""
    n = len(data)
    edges = np.zeros(n + 1, np.int64)
    long = np.diff(offsets) >= LENGTH
    np.add.at(edges, offsets[:-1][long], 1)
    np.add.at(edges, offsets[1:][long] - LENGTH + 1, -1)
    starts = np.flatnonzero(np.cumsum(edges[:-1]))
    if len(starts) == 0:
        none = np.zeros(0, np.int64)
        return dict.fromkeys(("text", "low", "high", "at"), none) | dict.fromkeys(
            ("anchor", "segment"), none.view(np.uint64))
    powers, inverse = power_tables(n)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers[:n], out=sums[1:])
    runs = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse[: n - ANCHOR + 1])
    places = np.arange(len(runs), dtype=np.uint64) & _PLACE
    chosen = (_smallest((runs & ~_PLACE) | places, _STARTS) & _PLACE).astype(np.int64)[starts]
    first = np.ones(len(starts), bool)
    first[1:] = (np.diff(chosen) != 0) | (np.diff(starts) != 1)
    low = starts[first]
    high = starts[np.append(np.flatnonzero(first)[1:] - 1, len(starts) - 1)]
    at = low + ((chosen[first] - low) & int(_PLACE))
    whole = (sums[high + LENGTH] - sums[low]) * inverse[low]
    shape = ((at - low) * WIDTH + (high - low)).astype(np.uint64)
    return {
        "text": np.searchsorted(offsets, low, side="right") - 1, "low": low, "high": high,
        "at": at, "anchor": runs[at], "segment": mix(whole + shape * _ODD),
    }


def _scan(firsts: np.ndarray, shared: np.ndarray | None = None, wanted: np.ndarray | None = None):
    """Anchors of all first copies; of those in the bitmap ``shared`` the segments; of those
    in the bitmap ``wanted`` (row and start, combined) the segments with their bytes."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("row").to_numpy(zero_copy_only=False).view(np.uint64)
            for part in chunks(iter([batch.filter(pa.array(in_bitmap(firsts, keys)))])):
                data, offsets = text_bytes(part.column("text"))
                found = _segments(data, offsets)
                if shared is None:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(found["anchor"].view(np.int64))], names=["anchor"])
                    continue
                kept = in_bitmap(shared, found["anchor"])
                found = {k: v[kept] for k, v in found.items()}
                row = part.column("row").to_numpy(zero_copy_only=False)[found["text"]]
                doc = part.column("doc").to_numpy(zero_copy_only=False)[found["text"]]
                base = offsets[found["text"]]
                low, high = found["low"] - base, found["high"] - base
                columns = {"anchor": found["anchor"].view(np.int64), "doc": doc, "row": row,
                           "low": low, "high": high}
                if wanted is None:
                    columns["segment"] = found["segment"].view(np.int64)
                    yield pa.RecordBatch.from_pydict(columns)
                    continue
                kept = np.flatnonzero(in_bitmap(wanted, (row ^ low).view(np.uint64)))
                columns = {k: v[kept] for k, v in columns.items()}
                columns["skip"] = (found["low"] - found["at"])[kept] + _STARTS - 1
                columns["bytes"] = pa.array(
                    [data[a : b + LENGTH].tobytes()
                     for a, b in zip(found["low"][kept], found["high"][kept], strict=True)],
                    pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    return rows


def repeated_starts(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Which strings of ``LENGTH`` symbols, a row per segment and a column per start, equal
    one at the same start of a segment with a smaller ``order``.

    Rounds go from the last column to the first. ``line`` holds the segments sorted by their
    suffixes from the current column, and ``common`` how many symbols each shares with its
    forerunner.
    """
    n, width = symbols.shape
    repeated = np.zeros((n, width - LENGTH + 1), bool)
    line = np.arange(n)
    common = np.zeros(n + 1, np.int16)
    for column in range(width - 1, -1, -1):
        symbol = symbols[line, column]
        moved = np.argsort(symbol, kind="stable")
        symbol = symbol[moved]
        same = np.flatnonzero(symbol[1:] == symbol[:-1]) + 1
        updated = np.zeros(n + 1, np.int16)
        if len(same):
            # The common prefix of two suffixes is the least between them in the old order.
            pairs = np.stack([moved[same - 1] + 1, moved[same] + 1], axis=1).ravel()
            updated[same] = np.minimum.reduceat(common, pairs)[::2] + 1
        line, common = line[moved], updated
        if column <= width - LENGTH:
            heads = np.flatnonzero(common[:n] < LENGTH)
            earliest = np.minimum.reduceat(order[line], heads)
            repeated[line, column] = order[line] > np.repeat(
                earliest, np.diff(np.append(heads, n)))
    return repeated


def _order_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated ranges of segments that arrive sorted by anchor."""

    def ranges(table: pa.Table) -> pa.RecordBatch:
        n = table.num_rows
        column = {c: table.column(c).to_numpy() for c in ("doc", "row", "low", "high", "skip")}
        symbols = np.full((n, WIDTH), 255, np.uint8)
        for i, b in enumerate(table.column("bytes").to_pylist()):
            symbols[i, column["skip"][i] : column["skip"][i] + len(b)] = np.frombuffer(b, np.uint8)
        order = np.empty(n, np.int64)
        order[np.lexsort((column["low"], column["row"], column["doc"]))] = np.arange(n)
        found = repeated_starts(symbols, order)
        starts = np.arange(found.shape[1])
        first = column["skip"][:, None]
        last = first + (column["high"] - column["low"])[:, None]
        found &= (starts >= first) & (starts <= last)
        edge = np.diff(np.pad(found.astype(np.int8), ((0, 0), (1, 1))), axis=1)
        segment, begin = np.nonzero(edge == 1)
        _, end = np.nonzero(edge == -1)
        base = (column["low"] - column["skip"])[segment]
        return pa.RecordBatch.from_pydict({
            "row": column["row"][segment], "start": base + begin, "end": base + end - 1 + LENGTH})

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < TOGETHER:
            continue
        table = pa.Table.from_batches(held)
        anchors = table.column("anchor").to_numpy()
        cut = int(np.searchsorted(anchors, anchors[-1]))
        if cut:
            yield ranges(table.slice(0, cut))
            held = table.slice(cut).combine_chunks().to_batches()
    if held:
        table = pa.Table.from_batches(held)
        if table.num_rows:
            yield ranges(table)


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of ``LENGTH`` bytes in the given segments, as a hash, and its start."""
    for batch in batches:
        data = np.frombuffer(b"".join(batch.column("bytes").to_pylist()), np.uint8)
        column = {c: batch.column(c).to_numpy() for c in ("doc", "row", "low", "high")}
        sizes = column["high"] - column["low"] + 1
        segment = np.repeat(np.arange(batch.num_rows), sizes)
        step = np.arange(len(segment)) - (np.cumsum(sizes) - sizes)[segment]
        lengths = sizes + LENGTH - 1
        at = (np.cumsum(lengths) - lengths)[segment] + step
        powers, inverse = power_tables(len(data))
        sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers[: len(data)], out=sums[1:])
        strings = mix((sums[at + LENGTH] - sums[at]) * inverse[at])
        yield pa.RecordBatch.from_pydict({
            "string": strings.view(np.int64), "doc": column["doc"][segment],
            "row": column["row"][segment], "low": column["low"][segment],
            "start": column["low"][segment] + step})


def _repeated_strings(segments: DataFrame) -> DataFrame:
    """Repeated ranges of segments, from all their strings. Those of one segment overlap, so
    together they are one range."""
    strings = materialize(segments.mapInArrow(
        _strings, "string long, doc long, row long, low long, start long"), "strings")
    earliest = strings.groupBy("string").agg(
        F.count("*").alias("n"), F.min(F.struct("doc", "row", "start")).alias("first")
    ).filter("n > 1").select("string", "first")
    return strings.join(earliest, "string").filter(
        "row <> first.row or start <> first.start").groupBy("row", "low").agg(
        F.min("start").alias("start"), (F.max("start") + LENGTH).alias("end")
    ).select("row", "start", "end")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out: dict[str, list] = {k: [] for k in (
            "doc_id", "n_bytes", "n_removed", "n_spans", "kept")}
        for doc_id, text, copy, spans in zip(
                *(batch.column(c).to_pylist() for c in ("doc_id", "text", "copy", "spans")),
                strict=True):
            data = text.encode()
            kept, at, removed, runs = [], 0, 0, 0
            if copy and len(data) >= LENGTH:
                spans = [{"start": 0, "end": len(data)}]
            for span in sorted(spans or [], key=lambda s: s["start"]):
                if span["start"] > at or not runs:
                    kept.append(data[at : span["start"]])
                    runs += 1
                    at = span["start"]
                if span["end"] > at:
                    removed += span["end"] - at
                    at = span["end"]
            kept.append(data[at:])
            row = (doc_id, len(data), removed, runs, b"".join(kept))
            for values, value in zip(out.values(), row, strict=True):
                values.append(value)
        yield pa.RecordBatch.from_arrays(
            [*[pa.array(out[k], pa.int64()) for k in list(out)[:4]],
             pa.array(out["kept"], pa.binary())], names=list(out))


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Every document without the bytes of strings of ``LENGTH`` bytes that start earlier.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes left),
    one row per input row. Documents are ordered by id, null ids last, and texts of one id by
    their hash; a row repeated whole counts once and is reported alike. Null texts are empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    doc_id = F.col("doc_id").cast("long")
    docs = documents.select(
        doc_id.alias("doc_id"), text.alias("text"),
        F.coalesce(doc_id, F.lit((1 << 63) - 1)).alias("doc"),
        F.xxhash64(F.coalesce(doc_id, F.lit(-1)), text).alias("row"))
    contents = materialize(docs.select("doc", "row", F.sha2("text", 256).alias("sha")), "contents")
    first_copies = contents.groupBy("sha").agg(F.min(F.struct("doc", "row")).alias("first"))
    firsts = materialize(first_copies.select("first.row"), "first-copies")
    copies = contents.select("row").distinct().join(firsts, "row", "left_anti").select(
        F.col("row").alias("copy_row"))
    firsts = hash_bitmap(firsts)

    anchors = docs.select("doc", "row", "text").mapInArrow(_scan(firsts), "anchor long")
    shared = anchors.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1")
    shared = hash_bitmap(shared.select("anchor"))
    seen = materialize(docs.select("doc", "row", "text").mapInArrow(
        _scan(firsts, shared), "anchor long, doc long, row long, low long, high long, "
        "segment long"), "segments")
    kinds = materialize(seen.groupBy("segment").agg(
        F.min("anchor").alias("anchor"), F.count("*").alias("n"),
        F.min(F.struct("doc", "row", "low")).alias("first")), "segment-kinds")
    later = seen.select("segment", "row", "low", "high").join(
        kinds.filter("n > 1").select("segment", "first.row", "first.low").toDF(
            "segment", "first_row", "first_low"), "segment"
    ).filter("row <> first_row or low <> first_low").select(
        "row", F.col("low").alias("start"), (F.col("high") + LENGTH).alias("end"))

    several = kinds.groupBy("anchor").agg(F.count("*").alias("unlike")).filter("unlike > 1")
    chosen = materialize(kinds.join(several, "anchor").select(
        "first.row", "first.low", "unlike"), "unlike-segments")

    def segments(places: DataFrame) -> DataFrame:
        wanted = hash_bitmap(places.select(F.col("row").bitwiseXOR(F.col("low")).alias("place")))
        return docs.select("doc", "row", "text").mapInArrow(
            _scan(firsts, shared, wanted), "anchor long, doc long, row long, low long, "
            "high long, skip long, bytes binary").join(places, ["row", "low"], "left_semi").select(
            "anchor", "doc", "row", "low", "high", "skip", "bytes")

    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    earlier = segments(chosen.filter(F.col("unlike") <= CROWD)).repartition(
        parts, "anchor").sortWithinPartitions("anchor").mapInArrow(
        _order_segments, "row long, start long, end long")
    crowded = chosen.filter(F.col("unlike") > CROWD)
    if not crowded.isEmpty():
        earlier = earlier.unionByName(_repeated_strings(segments(crowded)))

    spans = later.unionByName(earlier).groupBy("row").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"))
    marks = spans.join(copies, F.col("row") == F.col("copy_row"), "full").select(
        F.coalesce("row", "copy_row").alias("row"), "spans",
        F.col("copy_row").isNotNull().alias("copy"))
    return docs.join(marks, "row", "left").select(
        "doc_id", "text", F.coalesce("copy", F.lit(False)).alias("copy"), "spans").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document of ``documents`` without repeated strings."""
    left = remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
