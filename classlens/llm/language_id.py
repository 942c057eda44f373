"""Identify languages with error-correcting output codes over character runs.

Every language has a codeword. One binary classifier per bit tells from a text's three-byte
runs whether the bit of its language is set; the language whose codeword loses least against
the classifiers' margins is chosen, so a few wrong bits do no harm. Texts whose two best
languages lose about as much are flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classlens.llm.inputs import held_out, read_table
from classlens.llm.words import chunks, text_bytes

RUNS = 1 << 14
#: Bits of a codeword for each doubling of the number of languages.
BITS = 10
#: A text is ambiguous when its best language gets less than this share.
CLEAR = 0.6

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_ASCII_LETTER = np.zeros(256, dtype=bool)
_ASCII_LETTER[65:91] = _ASCII_LETTER[97:123] = True


def codewords(n: int) -> np.ndarray:
    """Codewords of ``n`` languages, a row each, of -1 and 1.

    Each bit splits the languages into two groups. Splits are drawn at random, and the bits are
    as many different ones as ``BITS`` asks for; few languages don't have so many.
    """
    if n <= 1:
        return np.ones((n, 1))
    bits = BITS * int(np.ceil(np.log2(n)))
    draw = np.random.default_rng(n)
    splits = draw.choice([-1.0, 1.0], (n, 64 * bits))
    splits = np.unique(splits * -splits[0], axis=1)
    splits = splits[:, (splits > 0).any(axis=0)]
    return splits[:, draw.permutation(splits.shape[1])[:bits]]


def _runs(data: np.ndarray) -> np.ndarray:
    """The slot of the run starting at each byte (the last two bytes start none)."""
    low = _LOWER[data]
    if len(low) < 3:
        return np.zeros(0, np.int64)
    run = (low[:-2] << np.uint32(16)) | (low[1:-1] << np.uint32(8)) | low[2:]
    return ((run * np.uint32(2654435761)) >> np.uint32(18)).astype(np.int64)


def count_runs(labelled: DataFrame, languages: list[str]) -> np.ndarray:
    """How often each run slot occurs in the texts of each language, over all rows."""
    index = {name: i for i, name in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), RUNS), np.int64)
        for batch in chunks(batches):
            data, offsets = text_bytes(batch.column("text"))
            slots = _runs(data)
            for i, name in enumerate(batch.column("lang").to_pylist()):
                own = slots[offsets[i] : max(offsets[i], offsets[i + 1] - 2)]
                total[index[name]] += np.bincount(own, minlength=RUNS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(at), pa.array(total.ravel()[at])], names=["slot", "n"])

    sums = labelled.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n"))
    counts = np.zeros(len(languages) * RUNS)
    for slot, n in sums.collect():
        counts[slot] = n
    return counts.reshape(len(languages), RUNS)


def bit_weights(counts: np.ndarray, code: np.ndarray) -> np.ndarray:
    """A linear classifier per bit: how much more likely a run is where the bit is set."""
    share = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
    ones, zeros = code > 0, code <= 0
    return np.stack([
        np.log(share[ones[:, b]].mean(axis=0)) - np.log(share[zeros[:, b]].mean(axis=0))
        if ones[:, b].any() and zeros[:, b].any() else np.zeros(counts.shape[1])
        for b in range(code.shape[1])
    ]).astype(np.float32)


def identify(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """The language of each document, learned from the ``text`` and ``lang`` of ``labelled``.

    Returns ``doc_id``, ``lang_pred``, ``score`` (the best language's share, 0 to 1) and
    ``ambiguous``, one row per input row. A null text, or one without a letter, is ``und``
    with a score of 0, and so is every text when nothing is labelled. Rows without language
    teach nothing.
    """
    known = labelled.select(
        F.col("text").cast("string"), F.col("lang").cast("string")).dropna()
    languages = sorted(r["lang"] for r in known.select("lang").distinct().collect())
    code = codewords(len(languages))
    weights = bit_weights(count_runs(known, languages), code) if languages else None

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            data, offsets = text_bytes(batch.column("text"))
            sums = np.zeros(len(data) + 1, np.int64)
            np.cumsum(_ASCII_LETTER[data], out=sums[1:])
            letters = sums[offsets[1:]] > sums[offsets[:-1]]
            for i in np.flatnonzero(~letters & (np.diff(offsets) > 0)):
                letters[i] = any(c.isalpha() for c in batch.column("text")[int(i)].as_py())
            if weights is None:
                letters[:] = False
            n = batch.num_rows
            names, score, clear = np.full(n, "und", object), np.zeros(n), np.zeros(n, bool)
            if letters.any():
                slots = _runs(data)
                ends = np.maximum(offsets[:-1], offsets[1:] - 2)
                margins = np.zeros((n, code.shape[1]))
                running = np.zeros(len(slots) + 1)
                for b, weight in enumerate(weights):
                    np.cumsum(weight[slots], dtype=np.float64, out=running[1:])
                    margins[:, b] = running[np.minimum(ends, len(slots))] - running[
                        np.minimum(offsets[:-1], len(slots))]
                margins /= np.sqrt(np.maximum(1, ends - offsets[:-1]))[:, None]
                loss = np.logaddexp(0, -margins[:, None, :] * code[None]).mean(axis=2)
                share = np.exp(loss.min(axis=1, keepdims=True) - loss)
                share /= share.sum(axis=1, keepdims=True)
                best = share.argmax(axis=1)
                names[letters] = np.array(languages, object)[best[letters]]
                score[letters] = share.max(axis=1)[letters]
                clear = score >= CLEAR
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names, pa.string()), pa.array(score),
                 pa.array(letters & ~clear)], names=["doc_id", "lang_pred", "score", "ambiguous"])

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, ambiguous boolean")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document of ``documents``, learned from those not held out."""
    documents = read_table(spark, data_dir, "documents")
    found = identify(documents, documents.filter(~held_out(F.col("doc_id"))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred",
                        "score", "ambiguous")
