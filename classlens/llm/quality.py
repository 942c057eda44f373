"""Judge the quality of texts by their nearest labelled neighbours.

A text is described by its words, weighted by how rare they are, by how often its characters'
classes follow one another and by how often words repeat. The texts of a bounded labelled
sample are described where they lie; a singular value decomposition of what comes back gives a
small latent space. The sample's vectors go to every task, each text is compared with all of
them in blocks of exact cosine products, and the nearest vote, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from classlens.llm.inputs import held_out, read_table
from classlens.llm.words import NOT_SPACE, chunks, text_bytes, word_hashes

#: Labelled texts learned from, for each label at most.
SAMPLE_PER_LABEL = 1500
DIMENSIONS = 48
NEIGHBOURS = 15
KEEP_FROM = 0.3
#: How much words count beside the form of a text.
TERM_WEIGHT = 0.25
ROWS_TOGETHER = 512

#: Classes of characters: letters (any byte of a non-ASCII one), capitals, digits, white
#: space, and punctuation by how prose uses it.
_CLASSES = ["", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",;:", "!?", "|",
            "#$%&*@^~", "\"'()[]{}<>", "+-/=_\\`"]
_CLASS = np.zeros(256, dtype=np.int64)
for _i, _characters in enumerate(_CLASSES):
    for _c in _characters:
        _CLASS[ord(_c)] = _i
_N = len(_CLASSES)
_EXTRA = 4
#: Words are counted in so many slots, by their hashes.
TERMS = 1024
_WIDTH = _N**3 + _EXTRA + TERMS


def features(texts: pa.Array) -> np.ndarray:
    """A row per text: shares of each run of three character classes, of words that repeat the
    last, second last, third last or fourth last word, and of each slot of words."""
    data, offsets = text_bytes(texts)
    n = len(texts)
    out = np.zeros((n, _WIDTH), np.float32)
    kinds = _CLASS[data]
    runs = (kinds[:-2] * _N + kinds[1:-1]) * _N + kinds[2:] if len(kinds) > 2 else kinds[:0]
    words, places = word_hashes(texts, NOT_SPACE)
    for i in range(n):
        own = runs[offsets[i] : max(offsets[i], offsets[i + 1] - 2)]
        if len(own):
            out[i, : _N**3] = np.sqrt(np.bincount(own, minlength=_N**3) / len(own))
        w = words[places[i] : places[i + 1]]
        for back in range(1, _EXTRA + 1):
            if len(w) > back:
                out[i, _N**3 + back - 1] = np.sqrt(np.mean(w[back:] == w[:-back]))
        if len(w):
            slots = (w % np.uint64(TERMS)).astype(np.int64)
            out[i, -TERMS:] = np.sqrt(np.bincount(slots, minlength=TERMS) / len(w))
    return out


@dataclass
class Model:
    """Labelled latent vectors, the projection into their space, and the share of label 1."""

    weights: np.ndarray
    centre: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def project(self, rows: np.ndarray) -> np.ndarray:
        v = (rows * self.weights - self.centre) @ self.projection
        return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)

    def score(self, rows: np.ndarray) -> np.ndarray:
        near = self.project(rows) @ self.vectors.T
        k = min(NEIGHBOURS, near.shape[1])
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(near, best, axis=1), 1e-6) ** 4
        votes = (weight * self.labels[best]).sum(axis=1) / weight.sum(axis=1)
        return np.where(rows.any(axis=1), votes, 0.5)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        for start in range(0, batch.num_rows, ROWS_TOGETHER):
            part = batch.slice(start, ROWS_TOGETHER)
            rows = [row.tobytes() for row in features(part.column("text")).astype(np.float16)]
            yield pa.RecordBatch.from_arrays(
                [part.column("label"), pa.array(rows, pa.binary())], names=["label", "features"])


def fit(labelled: DataFrame) -> Model | None:
    """Learn from a bounded sample of texts with a ``label`` of 0 or 1 (see ``with_labels``);
    rows without label or text teach nothing, and without rows there is no model."""
    rows = labelled.select(F.col("text").cast("string"), F.col("label").cast("int")).dropna()
    found = rows.mapInArrow(_describe, "label int, features binary").orderBy("label", "features").toArrow()
    if not found.num_rows:
        return None
    labels = found.column("label").to_numpy().astype(np.float64)
    x = np.empty((found.num_rows, _WIDTH), np.float32)
    for i, row in enumerate(found.column("features")):
        x[i] = np.frombuffer(row.as_buffer(), np.float16)
    del found
    weights = np.ones(_WIDTH, np.float32)
    weights[-TERMS:] = TERM_WEIGHT * np.log((1 + len(x)) / (1 + (x[:, -TERMS:] > 0).sum(axis=0)))
    x *= weights
    centre = x.mean(axis=0)
    x -= centre
    # The leading right singular vectors, by iterating over a slightly larger subspace.
    v = np.random.default_rng(1).standard_normal((_WIDTH, DIMENSIONS + 16)).astype(np.float32)
    for _ in range(8):
        v, _ = np.linalg.qr(x.T @ (x @ v))
    _, _, turn = np.linalg.svd(x @ v, full_matrices=False)
    model = Model(weights, centre, (v @ turn.T)[:, :DIMENSIONS].copy(), np.zeros(0), labels)
    vectors = x @ model.projection
    model.vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    return model


def judge(
    documents: DataFrame, labelled: DataFrame, columns: list[str], score_name: str = "quality_score"
) -> DataFrame:
    """A quality score (0 to 1, higher: label 1 likelier) for each document.

    Returns ``columns`` of each input row and the score as ``score_name``, which replaces a
    column of that name. A null text or one of fewer than three bytes shows nothing and scores 0.5, as
    every text does without labelled rows.
    """
    model = fit(labelled)
    kept = [c for c in columns if c != score_name]

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            for start in range(0, batch.num_rows, ROWS_TOGETHER):
                part = batch.slice(start, ROWS_TOGETHER)
                score = (np.full(part.num_rows, 0.5) if model is None
                         else np.clip(model.score(features(part.column("text"))), 0, 1))
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(c) for c in kept], pa.array(score.astype(np.float64))],
                    names=[*kept, score_name])

    taken = documents.select(*dict.fromkeys([*kept, "text"])).withColumn(
        "text", F.col("text").cast("string"))
    schema = T.StructType([*[taken.schema[c] for c in kept],
                           T.StructField(score_name, T.DoubleType())])
    return taken.mapInArrow(rate, schema)


def with_labels(
    documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL
) -> DataFrame:
    """The ``text`` and quality ``label`` of labelled documents that are not held out: of each
    label at most ``per_label``, picked by a hash of their id."""
    known = labels.filter(~held_out(F.col("doc_id"))).select(
        F.col("doc_id").alias("labelled_id"), F.col("quality").alias("label")).dropna()
    picked = [
        known.filter(F.col("label") == label)
        .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(per_label) for label in (0, 1)
    ]
    # The sample is bounded, so it can be sent to every task.
    return documents.select("doc_id", "text").join(
        F.broadcast(picked[0].unionByName(picked[1])), F.col("doc_id") == F.col("labelled_id")
    ).select("text", "label")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document of ``documents``, learned from ``labels``."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = judge(
        documents, with_labels(documents, read_table(spark, data_dir, "labels")), ["doc_id"])
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= KEEP_FROM).cast("int").alias("predicted"))
