"""Prepare a text corpus for training: from raw documents to token pieces.

Each stage takes the session, the documents left so far and the folder of the input tables,
and returns documents with the same columns (the last returns their pieces). Documents are
told apart by ``doc_id``; one without an id can't be named as a copy or leak and stays.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from classlens.llm.decontamination import find_passages
from classlens.llm.inputs import materialize, read_table
from classlens.llm.jaccard_join import similar_documents
from classlens.llm.piece_transducer import encode_documents, load
from classlens.llm.quality import KEEP_FROM, judge, with_labels
from classlens.llm.secret_ledger import redact
from classlens.sources.storage import job_dir


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not in the only column of ``dropped``."""
    ids = dropped.select(F.col(dropped.columns[0]).alias("_dropped")).distinct()
    return docs.join(ids, docs["doc_id"] == F.col("_dropped"), "left_anti")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labelled = with_labels(docs, read_table(spark, sf_dir, "labels"))
    # A longer name than any column has clashes with none.
    score = "_" + max(docs.columns, key=len)
    return judge(docs, labelled, docs.columns, score).filter(
        F.col(score) >= KEEP_FROM).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones."""
    groups = similar_documents(docs)
    return _without(docs, groups.filter("doc_id <> component_id").select("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    found = find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    return _without(docs, found.filter(F.size("spans") > 0).select("doc_id"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in texts by a mark."""
    return redact(docs, f"{job_dir(spark, sf_dir, 'pipeline_secret_ledger')}/findings")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode texts as pieces of the vocabulary in the folder that TOKENIZER_DIR names."""
    return encode_documents(docs, load(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("quality", keep_good),
    ("similar", keep_one_of_similar),
    ("benchmark", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each over what the one before has written."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"stage-{name}")
    return docs
