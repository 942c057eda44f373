"""The corpus pipeline on small tables with odd rows. All texts are made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, quality_score string, _blob string")


@pytest.fixture
def folder(spark, tmp_path):
    draw = random.Random(2)
    words = ["river", "school", "window", "yellow", "paper", "garden", "doctor", "summer", "simple", "market"]
    prose = [" ".join(draw.choices(words, k=60)).capitalize() + "." for _ in range(33)]
    junk = ["|#! " * 60 + str(i) for i in range(30)]
    passage = "the answer to the seventh question is hidden beneath the old stone bridge"
    rows = [(i, t) for i, t in enumerate(prose[:30] + junk)]
    rows += [(100, prose[0]), (100, prose[0]), (None, prose[1]), (101, prose[30] + " " + passage),
             (102, prose[31] + " password = hunter22 " + prose[32]), (103, None), (104, "")]
    spark.createDataFrame([(i, t, None, None, len(t or ""), "own", "mine") for i, t in rows], SCHEMA
                          ).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 30), 0) for i in range(60)], "doc_id long, quality int, toxic int"
                          ).write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string"
                          ).write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_takes_effect_and_keeps_the_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "stage")
        assert docs.columns == SCHEMA.replace(",", "").split()[::2]
        assert {(r.quality_score, r._blob) for r in docs.collect()} == {("own", "mine")}
        kept.append({r.doc_id: r.text for r in docs.collect()})
    good, single, clean, redacted = kept
    assert set(range(30)) <= set(good) and not set(range(30, 60)) & set(good)
    assert {None, 103, 104} <= set(single) and set(good) - set(single) == {100}
    assert set(single) - set(clean) == {101}
    assert "hunter22" in clean[102] and "hunter22" not in redacted[102]
    assert {i: t for i, t in redacted.items() if i != 102} == {i: t for i, t in clean.items() if i != 102}


def test_an_empty_corpus(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.materialize(stage(spark, docs, folder), "stage")
    assert docs.count() == 0
