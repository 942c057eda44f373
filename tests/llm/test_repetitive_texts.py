"""Texts of very few words, where runs repeat inside windows and neighbours often agree."""

from __future__ import annotations

import random

import pytest

from classlens.llm import decontamination, suffix_dedup
from tests.llm import brute


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    draw = random.Random(3)
    return {i: " ".join(draw.choices("abc", [8, 2, 1], k=draw.randrange(80))) for i in range(60)}


def test_leaks_equal_a_plain_search(spark, texts):
    draw = random.Random(4)
    items = [(f"q{i % 35}", " ".join(draw.choices("abcd", [8, 2, 1, 1], k=draw.randrange(26))))
             for i in range(40)]
    found = decontamination.find_passages(
        spark.createDataFrame(list(texts.items()), "doc_id long, text string"),
        spark.createDataFrame([*items, (None, "b b b")], "item_id string, text string")).collect()
    assert len(found) == len(texts)
    for r in found:
        n, hit, ids = brute.leaks(texts[r.doc_id], [*items, ("none", "b b b")])
        assert (r.n_words, sum(s.end - s.start for s in r.spans)) == (n, hit)
        assert r.item_ids == [i for i in ids if i != "none"]


def test_repeats_around_a_crowded_passage_equal_a_plain_scan(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CROWD", 5)
    draw = random.Random(6)
    letters = "abcdefghij "

    def some(n: int) -> str:
        return "".join(draw.choices(letters, k=n))

    # One passage between neighbours that are all unlike, or alike for a few bytes only.
    passage, near = some(130), some(60)
    docs = {i: some(40 + i) + near[i % 50 :] + passage + near[: i % 50] + some(50)
            for i in range(30)}
    docs |= {30: passage, 31: None, 32: docs[3], 33: some(90) + passage[:99] + some(20)}
    frame = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(3)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, brute.sha(bytes(r.kept)))
             for r in suffix_dedup.remove_repeats(frame).collect()}
    assert found == brute.without_repeats(docs)
