"""Estimated likeness against exact weighted similarity, and neighbours with far-off ids."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from classlens.llm.fingerprints import likeness, sample_terms, with_next


def exact(a: str, b: str) -> float:
    x, y = ({w: 1 + math.log(n) for w, n in Counter(t.split()).items()} for t in (a, b))
    words = x.keys() | y.keys()
    return (sum(min(x.get(w, 0), y.get(w, 0)) for w in words)
            / sum(max(x.get(w, 0), y.get(w, 0)) for w in words))


def test_likeness_is_near_the_exact_similarity(spark):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(300)]
    pairs = []
    for i in range(120):
        a = draw.choices(words, k=150)
        b = [w if draw.random() < i / 120 else draw.choice(words) for w in a]
        pairs.append((i, " ".join(a), " ".join(b)))
    texts = spark.createDataFrame(
        [(i, side, t) for i, a, b in pairs for side, t in (("a", a), ("b", b))], "id int, side string, text string")
    samples = sample_terms(texts, ["id", "side"]).groupBy("id").pivot("side", ["a", "b"]).agg(F.first("samples"))
    found = {r.id: r.near for r in samples.select("id", likeness(F.col("a"), F.col("b")).alias("near")).collect()}
    errors = np.array([found[i] - exact(a, b) for i, a, b in pairs])
    assert np.sqrt((errors**2).mean()) < 0.08 and abs(errors.mean()) < 0.03


def test_a_far_id_leaves_other_ranges_alone(spark):
    ids = [*range(20_000), 10**15, None]
    docs = spark.createDataFrame([(i, str(i)) for i in ids], "doc_id long, text string")
    line = with_next(docs).filter("not guest")
    assert line.groupBy("part").count().agg(F.max("count")).first()[0] < 2_000
    order = [str(i) for i in [10**15, *range(19_999, -1, -1), None]]
    assert {r.text: r.next_text for r in line.collect()} == dict(zip(order, order[1:] + order[:1], strict=True))
