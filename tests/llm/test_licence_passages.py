"""Passages of licence texts are found by themselves, whole or with a few words changed."""

from __future__ import annotations

import random

from classlens.llm import license_scan


def shingles(words: list[str]) -> set[tuple[str, ...]]:
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_usual_openings_and_disclaimers(spark):
    texts = {
        "MIT License\n\nCopyright (c) 2020 Some Body": {"mit"},
        "For this folder the MIT license applies.": {"mit"},
        "published under the terms of the ISC licence": {"isc"},
        license_scan.NOTICES["gpl-3.0-preamble"]: {"gpl-3.0-preamble"},
        license_scan.NOTICES["mpl-2.0-disclaimer"].upper(): {"mpl-2.0-disclaimer"},
        license_scan.NOTICES["apache-2.0-disclaimer"]: {"apache-2.0-disclaimer"},
        "MIT offers a license to study; the software is fit for a purpose.": set(),
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: set(r.licenses) for r in license_scan.find_notices(docs).collect()}
    assert found == dict(enumerate(texts.values()))


def test_passages_equal_plain_containment(spark):
    draw = random.Random(8)
    vocabulary = [f"{a}{b}" for a in "bcdfglmnprst" for b in ("ando", "ire", "um", "essa")]
    licence = [draw.choice(vocabulary) for _ in range(500)]
    notices = license_scan.passages("own", " ".join(licence))
    assert " ".join(notices.values()).split() == licence and len(notices) == 8
    assert license_scan.passages("none", " ;") == {}
    docs = []
    for i in range(40):
        start = draw.randrange(400)
        part = licence[start : start + draw.randrange(40, 200)]
        for _ in range(i % 6):
            part[draw.randrange(len(part))] = "changed"
        around = [draw.choice(vocabulary) for _ in range(150)]
        docs.append((i, " ".join(around[:75] + part + around[75:])))
    expected = {}
    for i, text in docs:
        have = shingles(text.split())
        expected[i] = sorted(n for n, t in notices.items() if len(
            have & shingles(t.split())) >= 0.75 * len(shingles(t.split())))
    assert any(expected.values())
    found = license_scan.find_notices(
        spark.createDataFrame(docs, "doc_id long, text string"), notices)
    assert {r.doc_id: r.licenses for r in found.collect()} == expected
