"""The manifest against a tree built level by level in one process."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from classlens.llm import merkle_manifest
from tests.llm.brute import sha

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, arrived binary, tree string"


def leaf(row: tuple) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root, and each leaf's siblings from the bottom up, joined."""
    proofs, at = [""] * len(nodes), list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            proofs[i] += nodes[place ^ 1] if place ^ 1 < len(nodes) else ""
            at[i] //= 2
        nodes = [sha("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


def plain(rows: list[tuple]) -> list[tuple]:
    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[2], []).append(row)
    langs = sorted(groups, key=lambda v: (v is not None, (v or "").encode()))
    trees = {lang: tree([leaf(r) for r in groups[lang]]) for lang in langs}
    root, tops = tree([trees[lang][0] for lang in langs])
    return [(r[0], leaf(r), trees[lang][0], root, sha(proof + top))
            for lang, top in zip(langs, tops, strict=True)
            for r, proof in zip(groups[lang], trees[lang][1], strict=True)]


@pytest.mark.parametrize("bits", [1, 2, 12])
def test_witnesses_lead_to_the_root_of_a_plain_tree(spark, monkeypatch, bits):
    monkeypatch.setattr(merkle_manifest, "BLOCK_BITS", bits)
    monkeypatch.setattr(merkle_manifest, "BLOCK", 1 << bits)
    rows = [(i * 7 % 101, "s", "de" if i % 3 else "é", i, "text " * (i % 4)) for i in range(43)]
    # Repeated rows, repeated and missing ids, nulls apart from empty values, a lone leaf.
    rows += [rows[0], rows[0], (rows[0][0], None, "de", None, ""), (None, "", "de", 0, None),
             (5, "a", None, 1, "b"), (6, "a", None, 1, "b"), (9, "-", "", 1, "-")]
    docs = spark.createDataFrame([(*r, None, "x") for r in rows], SCHEMA).repartition(4)
    # One document arrives altered.
    docs = docs.withColumn("arrived", F.when(F.col("doc_id") == 9, F.unhex(F.sha2(F.lit(b"?"), 256))))
    found = merkle_manifest.verify(merkle_manifest.manifest(docs, ("arrived",)), "arrived").collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256) for r in found), key=str) \
        == sorted(plain(rows), key=str)
    assert all(r.verified == (r.doc_id != 9) == (r.folded_root == r.root) for r in found)


def test_one_document_and_none(spark):
    docs = spark.createDataFrame([(1, "s", "de", 3, "abc", None, None)], SCHEMA)
    (only,) = merkle_manifest.manifest(docs).collect()
    assert only.leaf == only.subroot == only.root and only.witness == only.top_witness == b""
    assert merkle_manifest.manifest(docs.limit(0)).collect() == []
