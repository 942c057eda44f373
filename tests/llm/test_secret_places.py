"""Places of secrets against plain patterns. All credentials are made up for the tests."""

from __future__ import annotations

import random
import time

from classlens.llm.secret_ledger import BASE_RULES, redact, scan, secret_spans
from tests.llm import brute


def documents(spark, folder, texts):
    rows = [(i, text, len(text or ""), "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, _blob string")
    docs.write.parquet(f"{folder}/documents.parquet")
    return docs


def test_digests_equal_plain_patterns(spark, tmp_path):
    draw = random.Random(9)
    pieces = ["0123456789abcdef" * 2, "é", " ", "password=", "Secret : 'a1b2c3d4'", "AKIA" + "Z9" * 9, "abc", "\n",
              "token=short", "api_key=x/y+z=9999"]
    texts = [None, ""] + ["".join(draw.choices(pieces, k=draw.randrange(40))) for _ in range(80)]
    texts += [" ".join(["0af3" * 7] * 700)]
    documents(spark, tmp_path, texts)
    for r in secret_spans(spark, str(tmp_path)).collect():
        assert (r.n_assign, r.n_access, r.n_hex, r.base_sha256) == brute.secrets(texts[r.doc_id]), r.doc_id
    assert len(BASE_RULES) == 3


def test_a_doubled_ledger_gives_each_finding_once(spark, tmp_path):
    docs = documents(spark, tmp_path, ["token = abcdef123456", "0af3" * 9, "clean"])
    ledger = str(tmp_path / "ledger")
    first = sorted(map(str, scan(docs, ledger).collect()))
    spark.read.parquet(ledger).write.parquet(str(tmp_path / "copy"))
    spark.read.parquet(str(tmp_path / "copy")).write.mode("append").parquet(ledger)
    assert sorted(map(str, scan(docs, ledger).collect())) == first


def test_time_grows_in_step_with_the_matches(spark, tmp_path):
    took = {}
    for n in (100, 5_000, 20_000):
        documents(spark, tmp_path / str(n), [" ".join(["0af3" * 7] * n)])
        began = time.time()
        assert secret_spans(spark, str(tmp_path / str(n))).first().n_hex == n
        took[n] = time.time() - began
    assert took[20_000] < 4 * took[5_000] + 2


def test_columns_of_any_name_stay(spark, tmp_path):
    docs = documents(spark, tmp_path, ["token = abcdef123456 end", "clean", None])
    clean = {r.doc_id: r for r in redact(docs, str(tmp_path / "ledger")).collect()}
    assert [clean[i].text for i in range(3)] == ["[secret] end", "clean", None]
    assert {r._blob for r in clean.values()} == {"x"} and clean[0].n_chars == 12
