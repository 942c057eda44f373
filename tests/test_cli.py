"""The command line lists the queries and runs one."""

from __future__ import annotations

from classlens.__main__ import main
from classlens.catalog import QUERIES


def test_list_names_every_query(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert all(f"{name}:" in out for name in QUERIES)


def test_runs_a_query_and_writes_it(spark, sf001, tmp_path):
    out = str(tmp_path / "coverage")
    assert main(["coverage_report", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
