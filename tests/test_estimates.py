"""Approximate queries stay within their allowed error of the exact answers."""

from __future__ import annotations

import os

import pytest

from classlens.operators import rollups
from classlens.plans import enrolment_reports as er
from classlens.plans import estimates
from tests.helpers import duckdb_over


@pytest.fixture(scope="module", params=["sf0.01", "sf0.1"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def keyed(rows, n_keys):
    return {tuple(r[:n_keys]): r[n_keys:] for r in rows}


def test_schools_per_isbn_within_5_percent(spark, data_dir):
    got = keyed(estimates.approx_schools_per_isbn(spark, data_dir).collect(), 2)
    exact = keyed(duckdb_over(data_dir).execute(estimates.EXACT_SCHOOLS_PER_ISBN_SQL).fetchall(), 2)
    assert got.keys() == exact.keys()
    for key, (value,) in exact.items():
        assert abs(got[key][0] - value) <= 0.05 * value, key
        assert got[key][0] > 0


def test_distinct_titles_within_5_percent(spark, data_dir):
    got = keyed(estimates.approx_distinct_titles_by_region(spark, data_dir).collect(), 2)
    exact = keyed(
        duckdb_over(data_dir).execute(estimates.EXACT_DISTINCT_TITLES_BY_REGION_SQL).fetchall(), 2
    )
    assert got.keys() == exact.keys()
    for key, (value,) in exact.items():
        assert abs(got[key][0] - value) <= 0.05 * value, key


def test_titles_by_region_are_counted_without_sorting_adoptions(spark):
    adoptions = spark.createDataFrame(
        [(202425, "S1", "A"), (202425, "S1", "A"), (202425, "S2", "B"), (202425, "S2", None),
         (202425, "S9", "C"), (202526, "S1", None)], "edition int, school_code string, title string")
    registry = spark.createDataFrame(
        [(202425, "S1", "R"), (202425, "S1", "R"), (202425, "S2", "R"), (202526, "S1", None)],
        "school_year int, school_code string, region string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        counts = rollups.approx_distinct_titles_by_region(adoptions, registry)
        assert {tuple(r) for r in counts.collect()} == {
            (202425, "R", 2.0), (202425, None, 1.0), (202526, None, 0.0)}
        plan = counts._jdf.queryExecution().executedPlan().toString()
        assert "ShuffledHashJoin" in plan and "Sort" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_ratio_quantiles_within_2_percent(spark, data_dir):
    got = keyed(estimates.approx_ratio_quantiles(spark, data_dir).collect(), 2)
    # The exact quantile: the smallest share with at least a fraction q of shares at or below.
    exact = keyed(duckdb_over(data_dir).execute(er.APPROX_RATIO_QUANTILES_SQL).fetchall(), 2)
    assert got.keys() == exact.keys()
    for key, values in exact.items():
        for estimate, value in zip(got[key], values):
            assert abs(estimate - value) <= 0.02 * abs(value), key
