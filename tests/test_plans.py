"""Physical plan checks: no Python UDFs, no Cartesian products or nested-loop joins, no
window without a partition key, and filters and column pruning reaching the scan."""

from __future__ import annotations

import re

import pytest

from classlens.plans import adoption_reports as ar
from classlens.plans import anomaly_check as ac
from classlens.plans import estimates as es
from classlens.plans import registry_checks as rc
from tests.test_queries_sql import CASES

READ_ONLY = [f for f, _ in CASES if f.__module__.startswith("classlens.plans.") and "edition" not in f.__module__ and "jobs" not in f.__module__] + [
    es.approx_schools_per_isbn, es.approx_ratio_quantiles, es.approx_distinct_titles_by_region,
]

FORBIDDEN = [
    "BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
    "BroadcastNestedLoopJoin",
]


# The partition keys of a Window operator: ``Window [functions], [partition keys], [order]``.
WINDOW_PARTITION = re.compile(r"Window \[.*\], \[(.*?)\], \[")


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", READ_ONLY, ids=[f.__name__ for f in READ_ONLY])
def test_plan_has_no_slow_operators(spark, sf001, query):
    plan = executed_plan(query(spark, sf001))
    for op in FORBIDDEN:
        assert op not in plan, op
    for spec in WINDOW_PARTITION.findall(plan):
        assert spec.strip(), "window without a partition key"


def test_flagship_scan_prunes_columns_and_pushes_the_edition(spark, sf001):
    plan = ar.selected_adoptions(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scan = next(l for l in plan.splitlines() if "book_adoptions" in l)
    assert "EqualTo(edition,202425)" in scan
    assert "ReadSchema: struct<school_code:string,isbn:string,title:string,edition:int>" in scan


def test_windows_are_partitioned_by_school(spark, sf001):
    for query in (rc.school_type_changes, ac.ratio_changes, ac.flagged_enrolment):
        specs = WINDOW_PARTITION.findall(executed_plan(query(spark, sf001)))
        assert specs and all("school_code" in spec for spec in specs), specs
    # The year sequence of the churn report comes from an aggregate, not a global window.
    assert not WINDOW_PARTITION.findall(executed_plan(rc.registry_year_churn(spark, sf001)))
