"""Mistyped codes, successors and histories of schools on rows worked out by hand."""

from __future__ import annotations

from itertools import product

import pytest
from pyspark.sql import functions as F

from classlens.operators.school_codes import (
    near_codes,
    repair_codes,
    school_history,
    school_successors,
    unregistered_matches,
)

REGISTRY = ("school_year int, school_code string, institute_code string, school_name string, "
            "school_type string, municipality_code string, municipality string, address string, "
            "province string, region string")


def school(year, code, institute=None, name="N", kind="EE", place="M1", address=None):
    return (year, code, institute, name, kind, place, "ROMA", address, "RM", "LAZIO")


def one_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_near_codes_equal_comparing_all_pairs(spark):
    codes = {"", "A", "AB", "BA", "ABC", "ACB", "ABCD", "aBCD", "ÀBCD", "ABBA", "ABBBA", "AAAA",
             "AAAAA", "😀BCD", "B😀BCD", "XYZ"} | {"".join(p) for p in product("AB", repeat=4)}
    left, right = sorted(codes)[::2], sorted(codes)
    rows = [(1, c) for c in left]
    found = near_codes(spark.createDataFrame(rows, "school_year int, school_code string"),
                       spark.createDataFrame([(1, c) for c in right] + [(2, "ABC")],
                                             "school_year int, school_code string"))
    assert sorted((r.school_code, r.candidate_code) for r in found.collect()) == sorted(
        (a, b) for a in left for b in right if one_apart(a, b))
    plan = found._jdf.queryExecution().toString()
    assert "Cartesian" not in plan and "NestedLoop" not in plan


def test_matches_and_repairs(spark):
    registry = spark.createDataFrame(
        [school(1, c) for c in ("RM01", "RM02", "MI09", "TO77", "TO7")] + [school(1, "RM01"), school(2, "XX01")],
        REGISTRY)
    # RM03 may be RM01 or RM02, of which only RM02 sent nothing; MI0 can only be MI09, which
    # did send rows; TO777 may be one school that sent nothing; XX0 is registered next year.
    codes = ["RM01", "RM01", "RM03", "RM03", "MI0", "MI09", "TO777", "XX0", "ZZ"]
    adoptions = spark.createDataFrame([(1, c, i) for i, c in enumerate(codes)],
                                      "edition int, school_code string, title int")
    matches = unregistered_matches(adoptions, registry)
    assert sorted(map(tuple, matches.collect()), key=str) == sorted([
        (1, "RM03", "RM01", 2, 2), (1, "RM03", "RM02", 2, 0), (1, "MI0", "MI09", 1, 1),
        (1, "TO777", "TO77", 1, 0), (1, "XX0", None, 1, None), (1, "ZZ", None, 1, None)], key=str)
    repaired = repair_codes(adoptions, matches)
    assert {r.title: r.school_code for r in repaired.collect()} == dict(enumerate(
        ["RM01", "RM01", "RM02", "RM02", "MI0", "MI09", "TO77", "XX0", "ZZ"]))
    back = repaired.withColumn("school_code", F.col("original_code")).drop("original_code")
    assert sorted(back.collect()) == sorted(adoptions.collect())


def test_successors_share_an_institute_or_an_address(spark):
    registry = spark.createDataFrame([
        school(1, "A", "I1", address="VIA 1"), school(1, "A", "I1", address="VIA 1"),
        school(1, "B", "", address=""), school(1, "C", "I1", kind="MM"), school(1, "K", "I1"),
        school(3, "D", "I1"), school(3, "E", "I9", address="VIA 1"), school(3, "F", "", address=""),
        school(3, "K", "I1"), school(4, "A", "I1"),
    ], REGISTRY)
    assert sorted(map(tuple, school_successors(registry).collect()), key=str) == sorted([
        (3, "A", "D", True, False), (3, "A", "E", False, True), (3, "B", None, None, None),
        (3, "C", None, None, None), (4, "D", "A", True, False), (4, "K", "A", True, False),
        (4, "E", None, None, None), (4, "F", None, None, None)], key=str)
    assert school_successors(registry.where("school_year = 1")).collect() == []


@pytest.mark.parametrize("years", [{202122: 1, 202223: 2, 202425: 3, 202526: 4}])
def test_a_version_that_returns_has_two_rows(spark, years):
    rows = [school(y, "A") for y in (202122, 202223, 202526)]
    rows += [school(202425, "A", name="NEW"), school(202425, "A", name="n"), school(202223, None)]
    rows += rows[:2]
    history = school_history(spark.createDataFrame(rows, REGISTRY)).collect()
    runs = sorted(((r.school_code, r.school_name, r.from_year, r.to_year, r.n_years) for r in history), key=str)
    assert runs == sorted([("A", "N", 202122, 202223, 2), ("A", "N", 202526, 202526, 1),
                           ("A", "NEW", 202425, 202425, 1), ("A", "n", 202425, 202425, 1),
                           (None, "N", 202223, 202223, 1)], key=str)
    # Each version and year lies in exactly one row.
    covered = [(code, name, y) for code, name, a, b, _ in runs for y in years if a <= y <= b]
    assert sorted(covered, key=str) == sorted({(r[1], r[3], r[0]) for r in rows}, key=str)
