"""Vector codes against plain Lloyd rounds over all vectors at once."""

from __future__ import annotations

import numpy as np
import pytest

from classlens.llm.vector_codes import LARGEST, compress, nearest

SCHEMA = "vec_id long, embedding array<float>, label string, code string"


def plain(rows: list[tuple]) -> tuple[dict, np.ndarray]:
    """Codes and errors by id, and the codebooks."""
    rows = sorted((i, v) for i, v, *_ in rows if v is not None and len(v) == 8
                  and all(x is not None and np.isfinite(x) for x in v))
    parts = np.floor(np.array([v for _, v in rows], np.float32).astype(float) * 1024
                     ).astype(np.int64).reshape(-1, 4, 2)
    books = parts[:256].copy()

    def assign(k: int) -> np.ndarray:
        return ((parts[:, None, k] - books[None, :, k]) ** 2).sum(axis=2)

    for _ in range(4):
        for k in range(4):
            own = assign(k).argmin(axis=1)
            for e in set(own):
                members = parts[own == e, k]
                books[e, k] = members.sum(axis=0) // len(members)
    distances = [assign(k) for k in range(4)]
    return {
        i: ("".join(f"{d[n].argmin():02x}" for d in distances), sum(int(d[n].min()) for d in distances))
        for n, (i, _) in enumerate(rows)
    }, books.transpose(1, 0, 2)


def test_codes_equal_plain_rounds(spark):
    draw = np.random.default_rng(7)
    vectors = draw.normal(size=(900, 8)).astype(np.float32)
    vectors[300:600] = vectors[299]
    rows = [(i, v.tolist(), str(i % 3), "x") for i, v in enumerate(vectors)]
    rows += [(2000, None, None, None), (2001, [None] * 8, "a", None), (2002, [float("nan")] * 8, "a", None),
             (2003, [float("inf")] + [0.0] * 7, "a", None), (2004, [1.0], "a", None), (2005, [], "a", None)]
    codes, books = compress(spark.createDataFrame(rows, SCHEMA).repartition(5))
    expected, expected_books = plain(rows)
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == expected
    assert (books == expected_books).all()


def test_few_repeated_and_missing_rows(spark):
    rows = [(1, [0.5] * 8, None, None), (1, [0.5] * 8, None, None), (None, [0.25] * 8, "a", None)]
    codes, books = compress(spark.createDataFrame(rows, SCHEMA))
    # The first entry moves away from the repeated vector, which the second one still equals.
    assert sorted((str(r.vec_id), r.code) for r in codes.collect()) == [
        ("1", "01010101"), ("1", "01010101"), ("None", "00000000")]
    assert books.shape == (4, 2, 2)
    empty, none = compress(spark.createDataFrame([], SCHEMA))
    assert empty.collect() == [] and none.size == 0
    only_null = spark.createDataFrame([(1, None, None, None)], SCHEMA)
    assert compress(only_null)[0].collect() == []
    with pytest.raises(ValueError, match="equal parts"):
        compress(spark.createDataFrame([(1, [0.5] * 7, None, None)], SCHEMA))


def test_distances_are_exact_for_small_and_very_large_components():
    draw = np.random.default_rng(1)
    for size in (1000, 1 << 20, LARGEST):
        parts, book = (draw.integers(-size, size + 1, (n, 16)) for n in (50, 9))
        found, errors = nearest(parts, book)
        exact = [[sum((int(a) - int(b)) ** 2 for a, b in zip(p, e, strict=True)) for e in book]
                 for p in parts]
        assert found.tolist() == [d.index(min(d)) for d in exact]
        assert errors.tolist() == [min(d) for d in exact]
