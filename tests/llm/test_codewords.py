"""Codewords of languages, made in one way for any number of them."""

from __future__ import annotations

import numpy as np
import pytest

from classlens.llm.language_id import codewords


@pytest.mark.parametrize("n", [2, 3, 4, 7, 40, 150])
def test_languages_are_told_apart_by_many_bits(n):
    code = codewords(n)
    assert (code == codewords(n)).all() and set(np.unique(code)) == {-1.0, 1.0}
    assert (np.abs(code.sum(axis=0)) < n).all()
    assert len(np.unique(code, axis=1).T) == code.shape[1]
    apart = (code.shape[1] - code @ code.T) / 2
    assert apart[~np.eye(n, dtype=bool)].min() >= code.shape[1] / 5


def test_one_language_or_none():
    assert codewords(1).shape == (1, 1) and codewords(0).shape == (0, 1)
