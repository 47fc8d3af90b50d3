"""Embedding groups against every cosine computed in double precision."""

from __future__ import annotations

import math

import numpy as np
import pytest

from pricevault.llm import vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def made_up(n, dims, seed):
    """Vectors around a few centres, so that many cosines fall close to 0.98."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(5, dims))
    rows = centres[rng.integers(0, 5, n)] + rng.normal(size=(n, dims)) * rng.choice([0.0, 0.1, 0.14, 0.2], (n, 1))
    return (rows * rng.choice([1e-3, 1, 40], (n, 1))).astype(np.float32)


def expected(rows, threshold):
    def good(r):
        return r[1] is not None and r[2] is not None and any(r[1]) and all(x is not None and math.isfinite(x) for x in r[1])

    n = len(rows)
    near = [[False] * n for _ in rows]
    for i in range(n):
        for j in range(n):
            if i != j and good(rows[i]) and good(rows[j]) and rows[i][2] == rows[j][2] and len(rows[i][1]) == len(rows[j][1]):
                a, b = np.array(rows[i][1], float), np.array(rows[j][1], float)
                near[i][j] = a @ b / np.sqrt(a @ a) / np.sqrt(b @ b) >= threshold
    out = []
    for i in range(n):
        seen, todo = {i}, [i]
        while todo:
            at = todo.pop()
            more = {j for j in range(n) if near[at][j]} - seen
            seen |= more
            todo += more
        least = min(rows[j][0] for j in seen)
        out.append((rows[i][0], sum(near[i]), least, rows[i][0] == least))
    return sorted(out)


@pytest.mark.parametrize("tile", [1 << 13, 20])
def test_groups_equal_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(vectors, "TILE", tile)
    data = made_up(150, 16, tile)
    rows = [(i * 3, [float(x) for x in v], i % 2) for i, v in enumerate(data)]
    rows += [(1000 + i, rows[7][1], 1) for i in range(5)]
    rows += [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [float("nan")] * 16, 1), (2003, [None] + [1.0] * 15, 1), (2004, rows[7][1], None), (2005, [1.0, 2.0], 1), (2006, [2.0, 4.0], 1), (2007, [], 1), (2008, [float("inf")] + [1.0] * 15, 1)]
    got = vectors.group_vectors(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, got.collect())) == expected(rows, 0.98)


def test_error_bound_decides_like_double_precision():
    unit = made_up(400, 64, 3).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    every = slice(0, 400)
    assert (vectors.linked(unit, vectors.quantise(unit), every, every, 0.98) == (unit @ unit.T >= 0.98)).mean() == 1


def test_empty_table(spark):
    assert vectors.group_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rows_that_share_an_id_or_have_none(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (2, [0.0, 1.0], 0), (None, [1.0, 1.0], 0), (None, [1.0, 1.0], 0)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    got = sorted(((r.vec_id or 0, r.n_links, r.component_id or 0) for r in vectors.group_vectors(table).collect()))
    assert got == [(0, 1, 0), (0, 1, 0), (1, 0, 1), (1, 1, 1), (2, 1, 1)]
