"""Whitened embeddings against numpy, on built vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from segmint.llm.whitening import square_sums, whiten

SCHEMA = "vec_id long, embedding array<float>"


def table(spark, rows):
    """The given vectors with further columns whose names the operator uses itself."""
    return spark.createDataFrame(rows, SCHEMA).withColumns({c: F.lit("x") for c in ("n", "rows", "component", "deviation")})


def test_equals_numpy_and_leaves_out_broken_vectors(spark):
    rng = np.random.default_rng(5)
    sound = (rng.normal(size=(300, 6)) * [5, 3, 2, 1, 0.5, 0.2] @ rng.normal(size=(6, 6))).astype(np.float32)
    sound[100:200] = sound[100]  # one vector that makes up a third of all
    broken = [None, [], [1.0] * 5, [None] + [1.0] * 5, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [2e6] * 6]
    rows = [(i, v.tolist()) for i, v in enumerate(sound)] + [(1000 + i, v) for i, v in enumerate(broken)]
    got = whiten(table(spark, rows).repartition(7), components=4).orderBy("vec_id", "component").collect()

    x = np.floor(sound.astype(float) * 1024).astype(int) + 100_000
    n, sums = len(x), x.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    expected = ((x - sums / n) @ axes[:, ::-1] / np.sqrt(values[::-1]))[:, :4]
    found = np.array([r["whitened"] for r in got]).reshape(n, 4)
    signs = np.sign((found * expected).sum(axis=0))
    assert np.allclose(found, expected * signs, atol=1e-8)
    assert [r["deviation"] for r in got[::4]] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert np.allclose([r["explained"] for r in got[:4]], values[::-1][:4] / values.sum())
    assert {r["n"] for r in got} == {300} and got[0]["identity_error"] < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, []), (None, None)], [(1, [None, 1.0])]])
def test_nothing_to_whiten(spark, rows):
    assert whiten(table(spark, rows)).collect() == []


def test_directions_without_variance_are_null(spark):
    rows = [(1, [1.0, 2.0]), (2, [3.0, 2.0]), (2, [3.0, 2.0]), (None, [1.0, 2.0])]
    got = whiten(table(spark, rows)).collect()
    assert len(got) == 8
    assert all((r["whitened"] is None) == (r["component"] == 2) for r in got)
    alone = whiten(table(spark, [(1, [1.0, 2.0])])).collect()
    assert [(r["whitened"], r["deviation"], r["explained"]) for r in alone] == [(None, 0, None)] * 2


def test_squares_are_exact_beyond_64_bits():
    values = np.array([[1 << 40, 3], [1 << 40, 5]])
    assert square_sums(values).tolist() == [2 << 80, 34, ((1 << 40) + 3) ** 2 + ((1 << 40) + 5) ** 2]
