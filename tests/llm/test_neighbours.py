"""Neighbour search against brute force: recall, exact scores and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from logloom.llm import neighbours
from logloom.llm.neighbours import PolytopeTables, hadamard, nearest_neighbours


def test_hadamard_keeps_lengths_and_is_its_own_inverse():
    x = np.random.default_rng(1).normal(size=(5, 16))
    assert np.allclose(hadamard(hadamard(x)), x)
    assert np.allclose(np.linalg.norm(hadamard(x), axis=1), np.linalg.norm(x, axis=1))


def test_a_vector_probes_its_own_bucket_first():
    x = np.random.default_rng(2).normal(size=(50, 12))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    tables = PolytopeTables(12, 1.0)
    assert (tables.probes(x)[:, :, 0] == tables.buckets(x)).all()


def _brute(vectors, query, k):
    scores = sorted((-float((np.array(v) * vectors[query]).sum()), i) for i, v in vectors.items() if i != query)
    return [(i, -s) for s, i in scores[:k]]


@pytest.mark.parametrize("scaled", [False, True])
def test_recall_and_scores(spark, monkeypatch, scaled):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 100)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 24))
    x = centres[rng.integers(0, 20, 3000)] + 0.4 * rng.normal(size=(3000, 24))
    x[200:900] = x[200]  # a large group of copies
    x = x * rng.uniform(0.5, 2, (3000, 1)) if scaled else x / np.linalg.norm(x, axis=1, keepdims=True)
    vectors = {i: v for i, v in enumerate(x)}
    df = spark.createDataFrame([(i, v.tolist(), 0) for i, v in vectors.items()], "vec_id long, embedding array<double>, key int")
    found = {}
    for r in nearest_neighbours(df, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    assert set(found) == set(range(0, 3000, 20))
    hits = 0
    for query, rows in found.items():
        best = _brute(vectors, query, 10)
        assert [r[0] for r in rows] == list(range(1, 11))
        assert all(s == pytest.approx(float((vectors[i] * vectors[query]).sum()), rel=1e-12) for _, i, s in rows)
        assert [(-s, i) for _, i, s in rows] == sorted((-s, i) for _, i, s in rows)
        hits += len({i for i, _ in best} & {r[1] for r in rows})
    assert hits >= 0.9 * 10 * len(found)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (20, [1.0]), (1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [0.0, 0.0]), (3, None), (4, [None, 1.0]), (5, [nan, 1.0]), (6, [inf, 1.0]), (None, [1.0, 1.0]), (7, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted(map(tuple, nearest_neighbours(df, F.col("vec_id") % 20 == 0).collect()))
    assert got == [(0, 1, 1, 5.0), (0, 2, 20, 1.0), (20, 1, 0, 1.0), (20, 2, 1, 1.0)]
    for none in (df.limit(0), df.where("vec_id = 3"), df.where("vec_id = 1")):
        assert nearest_neighbours(none, F.col("vec_id") % 20 == 0).count() == 0
