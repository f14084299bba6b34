"""Top-k search against all products, with vectors of many lengths and odd rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from logloom.llm import topk as K

VECTORS = "vec_id long, embedding array<float>, rank string"


def _expected(rows: list[tuple], k: int) -> list[tuple]:
    valid = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, v, _ in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)]
    out = []
    for at, (query, q) in enumerate(valid):
        if query % 5 == 0:
            scores = [(-sum(a * b for a, b in zip(q, v, strict=False)), i) for j, (i, v) in enumerate(valid) if j != at]
            out += [(query, r, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(K, "BLOCK_VECTORS", 40)
    monkeypatch.setattr(K, "SEEDS", 20)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 8))
    rows = [(i, [float(x) for x in (centres[i % 6] + rng.normal(0, 0.1, 8)) * rng.choice([0.1, 1, 5])], "x") for i in range(300)]
    rows += [(300 + i, rows[0][1], "x") for i in range(8)]  # ties
    rows += [(400, None, "x"), (405, [1.0, None], "x"), (410, [float("nan")] * 8, "x"), (415, [0.0] * 8, "x"), (420, [2.0], "x")]
    out = K.top_k(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 5 == 0).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in out) == _expected(rows, 5)


def test_fewer_rows_than_k_and_none_at_all(spark):
    rows = [(0, [1.0], "x"), (0, [1.0], "x"), (1, [2.0], "x")]
    out = K.top_k(spark.createDataFrame(rows, VECTORS), F.col("vec_id") == 0).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in out) == [(0, 1, 1), (0, 1, 1), (0, 2, 0), (0, 2, 0)]
    assert K.top_k(spark.createDataFrame([], VECTORS), F.lit(True)).collect() == []
