"""Exact percentiles equal brute force, for one group with most rows and for many small ones."""

from __future__ import annotations

import math
import random

import pytest

from logloom.functions.quantiles import exact_percentiles

PS = (0.0, 0.5, 0.95, 0.99, 1.0)
NAMES = ("p0", "p50", "p95", "p99", "p100")


def brute(values, p):
    xs = sorted(values)
    h = (len(xs) - 1) * p
    lo = math.floor(h)
    hi = min(lo + 1, len(xs) - 1)
    return xs[lo] if xs[lo] == xs[hi] else xs[lo] + (h - lo) * (xs[hi] - xs[lo])


def check(spark, rows):
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: tuple(r[1:]) for r in exact_percentiles(df, ["g"], "v", PS, NAMES).collect()}
    groups = {}
    for g, v in rows:
        if v is not None and not math.isnan(v):
            groups.setdefault(g, []).append(v)
    assert got.keys() == groups.keys()
    for g, vals in groups.items():
        assert got[g] == pytest.approx(tuple(brute(vals, p) for p in PS), rel=1e-12), g


def test_hot_group(spark):
    rng = random.Random(11)
    rows = []
    for i in range(20_000):
        g = "hot" if i % 4 else rng.choice(["a", None, "flat"])
        v = 7.0 if g == "flat" else float(rng.randrange(-50_000, 100_000))
        rows.append((g, v))
    check(spark, rows)


def test_many_small_groups_and_odd_values(spark):
    rng = random.Random(12)
    rows = [(f"g{rng.randrange(3000)}", rng.choice([0.0, -0.0, rng.gauss(0, 1), rng.gauss(0, 1e-200), rng.gauss(0, 1e200)])) for _ in range(9000)]
    rows += [("one", 3.0), ("two", 1.0), ("two", 2.0), ("two", float("nan")), ("two", None), ("none", None)]
    rows += [("inf", float("inf")), ("inf", float("inf")), ("tiny", 5e-324), ("tiny", -5e-324), ("huge", 1.7e308), ("huge", 1.6e308)]
    check(spark, rows)


def test_building_the_query_starts_no_job(spark):
    df = spark.range(1000).selectExpr("id % 3 AS g", "id AS v")
    spark.sparkContext.setJobGroup("plan-only", "building a percentile query")
    try:
        exact_percentiles(df, ["g"], "v", [0.5], ["p50"])
        assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("plan-only")) == 0
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
