"""Span percentiles: exact interpolation, sketch accuracy, top-k ranking."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from logloom.operators import traces as T

SPANS = (
    "span_id string, trace_id string, parent_span_id string, ts timestamp, service_name string, name string, "
    "kind string, duration_nano long, has_error boolean, attributes map<string,string>, resource map<string,string>"
)
T0 = dt.datetime(2026, 3, 2, 1, 0, 0)


def span(i, route, dur, svc="web-api", err=False, ts=T0):
    attrs = {} if route is None else {"http.route": route}
    return (f"s{i}", "t", None, ts, svc, "GET", "server", dur, err, attrs, {})


def test_exact_percentiles_interpolate(spark):
    rows = [span(i, "/a", d) for i, d in enumerate([100, 200, 300, 400])]
    rows.append(rows[0])  # an exporter retry: the same span twice
    out = T.route_percentiles(spark.createDataFrame(rows, SPANS), "web-api", 86400).collect()
    assert len(out) == 1
    assert (out[0].p50, out[0].p95) == (pytest.approx(250.0), pytest.approx(385.0))


def test_top_routes_by_mean_p95_with_null_route(spark):
    rows = []
    for r, base in [("/slow", 1000), ("/fast", 10), (None, 500), ("/mid", 500)]:
        rows += [span(f"{r}{i}", r, base + i) for i in range(5)]
    df = spark.createDataFrame(rows, SPANS)
    top = T.latency_percentiles(df, "web-api", 86400, 3).collect()
    assert sorted((r.route or "~") for r in top) == ["/mid", "/slow", "~"]


def test_approx_percentiles_rank_within_one_percent(spark):
    rng = random.Random(3)
    durations = [rng.randrange(1, 10_000_000) for _ in range(5000)]
    rows = [span(i, "/r", d) for i, d in enumerate(durations)]
    out = T.approx_latency_percentiles(spark.createDataFrame(rows, SPANS), "web-api", 86400).collect()[0]
    ordered = sorted(durations)
    n = len(ordered)
    for p, value in ((0.5, out.p50), (0.95, out.p95), (0.99, out.p99)):
        assert value in set(durations)
        lo, hi = ordered.index(value), n - 1 - ordered[::-1].index(value)
        assert min(abs(lo - p * n), abs(hi - p * n)) <= 0.01 * n


def test_list_spans_ignores_copies(spark):
    rows = [span(i, "/a", 5, ts=T0 + dt.timedelta(seconds=i)) for i in range(10)]
    rows += rows[-3:]
    out = T.list_spans(spark.createDataFrame(rows, SPANS), "web-api", limit=5).collect()
    assert [r.span_id for r in out] == ["s9", "s8", "s7", "s6", "s5"]
