"""Request breakdowns, rollouts, worker failures and search on small made-up rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from logloom.operators.failures import group_worker_errors
from logloom.operators.filters import Condition
from logloom.operators.requests import request_time_breakdown, rollout_impact
from logloom.operators.search import search_telemetry

T0 = dt.datetime(2026, 3, 2, 12)
SPANS = (
    "span_id string, trace_id string, parent_span_id string, ts timestamp, service_name string, name string, kind string, "
    "duration_nano long, has_error boolean, attributes map<string,string>, resource map<string,string>"
)
LOGS = "record_id long, ts timestamp, body string, attributes map<string,string>, resource map<string,string>"


def at(seconds):
    return T0 + dt.timedelta(seconds=seconds)


def span(id_, parent, start_ms, ms, name="GET", kind="client", trace="t", service="api", error=False, attributes=None):
    return (id_, trace, parent, at(start_ms / 1000), service, name, kind, int(ms * 1e6), error, attributes or {}, {})


def test_overlapping_nested_and_overhanging_calls(spark):
    rows = [
        span("r", None, 0, 100, kind="server", attributes={"http.route": "/a"}),
        span("c1", "r", 10, 30, "db"), span("c2", "r", 20, 30, "db"), span("c3", "r", 25, 5, "db"),  # 10 to 50
        span("c4", "r", 45, 15, "cache"),  # 45 to 60
        span("c5", "r", 90, 50, "db"), span("c5", "r", 90, 50, "db"),  # sent twice; 90 to 100 counts
        span("c6", "r", -20, 25, "cache"),  # 0 to 5 counts
        span("c7", "r", 300, 5, "late"),
        span("g", "c1", 12, 5, "grandchild"), span("x", "r", 70, 10, "other trace", trace="u"),
        span("q", None, 0, 7, kind="server", attributes={"http.route": "/a"}), span("w", None, 0, 7, kind="consumer"),
        span("n", None, 0, 0, kind="server"),
    ]
    got = {(r.route, r.component): (r.requests, r.time_ms) for r in request_time_breakdown(spark.createDataFrame(rows, SPANS)).collect()}
    assert got == {
        ("/a", "db"): (1, 50.0), ("/a", "cache"): (1, 20.0), ("/a", "late"): (1, 0.0),
        ("/a", None): (2, 35.0 + 7.0),  # covered: 0 to 5, 10 to 60, 90 to 100
        (None, None): (1, 0.0),
    }


def _scaling(i, seconds, name, reason="ScalingReplicaSet"):
    return (i, at(seconds) if seconds is not None else None, "e", {"k8s.event.reason": reason, "k8s.object.name": name}, None)


def test_rollouts_with_common_requests_share_their_work(spark):
    rng = np.random.default_rng(0)
    starts, took = np.sort(rng.integers(0, 7_200_000, 3000)), rng.integers(1, 500, 3000)
    spans = [span(f"r{i}", None, int(s), int(d), error=i % 3 == 0) for i, (s, d) in enumerate(zip(starts, took))]
    logs = [_scaling(i, 2 * i, "api-1") for i in range(3600)]
    out = rollout_impact(spark.createDataFrame(logs, LOGS), spark.createDataFrame(spans, SPANS))
    plan = out._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join Inner") == 1  # events find their service; requests are not paired with rollouts
    rows = out.orderBy("ts").collect()
    assert len(rows) == 3600
    for i in range(0, 3600, 97):
        for side, since in (("before", 2000 * i - 3_600_000), ("after", 2000 * i)):
            seen = (starts >= since) & (starts < since + 3_600_000)
            p95 = np.percentile(took[seen] * 1e6, 95) if seen.any() else None
            got = [rows[i][f"{value}_{side}"] for value in ("requests", "errors", "p95")]
            assert got == [seen.sum(), (np.flatnonzero(seen) % 3 == 0).sum(), pytest.approx(p95)]


def test_requests_around_each_rollout(spark):
    spans = [span(f"a{i}", None, i * 60_000, i + 1, kind="server", error=i % 4 == 0) for i in range(-1, 62)]
    spans += [span("b", None, 0, 5, service="api-admin"), span("c", "a1", 0, 5)]
    logs = [
        _scaling(1, 0, "api-6f"), _scaling(2, 0, "api-77"), _scaling(3, 1800, "api"), _scaling(4, 0, "api-admin-1"),
        _scaling(5, 0, "apis-1"), _scaling(6, None, "api-6f"), _scaling(7, 0, "api-6f", "Pulled"), _scaling(8, 86400, "api-6f"),
        _scaling(9, 60, "API-1"),
    ]
    out = rollout_impact(spark.createDataFrame(logs, LOGS), spark.createDataFrame(spans, SPANS)).collect()
    got = {(r.service_name, r.ts): tuple(r)[2:] for r in out}
    assert len(out) == len(got) == 4
    assert got[("api", at(0))] == (1, 0, 0.0, 60, 15, pytest.approx((1 + 0.95 * 59) * 1e6))
    assert got[("api", at(1800))][:2] == (31, 8) and got[("api", at(1800))][3:5] == (32, 8)
    assert got[("api-admin", at(0))] == (0, 0, None, 1, 0, 5e6)
    assert got[("api", at(86400))] == (0, 0, None, 0, 0, None)


def test_worker_errors_by_place(spark):
    # Made-up tracebacks for the test.
    head = "Traceback (most recent call last):"
    one = f'[x: ERROR/w1] failed\n{head}\n  File "/a.py", line 3, in run\n    go()\n  File "/b.py", line 9, in <module>\n    x\n\nValueError: bad: 1'
    chained = f"{head}\n  File \"/z.py\", line 1, in z\nKeyError: 'k'\n\nDuring handling of the above exception, another exception occurred:\n\n" + one
    pod = {"k8s.deployment.name": "task-worker", "k8s.pod.name": "p1"}
    rows = [
        (1, at(0), one, None, pod), (2, at(0), one, None, pod), (3, at(5), chained.replace("line 9", "line 10"), {}, pod | {"k8s.pod.name": "p2"}),
        (4, None, one.replace("ValueError: bad: 1", "ValueError"), None, {"k8s.deployment.name": "worker"}),
        (5, at(1), f"{head}\nStopped", None, pod), (6, at(1), f"x {head}\nNot: a line of its own", None, pod), (7, at(1), head, None, pod),
        (8, at(1), one, None, {"k8s.deployment.name": "web-api"}),
    ]
    got = {tuple(r)[:3]: tuple(r)[3:] for r in group_worker_errors(spark.createDataFrame(rows, LOGS)).collect()}
    assert got == {
        ("ValueError", "/b.py", "<module>"): (3, 2, at(0), at(5)),
        ("Stopped", None, None): (1, 1, at(1), at(1)),
        (None, None, None): (1, 1, at(1), at(1)),
    }


def test_search_in_logs_and_spans(spark):
    spans = [
        span("s1", None, 0, 200, error=True, attributes={"code": "500", "n": "12"}), span("s1", None, 0, 200, error=True, attributes={"code": "500", "n": "12"}),
        span("s2", None, 0, 200, attributes={"n": "0x20"}), span("s3", None, 0, 200, attributes={"n": "9"}), span("s4", None, 3_600_000, 200, attributes={"n": "99"}),
    ]
    logs = [(1, at(0), "Timeout", {"pod": None}, {"pod": "r"}), (2, at(0), "a timeout of 5s", None, {"pod": "r"}), (3, at(0), "timeout 7", {"pod": "a"}, {"pod": "r"}), (4, None, "timeout 7", None, {"pod": "r"}),
            (5, at(0), "timeout 7", None, None)]
    found = search_telemetry(
        spark.createDataFrame(logs, LOGS), spark.createDataFrame(spans, SPANS),
        [Condition("pod", "exists"), Condition("body", "regex", r"timeout.*\d")], [Condition("n", ">", "10")],
        ["code", "pod", "duration_nano", "body"], "2026-03-02T17:00:00+05:00", "2026-03-02T12:30:00Z",
    )
    assert {(r.signal, r.id): r.fields for r in found.collect()} == {
        ("span", "s1"): {"code": "500", "duration_nano": "200000000"},
        ("log", "2"): {"pod": "r", "body": "a timeout of 5s"},
        ("log", "3"): {"pod": "a", "body": "timeout 7"},
    }
    assert found.count() == 3
