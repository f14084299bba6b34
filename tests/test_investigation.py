"""Small hand-built tables for questions about logs, failures, alerts and capacity."""

from __future__ import annotations

import datetime as dt

import pytest

from logloom.operators.alerts import AlertRule, replay_alert_rules
from logloom.operators.capacity import recommend_pod_resources
from logloom.operators.context import rank_log_patterns, show_log_context
from logloom.operators.origins import find_failure_origins
from logloom.operators.panels import RATE, Panel, PanelQuery, custom_dashboard
from logloom.sinks.rollups import condense, store_rollups

LOGS = "record_id long, ts timestamp, source_id string, seq long, body string, attributes map<string,string>, resource map<string,string>"
SAMPLES = "seq long, ts timestamp, metric_name string, labels map<string,string>, value double, temporality string"
SPANS = (
    "span_id string, parent_span_id string, has_error boolean, name string, trace_id string, "
    "service_name string, ts timestamp, attributes map<string,string>"
)
START = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def _at(seconds: float) -> dt.datetime:
    return START + dt.timedelta(seconds=seconds)


def _seconds(ts: dt.datetime) -> float:
    return (ts.replace(tzinfo=dt.timezone.utc) - START).total_seconds()


def _logs(spark, rows):
    """Made-up records from (record_id, source_id, seq, body)."""
    return spark.createDataFrame([(i, START, f, seq, body, {"a": "1"}, None) for i, f, seq, body in rows], LOGS)


def _samples(spark, rows):
    """Made-up samples from (second, metric, labels, value[, temporality])."""
    return spark.createDataFrame([(i, _at(r[0]), *r[1:4], r[4] if len(r) > 4 else None) for i, r in enumerate(rows)], SAMPLES)


def test_context_stays_in_its_file_and_takes_the_text_literally(spark):
    rows = [(i, "a", i, "x") for i in range(10)] + [(20 + i, "b", i, "x") for i in range(3)]
    rows[4], rows[6] = (4, "a", 4, "50% (.*) off"), (6, "a", 6, "so 50% (.*) off")
    rows[9] = (9, "a", 9, "50% and more off")
    rows[10] = (20, "b", 0, "50% (.*) off")
    rows += [(30, "a", 5, "x"), (31, "a", 5, "y")]  # a copy of record 5, and another record at its place
    got = show_log_context(_logs(spark, rows), "50% (.*)", 1).collect()
    assert {r["record_id"]: r["distance"] for r in got} == {3: 1, 4: 0, 5: 1, 31: 1, 6: 0, 7: 1, 20: 0, 21: 1}
    assert len(got) == 8
    assert show_log_context(_logs(spark, rows), "absent").collect() == []


def test_patterns_replace_whole_words_with_digits(spark):
    bodies = ["GET /v1/jobs/77 took 3.5s", "GET /v2/jobs/x8y took 12.25s", "", "é1 Ab\n c", "é1 Ab\n c"]
    got = rank_log_patterns(_logs(spark, [(i, "a", i, b) for i, b in enumerate(bodies)])).collect()
    assert {r["pattern"]: (r["records"], r["bytes"]) for r in got} == {"GET /*/jobs/* took *.*": (2, 53), "": (1, 0), "é* Ab\n c": (2, 18)}
    assert sum(r["share"] for r in got) == pytest.approx(1)
    assert [r["share"] for r in rank_log_patterns(_logs(spark, [(1, "a", 1, "")])).collect()] == [None]
    assert rank_log_patterns(_logs(spark, [])).collect() == []


def test_a_pattern_of_a_very_long_word_is_found(spark):
    body = "x" * 200_000
    got = rank_log_patterns(_logs(spark, [(1, "a", 1, body), (2, "a", 2, body + "1")])).collect()
    assert sorted(r["pattern"] for r in got) == ["*", body]


def _spans(spark, rows):
    """Made-up spans from (span_id, parent_span_id, has_error) of one trace."""
    return spark.createDataFrame([(*r, f"call {r[0]}", "t", "s", START, {"http.route": f"/{r[0]}"}) for r in rows], SPANS)


def test_origins_are_followed_to_their_request(spark):
    deep = [("root", None, True)] + [(f"d{i}", f"d{i - 1}" if i else "root", i == 20) for i in range(21)]
    rest = [
        ("caller", "root", True), ("callee", "caller", True), ("callee", "caller", True),  # fails through its call, which came twice
        ("lost", "unknown", True),  # its caller was never stored
        ("c1", "c2", True), ("c2", "c3", False), ("c3", "c1", False),  # a circle
        ("self", "self", True),
        ("fine", None, False),
    ]
    got = {r["origin_name"]: (r["route"], r["failures"], r["requests"]) for r in find_failure_origins(_spans(spark, deep + rest)).collect()}
    assert got == {
        "call d20": ("/root", 1, 1),
        "call callee": ("/root", 1, 1),
        "call lost": ("/lost", 1, 1),
        "call c1": (None, 1, 0),
        "call self": (None, 1, 0),
    }


def test_no_failures_have_no_origins(spark):
    assert find_failure_origins(_spans(spark, [("a", None, False)])).collect() == []


def test_alerts_hold_over_adjacent_buckets_only(spark):
    values = [5, 11, 12, 10, 11, None, 11, 30]  # one value a bucket; None: no sample
    rows = [(300 * i, "m", {"pod": "p"}, float(v)) for i, v in enumerate(values) if v is not None]
    rows += [(300, "m", {}, -1.0), (600, "m", {}, float("nan"))]
    rules = [AlertRule("high", "m", "pod", "above", 10, 2), AlertRule("low", "m", "pod", "below", 0)]
    got = sorted(replay_alert_rules(_samples(spark, rows), rules).collect())
    found = [(r["rule"], r["target"], *(_seconds(r[c]) / 300 for c in ("started", "fired", "ended")), r["worst"]) for r in got]
    assert found == [("high", "p", 1, 3, 3, 12.0), ("high", "p", 6, 8, 8, 30.0), ("low", None, 1, 2, 2, -1.0)]


def test_alert_rules_are_checked():
    with pytest.raises(ValueError):
        AlertRule("x", "m", "pod", "over", 1)


def test_requests_follow_use_across_resets(spark):
    pod = {"k8s.namespace.name": "n", "k8s.deployment.name": "d", "k8s.pod.name": "p"}
    cpu = [(0, 100.0), (10, 110.0), (20, 5.0), (20, 6.0), (30, 26.0)]  # cores: 1, then 0.5 after a reset, none, 2
    rows = [(t, "k8s.pod.cpu.time", pod, v, "delta") for t, v in cpu]
    rows += [(t, "k8s.pod.memory.working_set", pod, v) for t, v in [(0, 1.0), (5, 3.0), (86400, 5.0)]]
    rows += [(0, "k8s.pod.memory.working_set", {}, float("nan")), (0, "k8s.pod.cpu.time", {"k8s.daemonset.name": "x"}, 1.0)]
    got = {r["workload"]: r for r in recommend_pod_resources(_samples(spark, rows)).collect()}
    assert set(got) == {"d", "x"}
    assert got["d"]["pods"] == 1 and got["x"]["pods"] == 0 and got["x"]["cpu_target"] is None
    assert [got["d"][c] for c in ("cpu_lower", "cpu_target", "memory_lower", "memory_upper")] == pytest.approx([1.0, 1.8, 4.0, 4.9])


def test_panels_need_every_query_and_survive_division_by_zero(spark):
    rows = [(0, "a", {"g": "1"}, 6.0), (1, "a", {"g": "1", "i": "2"}, 2.0), (0, "b", {"g": "1"}, 4.0), (0, "a", {"g": "2"}, 1.0)]
    rows += [(0, "a", {}, 1.0), (0, "b", {}, 0.0), (0, "n", {}, 1.0), (50, "n", {}, 26.0)]
    both = {"A": PanelQuery("a"), "B": PanelQuery("b")}
    panels = [
        Panel("ratio", ["g"], both, "(A - 2) * 10 / B"),
        Panel("mean", [], {"A": PanelQuery("a", across="mean", where={"g": "1"})}),
        Panel("rate", [], {"A": PanelQuery("n", RATE)}),
    ]
    got = sorted((r["panel"], str(r["groups"]), r["value"]) for r in custom_dashboard(_samples(spark, rows), panels).collect())
    assert got == [("mean", "{}", 4.0), ("rate", "{}", 0.5), ("ratio", "{'g': '1'}", 15.0), ("ratio", "{'g': None}", None)]


@pytest.mark.parametrize("formula", ["A**2", "C", "f(A)", "'x'"])
def test_formulas_hold_nothing_else(spark, formula):
    with pytest.raises(ValueError):
        custom_dashboard(_samples(spark, []), [Panel("p", [], {"A": PanelQuery("a")}, formula)])


def test_rollups_agree_between_resolutions_and_reruns(spark, tmp_path):
    rows = [(0, "c", {}, 10.0), (299, "c", {}, 15.0), (299, "c", {}, 15.0), (300, "c", {}, 4.0), (4000, "c", {}, 5.0)]
    rows += [(10, "c", {}, 7.0, "delta"), (20, "c", {}, float("nan"))]
    for _ in range(2):
        stored = store_rollups(spark, _samples(spark, rows), str(tmp_path / "rollups"))
        got = sorted((r["resolution"], r["is_delta"], _seconds(r["bucket"]), r["last"], r["sum"], r["count"], r["increase"]) for r in stored.collect())
        assert got == [
            (300, False, 0, 15.0, 25.0, 2, 5.0), (300, False, 300, 4.0, 4.0, 1, 4.0), (300, False, 3900, 5.0, 5.0, 1, 1.0), (300, True, 0, 7.0, 7.0, 1, 7.0),
            (1800, False, 0, 4.0, 29.0, 3, 9.0), (1800, False, 3600, 5.0, 5.0, 1, 1.0), (1800, True, 0, 7.0, 7.0, 1, 7.0),
        ]
    with pytest.raises(ValueError):
        store_rollups(spark, _samples(spark, rows), str(tmp_path / "other"), (300, 1000))


def test_samples_are_dealt_out_before_they_are_sorted(spark, capsys):
    rows = [(i * 60, "c", {"pod": f"p{i % 3}"}, float(i % 7)) for i in range(50)]
    capsys.readouterr()
    condense(_samples(spark, rows), 300).explain()
    plan = capsys.readouterr().out
    where_read = plan[plan.rindex("Exchange hashpartitioning") :]
    assert "Aggregate" not in where_read and "Sort " not in where_read
