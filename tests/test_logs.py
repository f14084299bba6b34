"""Log parsing rules on small hand-built records, including malformed ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from logloom.operators import logs as L

RECORDS = "record_id long, ts timestamp, body string, attributes map<string,string>, resource map<string,string>"


def _records(spark, rows):
    return spark.createDataFrame(rows, RECORDS)


def admin(body, rid=1, attrs=None):
    return (rid, None, body, attrs, {"k8s.deployment.name": "web-admin"})


def api(body, rid=1, attrs=None):
    return (rid, None, body, attrs, {"k8s.deployment.name": "web-api"})


def test_access_log_gate_and_fields(spark):
    # Made-up access log lines for the test.
    rows = [
        admin('10.1.2.3 - - [06/Mar/2026:02:04:37 +0000] "GET /a?b=1 HTTP/1.1" 200 512 "-" "ua x"', 1),
        admin('2001:db8::1 - - [06/Mar/2026:02:04:37 +0000] "GET / HTTP/1.1" 200 5 "-" "ua"', 2),
        admin('10.1.2.3 - alice [06/Mar/2026:02:04:37 +0000] "GET / HTTP/1.1" 200 5 "-" "ua"', 3),
        admin('10.1.2.3 - - [06/Mar/2026:02:04:37 +0000] "GET / HTTP/1.1" 200 - "-" "ua"', 4),
        api('10.1.2.3 - - [06/Mar/2026:02:04:37 +0000] "GET / HTTP/1.1" 200 5 "-" "ua"', 5),
    ]
    out = {r.record_id: r for r in L.parse_access_logs(_records(spark, rows)).collect()}
    assert set(out) == {1, 2, 3, 4}
    first = out[1]
    assert (first.client_ip, first.method, first.request_uri, first.http_version) == ("10.1.2.3", "GET", "/a?b=1", "1.1")
    assert (first.status, first.bytes, first.user_agent, first.timestamp) == ("200", "512", "ua x", "06/Mar/2026:02:04:37 +0000")
    for rid in (2, 3, 4):
        assert all(v is None for k, v in out[rid].asDict().items() if k != "record_id")


def test_each_part_of_an_access_line_has_its_form(spark):
    # Made-up access log lines for the test: one that counts, and one change each that does not.
    line = '10.1.2.3 - - [06/Mar/2026:02:04:37 +0000] "GET /a"b HTTP/1.0" 200 5 " ref" "ua \\" '
    spaced = '10.1.2.3   -\t- [06/Mar/2026:02:04:37 +0000]  "GET   /a"b  HTTP/1.0"  200 5  " ref"  "ua \\"'
    changes = [
        ("10.1.2.3", "1010.1.2.3"), ("10.1.2.3", "10.1.2"), ("- -", "x -"), ("- -", "- x"), ("06/Mar", "6/Mar"), ("+0000", "UTC"),
        ("GET", "get"), ("/a", "/a /b"), ("HTTP/1.0", "HTTP/10"), ("HTTP/1.0", "1.0"), ("200", "2000"), ("200 5", "200 -"), ('"ua', '"u"a'),
        ("10.1", " 10.1"), ('\\" ', '\\" x'),
    ]
    wrong = [line.replace(a, b, 1) for a, b in changes]
    assert line not in wrong
    out = L.parse_access_logs(_records(spark, [admin(t, i) for i, t in enumerate([line, spaced, *wrong])])).orderBy("record_id").collect()
    want = ("10.1.2.3", "-", "-", "06/Mar/2026:02:04:37 +0000", "GET", '/a"b', "1.0", "200", "5", " ref", "ua \\")
    assert [tuple(r)[1:] for r in out] == [want, want] + [(None,) * 11] * len(wrong)


def test_timed_access_log_optional_tail(spark):
    line = '10.1.2.3 - - [[06/Mar/2026:02:04:37 +0000]] "GET /a HTTP/1.1" 201 7 "-" "ua"'
    rows = [api(line, 1), api(line + " request_time_us=123 request_time_s=0", 2), api(line + " request_time_us=1", 3)]
    out = {r.record_id: r for r in L.parse_timed_access_logs(_records(spark, rows)).collect()}
    assert out[1].status == "201" and out[1].request_time_us is None and out[1].request_time_s is None
    assert (out[2].request_time_us, out[2].request_time_s) == ("123", "0")
    assert out[3].client_ip is None and out[3].request_time_us is None


def test_json_merge_rules(spark):
    rows = [
        api('{"a": "new", "n": null, "num": 1.5, "flag": true, "obj": {"x": [1, 2]}, "a": "last"}', 1, {"a": "old", "n": "kept"}),
        api('{"broken": "json"', 2, {"z": "1"}),
        api("not json", 3, None),
        api('{"k": "v"}', 4, None),
    ]
    out = {r.record_id: r.attributes for r in L.parse_json_logs(_records(spark, rows)).collect()}
    assert out[1]["a"] == "last" and out[1]["n"] == "kept" and out[1]["flag"] == "true"
    assert out[1]["num"] == "1.5" and out[1]["obj"].replace(" ", "") == '{"x":[1,2]}'
    assert out[2] == {"z": "1"}
    assert out[3] is None
    assert out[4] == {"k": "v"}


def test_worker_lines_keep_tracebacks(spark):
    body = "[2026-03-04 16:27:27,724: ERROR/ForkPoolWorker-5] Task failed\nTraceback (most recent call last):\n  File x"
    rows = [(1, None, body, None, {"k8s.deployment.name": "task-worker"}),
            (2, None, "plain text", None, {"k8s.deployment.name": "task-worker"}),
            (3, None, body, None, {"k8s.deployment.name": "web-api"})]
    out = {r.record_id: r for r in L.parse_worker_logs(_records(spark, rows)).collect()}
    assert set(out) == {1, 2}
    assert out[1].levelname == "ERROR" and out[1].worker == "ForkPoolWorker-5"
    assert out[1].message.endswith("File x") and "\n" in out[1].message
    assert out[2].timestamp is None


def test_request_details_are_independent(spark):
    rows = [admin("Request details: time_taken: 12.5ms full_path: '/v1/x?y=1' endpoint: 'a.b'", 1),
            admin("endpoint: 'only.this'", 2)]
    out = {r.record_id: r for r in L.extract_request_details(_records(spark, rows)).collect()}
    assert (out[1].time_taken, out[1].full_path, out[1].endpoint) == (12.5, "/v1/x?y=1", "a.b")
    assert (out[2].time_taken, out[2].full_path, out[2].endpoint) == (None, None, "only.this")


def test_normalize_keeps_rows_and_bodies(spark):
    rows = [
        admin('10.1.2.3 - - [06/Mar/2026:02:04:37 +0000] "GET / HTTP/1.1" 200 5 "-" "ua"', 1),
        api('{"levelname": "INFO", "source": "body"}', 2),
        (3, None, "[2026-03-04 16:27:27,724: INFO/w1] hi", None, {"k8s.deployment.name": "task-worker", "k8s.daemonset.name": "ds"}),
        (4, None, "anything", {"source": "kept"}, None),
        (5, None, "x", None, {"k8s.statefulset.name": "sts", "k8s.deployment.name": "dep"}),
    ]
    df = _records(spark, rows)
    out = {r.record_id: r for r in L.normalize_logs(df).collect()}
    assert len(out) == 5
    assert {r.record_id: r.body for r in df.collect()} == {k: v.body for k, v in out.items()}
    assert out[1].attributes["status"] == "200" and out[1].attributes["source"] == "web-admin"
    assert out[2].attributes["levelname"] == "INFO" and out[2].attributes["source"] == "web-api"
    assert out[3].attributes["levelname"] == "INFO" and out[3].attributes["source"] == "ds"
    assert out[4].attributes == {"source": "kept"}
    assert out[5].attributes["source"] == "sts"


def test_security_priorities(spark):
    rows = [(i, None, "e", {"priority": p, "rule": "r"}, None) for i, p in enumerate([" Warning ", "CRITICAL", "notice", "bogus", "debug"])]
    rows.append((9, None, "e", {"priority": "error"}, None))
    out = {r.record_id: r.priority for r in L.security_events(_records(spark, rows), "warning").collect()}
    assert out == {0: "warning", 1: "critical"}


def test_ipv4_numbers(spark):
    df = spark.createDataFrame([("1.2.3.4",), ("255.255.255.255",), ("256.1.1.1",), ("::1",), ("1.2.3",)], "ip string")
    got = [r[0] for r in df.select(L.ipv4_number(F.col("ip"))).collect()]
    assert got == [16909060, 4294967295, None, None, None]


def test_normalize_agrees_with_each_parser(spark, sf001):
    import os

    records = spark.read.parquet(os.path.join(sf001, "log_records.parquet"))
    normalized = {r.record_id: (r.attributes or {}) for r in L.normalize_logs(records).select("record_id", "attributes").collect()}
    assert len(normalized) == records.count()
    for r in L.parse_access_logs(records).where("client_ip IS NOT NULL").collect():
        got = normalized[r.record_id]
        assert all(got.get(f) == getattr(r, f) for f in L.ACCESS_FIELDS), r.record_id
    for r in L.parse_worker_logs(records).where("levelname IS NOT NULL").collect():
        got = normalized[r.record_id]
        assert all(got.get(f) == getattr(r, f) for f in L.WORKER_FIELDS), r.record_id
    from logloom.functions.columns import map_get

    workload = records.where(
        map_get("resource", "k8s.daemonset.name").isNotNull()
        | map_get("resource", "k8s.statefulset.name").isNotNull()
        | map_get("resource", "k8s.deployment.name").isNotNull()
    )
    for r in L.source_from_workload(workload).collect():
        assert normalized[r.record_id].get("source") == r.source
