"""Generic fields, filters, raw file reading and fan-out storage."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from logloom.operators import filters as FL
from logloom.sinks.telemetry import write_telemetry
from logloom.sources.files import LogInput, read_log_files

SPANS = "ts timestamp, service_name string, duration_nano long, has_error boolean, attributes map<string,string>, resource map<string,string>"
T0 = dt.datetime(2026, 3, 2, 12, 0, 0)


@pytest.fixture
def spans(spark):
    rows = [
        (T0, "web-api", 2_000_000_000, False, {"http.route": "/a", "http.status_code": "500"}, {"k8s.pod.name": "p1"}),
        (T0, "web-api", 5, True, {"http.route": "/b", "k8s.pod.name": "attr-wins"}, {"k8s.pod.name": "p2"}),
        (T0 + dt.timedelta(days=1), "web-admin", 10, False, {}, {}),
    ]
    return spark.createDataFrame(rows, SPANS)


def test_fields_resolve_columns_then_maps(spans):
    out = FL.select_fields(spans, {"d": "durationNano", "svc": "service.name", "pod": "k8s.pod.name",
                                   "code": FL.Field("http.status_code", "attributes", "int"),
                                   "rpod": FL.Field("k8s.pod.name", "resource")}).collect()
    assert [(r.d, r.svc, r.pod, r.code, r.rpod) for r in out] == [
        (2_000_000_000, "web-api", "p1", 500, "p1"),
        (5, "web-api", "attr-wins", None, "p2"),
        (10, "web-admin", None, None, None),
    ]


def test_compare_with_text_bounds_and_booleans(spans):
    slow = FL.filter_compare(spans, [FL.Condition("service.name", "=", "web-api"), FL.Condition("durationNano", ">", "1000000000")])
    assert slow.count() == 1
    errors = FL.filter_compare(spans, [FL.Condition("hasError", "=", True)])
    assert errors.count() == 1
    assert FL.filter_compare(spans, [FL.Condition("http.route", "regex", "^/[ab]$")]).count() == 2
    assert FL.filter_compare(spans, [FL.Condition("http.status_code", "exists")]).count() == 1
    assert FL.filter_time_range(spans, "2026-03-02T00:00:00", "2026-03-03T00:00:00").count() == 2


def test_series_collapse_to_one_value(spark):
    series = spark.createDataFrame([("a", 1.0), ("a", 4.0), (None, 2.0), (None, 2.0)], "g string, value double")
    assert {r.g: r.value for r in FL.reduce_series(series, ["g"]).collect()} == {"a": 5.0, None: 4.0}
    assert {r.g: r.value for r in FL.reduce_series(series, ["g"], "avg").collect()} == {"a": 2.5, None: 2.0}


def test_scope_and_tags(spark):
    m = spark.createDataFrame([({"k8s.cluster.name": "prod-1"},), ({"k8s.cluster.name": "dev"},), (None,)], "labels map<string,string>")
    assert FL.filter_scope(m, {"k8s.cluster.name": ["prod-1", "dev"], "k8s.node.name": None}).count() == 2
    t = spark.createDataFrame([("dataplane.systemd.journal",), ("dataplane.other",), ("host.x",)], "tag string")
    assert FL.filter_compare(t, [FL.Condition("tag", "glob", "dataplane.systemd.*")]).count() == 1


def test_log_files_are_numbered_across_blocks(spark, tmp_path):
    # Made-up log files for the test.
    files = {
        "h1/var/log/app/a+b %.log": "\n".join(f"line {i} " + "\u00e9" * (i % 7) for i in range(500)) + "\n",
        "h1/var/log/app/b.log": "\r\n\n two \rstill two\n\nlast",
        "h2/var/log/app/b.log": "other host\n\n",
        "h2/var/log/app/skip-1.log": "no\n", "h2/var/log/app/Skip-1.log": "yes\n", "h2/var/log/app/x.log.1": "no\n",
        "h2/var/log/app/deep/x.log": "no\n", "h2/var/log/app/empty.log": "", "h1/var/log/host": "short\n" + "\u00e9" * 6 + "\nend",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(text.encode())
    inputs = [LogInput("/var/log/app/*.log", "app.*", exclude=["skip-*"]), LogInput("/var/log/host", "host", max_line_bytes=11), LogInput("/none", "x")]
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        rows = read_log_files(spark, str(tmp_path), inputs).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    want = {("h1", "/var/log/host", 1): "short", ("h1", "/var/log/host", 3): "end"}
    for name in ("h1/var/log/app/a+b %.log", "h1/var/log/app/b.log", "h2/var/log/app/b.log", "h2/var/log/app/Skip-1.log"):
        lines = files[name].split("\n")
        lines = lines if lines[-1] else lines[:-1]
        want |= {(name[:2], name[2:], i + 1): line for i, line in enumerate(lines)}
    assert {(r.host, r.path, r.line_no): r.line for r in rows} == want and len(rows) == len(want)
    assert {r.tag for r in rows if r.path.endswith("b.log")} == {"app.var.log.app.b.log"}
    assert read_log_files(spark, str(tmp_path), inputs[2:]).count() == 0


def test_fan_out_writes_same_rows(spark, spans, tmp_path):
    paths = [str(tmp_path / "one"), str(tmp_path / "two")]
    write_telemetry(spark, spans, paths)
    for p in paths:
        assert sorted(r.date for r in spark.read.parquet(p).select("date").distinct().collect()) == [dt.date(2026, 3, 2), dt.date(2026, 3, 3)]
        assert spark.read.parquet(p).count() == 3


def test_global_rank_across_partitions(spark):
    import random

    from pyspark.sql import functions as F

    from logloom.functions.ordered import global_rank

    rng = random.Random(2)
    rows = [(rng.randrange(50), rng.randrange(1000), f"k{i}") for i in range(20_000)]
    df = spark.createDataFrame(rows, "a int, b int, k string").repartition(7)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r.k: r.rank for r in global_rank(df, [F.desc("a"), F.asc("b"), F.asc("k")]).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    want = {r[2]: i + 1 for i, r in enumerate(sorted(rows, key=lambda r: (-r[0], r[1], r[2])))}
    assert got == want


def test_merge_by_key_actions(spark):
    from logloom.operators.inventory import merge_by_key

    current = spark.createDataFrame([("a", "1"), ("b", "2")], "k string, v string")
    incoming = spark.createDataFrame([("b", "20"), ("c", "30"), (None, "x"), ("", "y")], "k string, v string")
    merged, rejected = merge_by_key(current, incoming, "k")
    assert {(r.k, r.v, r.action) for r in merged.collect()} == {("a", "1", "kept"), ("b", "20", "replaced"), ("c", "30", "inserted")}
    assert sorted(r.v for r in rejected.collect()) == ["x", "y"]


def test_read_log_groups_by_name(spark):
    from logloom.operators.cloud import read_log_groups

    logs = spark.createDataFrame(
        [(1, None, "a", {"aws.cloudwatch.log_group_name": "/g/one"}, None), (2, None, "b", None, {"cloudwatch.log.group.name": "/g/two"}),
         (3, None, "c", None, None)],
        "record_id long, ts timestamp, body string, attributes map<string,string>, resource map<string,string>",
    )
    assert sorted(r.record_id for r in read_log_groups(logs, names=["/g/two", "/g/none"]).collect()) == [2]
    assert sorted(r.record_id for r in read_log_groups(logs, prefix="/g/", limit=1).collect()) == [1]
