"""What counts as a JSON object, a number, a full period and a time range."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logloom.functions.columns import finite_number, json_object
from logloom.functions.ordered import with_previous
from logloom.operators import filters, statistics


def test_only_one_json_object_counts(spark):
    good = ['{"a": 1}', '\n {"a": "1"} ', "{}"]
    bad = ["{'a': 'b'}", '{"a":1} junk', '{"a": NaN}', '{"a":1},{"a":2}', "[1]", "", None, '{"a":1}]', '{"a":1}] junk', '{"a":1}}', '{"a":1}} junk', '{"a":1},"x":2', '{"a":']
    df = spark.createDataFrame([(t,) for t in good + bad], "t string")
    parsed = [r[0] for r in df.select(json_object("t", "map<string,string>")).collect()]
    assert parsed == [{"a": "1"}, {"a": "1"}, {}] + [None] * len(bad)


def test_only_finite_decimals_are_numbers(spark):
    texts = ["5", " -2.5e3 ", ".5", "+7.", "5f", "12d", "0x1p3", "NaN", "Infinity", "1e999", "", None, "1 2"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(finite_number("t")).collect()] == [5.0, -2500.0, 0.5, 7.0] + [None] * 9


def test_time_range_with_an_offset_keeps_its_partitions(spark):
    rows = [(dt.datetime(2026, 3, 1, 20), dt.date(2026, 3, 1)), (dt.datetime(2026, 3, 2, 20), dt.date(2026, 3, 2))]
    df = spark.createDataFrame(rows, "ts timestamp, date date")
    kept = filters.filter_time_range(df, "2026-03-02T00:30:00+05:00", "2026-03-01T23:00:00-05:00")
    assert kept.count() == 1 and filters.filter_time_range(df, "2026-03-02T02:00:00+05:00").count() == 1


def test_previous_sample_does_not_depend_on_chunks(spark):
    t = dt.datetime(2026, 3, 2)
    later = t + dt.timedelta(minutes=5)
    # the third sample is the first one sent again
    df = spark.createDataFrame([("s", t, 1, 2.0), ("s", t, 2, 1.0), ("s", t, 3, 2.0), ("s", later, 4, 5.0)], "k string, ts timestamp, seq long, value double")
    for minutes in (1, 60):
        out = with_previous(df, ["k"], "ts", "seq", ["value"], minutes * 60_000_000, dedupe_on=["ts", "value"])
        assert out.where(F.col("seq") == 4).first().prev_value == 1.0


def test_delayed_statistic_takes_the_newest_full_period(spark):
    start = dt.datetime(2026, 3, 1)
    samples = [(i, start + dt.timedelta(hours=i), "size", {"namespace": "AWS/S3"}, float(i), None) for i in range(54)]
    metrics = spark.createDataFrame(samples, "seq long, ts timestamp, metric_name string, labels map<string,string>, value double, temporality string")
    spec = [(1, "AWS/S3", "size", None, ["SampleCount"], 3 * 86400, 86400, 0)]
    columns = "spec_id int, namespace string, metric_name string, dimensions array<string>, statistics array<string>, range_s int, period_s int, delay_s int"
    out = statistics.delayed_statistic(metrics, spark.createDataFrame(spec, columns), "2026-03-03 06:00:00").collect()
    assert [r.value for r in out] == [24.0]
