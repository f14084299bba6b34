"""Streams equal batch: input arrives as several files over several finished runs, each of
which resumes from the checkpoints of the one before."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pandas as pd
import pyarrow.parquet as pq
import pytest
from logloom.operators import metrics as M
from logloom.operators.events import event_count_over_time
from logloom.streaming import metrics as SM
from logloom.streaming.events import EventCounts
from tests.oracle import diff, spark_rows


def _split(src: str, dest: str, sort_by: list[str], parts: int) -> list[str]:
    """Sort a table and cut it into `parts` files, returned in order (not yet in `dest`)."""
    table = pq.read_table(src).sort_by([(c, "ascending") for c in sort_by])
    n = table.num_rows
    os.makedirs(dest, exist_ok=True)
    staged = []
    for i in range(parts):
        path = os.path.join(os.path.dirname(dest), f"stage-{os.path.basename(dest)}-{i}.parquet")
        pq.write_table(table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts), path)
        staged.append(path)
    return staged


def _arrive(staged: str, dest: str) -> None:
    os.link(staged, os.path.join(dest, os.path.basename(staged)))


@pytest.fixture
def fresh_output(spark, tmp_path):
    spark.conf.set("logloom.output.dir", str(tmp_path / "out"))
    yield
    spark.conf.unset("logloom.output.dir")


def _in_three_runs(spark, data_dir, tmp_path, table: str, sort_by: list[str], run):
    """What the third of three finished runs returns, two new files before each."""
    inp = str(tmp_path / table)
    staged = _split(os.path.join(data_dir, "sf0.01", f"{table}.parquet"), inp, sort_by, 6)
    for i in range(0, 6, 2):
        for f in staged[i : i + 2]:
            _arrive(f, inp)
        got = run(inp)
    return got


def test_counter_rate_stream_resumes(spark, data_dir, tmp_path, fresh_output):
    got = _in_three_runs(
        spark, data_dir, tmp_path, "metric_samples", ["ts", "seq"], lambda p: SM.stream_counter_rate(spark, p, files_per_batch=1)
    )
    want = M.counter_rate(spark.read.parquet(os.path.join(data_dir, "sf0.01", "metric_samples.parquet")))
    assert not diff(spark_rows(got), spark_rows(want))


def test_trailing_rate_stream_resumes(spark, data_dir, tmp_path, fresh_output):
    got = _in_three_runs(
        spark, data_dir, tmp_path, "metric_samples", ["ts", "seq"], lambda p: SM.stream_trailing_rate(spark, p, files_per_batch=1)
    )
    want = M.trailing_rate(spark.read.parquet(os.path.join(data_dir, "sf0.01", "metric_samples.parquet")), zero_fill=False)
    assert not diff(spark_rows(got), spark_rows(want))


@pytest.mark.parametrize(
    "stream, batch", [(SM.stream_counter_rate, M.counter_rate), (SM.stream_trailing_rate, lambda df: M.trailing_rate(df, zero_fill=False))]
)
def test_rates_count_samples_that_come_late(spark, data_dir, tmp_path, fresh_output, stream, batch):
    inp = str(tmp_path / "samples")
    staged = _split(os.path.join(data_dir, "sf0.01", "metric_samples.parquet"), inp, ["ts", "seq"], 4)
    for i in (1, 0, 3, 2):
        _arrive(staged[i], inp)
        if i != 1:
            got = stream(spark, inp, files_per_batch=1)
    assert not diff(spark_rows(got), spark_rows(batch(spark.read.parquet(inp))))


def test_rollup_stream_resumes(spark, data_dir, tmp_path, fresh_output):
    got = _in_three_runs(spark, data_dir, tmp_path, "metric_samples", ["ts", "seq"], lambda p: SM.stream_rollup(spark, p, files_per_batch=1))
    want = M.gauge_space_aggregate(spark.read.parquet(os.path.join(data_dir, "sf0.01", "metric_samples.parquet")))
    assert not diff(spark_rows(got), spark_rows(want))


def _write_lines(spark, path: str, file: str, first_seq: int, lines: list[tuple[str, str]]) -> None:
    """Made-up log lines (time of day, text) of one file."""
    rows = [(file, first_seq + i, "application.x", f"2026-03-02T{t}Z stdout F {text}") for i, (t, text) in enumerate(lines)]
    spark.createDataFrame(rows, "source_id string, seq long, tag string, line string").coalesce(1).write.mode("append").parquet(path)


def _bodies(records) -> list[tuple]:
    return sorted((r["source_id"], r["seq"], r["line_count"], r["body"]) for r in records.collect())


def test_delta_sample_sent_again_later_counts_once(spark, tmp_path, fresh_output):
    inp = str(tmp_path / "samples")
    schema = "seq long, ts timestamp, metric_name string, labels map<string,string>, value double, temporality string"
    for seq in (1, 2):
        row = (seq, dt.datetime(2026, 3, 2, 10), "web_requests_total", {"a": "b"}, 6.0, "delta")
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(inp)
        assert [r["rate"] for r in SM.stream_counter_rate(spark, inp).collect()] == [0.1]


def test_event_counts_at_an_interval(spark, data_dir, tmp_path, fresh_output):
    source = os.path.join(data_dir, "sf0.001", "log_records.parquet")
    inp = str(tmp_path / "log_records")
    staged = _split(source, inp, ["observed_ts"], 2)
    _arrive(staged[0], inp)
    counts = EventCounts(spark, inp, filter_value=None)
    query = counts.start(every="200 milliseconds")
    try:
        query.processAllAvailable()
        _arrive(staged[1], inp)
        query.processAllAvailable()
    finally:
        query.stop()
    assert diff(spark_rows(counts.read()), spark_rows(event_count_over_time(spark.read.parquet(source), filter_value=None))) == []
