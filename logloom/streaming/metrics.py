"""Streaming metric rollups and counter rates.

* `stream_rollup`: gauge means per series and one-minute window, then summed across
  series by a label; chained append-mode aggregations behind a watermark (distinct
  points, series means, then the sum across series).  Closed buckets go to a table; the
  buckets still open after a run are computed from the samples after the last closed one.
* Counter rates need each series' previous sample, which `lag` cannot give on a stream.
  A per-series state (`applyInPandasWithState`) keeps the last sample across
  micro-batches and appends one row per consecutive pair (increase and elapsed seconds) to
  a pairs table.  Rates per bucket (`stream_counter_rate`) and over a trailing range
  (`stream_trailing_rate`) are sums over that table.

Per-series state is one sample, so state size grows with the number of series, not with
the data.  A sample that comes after a later one of its series, however late, is stored as
such, and on reading the samples of that series are paired anew.  So the rates do not depend
on how the input is cut into files and batches.  Series need not keep pace with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from logloom.functions.columns import MICROS, bucket_start, map_get, series_labels
from logloom.operators.metrics import SERIES, counter_pairs, gauge_space_aggregate, rates_at_steps
from logloom.operators.series import null_safe_join
from logloom.streaming.runner import FILES_PER_BATCH, WATERMARK, StreamJob, read_sink, start, table_stream

PAIR_SCHEMA = (
    "metric_name string, series string, category string, kind string, "
    "ts_us long, seq long, prev_us long, delta double, elapsed double, value double"
)
PAIR_STATE = "last_us long, last_seq long, last_value double"


def _sample_rows(samples: DataFrame, metric: str, label: str | None) -> DataFrame:
    """Samples of `metric` with a string series key (labels sorted), ready for state."""
    category = map_get("labels", label) if label else F.lit(None).cast("string")
    return samples.where((F.col("metric_name") == metric) & ~F.isnan("value")).select(
        "metric_name",
        F.to_json(series_labels("labels")).alias("series"),
        category.alias("category"),
        F.unix_micros("ts").alias("ts_us"),
        "seq",
        "value",
        "temporality",
    )


def _pair_function():
    """State function: consecutive pairs of one series across micro-batches.  Samples of delta
    temporality are passed on as they are."""

    def pairs(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        metric_name, series, category = key
        rows = pd.concat(list(batches), ignore_index=True).sort_values(["ts_us", "seq"], kind="stable")
        out = [("seen", int(rows["ts_us"].max()), 0, None, None, None, None)]
        deltas = rows[rows["temporality"] == "delta"].drop_duplicates(["ts_us", "value"])
        for r in deltas.itertuples(index=False):
            out.append(("delta", r.ts_us, r.seq, None, None, None, float(r.value)))
        rows = rows[rows["temporality"] != "delta"].drop_duplicates(["ts_us", "value"])
        before = last = state.get if state.exists else None
        for r in rows.itertuples(index=False):
            if before is not None and r.ts_us <= before[0]:
                sent_again = r.ts_us == before[0] and r.value == before[2] and r.seq >= before[1]
                if not sent_again:
                    out.append(("late", r.ts_us, r.seq, None, None, None, float(r.value)))
                continue
            if last is None:
                out.append(("first", r.ts_us, r.seq, None, None, None, float(r.value)))
            else:
                prev_us, _, prev_value = last
                delta = r.value if r.value < prev_value else r.value - prev_value
                out.append(("pair", r.ts_us, r.seq, prev_us, float(delta), (r.ts_us - prev_us) / MICROS, float(r.value)))
            last = (int(r.ts_us), int(r.seq), float(r.value))
        if last is not None:
            state.update(last)
        frame = pd.DataFrame(out, columns=["kind", "ts_us", "seq", "prev_us", "delta", "elapsed", "value"])
        frame.insert(0, "category", category)
        frame.insert(0, "series", series)
        frame.insert(0, "metric_name", metric_name)
        yield frame

    return pairs


def _pairs(
    spark: SparkSession, samples_path: str, name: str, metric: str, label: str | None, files_per_batch: int
) -> DataFrame:
    """Bring the pairs table up to date with the samples and return it: each series' first
    sample, pairs of consecutive ones, late samples, samples of delta temporality and the
    time up to which each series was seen."""
    job = StreamJob(spark, name, samples_path)
    rows = _sample_rows(table_stream(spark, samples_path, files_per_batch), metric, label)
    pairs = rows.groupBy("metric_name", "series", "category").applyInPandasWithState(
        _pair_function(), PAIR_SCHEMA, PAIR_STATE, "append", GroupStateTimeout.NoTimeout
    )
    start(pairs, job.path("sample_pairs"), job.checkpoint("sample_pairs")).awaitTermination()
    return read_sink(spark, job.path("sample_pairs"), PAIR_SCHEMA)


def _consecutive(stored: DataFrame, step_s: int) -> DataFrame:
    """All pairs of consecutive samples: as stored, but made anew for series with late samples."""
    keys = [*SERIES, "category"]
    columns = [*keys, "ts_us", "prev_us", "delta", "elapsed"]
    pairs = stored.where("kind = 'pair'").select(*columns)
    late = stored.where("kind = 'late'").select(*keys).distinct()
    if late.isEmpty():
        return pairs
    samples = stored.where("kind in ('first', 'pair', 'late')").select(*keys, F.timestamp_micros("ts_us").alias("ts"), "seq", "value")
    anew = counter_pairs(null_safe_join(samples, late, keys, "left_semi"), step_s, ["category"], cumulative_only=False)
    anew = anew.withColumns({"ts_us": F.unix_micros("ts"), "prev_us": F.unix_micros("prev_ts")})
    return null_safe_join(pairs, late, keys, "left_anti").unionByName(anew.select(*columns))


def _increases(stored: DataFrame) -> DataFrame:
    """Samples of delta temporality; one sent again in a later batch is stored twice."""
    return stored.where("kind = 'delta'").select("metric_name", "series", "category", "ts_us", "value").distinct()


def stream_counter_rate(
    spark: SparkSession, samples_path: str, metric: str = "web_requests_total", step_s: int = 60, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Per-second increase of every series of `metric` per bucket, as a resumable stream.

    Processes what the table holds now; later runs go on where this one ended."""
    pairs = _pairs(spark, samples_path, f"counter_rate-{metric}", metric, None, files_per_batch)
    keys = ["metric_name", "series", bucket_start(F.timestamp_micros("ts_us"), step_s).alias("bucket")]
    increase, elapsed = F.sum("delta"), F.sum("elapsed")
    counted = _consecutive(pairs, step_s).groupBy(*keys).agg((increase / F.nullif(elapsed, F.lit(0.0))).alias("rate"))
    sent = _increases(pairs)
    rates = counted.where("rate is not null").unionByName(sent.groupBy(*keys).agg((F.sum("value") / F.lit(float(step_s))).alias("rate")))
    labels = F.map_from_entries(F.from_json("series", "array<struct<key:string,value:string>>"))
    return rates.select("metric_name", labels.alias("labels"), "bucket", "rate")


def stream_trailing_rate(
    spark: SparkSession,
    samples_path: str,
    metric: str = "task_failures_total",
    range_s: int = 300,
    step_s: int = 60,
    label: str = "error_category",
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Rate over a trailing range at each step, summed by `label`, as a resumable stream.

    Steps after the first one following the latest sample are not reported."""
    stored = _pairs(spark, samples_path, f"trailing_rate-{metric}-{label}", metric, label, files_per_batch)
    latest = stored.where("kind = 'seen'").agg(F.max("ts_us")).first()[0] or 0
    rates = rates_at_steps(_consecutive(stored, step_s), _increases(stored), SERIES, range_s, step_s)
    rates = rates.where(F.col("t_us") <= latest - latest % (step_s * MICROS) + step_s * MICROS)
    return rates.select(F.timestamp_micros("t_us").alias("t"), F.col("category").alias("error_category"), "value")


ROLLUP_SCHEMA = "bucket timestamp, group_value string, value double"


def stream_rollup(
    spark: SparkSession,
    samples_path: str,
    metric: str = "web_worker_inflight_requests",
    step_s: int = 60,
    label: str = "worker_pid",
    how: str = "sum",
    finish: bool = True,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """One-minute gauge rollups as a resumable stream: each series' mean per window (each
    distinct time and value once), then summed (or averaged) across series by `label`.

    Samples more than ten minutes behind the newest one may be left out.  Returns the
    closed buckets, with `finish` also those still open; later runs go on where this one
    ended."""
    job = StreamJob(spark, f"rollup-{metric}-{step_s}-{label}-{how}", samples_path)
    samples = table_stream(spark, samples_path, files_per_batch).withWatermark("ts", WATERMARK)
    rows = samples.where((F.col("metric_name") == metric) & ~F.isnan("value")).select(
        "ts", F.to_json(series_labels("labels")).alias("series"), map_get("labels", label).alias("group_value"), "value"
    )
    # Each distinct (time, value) of a series once, then the series mean: two chained
    # aggregations whose state is bounded per key, not a collected set per window.
    window = F.window("ts", f"{step_s} seconds").alias("w")
    points = rows.groupBy(window, "series", "group_value", F.unix_micros("ts").alias("_t"), "value").agg(F.count(F.lit(1)).alias("_copies"))
    per_series = points.groupBy("w", "series", "group_value").agg(F.avg("value").alias("v"))
    combined = per_series.groupBy("w", "group_value").agg({"sum": F.sum, "avg": F.avg}[how]("v").alias("value"))
    closed = combined.select(F.col("w.start").alias("bucket"), "group_value", "value")
    start(closed, job.path("rollup"), job.checkpoint("rollup")).awaitTermination()
    stored = read_sink(spark, job.path("rollup"), ROLLUP_SCHEMA)
    if not finish:
        return stored
    last = stored.agg(F.unix_micros(F.max("bucket"))).first()[0]
    rest = spark.read.parquet(samples_path)
    if last is not None:
        rest = rest.where(F.col("ts") >= F.timestamp_micros(F.lit(last + step_s * MICROS)))
    return stored.unionByName(gauge_space_aggregate(rest, metric, step_s, label, how))
