"""Questions about whole requests: where their time goes, and what a rollout changed."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.columns import MICROS, map_get
from logloom.functions.quantiles import slice_percentiles
from logloom.operators.events import REASON, attr_is
from logloom.operators.traces import distinct_spans

ROLLOUT = "ScalingReplicaSet"
IMPACT = [f"{value}_{side}" for side in ("before", "after") for value in ("requests", "errors", "p95")]


def _newly_covered(group: list[str]) -> Column:
    """The part of a call's interval that no earlier call of its group covers."""
    earlier = Window.partitionBy(*group).orderBy("from", "to").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.max("to").over(earlier)
    return F.greatest(F.col("to") - F.greatest("from", F.coalesce(reached, F.col("from"))), F.lit(0))


def request_time_breakdown(spans: DataFrame) -> DataFrame:
    """Time of server requests per service, route and component, in milliseconds.

    A component is the name of a request's direct calls; its time is what at least one of them
    covers within the request.  The null component is the request's own time, covered by no
    call.  `requests` counts those that have such a call (for own time, all).

    Calls meet their request in one shuffle; everything up to the sums per route stays there."""
    start = F.unix_micros("ts") * 1000
    rows = distinct_spans(
        spans.where(F.col("parent_span_id").isNotNull() | (F.col("kind") == "server")).select(
            "span_id", "trace_id", "parent_span_id", "service_name", "name", "duration_nano",
            start.alias("start"), map_get("attributes", "http.route").alias("route"),
        )
    )
    requests = rows.where("parent_span_id is null").select(
        "trace_id", "span_id", "service_name", "route", F.col("start").alias("_start"), (F.col("start") + F.col("duration_nano")).alias("_end")
    )
    calls = rows.where("parent_span_id is not null").select(
        "trace_id", F.col("parent_span_id").alias("span_id"), F.col("name").alias("component"),
        F.col("start").alias("from"), (F.col("start") + F.col("duration_nano")).alias("to"),
    )
    request = ["trace_id", "span_id"]
    joined = requests.join(calls, request, "left").withColumns(
        {"from": F.least(F.greatest("from", "_start"), "_end"), "to": F.least(F.greatest("to", "_start"), "_end")}
    )
    first = Window.partitionBy(*request).orderBy("from", "to")
    first_of_component = Window.partitionBy(*request, "component").orderBy("from", "to")
    measured = joined.select(
        "service_name", "route", "component", (F.col("_end") - F.col("_start")).alias("_whole"),
        F.coalesce(_newly_covered(request), F.lit(0)).alias("_called"), (F.row_number().over(first) == 1).alias("_first"),
        _newly_covered([*request, "component"]).alias("_in_component"), (F.row_number().over(first_of_component) == 1).alias("_first_call"),
    )
    own = F.struct(
        F.lit(None).cast("string").alias("component"), F.col("_first").cast("int").alias("n"),
        (F.when(F.col("_first"), F.col("_whole")).otherwise(F.lit(0)) - F.col("_called")).alias("nanos"),
    )
    called = F.struct("component", F.col("_first_call").cast("int").alias("n"), F.col("_in_component").alias("nanos"))
    parts = F.when(F.col("component").isNull(), F.array(own)).otherwise(F.array(own, called))
    sums = measured.select("service_name", "route", F.inline(parts)).groupBy("service_name", "route", "component")
    return sums.agg(F.sum("n").alias("requests"), (F.sum("nanos") / F.lit(1e6)).alias("time_ms"))


def rollouts(logs: DataFrame, spans: DataFrame) -> DataFrame:
    """Service and time of every rollout among the cluster events, each once.

    The service is the longest name among those of `spans` that the scaled object's name is,
    or begins with before a hyphen."""
    name = map_get("attributes", "k8s.object.name")
    events = logs.where(F.col("ts").isNotNull() & attr_is(REASON, ROLLOUT) & name.isNotNull()).select("ts", name.alias("object")).distinct()
    hyphens = F.filter(F.sequence(F.lit(1), F.length("object") + 1), lambda i: F.substr(F.concat("object", F.lit("-")), i, F.lit(1)) == "-")
    starts = F.transform(hyphens, lambda i: F.substr("object", F.lit(1), i - 1))
    named = events.select("ts", "object", F.explode(starts).alias("service_name"))
    fitting = named.join(spans.select("service_name").distinct(), "service_name")
    longest = fitting.groupBy("ts", "object").agg(F.max_by("service_name", F.length("service_name")).alias("service_name"))
    return longest.select("service_name", "ts").distinct()


def _around(rollouts: pa.Table, requests: pa.Table, width: int) -> pa.Table:
    """Requests, failures and p95 in the `width` microseconds before and after each rollout."""
    requests = requests.sort_by("at")
    at, failed = requests["at"].to_numpy(), requests["has_error"].to_numpy()
    failures = np.concatenate([[0], np.cumsum(failed, dtype=np.int64)])
    timed = requests.filter(pc.is_finite(requests["duration"]))
    timed_at, durations = timed["at"].to_numpy(), timed["duration"].to_numpy()
    changed = rollouts["at"].to_numpy()
    columns = [rollouts["service_name"], rollouts["at"]]
    for since, until in ((changed - width, changed), (changed, changed + width)):
        first, end = np.searchsorted(at, since), np.searchsorted(at, until)
        p95 = slice_percentiles(durations, np.searchsorted(timed_at, since), np.searchsorted(timed_at, until), 0.95)
        columns += [pa.array(end - first), pa.array(failures[end] - failures[first]), pa.array(p95, from_pandas=True)]
    return pa.table(columns, names=["service_name", "at", *IMPACT])


def rollout_impact(logs: DataFrame, spans: DataFrame, window_s: int = 3600) -> DataFrame:
    """Requests, failures and exact p95 of duration of a service in the time before and after
    each of its rollouts.

    Rollouts meet the requests of their own and the two neighbouring time buckets, each as
    long as the window.  There the requests are sorted once for all rollouts, whose windows
    may overlap, so no request is paired with every rollout near it."""
    width = int(window_s) * MICROS
    at = F.unix_micros("ts")
    changes = rollouts(logs, spans).select("service_name", at.alias("at"), F.floor(at / width).alias("bucket"))
    once = distinct_spans(
        spans.where("parent_span_id is null and ts is not null").select("span_id", "service_name", at.alias("at"), "duration_nano", "has_error")
    )
    own = F.floor(F.col("at") / width)
    requests = once.select(
        "service_name",
        "at",
        F.col("duration_nano").cast("double").alias("duration"),
        F.coalesce("has_error", F.lit(False)).alias("has_error"),
        F.explode(F.array(own - 1, own, own + 1)).alias("bucket"),
    )
    sides = changes.groupBy("service_name", "bucket").cogroup(requests.groupBy("service_name", "bucket"))
    types = ", ".join(f"{name} {'double' if name.startswith('p95') else 'long'}" for name in IMPACT)
    found = sides.applyInArrow(lambda changed, seen: _around(changed, seen, width), f"service_name string, at long, {types}")
    return found.select("service_name", F.timestamp_micros("at").alias("ts"), *IMPACT)
