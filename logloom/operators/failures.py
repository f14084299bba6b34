"""Worker failures grouped by what failed and where."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.columns import map_get, record_digest
from logloom.operators.logs import deployment

TRACEBACK = "Traceback (most recent call last):"
FRAME = r'(?s)^\s+File "([^"]*)", line \d+, in (.*)\z'


def worker_failures(logs: DataFrame, service_contains: str = "worker") -> DataFrame:
    """Each failure that a task worker logged with a traceback: `error_type`, `file` and
    `function` of the innermost frame, `pod` and `ts`.

    Of chained tracebacks the last one counts.  A record that was delivered again counts once."""
    lines = F.split("body", "\n")
    rows = logs.where(deployment().contains(service_contains) & F.col("body").contains(TRACEBACK))
    rows = rows.select(
        record_digest(logs.schema, but="record_id").alias("_digest"), "ts", map_get("resource", "k8s.pod.name").alias("pod"), lines.alias("_lines")
    )
    from_end = F.array_position(F.reverse("_lines"), F.lit(TRACEBACK))
    rest = F.slice("_lines", F.size("_lines") - from_end.cast("int") + 2, F.size("_lines"))
    traces = rows.where(from_end > 0).withColumn("_lines", rest)
    frame = F.try_element_at(F.filter("_lines", lambda l: l.rlike(FRAME)), F.lit(-1))
    error = F.get(F.filter("_lines", lambda l: (l != "") & ~l.startswith(" ")), F.lit(0))
    parsed = traces.select("_digest", "ts", "pod", frame.alias("_frame"), F.substring_index(error, ":", 1).alias("error_type"))
    place = {name: F.regexp_extract("_frame", FRAME, i + 1) for i, name in enumerate(("file", "function"))}
    return parsed.dropDuplicates(["_digest"]).select("error_type", *[c.alias(n) for n, c in place.items()], "pod", "ts")


def group_worker_errors(logs: DataFrame, service_contains: str = "worker") -> DataFrame:
    """Failures per error type, file and function: how many, in how many pods, first and last."""
    groups = worker_failures(logs, service_contains).groupBy("error_type", "file", "function")
    return groups.agg(
        F.count(F.lit(1)).alias("errors"),
        F.count_distinct("pod").alias("pods"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )
