"""Tracing failed requests down to the call that failed first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.columns import map_get
from logloom.functions.storage import SharedTables, materialize
from logloom.operators.traces import distinct_spans


def find_requests(calls: DataFrame) -> DataFrame:
    """The topmost span above each of `calls` (`trace_id`, `span_id`, `parent_span_id`), as
    `request_id`; null where the parents run in a circle.

    Each step doubles the distance that a span looks up, so a call chain of a thousand levels
    takes ten steps.  A step in which no span reaches its top leaves only circles."""
    spark = calls.sparkSession
    ids = calls.select("trace_id", F.col("span_id").alias("above"), F.lit(True).alias("_known"))
    linked = calls.withColumnRenamed("parent_span_id", "above").join(ids, ["trace_id", "above"], "left")
    at_top = F.col("_known").isNull()
    first = linked.select("trace_id", "span_id", F.when(at_top, F.col("span_id")).otherwise(F.col("above")).alias("above"), at_top.alias("top"))
    with SharedTables(spark, "requests") as steps:
        table, reached = steps.save(first), -1
        while True:
            count = table.agg(F.count_if("top").alias("reached"), F.count_if(~F.col("top")).alias("open")).first()
            if not count["open"] or count["reached"] == reached:
                return materialize(spark, table.select("trace_id", "span_id", F.when(F.col("top"), F.col("above")).alias("request_id")), "requests")
            reached = count["reached"]
            jump = table.select("trace_id", F.col("span_id").alias("above"), F.col("above").alias("_next"), F.col("top").alias("_top"))
            looking = table.where(~F.col("top")).drop("top").join(jump, ["trace_id", "above"])
            further = looking.select("trace_id", "span_id", F.col("_next").alias("above"), F.col("_top").alias("top"))
            table = steps.save(table.where("top").unionByName(further))


def find_failure_origins(spans: DataFrame) -> DataFrame:
    """How often each call was the first to fail in requests of each service and route.

    An origin is a failed span that called no other failed span.  Only traces with a failure are
    followed, and only their ids and parents until the requests are known."""
    once = distinct_spans(
        spans.select("trace_id", "span_id", "parent_span_id", "has_error", "service_name", "name", "ts", map_get("attributes", "http.route").alias("route"))
    )
    failed = once.where("has_error")
    callers = failed.where("parent_span_id <> span_id").select("trace_id", F.col("parent_span_id").alias("span_id")).distinct()
    origins = failed.join(callers, ["trace_id", "span_id"], "left_anti")
    calls = once.select("trace_id", "span_id", "parent_span_id").join(failed.select("trace_id").distinct(), "trace_id", "left_semi")
    found = origins.select("trace_id", "span_id", F.col("service_name").alias("origin_service"), F.col("name").alias("origin_name"), "ts")
    found = found.join(find_requests(calls), ["trace_id", "span_id"])
    requests = once.select("trace_id", F.col("span_id").alias("request_id"), "service_name", "route")
    return (
        found.join(requests, ["trace_id", "request_id"], "left")
        .groupBy("service_name", "route", "origin_service", "origin_name")
        .agg(
            F.count(F.lit(1)).alias("failures"),
            F.count_distinct(F.when(F.col("request_id").isNotNull(), F.struct("trace_id", "request_id"))).alias("requests"),
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
        )
    )
