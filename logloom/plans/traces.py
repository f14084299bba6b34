"""Trace jobs: each reads the stored span table from `tables_dir` and runs one operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.columns import utc_date
from logloom.functions.storage import table_path, write_partitioned
from logloom.operators import requests, traces
from logloom.operators.filters import Condition, Field
from logloom.operators.origins import find_failure_origins
from logloom.operators.search import search_telemetry
from logloom.sources.tables import read_table


def run_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily p50/p95/p99 of API span duration for the ten slowest routes."""
    return traces.latency_percentiles(read_table(spark, tables_dir, "spans"), "web-api", 86400, 10)


def run_approx_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily sketch-based p50/p95/p99 of API span duration per route."""
    return traces.approx_latency_percentiles(read_table(spark, tables_dir, "spans"), "web-api", 86400)


def run_span_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API requests per second by route per minute."""
    return traces.span_rate(read_table(spark, tables_dir, "spans"), "web-api", 60)


def run_list_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 100 most recent API spans."""
    return traces.list_spans(read_table(spark, tables_dir, "spans"), "web-api")


def run_page_path_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top 20 page paths by page loads with p50/p95 load time."""
    return traces.page_path_summary(read_table(spark, tables_dir, "spans"), 20)


def run_attribute_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mean page timings by section."""
    return traces.attribute_average(read_table(spark, tables_dir, "spans"), 3600)


SPAN_STORE_COLUMNS = [
    "span_id",
    "trace_id",
    "parent_span_id",
    "ts",
    "date",
    "service_name",
    "name",
    "kind",
    "duration_nano",
    "has_error",
    "attributes",
    "resource",
]


def store_spans(spans: DataFrame, path: str) -> None:
    """Write spans once each, partitioned by UTC date; a rerun replaces the table."""
    rows = traces.distinct_spans(spans).withColumn("date", utc_date("ts"))
    write_partitioned(rows.select(*SPAN_STORE_COLUMNS), path, ["date"])


def run_write_span_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the span table by date, without exporter retries, and read it back."""
    path = table_path(spark, "span_store")
    store_spans(read_table(spark, tables_dir, "spans"), path)
    return spark.read.parquet(path).select(*SPAN_STORE_COLUMNS)


def run_api_trace_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trace dashboard of the API service."""
    return traces.trace_report(read_table(spark, tables_dir, "spans"), "web-api", 60)


def run_admin_trace_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trace dashboard of the admin service."""
    return traces.trace_report(read_table(spark, tables_dir, "spans"), "web-admin", 60)


def run_page_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Browser page-load dashboard."""
    return traces.page_load_report(read_table(spark, tables_dir, "spans"), 60)


def run_error_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed API spans per second by status code, top ten codes."""
    return traces.error_volume(read_table(spark, tables_dir, "spans"), "web-api", 60, 10)


def run_search_failed_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed API requests with a known route that took 50 ms or more, in the week from 2 March 2026."""
    conditions = [
        Condition("service.name", "=", "web-api"),
        Condition("hasError", "=", True),
        Condition("durationNano", ">=", 50_000_000),
        Condition("http.route", "exists"),
    ]
    fields = {
        "ts": "ts",
        "span_id": "span_id",
        "route": "http.route",
        "status_code": Field("http.status_code", type="int"),
        "duration_nano": "durationNano",
    }
    return traces.search_spans(read_table(spark, tables_dir, "spans"), conditions, fields, "2026-03-02", "2026-03-09")


def run_request_time_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where request time goes per route: own code, or each kind of call."""
    return requests.request_time_breakdown(read_table(spark, tables_dir, "spans"))


def run_rollout_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, failures and latency of a service in the hour before and after each rollout."""
    return requests.rollout_impact(read_table(spark, tables_dir, "log_records"), read_table(spark, tables_dir, "spans"))


def run_search_telemetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed API spans of over 0.1 s and workload logs that mention a timeout, in five days."""
    return search_telemetry(
        read_table(spark, tables_dir, "log_records"),
        read_table(spark, tables_dir, "spans"),
        log_conditions=[Condition("k8s.deployment.name", "exists"), Condition("body", "contains", "timeout")],
        span_conditions=[Condition("service_name", "=", "web-api"), Condition("has_error", "=", "true"), Condition("duration_nano", ">", "100000000")],
        start="2026-03-03T00:30:00+05:00",
        end="2026-03-08T00:00:00Z",
    )


def run_find_failure_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which calls were the first to fail, by the route of the request."""
    return find_failure_origins(read_table(spark, tables_dir, "spans"))
