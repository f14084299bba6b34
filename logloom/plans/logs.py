"""Log jobs: each reads the stored tables from `tables_dir` and runs one operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.functions.columns import utc_date
from logloom.functions.storage import table_path, write_partitioned
from logloom.operators import cloud, context, enrich, events, failures, logs
from logloom.operators.rules import LogRule, apply_rules, capture, copy_field
from logloom.sinks.log_store import LogStore
from logloom.sources.tables import read_table


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "log_records")


def run_parse_access_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admin web access lines to eleven request fields."""
    return logs.parse_access_logs(_records(spark, tables_dir), "web-admin")


def run_parse_timed_access_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """API access lines with double-bracketed time and optional timing fields."""
    return logs.parse_timed_access_logs(_records(spark, tables_dir), "web-api")


def run_parse_json_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """JSON bodies of both web apps merged into attributes."""
    return logs.parse_json_logs(_records(spark, tables_dir), ("web-api", "web-admin"))


def run_extract_request_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request time, full path and endpoint from admin log bodies."""
    return logs.extract_request_details(_records(spark, tables_dir), "web-admin")


def run_parse_worker_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task-worker records to time, level, worker and message."""
    return logs.parse_worker_logs(_records(spark, tables_dir), "worker")


def run_source_from_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The workload that produced each record."""
    return logs.source_from_workload(_records(spark, tables_dir))


def run_normalize_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All eight parsing pipelines applied to every stored record."""
    return logs.normalize_logs(_records(spark, tables_dir))


def run_security_events_min_priority(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Security events at warning or above."""
    return logs.security_events(_records(spark, tables_dir), "warning")


def run_read_log_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the first two function log groups by name."""
    return cloud.read_log_groups(_records(spark, tables_dir), "/aws/lambda/", 2)


CLOUD_STORE_COLUMNS = ["record_id", "ts", "log_group", "source", "environment", "body"]


def store_cloud_logs(labelled: DataFrame, path: str) -> None:
    """Write labelled cloud records partitioned by the UTC date of `ts`; a rerun replaces
    the table."""
    rows = labelled.withColumn("date", utc_date("ts")).select(
        *CLOUD_STORE_COLUMNS, "observed_ts", "severity", "attributes", "resource", "date"
    )
    write_partitioned(rows, path, ["date"])


def run_cloud_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cloud log flow for cluster prod-1 in production: filter, label and store."""
    path = table_path(spark, "cloud_logs")
    store_cloud_logs(cloud.cloud_log_ingest(_records(spark, tables_dir), "prod-1", "production"), path)
    return spark.read.parquet(path).select(*CLOUD_STORE_COLUMNS)


def run_merge_cloud_log_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five cloud log flows, each with its own source labels, stored in one table."""
    path = table_path(spark, "merged_cloud_logs")
    write_partitioned(cloud.merge_cloud_log_flows(read_table(spark, tables_dir, "cloud_records")), path, ["flow"])
    return spark.read.parquet(path).select("record_id", "ts", "flow", "log_group", "source", "body")


def run_event_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Totals of cluster events by reason and object kind."""
    return events.event_counts(_records(spark, tables_dir))


def run_event_count_over_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Image pulls per 33-minute bucket."""
    return events.event_count_over_time(_records(spark, tables_dir), 1980, "k8s.event.reason", "Pulled")


def run_cluster_events_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster events dashboard in long form."""
    return events.cluster_events_report(_records(spark, tables_dir))


def run_attribute_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pod names seen anywhere in logs, metrics and spans."""
    return events.attribute_values(
        _records(spark, tables_dir),
        read_table(spark, tables_dir, "metric_samples"),
        read_table(spark, tables_dir, "spans"),
        "k8s.pod.name",
    )


def run_enrich_with_ip_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country and city of access-log clients."""
    return enrich.enrich_with_ip_ranges(_records(spark, tables_dir), read_table(spark, tables_dir, "ip_ranges"))


def run_enrich_with_pods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pod metadata of workload records as of their time."""
    return enrich.enrich_with_pods(_records(spark, tables_dir), read_table(spark, tables_dir, "pods"))



def run_requests_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily access-log requests by client country and status class."""
    return enrich.requests_by_country(_records(spark, tables_dir), read_table(spark, tables_dir, "ip_ranges"))


def report_rules() -> list[LogRule]:
    """A team's own rules: request id and duration of function reports, and every record's owner."""
    return [
        LogRule(30, copy_field("k8s.deployment.name", "owner")),
        LogRule(10, capture(r"RequestId: ([0-9a-f]+) Duration: (\d+\.\d+) ms", ("request_id", "duration_ms")), gate="^REPORT "),
        LogRule(20, copy_field("k8s.namespace.name", "owner")),
        LogRule(40, copy_field("k8s.cluster.name", "owner"), enabled=False),
    ]


def run_apply_log_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request id and duration of function reports, and the owner of every record, as attributes."""
    return apply_rules(_records(spark, tables_dir), report_rules()).select("record_id", "attributes")


def run_group_worker_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task-worker failures by exception and code location, with first and last occurrence."""
    return failures.group_worker_errors(_records(spark, tables_dir), "worker")


def run_incremental_log_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring the dated log store up to date, one arrival day at a time, and return it."""
    records = _records(spark, tables_dir)
    store = LogStore(spark, table_path(spark, "log-store", tables_dir))
    store.load_new_days(records)
    return store.read(records.schema).select("record_id", "date", "loaded_on", *records.columns[1:])


def run_show_log_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five log records before and after each traceback."""
    return context.show_log_context(_records(spark, tables_dir))


def run_rank_log_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Space that each kind of log message takes per workload."""
    return context.rank_log_patterns(_records(spark, tables_dir))
