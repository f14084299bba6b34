"""Metric jobs: each reads the stored sample tables from `tables_dir` and runs one operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.functions.storage import table_path
from logloom.operators import metrics as M
from logloom.operators import statistics as S
from logloom.operators.alerts import AlertRule, replay_alert_rules
from logloom.operators.capacity import recommend_pod_resources
from logloom.operators.panels import RATE, Panel, PanelQuery, custom_dashboard
from logloom.sinks.rollups import store_rollups
from logloom.sources.tables import read_table


def _samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metric_samples")


def run_counter_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-minute request rate of every web request counter series."""
    return M.counter_rate(_samples(spark, tables_dir), "web_requests_total", 60)


def run_trailing_rate_or_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task failures per second by category over a trailing five minutes, zero-filled."""
    return M.trailing_rate(_samples(spark, tables_dir), "task_failures_total", 300, 60, "error_category")


def run_gauge_space_aggregate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In-flight requests per worker process: series means summed per minute."""
    return M.gauge_space_aggregate(_samples(spark, tables_dir), "web_worker_inflight_requests", 60, "worker_pid", "sum")


def run_histogram_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean web request duration per minute from histogram sum and count rates."""
    return M.histogram_mean(_samples(spark, tables_dir), "web_request_duration_ms", 60)


def run_node_filesystem_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of node filesystem capacity in use per node and minute."""
    return M.node_filesystem_utilization(_samples(spark, tables_dir), 60)


def run_label_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node names of one cluster, for a variable picker."""
    return M.label_values(_samples(spark, tables_dir), "k8s.node.name", "k8s.cluster.name", "prod-1")


def run_relabel_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kube-state deployment and pod samples with the cluster label copied."""
    return M.relabel_metrics(_samples(spark, tables_dir))


def run_enrich_with_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node samples with their host's instance, zone and cluster."""
    return M.enrich_with_hosts(_samples(spark, tables_dir), read_table(spark, tables_dir, "hosts"))


def run_period_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cloud metric statistics per spec, dimension tuple and period."""
    return S.period_statistics(_samples(spark, tables_dir), read_table(spark, tables_dir, "metric_specs"))


def run_delayed_statistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily delayed storage statistics as of the end of the week."""
    return S.delayed_statistic(_samples(spark, tables_dir), read_table(spark, tables_dir, "metric_specs"))


def run_rollup_dimensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster metrics rolled up by the declared dimension sets."""
    return S.rollup_dimensions(_samples(spark, tables_dir))


def run_node_cpu_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of allocatable CPU in use per node and minute."""
    return M.node_cpu_utilization(_samples(spark, tables_dir), 60)


def run_request_saturation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Percent of configured request capacity in use per minute."""
    return M.request_saturation(_samples(spark, tables_dir), 60)


def run_pod_filesystem_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of filesystem capacity in use per pod of the web API and minute."""
    return M.pod_filesystem_utilization(read_table(spark, tables_dir, "scrape_samples"))


def run_volume_full_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days until each persistent volume runs full."""
    return M.volume_full_forecast(read_table(spark, tables_dir, "scrape_samples"))


def run_label_values_cascade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters, nodes of cluster prod-1 and its namespaces, for dependent pickers."""
    return M.label_values_cascade(read_table(spark, tables_dir, "scrape_samples"))


ALERT_RULES = [
    AlertRule("disk_low", "k8s.node.filesystem.available", "k8s.node.name", "below", 3e10, 2),
    AlertRule("memory_high", "k8s.pod.memory.working_set", "k8s.pod.name", "above", 2e10, 3),
    AlertRule("workers_busy", "web_worker_inflight_requests", "k8s.pod.name", "above", 20, 1),
]


def run_replay_alert_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When rules on free disk space, pod memory and busy workers would have fired."""
    return replay_alert_rules(read_table(spark, tables_dir, "scrape_samples"), ALERT_RULES)


def run_recommend_pod_resources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU and memory requests that fit what each workload's pods used."""
    return recommend_pod_resources(read_table(spark, tables_dir, "scrape_samples"))


PANELS = [
    Panel("cpu", ["k8s.namespace.name", "k8s.node.name"], {"A": PanelQuery("k8s.pod.cpu.time", RATE, where={"k8s.cluster.name": "prod-1"})}),
    Panel("saturation", ["k8s.pod.name"], {"A": PanelQuery("web_worker_inflight_requests"), "B": PanelQuery("web_worker_capacity")}, "100*A/B"),
]


def run_custom_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """CPU use by namespace and node of a cluster, and request saturation by pod."""
    return custom_dashboard(read_table(spark, tables_dir, "scrape_samples"), PANELS)


def run_downsample_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric samples condensed into stored five-minute and half-hour tables."""
    return store_rollups(spark, _samples(spark, tables_dir), table_path(spark, "metric_rollups"))
