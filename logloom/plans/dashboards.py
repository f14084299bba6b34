"""Metric dashboards as long-form report tables.

Every panel becomes rows of (panel, bucket, groups, stat, value), where `groups` maps each
grouping label to its value.  A panel is time aggregation per series (`rate` or `mean`),
then space aggregation across series (`sum` or `avg`), optionally combined with another
panel by a formula.  All panels of a report that aggregate the same way share one
per-series frame (one scan, one aggregation), written once and read by each panel.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.storage import materialize
from logloom.operators import metrics as M
from logloom.operators.series import combine, long_form, top_groups, union_all
from logloom.sources.tables import read_table

STEP_S = 60


def _cols(labels: Sequence[str]) -> dict[str, str]:
    return {f"g{i}": label for i, label in enumerate(labels)}


class SeriesSet:
    """Per-series time aggregates (`rate` or `mean`) of several metrics, from one scan and
    one aggregation, with a column for every label any panel groups by.

    The frame is written once (see `materialize`) and every panel filters it by
    metric, so the sample table is scanned and shuffled once per report instead of once
    per panel."""

    def __init__(self, metrics: DataFrame, names: Sequence[str], how: str, labels: Sequence[str], scope=None, step_s=STEP_S):
        self.cols = _cols(sorted(set(labels)))
        samples = M.select_samples(metrics, list(names), scope, self.cols)
        if how == "rate":
            frame = M.series_rates(samples, step_s, list(self.cols))
        else:
            frame = M.series_means(samples, step_s, list(self.cols))
        self.frame = materialize(metrics.sparkSession, frame, f"series-{how}")

    def column_for(self, label: str) -> str:
        return next(c for c, l in self.cols.items() if l == label)

    def metric(self, name: str) -> DataFrame:
        return self.frame.where(F.col("metric_name") == name)

    def space(self, name: str, labels: Sequence[str], how: str = "sum") -> tuple[DataFrame, dict[str, str]]:
        """Aggregate one metric's series by `labels`; returns the frame and its group columns."""
        picked = {self.column_for(l): l for l in labels}
        return M.space_aggregate(self.metric(name), list(picked), how), picked

    def ratio(self, name_a: str, name_b: str, formula) -> DataFrame:
        """`formula(A, B)` per bucket of two metrics' series sums (both must be present)."""
        both = self.frame.where(F.col("metric_name").isin(name_a, name_b))
        return M.paired(both, [], name_a, name_b, formula)


def panel(df: DataFrame, name: str, groups: Mapping[str, str], stat: str = "value") -> DataFrame:
    """Long-form rows of one panel; `groups` maps a frame column to the label it holds."""
    return long_form(df, name, "bucket", {label: F.col(c) for c, label in groups.items()}, {stat: "value"})


def ratio_panel(a, b, name: str, formula) -> DataFrame:
    """A formula panel: two space-aggregated frames joined on bucket and groups."""
    (fa, ga), (fb, gb) = a, b
    renamed = fb
    for cb, label in gb.items():
        ca = next(c for c, l in ga.items() if l == label)
        if ca != cb:
            renamed = renamed.withColumnRenamed(cb, ca)
    out = combine(fa, renamed, ["bucket", *ga], formula)
    return panel(out, name, ga)


def _scope(**labels) -> dict[str, object]:
    return {f"k8s.{k}.name": v for k, v in labels.items()}


def api_report(metrics: DataFrame, step_s: int = STEP_S) -> DataFrame:
    """Web API dashboard: request rates, in-flight load, duration, saturation, memory, pools."""
    requests, dur = "web_requests_total", "web_request_duration_ms"
    inflight, capacity, rss = "web_worker_inflight_requests", "web_worker_capacity", "web_worker_rss_bytes"
    pools = [f"web_db_pool_{p}" for p in ("checkedout", "checkedin", "size", "overflow")]
    rates = SeriesSet(metrics, [requests, f"{dur}.sum", f"{dur}.count"], "rate", ["endpoint", "status_code"], step_s=step_s)
    means = SeriesSet(metrics, [inflight, capacity, rss, *pools], "mean", ["worker_pid", "db_bind"], step_s=step_s)
    by_endpoint, g_endpoint = rates.space(requests, ["endpoint"])
    total_inflight = means.space(inflight, [])
    mean_capacity = means.space(capacity, [], "avg")
    panels = [
        named(rates.space(requests, []), "requests"),
        panel(top_groups(by_endpoint, list(g_endpoint), "value", 20), "requests_by_endpoint", g_endpoint),
        named(rates.space(requests, ["status_code"]), "requests_by_status"),
        panel(total_inflight[0], "inflight", {}),
        named(means.space(inflight, ["worker_pid"]), "inflight_by_pid"),
        panel(rates.ratio(f"{dur}.sum", f"{dur}.count", F.try_divide), "avg_duration", {}),
        panel(mean_capacity[0], "capacity", {}),
        ratio_panel(total_inflight, mean_capacity, "saturation", lambda a, b: F.try_divide(a * F.lit(100.0), b)),
        named(means.space(rss, ["worker_pid"]), "rss_by_pid"),
    ]
    for part, pool in zip(("checkedout", "checkedin", "size", "overflow"), pools):
        panels.append(named(means.space(pool, ["db_bind"]), f"pool_{part}"))
    return union_all(panels)


def named(frame_groups: tuple[DataFrame, dict[str, str]], name: str) -> DataFrame:
    """Long-form rows of a space-aggregated frame and its group columns."""
    frame, groups = frame_groups
    return panel(frame, name, groups)


def worker_report(metrics: DataFrame, step_s: int = STEP_S) -> DataFrame:
    """Task-worker dashboard: task rates, in-flight tasks, duration, retry and failure rates."""
    runs, dur, inflight = "task_runs_total", "task_duration_ms", "task_worker_inflight"
    rates = SeriesSet(metrics, [runs, f"{dur}.sum", f"{dur}.count"], "rate", ["status", "task_name"], step_s=step_s)
    means = SeriesSet(metrics, [inflight], "mean", ["worker_pid"], step_s=step_s)
    by_name, g_name = rates.space(runs, ["task_name"])
    panels = [
        named(rates.space(runs, ["status"]), "tasks_by_status"),
        panel(top_groups(by_name, list(g_name), "value", 20), "tasks_by_name", g_name),
        named(means.space(inflight, ["worker_pid"]), "inflight_by_worker"),
        panel(rates.ratio(f"{dur}.sum", f"{dur}.count", F.try_divide), "avg_duration", {}),
    ]
    for metric, name in (("task_retries_total", "retries_by_category"), ("task_failures_total", "failures_by_category")):
        trail = M.trailing_rate(metrics, metric, 300, step_s, "error_category").withColumnRenamed("t", "bucket")
        panels.append(panel(trail, name, {"error_category": "error_category"}))
    return union_all(panels)


def node_report(metrics: DataFrame, cluster=None, node=None, step_s: int = STEP_S) -> DataFrame:
    """Node dashboard: CPU, filesystem and memory utilisation and network traffic per node."""
    scope = _scope(cluster=cluster, node=node)
    n = ["k8s.node.name"]
    net_labels = ["interface", "direction", "k8s.node.name"]
    gauges = [
        "k8s.node.allocatable_cpu",
        "k8s.node.filesystem.available",
        "k8s.node.filesystem.capacity",
        "k8s.node.memory.working_set",
        "k8s.node.allocatable_memory",
        "system.network.io",
    ]
    rates = SeriesSet(metrics, ["k8s.node.cpu.time"], "rate", n, scope, step_s)
    means = SeriesSet(metrics, gauges, "mean", net_labels, scope, step_s)
    cpu = ratio_panel(rates.space("k8s.node.cpu.time", n), means.space("k8s.node.allocatable_cpu", n), "cpu", F.try_divide)
    fs = ratio_panel(
        means.space("k8s.node.filesystem.available", n), means.space("k8s.node.filesystem.capacity", n), "filesystem", M.used_share
    )
    mem = ratio_panel(
        means.space("k8s.node.memory.working_set", n), means.space("k8s.node.allocatable_memory", n), "memory", F.try_divide
    )
    net = named(means.space("system.network.io", net_labels, "avg"), "network")
    return union_all([cpu, fs, mem, net])


POD = ["k8s.node.name", "k8s.namespace.name", "k8s.pod.name"]
POD_NET = ["interface", "direction", *POD]


def pod_overview_report(
    metrics: DataFrame, cluster=None, node=None, namespace=None, deployment=None, step_s: int = STEP_S
) -> DataFrame:
    """Pod overview dashboard: CPU, filesystem, memory and network per pod."""
    scope = _scope(cluster=cluster, node=node, namespace=namespace, deployment=deployment)
    no_deploy = _scope(cluster=cluster, node=node, namespace=namespace)
    rates = SeriesSet(metrics, ["k8s.pod.cpu.time", "k8s.pod.network.io"], "rate", POD_NET, scope, step_s)
    capacity_name = "k8s.pod.filesystem.capacity"
    scoped_gauges = ["k8s.pod.filesystem.available", "k8s.pod.memory.working_set"]
    same_scope = deployment is None
    means = SeriesSet(metrics, scoped_gauges + ([capacity_name] if same_scope else []), "mean", POD, scope, step_s)
    capacity = means if same_scope else SeriesSet(metrics, [capacity_name], "mean", POD, no_deploy, step_s)
    return union_all(
        [
            named(rates.space("k8s.pod.cpu.time", POD), "cpu"),
            ratio_panel(
                means.space("k8s.pod.filesystem.available", POD), capacity.space(capacity_name, POD), "filesystem", M.used_share
            ),
            named(means.space("k8s.pod.memory.working_set", POD), "memory"),
            named(rates.space("k8s.pod.network.io", POD_NET), "network"),
        ]
    )


def pod_detail_report(metrics: DataFrame, cluster=None, node=None, namespace=None, step_s: int = STEP_S) -> DataFrame:
    """Detailed pod dashboard: CPU, filesystem, memory and network error panels per pod."""
    scope = _scope(cluster=cluster, node=node, namespace=namespace)
    gauges = {
        "fs_available": "k8s.pod.filesystem.available",
        "fs_capacity": "k8s.pod.filesystem.capacity",
        "fs_usage": "k8s.pod.filesystem.usage",
        "memory_rss": "k8s.pod.memory.rss",
        "memory_usage": "k8s.pod.memory.usage",
        "memory_working_set": "k8s.pod.memory.working_set",
    }
    counters = {"network_errors": "k8s.pod.network.errors", "network_io": "k8s.pod.network.io"}
    means = SeriesSet(metrics, ["k8s.pod.cpu.usage", *gauges.values()], "mean", POD, scope, step_s)
    rates = SeriesSet(metrics, list(counters.values()), "rate", POD_NET, scope, step_s)
    panels = [named(means.space("k8s.pod.cpu.usage", POD, "avg"), "cpu_usage")]
    panels += [named(means.space(metric, POD), name) for name, metric in gauges.items()]
    panels += [named(rates.space(metric, POD_NET), name) for name, metric in counters.items()]
    return union_all(panels)


def volume_report(metrics: DataFrame, cluster=None, node=None, namespace=None, step_s: int = STEP_S) -> DataFrame:
    """Persistent volume dashboard: available, capacity and inode panels per pod."""
    scope = {"k8s.volume.type": "persistentVolumeClaim", **_scope(cluster=cluster, node=node, namespace=namespace)}
    groups = ["k8s.namespace.name", "k8s.pod.name"]
    panels = {
        "available": "k8s.volume.available",
        "capacity": "k8s.volume.capacity",
        "inodes": "k8s.volume.inodes",
        "inodes_free": "k8s.volume.inodes.free",
        "inodes_used": "k8s.volume.inodes.used",
    }
    means = SeriesSet(metrics, list(panels.values()), "mean", groups, scope, step_s)
    return union_all([named(means.space(metric, groups), name) for name, metric in panels.items()])


def run_api_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web API dashboard: request rates, in-flight load, duration, saturation, memory, pools."""
    return api_report(read_table(spark, tables_dir, "metric_samples"))


def run_worker_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Task-worker dashboard: task rates, in-flight tasks, duration, retry and failure rates."""
    return worker_report(read_table(spark, tables_dir, "metric_samples"))


def run_node_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node dashboard: CPU, filesystem and memory utilisation and network per node."""
    return node_report(read_table(spark, tables_dir, "metric_samples"))


def run_pod_overview_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pod overview dashboard: CPU, filesystem, memory and network per pod."""
    return pod_overview_report(read_table(spark, tables_dir, "metric_samples"))


def run_pod_detail_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detailed pod dashboard: CPU, filesystem, memory and network error panels."""
    return pod_detail_report(read_table(spark, tables_dir, "metric_samples"))


def run_volume_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persistent volume dashboard: available, capacity and inode panels per pod."""
    return volume_report(read_table(spark, tables_dir, "metric_samples"))
