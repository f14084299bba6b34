"""Sizing workloads from what their pods used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.columns import utc_date
from logloom.functions.quantiles import exact_percentiles
from logloom.operators.metrics import SERIES, counter_pairs, select_samples

CPU, MEMORY = "k8s.pod.cpu.time", "k8s.pod.memory.working_set"
LEVELS = {"lower": 0.5, "target": 0.9, "upper": 0.95}


def recommend_pod_resources(metrics: DataFrame) -> DataFrame:
    """CPU (cores) and memory (bytes) requests per workload: the 50th, 90th and 95th percentiles
    of the CPU use between samples and of each day's highest memory use per series.

    A workload is its cluster, namespace and controller; labels it lacks are null."""
    controllers = {kind: f"k8s.{kind}.name" for kind in ("daemonset", "statefulset", "deployment")}
    groups = {"cluster": "k8s.cluster.name", "namespace": "k8s.namespace.name", "pod": "k8s.pod.name"}
    samples = select_samples(metrics, [CPU, MEMORY], groups=groups | controllers)
    samples = samples.withColumn("workload", F.coalesce(*controllers)).drop(*controllers)
    workload = ["cluster", "namespace", "workload"]

    is_cpu = F.col("metric_name") == CPU
    pairs = counter_pairs(samples.where(is_cpu), 60, workload, cumulative_only=False).where("elapsed > 0")
    cores = pairs.select(*workload, F.lit("cpu").alias("kind"), (F.col("delta") / F.col("elapsed")).alias("used"))
    daily = samples.where(~is_cpu).groupBy(*SERIES, *workload, utc_date("ts").alias("day")).agg(F.max("value").alias("used"))
    used = cores.unionByName(daily.select(*workload, F.lit("memory").alias("kind"), "used"))
    levels = exact_percentiles(used, [*workload, "kind"], "used", list(LEVELS.values()), list(LEVELS))
    pods = samples.groupBy(*workload).agg(F.count_distinct("pod").alias("pods"))
    # One row per workload and kind, and one with its pods, folded into one.
    columns = {f"{kind}_{level}": F.max(F.when(F.col("kind") == kind, F.col(level))) for kind in ("cpu", "memory") for level in LEVELS}
    return (
        levels.unionByName(pods, allowMissingColumns=True)
        .groupBy(*workload)
        .agg(F.max("pods").alias("pods"), *[value.alias(name) for name, value in columns.items()])
    )
