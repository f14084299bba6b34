"""Metric operators: counter rates, gauge means, trailing rates, ratios and label lookups.

A series is a metric name with its label set; `series` holds the label entries sorted by
key, so label order never splits a series.  Re-sent samples (same series, time and value)
count once and NaN samples are ignored.

Rates follow one rule everywhere: for consecutive samples of a series (by time, then
`seq`) the increase is `v - prev`, or `v` after a reset (`v < prev`); a pair belongs to
the bucket of its later sample, and a bucket's rate is the summed increase over the summed
elapsed seconds.  Series with delta temporality report increases directly, so their rate
is the bucket sum over the step.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.columns import MICROS, bucket_start, map_get, series_labels, upsert_map
from logloom.functions.ordered import CHUNK, with_previous
from logloom.operators.series import or_default

SERIES = ["metric_name", "series"]


def chunk_seconds(step_s: int, target_s: int = 3_600) -> int:
    """A chunk length that is a whole number of steps, about `target_s` long.

    Each chunk of a series is ordered by one task, and each chunk adds one carried-over
    row; an hour keeps a very busy series spread over many tasks at a cost of about one
    extra row per series-hour."""
    return int(step_s) * max(1, target_s // int(step_s))


def select_samples(
    metrics: DataFrame,
    names: Sequence[str] | None = None,
    scope: Mapping[str, Sequence[str] | str | None] | None = None,
    groups: Mapping[str, str] | None = None,
) -> DataFrame:
    """Samples of the named metrics within a label scope, with `series` and group columns.

    `scope` maps a label to a value, a list of values, or None (all values).
    `groups` maps an output column to the label it reads (NULL when missing).
    """
    rows = metrics
    if names is not None:
        rows = rows.where(F.col("metric_name").isin(list(names)))
    for label, wanted in (scope or {}).items():
        if wanted is None:
            continue
        values = [wanted] if isinstance(wanted, str) else list(wanted)
        rows = rows.where(map_get("labels", label).isin(values))
    rows = rows.where(~F.isnan("value"))
    cols = [
        "metric_name",
        series_labels("labels").alias("series"),
        "ts",
        "seq",
        "value",
        F.col("temporality"),
    ]
    cols += [map_get("labels", label).alias(name) for name, label in (groups or {}).items()]
    return rows.select(*cols)


def _distinct_points(samples: DataFrame, step_s: int, group_cols: Sequence[str]) -> DataFrame:
    """Each distinct (time, value) of a series once, with its bucket.  Grouping on the
    time and value spreads even a very busy series over many tasks."""
    return samples.select(*SERIES, *group_cols, bucket_start("ts", step_s).alias("bucket"), "ts", "value").distinct()


def series_means(samples: DataFrame, step_s: int, group_cols: Sequence[str] = ()) -> DataFrame:
    """Mean of each series per bucket, re-sent samples once (two map-side combined
    aggregations; no group is gathered into one buffer)."""
    points = _distinct_points(samples, step_s, group_cols)
    return points.groupBy(*SERIES, *group_cols, "bucket").agg(F.avg("value").alias("value"))


def counter_pairs(
    samples: DataFrame, step_s: int, group_cols: Sequence[str] = (), cumulative_only: bool = True
) -> DataFrame:
    """Consecutive sample pairs of each series with `delta` and `elapsed` seconds.

    With `cumulative_only`, samples of delta temporality are left out (their rate is taken
    from their own values).  Keeps the chunk column so per-bucket sums reuse the same
    partitioning.
    """
    cumulative = samples
    if cumulative_only:
        cumulative = samples.where(F.col("temporality").isNull() | (F.col("temporality") != "delta"))
    pairs = with_previous(
        cumulative,
        keys=[*SERIES, *group_cols],
        ts_col="ts",
        tie_col="seq",
        carry=["value"],
        chunk_us=chunk_seconds(step_s) * MICROS,
        dedupe_on=["ts", "value"],
    ).where(F.col("prev_ts").isNotNull())
    delta = F.when(F.col("value") < F.col("prev_value"), F.col("value")).otherwise(F.col("value") - F.col("prev_value"))
    elapsed = (F.unix_micros("ts") - F.unix_micros("prev_ts")) / F.lit(float(MICROS))
    return pairs.withColumn("delta", delta).withColumn("elapsed", elapsed)


def series_rates(samples: DataFrame, step_s: int, group_cols: Sequence[str] = ()) -> DataFrame:
    """Per-second increase of each series per bucket (`value`)."""
    group_cols = list(group_cols)
    pairs = counter_pairs(samples, step_s, group_cols).withColumn("bucket", bucket_start("ts", step_s))
    cumulative = (
        pairs.groupBy(*SERIES, *group_cols, CHUNK, "bucket")
        .agg(F.sum("delta").alias("_d"), F.sum("elapsed").alias("_e"))
        .where(F.col("_e") > 0)
        .select(*SERIES, *group_cols, "bucket", (F.col("_d") / F.col("_e")).alias("value"))
    )
    deltas = (
        _distinct_points(samples.where(F.col("temporality") == "delta"), step_s, group_cols)
        .groupBy(*SERIES, *group_cols, "bucket")
        .agg((F.sum("value") / F.lit(float(step_s))).alias("value"))
    )
    return cumulative.unionByName(deltas)


def counter_rate(metrics: DataFrame, metric: str = "web_requests_total", step_s: int = 60) -> DataFrame:
    """Per-second increase of every series of `metric` per bucket."""
    rates = series_rates(select_samples(metrics, [metric]), step_s)
    return rates.select("metric_name", F.map_from_entries("series").alias("labels"), "bucket", F.col("value").alias("rate"))


def space_aggregate(per_series: DataFrame, group_cols: Sequence[str], how: str = "sum") -> DataFrame:
    """Combine series per bucket and group with `sum` or `avg` (time first, then space)."""
    agg = {"sum": F.sum, "avg": F.avg}[how]
    return per_series.groupBy("bucket", *group_cols).agg(agg("value").alias("value"))


def gauge_space_aggregate(
    metrics: DataFrame,
    metric: str = "web_worker_inflight_requests",
    step_s: int = 60,
    label: str = "worker_pid",
    how: str = "sum",
) -> DataFrame:
    """Each series' mean per bucket, then summed (or averaged) across series by a label."""
    samples = select_samples(metrics, [metric], groups={"group_value": label})
    return space_aggregate(series_means(samples, step_s, ["group_value"]), ["group_value"], how)


def paired(per_series: DataFrame, keys: Sequence[str], name_a: str, name_b: str, formula) -> DataFrame:
    """Sum two metrics per bucket and keys in one aggregation and apply `formula(A, B)`
    where both exist (an inner match without a join)."""
    is_a = F.col("metric_name") == name_a
    is_b = F.col("metric_name") == name_b
    sums = per_series.groupBy("bucket", *keys).agg(
        F.sum(F.when(is_a, F.col("value"))).alias("_A"),
        F.sum(F.when(is_b, F.col("value"))).alias("_B"),
        F.count_if(is_a).alias("_na"),
        F.count_if(is_b).alias("_nb"),
    )
    return sums.where((F.col("_na") > 0) & (F.col("_nb") > 0)).select(
        "bucket", *keys, formula(F.col("_A"), F.col("_B")).alias("value")
    )


def histogram_mean(metrics: DataFrame, base: str = "web_request_duration_ms", step_s: int = 60) -> DataFrame:
    """Mean observation per bucket: summed rate of `<base>.sum` over that of `<base>.count`."""
    s, c = f"{base}.sum", f"{base}.count"
    rates = series_rates(select_samples(metrics, [s, c]), step_s)
    return paired(rates, [], s, c, lambda a, b: F.try_divide(a, b))


def used_share(a: Column, b: Column) -> Column:
    """(capacity - available) / capacity, NULL for zero capacity."""
    return F.try_divide(b - a, b)


def node_filesystem_utilization(metrics: DataFrame, step_s: int = 60, cluster: Sequence[str] | str | None = None) -> DataFrame:
    """Share of node filesystem capacity in use per node and bucket."""
    avail, cap = "k8s.node.filesystem.available", "k8s.node.filesystem.capacity"
    samples = select_samples(metrics, [avail, cap], {"k8s.cluster.name": cluster}, {"node": "k8s.node.name"})
    return paired(series_means(samples, step_s, ["node"]), ["node"], avail, cap, used_share)


def pod_filesystem_utilization(
    metrics: DataFrame,
    step_s: int = 60,
    cluster: str | None = None,
    node: str | None = None,
    namespace: str | None = None,
    deployment: str | None = "web-api",
) -> DataFrame:
    """Share of filesystem capacity in use per pod and bucket.

    None selects everything.  Capacity series carry no deployment, so that choice applies to
    the available space only, and with it to the pods that are reported."""
    avail, cap = "k8s.pod.filesystem.available", "k8s.pod.filesystem.capacity"
    scope = {"k8s.cluster.name": cluster, "k8s.node.name": node, "k8s.namespace.name": namespace}
    pod = {name: f"k8s.{name}.name" for name in ("node", "namespace", "pod")}
    samples = select_samples(metrics, [avail, cap], scope, pod | {"deployment": "k8s.deployment.name"})
    if deployment is not None:
        samples = samples.where((F.col("metric_name") == cap) | (F.col("deployment") == deployment))
    return paired(series_means(samples, step_s, list(pod)), list(pod), avail, cap, used_share)


def volume_full_forecast(metrics: DataFrame) -> DataFrame:
    """Days until each persistent volume runs full, if its free space goes on along the
    least-squares line through all its samples; null while it does not shrink.

    A volume is its cluster, namespace and claim, whatever pod or node it is mounted on."""
    avail, cap = "k8s.volume.available", "k8s.volume.capacity"
    volume = {"cluster": "k8s.cluster.name", "namespace": "k8s.namespace.name", "claim": "k8s.persistentvolumeclaim.name"}
    samples = select_samples(metrics, [avail, cap], {"k8s.volume.type": "persistentVolumeClaim"}, volume)
    points = samples.groupBy(*SERIES, *volume, "ts", "value").agg(F.max("seq").alias("seq"))
    is_free, is_size = F.col("metric_name") == avail, F.col("metric_name") == cap
    day = F.unix_micros("ts") / F.lit(86_400.0 * MICROS)
    free, day = F.when(is_free, F.col("value")), F.when(is_free, day)
    fitted = points.groupBy(*volume).agg(
        F.max_by(free, F.when(is_free, F.struct("ts", "seq"))).alias("available"),
        F.max_by("value", F.when(is_size, F.struct("ts", "seq"))).alias("capacity"),
        F.regr_slope(free, day).alias("slope"),
        (F.avg(free) + F.regr_slope(free, day) * (F.max(day) - F.avg(day))).alias("now"),
    )
    change = F.round("slope") + F.lit(0.0)
    left = F.when(change < 0, F.greatest("now", F.lit(0.0)) / -change)
    return fitted.select(*volume, "available", "capacity", change.alias("daily_change"), left.alias("days_left"))


def range_steps(earliest_us: Column, latest_us: Column, range_s: int, step_s: int) -> Column:
    """Steps `t` (epoch microseconds, multiples of the step) whose trailing range
    `[t - range, t)` holds both times; NULL when there are none."""
    step_us, range_us = int(step_s) * MICROS, int(range_s) * MICROS
    first = latest_us - F.pmod(latest_us, F.lit(step_us)) + F.lit(step_us)
    last = (earliest_us + F.lit(range_us)) - F.pmod(earliest_us + F.lit(range_us), F.lit(step_us))
    return F.when(last >= first, F.sequence(first, last, F.lit(step_us)))


def rates_at_steps(pairs: DataFrame, increases: DataFrame, keys: Sequence[str], range_s: int, step_s: int) -> DataFrame:
    """Rate over the trailing range at each step `t_us`, summed by `category`.

    `pairs` are consecutive counter samples (`keys`, `category`, `prev_us`, `ts_us`, `delta`,
    `elapsed`); a series' rate is its summed delta over the summed elapsed time.  `increases`
    are samples of delta temporality (`category`, `ts_us`, `value`), each once; their rate
    is the summed value over the range."""
    used = pairs.select(*keys, "category", "delta", "elapsed", F.explode(range_steps(F.col("prev_us"), F.col("ts_us"), range_s, step_s)).alias("t_us"))
    counted = (
        used.groupBy(*keys, "category", "t_us")
        .agg(F.sum("delta").alias("_d"), F.sum("elapsed").alias("_e"))
        .where(F.col("_e") > 0)
        .select("category", "t_us", (F.col("_d") / F.col("_e")).alias("value"))
    )
    at = F.explode(range_steps(F.col("ts_us"), F.col("ts_us"), range_s, step_s))
    sent = increases.select("category", at.alias("t_us"), (F.col("value") / F.lit(float(range_s))).alias("value"))
    return counted.unionByName(sent).groupBy("t_us", "category").agg(F.sum("value").alias("value"))


def trailing_rate(
    metrics: DataFrame,
    metric: str = "task_failures_total",
    range_s: int = 300,
    step_s: int = 60,
    label: str = "error_category",
    zero_fill: bool = True,
) -> DataFrame:
    """Rate over a trailing range at each step `t`, summed by a label.

    Each pair of samples, and each sample of delta temporality, feeds at most `range / step`
    steps.  With `zero_fill`, a zero row with a NULL category is added at each step of the
    sample span that has no NULL-category row.
    """
    samples = select_samples(metrics, [metric], groups={"category": label})
    step_us = int(step_s) * MICROS
    pairs = counter_pairs(samples, step_s, ["category"]).withColumns({"ts_us": F.unix_micros("ts"), "prev_us": F.unix_micros("prev_ts")})
    increases = samples.where(F.col("temporality") == "delta").select(*SERIES, "category", F.unix_micros("ts").alias("ts_us"), "value").distinct()
    rates = rates_at_steps(pairs, increases, SERIES, range_s, step_s)
    # The step range is two numbers (first step after the earliest sample, first step
    # after the latest), read once; steps outside it are dropped with a plain filter.
    extent = samples.agg(F.min(F.unix_micros("ts")).alias("lo"), F.max(F.unix_micros("ts")).alias("hi")).first()
    if extent is None or extent["lo"] is None:
        return samples.sparkSession.createDataFrame([], "t timestamp, error_category string, value double")
    lo = extent["lo"] - extent["lo"] % step_us + step_us
    hi = extent["hi"] - extent["hi"] % step_us + step_us
    summed = rates.where((F.col("t_us") >= F.lit(lo)) & (F.col("t_us") <= F.lit(hi)))
    out = summed.select(F.timestamp_micros("t_us").alias("t"), F.col("category").alias("error_category"), "value")
    return or_default(out, "t", "error_category", lo, hi, step_s) if zero_fill else out


def label_values(
    metrics: DataFrame,
    label: str = "k8s.node.name",
    scope_label: str | None = "k8s.cluster.name",
    scope_value: str | None = "prod-1",
    more_scopes: Mapping[str, str | None] | None = None,
) -> DataFrame:
    """Distinct values of `label`, optionally only where `scope_label` equals `scope_value`
    (and every label of `more_scopes` equals its value, for cascading pickers such as
    namespace within cluster and node; None means any)."""
    rows = metrics
    if scope_label is not None and scope_value is not None:
        rows = rows.where(map_get("labels", scope_label) == F.lit(scope_value))
    for other, wanted in (more_scopes or {}).items():
        if wanted is not None:
            rows = rows.where(map_get("labels", other) == F.lit(wanted))
    values = rows.select(map_get("labels", label).alias("value")).where(F.col("value").isNotNull())
    return values.distinct().orderBy("value")


def label_values_cascade(metrics: DataFrame, cluster: str = "prod-1", nodes: Sequence[str] | None = None) -> DataFrame:
    """Values for three pickers that depend on each other, from one scan: all clusters, the
    nodes of `cluster`, and its namespaces on the chosen `nodes` (all if None)."""
    of_node, of_pod = F.col("metric_name") == "k8s.node.cpu.time", F.col("metric_name") == "k8s.pod.cpu.time"
    node = map_get("labels", "k8s.node.name")
    in_cluster = map_get("labels", "k8s.cluster.name") == F.lit(cluster)
    on_nodes = F.lit(True) if nodes is None else node.isin(list(nodes))
    pickers = {
        "cluster": F.when(of_node, map_get("labels", "k8s.cluster.name")),
        "node": F.when(of_node & in_cluster, node),
        "namespace": F.when(of_pod & in_cluster & on_nodes, map_get("labels", "k8s.namespace.name")),
    }
    offered = F.array(*[F.struct(F.lit(name).alias("picker"), value.alias("value")) for name, value in pickers.items()])
    return metrics.where(of_node | of_pod).select(F.inline(offered)).where(F.col("value").isNotNull()).distinct()


def relabel_keep(metrics: DataFrame, source_labels: Sequence[str], regex: str) -> DataFrame:
    """Keep samples whose source label values, joined with ';', match `regex` entirely.
    A missing label reads as '' and `__name__` is the metric name."""
    parts = [
        F.col("metric_name") if l == "__name__" else F.coalesce(map_get("labels", l), F.lit("")) for l in source_labels
    ]
    return metrics.where(F.concat_ws(";", *parts).rlike(f"^(?:{regex})$"))


def relabel_copy(metrics: DataFrame, copy_from: str, copy_to: str) -> DataFrame:
    """Copy label `copy_from` to `copy_to` (replacing it) where `copy_from` is present."""
    value = map_get("labels", copy_from)
    copied = upsert_map("labels", F.create_map(F.lit(copy_to), value))
    return metrics.withColumn("labels", F.when(value.isNotNull(), copied).otherwise(F.col("labels")))


def relabel_metrics(
    metrics: DataFrame,
    source_labels: Sequence[str] = ("job", "__name__"),
    regex: str = "kube-state-metrics;kube_(deployment|pod)_.*",
    copy_from: str = "ClusterName",
    copy_to: str = "cluster",
) -> DataFrame:
    """Samples whose joined labels match `regex`, with one label copied to a new name."""
    kept = relabel_keep(metrics, source_labels, regex)
    return relabel_copy(kept, copy_from, copy_to).select("seq", "metric_name", "labels")


def enrich_with_hosts(metrics: DataFrame, hosts: DataFrame) -> DataFrame:
    """Attach instance, zone and cluster of the node a sample was taken on."""
    node = map_get("labels", "k8s.node.name")
    rows = metrics.where(node.isNotNull()).select("seq", node.alias("node"))
    dim = hosts.select(
        F.col("host").alias("node"), "instance_id", "zone", F.col("cluster").alias("host_cluster")
    ).dropDuplicates(["node"])
    return rows.join(dim, "node", "left").select("seq", "node", "instance_id", "zone", "host_cluster")


def node_cpu_utilization(metrics: DataFrame, step_s: int = 60, cluster: Sequence[str] | str | None = None) -> DataFrame:
    """CPU in use per node and bucket: summed CPU-time rate over summed allocatable CPU."""
    used, alloc = "k8s.node.cpu.time", "k8s.node.allocatable_cpu"
    scope = {"k8s.cluster.name": cluster}
    groups = {"node": "k8s.node.name"}
    rates = series_rates(select_samples(metrics, [used], scope, groups), step_s, ["node"])
    means = series_means(select_samples(metrics, [alloc], scope, groups), step_s, ["node"])
    return paired(rates.unionByName(means), ["node"], used, alloc, lambda a, b: F.try_divide(a, b))


def request_saturation(metrics: DataFrame, step_s: int = 60) -> DataFrame:
    """Percent of configured request capacity in use per bucket: 100 x summed in-flight
    requests over the mean worker capacity."""
    inflight, capacity = "web_worker_inflight_requests", "web_worker_capacity"
    means = series_means(select_samples(metrics, [inflight, capacity]), step_s)
    per_bucket = means.groupBy("bucket").agg(
        F.sum(F.when(F.col("metric_name") == inflight, F.col("value"))).alias("_A"),
        F.avg(F.when(F.col("metric_name") == capacity, F.col("value"))).alias("_B"),
        F.count_if(F.col("metric_name") == inflight).alias("_na"),
        F.count_if(F.col("metric_name") == capacity).alias("_nb"),
    )
    return per_bucket.where((F.col("_na") > 0) & (F.col("_nb") > 0)).select(
        "bucket", F.try_divide(F.col("_A") * F.lit(100.0), F.col("_B")).alias("value")
    )
