"""Cloud-style metric statistics and dimension rollups.

`period_statistics` and `delayed_statistic` compute, per spec, the statistics a cloud
metric exporter would read (Average, Maximum, Minimum, Sum, SampleCount and exact `pNN`)
for each dimension tuple and period.  `rollup_dimensions` groups samples by declared
dimension sets, where one sample can feed several declarations.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.columns import MICROS, bucket_start, map_get, or_empty, series_labels
from logloom.functions.quantiles import exact_percentiles

DEFAULT_STATISTICS = ["Average", "Maximum", "Minimum", "Sum", "SampleCount"]
PERCENTILE = re.compile(r"^p(\d+(?:\.\d+)?)$")
DEFAULT_PERIOD_S = 60


def _spec_samples(metrics: DataFrame, specs: DataFrame) -> DataFrame:
    """Samples matched to specs by metric name and `namespace` label, with every dimension
    label present; `dimensions` is the map of those labels.  Re-sent samples count once."""
    samples = (
        metrics.where(~F.isnan("value"))
        .select(
            "metric_name",
            map_get("labels", "namespace").alias("namespace"),
            "labels",
            series_labels("labels").alias("series"),
            "ts",
            "value",
        )
        .where(F.col("namespace").isNotNull())
    )
    spec_cols = specs.select(
        "spec_id",
        "namespace",
        "metric_name",
        F.coalesce("dimensions", F.array().cast("array<string>")).alias("dims"),
        F.coalesce("period_s", F.lit(DEFAULT_PERIOD_S)).alias("period_s"),
        F.when(F.size(F.coalesce("statistics", F.array())) > 0, F.col("statistics"))
        .otherwise(F.array(*[F.lit(s) for s in DEFAULT_STATISTICS]))
        .alias("wanted"),
        "range_s",
        "delay_s",
    )
    joined = samples.join(spec_cols, ["metric_name", "namespace"])
    has_all = F.forall("dims", lambda d: F.map_contains_key(or_empty("labels"), d))
    keep = F.map_filter(or_empty("labels"), lambda k, v: F.array_contains(F.col("dims"), k))
    return (
        joined.where(has_all)
        .withColumn("dim_entries", F.array_sort(F.map_entries(keep)))
        .dropDuplicates(["spec_id", "series", "ts", "value"])
    )


def _statistic_names(specs: DataFrame) -> list[str]:
    """Percentile statistics requested by any spec (the spec table is small configuration)."""
    rows = specs.select(F.explode_outer("statistics").alias("s")).distinct().collect()
    return sorted({r.s for r in rows if r.s and PERCENTILE.match(r.s)})


def _period_values(samples: DataFrame, percentiles: Sequence[str]) -> DataFrame:
    """One row per spec, dimension tuple and period with the requested statistics."""
    step_us = F.col("period_s").cast("long") * F.lit(MICROS)
    us = F.unix_micros("ts")
    dated = samples.withColumn("period_start", F.timestamp_micros(us - F.pmod(us, step_us)))
    keys = ["spec_id", "dim_entries", "period_start"]
    grouped = dated.groupBy(*keys, "wanted").agg(
        F.avg("value").alias("Average"),
        F.max("value").alias("Maximum"),
        F.min("value").alias("Minimum"),
        F.sum("value").alias("Sum"),
        F.count(F.lit(1)).cast("double").alias("SampleCount"),
    )
    stats = [F.struct(F.lit(s).alias("statistic"), F.col(s).alias("value")) for s in DEFAULT_STATISTICS]
    if percentiles:
        fractions = [float(PERCENTILE.match(p).group(1)) / 100.0 for p in percentiles]
        names = [f"_q{i}" for i in range(len(percentiles))]
        asked = dated.where(F.exists("wanted", lambda s: s.isin(list(percentiles))))
        exact = exact_percentiles(asked, keys, "value", fractions, names)
        grouped = grouped.join(exact, keys, "left")
        stats += [F.struct(F.lit(p).alias("statistic"), F.col(n).alias("value")) for p, n in zip(percentiles, names)]
    return grouped.select(
        "spec_id",
        F.map_from_entries("dim_entries").alias("dimensions"),
        "dim_entries",
        "period_start",
        F.inline(F.filter(F.array(*stats), lambda s: F.array_contains(F.col("wanted"), s["statistic"]))),
    )


def period_statistics(metrics: DataFrame, specs: DataFrame) -> DataFrame:
    """Statistics per spec (without a read delay), dimension tuple and period."""
    live = specs.where(F.col("delay_s").isNull())
    values = _period_values(_spec_samples(metrics, live), _statistic_names(live))
    return values.select("spec_id", "dimensions", "period_start", "statistic", "value")


def delayed_statistic(metrics: DataFrame, specs: DataFrame, as_of: str = "2026-03-09 00:00:00") -> DataFrame:
    """For specs with a read delay: per dimension tuple and statistic, the value of the
    newest full period holding samples within `[as_of - delay - range, as_of - delay)`,
    stamped `as_of`.  Periods that reach out of that range are incomplete and do not count."""
    delayed = specs.where(F.col("delay_s").isNotNull())
    as_of_ts = F.to_timestamp(F.lit(as_of + " +0000"), "yyyy-MM-dd HH:mm:ss Z")
    samples = _spec_samples(metrics, delayed)
    end_us = F.unix_micros(as_of_ts) - F.col("delay_s").cast("long") * F.lit(MICROS)
    start_us = end_us - F.coalesce("range_s", "period_s", F.lit(DEFAULT_PERIOD_S)).cast("long") * F.lit(MICROS)
    us = F.unix_micros("ts")
    step_us = F.col("period_s").cast("long") * F.lit(MICROS)
    period_us = us - F.pmod(us, step_us)
    windowed = samples.where((period_us >= start_us) & (period_us + step_us <= end_us))
    values = _period_values(windowed, _statistic_names(delayed))
    newest = values.groupBy("spec_id", "dim_entries", "statistic").agg(
        F.max_by("value", "period_start").alias("value")
    )
    return newest.select(
        "spec_id",
        F.map_from_entries("dim_entries").alias("dimensions"),
        "statistic",
        as_of_ts.alias("ts"),
        "value",
    )


@dataclass(frozen=True)
class Declaration:
    """A dimension declaration: samples whose joined `source_labels` match `label_matcher`
    (and whose name matches `metric_selector`) are grouped by `dimensions`."""

    number: int
    source_labels: tuple[str, ...]
    label_matcher: str
    dimensions: tuple[str, ...]
    metric_selector: str | None = None


# Dimension declarations of the cluster metrics agent: API-server request metrics by
# resource, controller name and status code, and kube-state metrics per workload kind.
CLUSTER_DECLARATIONS = (
    Declaration(
        1,
        ("job", "resource"),
        "^kubernetes-apiservers;(services|daemonsets.apps|deployments.apps|configmaps|endpoints|secrets|serviceaccounts|replicasets.apps)",
        ("ClusterName", "Service", "resource"),
    ),
    Declaration(2, ("job", "name"), "^kubernetes-apiservers;APIServiceRegistrationController$", ("ClusterName", "Service", "name")),
    Declaration(3, ("job", "code"), "^kubernetes-apiservers;2[0-9]{2}$", ("ClusterName", "Service", "code")),
    Declaration(4, ("job",), "^kubernetes-apiservers", ("ClusterName", "Service")),
    Declaration(5, ("job", "resource"), ".*kube-state-metrics.*", ("ClusterName", "namespace", "deployment"), "^kube_deployment_.*"),
    Declaration(6, ("job", "resource"), ".*kube-state-metrics.*", ("ClusterName", "namespace", "daemonset"), "^kube_daemonset_.*"),
    Declaration(7, ("job", "resource"), ".*kube-state-metrics.*", ("ClusterName", "namespace", "pod"), "^kube_pod_.*"),
)


def declaration_match(d: Declaration) -> Column:
    """True for samples (with `labels`, `metric_name`) that feed declaration `d`."""
    joined = F.concat_ws(";", *[F.coalesce(map_get("labels", l), F.lit("")) for l in d.source_labels])
    cond = joined.rlike(d.label_matcher)
    if d.metric_selector:
        cond = cond & F.col("metric_name").rlike(d.metric_selector)
    for dim in d.dimensions:
        cond = cond & map_get("labels", dim).isNotNull()
    return cond


def rollup_dimensions(
    metrics: DataFrame, declarations: Sequence[Declaration] = CLUSTER_DECLARATIONS, step_s: int = 60
) -> DataFrame:
    """Sum, count, min and max per declaration, metric, dimension tuple and bucket.

    Every sample is expanded to the declarations it matches (at most one row each) and the
    whole rollup is a single aggregation.
    """
    matches = []
    for d in declarations:
        dims = [F.struct(F.lit(k).alias("key"), map_get("labels", k).alias("value")) for k in sorted(d.dimensions)]
        matches.append(
            F.when(declaration_match(d), F.struct(F.lit(d.number).alias("declaration"), F.array(*dims).alias("dims")))
        )
    expanded = (
        metrics.where(~F.isnan("value"))
        .select("metric_name", "ts", "value", F.filter(F.array(*matches), lambda m: m.isNotNull()).alias("_m"))
        .where(F.size("_m") > 0)
        .select("metric_name", bucket_start("ts", step_s).alias("bucket"), "value", F.explode("_m").alias("_d"))
    )
    return (
        expanded.groupBy(F.col("_d.declaration").alias("declaration"), "metric_name", F.col("_d.dims").alias("dims"), "bucket")
        .agg(
            F.sum("value").alias("sum"),
            F.count(F.lit(1)).alias("count"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
        )
        .select("declaration", "metric_name", F.map_from_entries("dims").alias("dimensions"), "bucket", "sum", "count", "min", "max")
    )
