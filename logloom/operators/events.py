"""Cluster event counts: totals per condition and counts per time bucket.

Events are log records carrying `k8s.object.kind` and `k8s.event.reason` attributes.
All totals come from one scan (`count_if` per condition), and the bucketed panels of the
events dashboard share one grouped aggregation, so the table is read once per report.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.columns import bucket_start, map_get
from logloom.operators.series import union_all

EVENT_STEP_S = 1980
KIND = "k8s.object.kind"
REASON = "k8s.event.reason"
FIELD_PATH = "k8s_object_fieldpath"


def attr_is(key: str, value: str) -> Column:
    """True where attribute `key` equals `value` exactly (NULL counts as false)."""
    return F.coalesce(map_get("attributes", key) == F.lit(value), F.lit(False))


def event_conditions(field_path: str = "spec.containers{api}") -> dict[str, Column]:
    """The value panels of the events dashboard, as named conditions."""
    return {
        "all": F.lit(True),
        "deployments": attr_is(KIND, "Deployment"),
        "pulled": attr_is(REASON, "Pulled"),
        "scaling": attr_is(REASON, "ScalingReplicaSet"),
        "scheduled": attr_is(REASON, "Scheduled"),
        "successful_create": attr_is(REASON, "SuccessfulCreate"),
        "successful_delete": attr_is(REASON, "SuccessfulDelete"),
        "killing": attr_is(REASON, "Killing"),
        "field_path": attr_is(FIELD_PATH, field_path),
    }


def timed_events(logs: DataFrame) -> DataFrame:
    """Records with an event time; re-delivered copies are kept."""
    return logs.where(F.col("ts").isNotNull())


def count_totals(logs: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """One row per named condition with the number of rows meeting it (one scan)."""
    totals = logs.agg(*[F.count_if(c).alias(f"c{i}") for i, c in enumerate(conditions.values())])
    entries = F.array(
        *[F.struct(F.lit(n).alias("condition"), F.col(f"c{i}").alias("count")) for i, n in enumerate(conditions)]
    )
    return totals.select(F.inline(entries))


def event_counts(logs: DataFrame, field_path: str = "spec.containers{api}") -> DataFrame:
    """Whole-range counts of cluster events per named condition."""
    return count_totals(timed_events(logs), event_conditions(field_path))


def count_over_time(logs: DataFrame, step_s: int, condition: Column | None = None) -> DataFrame:
    """Rows meeting `condition` per epoch-aligned bucket; buckets without any are absent."""
    rows = logs if condition is None else logs.where(condition)
    return rows.groupBy(bucket_start("ts", step_s).alias("bucket")).agg(F.count(F.lit(1)).alias("count"))


def event_count_over_time(
    logs: DataFrame, step_s: int = EVENT_STEP_S, filter_key: str = REASON, filter_value: str | None = "Pulled"
) -> DataFrame:
    """Matching events per epoch-aligned bucket (all events when `filter_value` is None)."""
    cond = None if filter_value is None else attr_is(filter_key, filter_value)
    return count_over_time(timed_events(logs), step_s, cond)


def cluster_events_report(logs: DataFrame, step_s: int = EVENT_STEP_S, field_path: str = "spec.containers{api}") -> DataFrame:
    """Events dashboard in long form: bucketed counts and the value panels.

    The graph panels are computed together: one aggregation by bucket with a `count_if`
    per panel, then unpivoted, keeping buckets with matches only.
    """
    events = timed_events(logs)
    graphs = {
        "events_over_time": F.lit(True),
        "deployments_over_time": attr_is(KIND, "Deployment"),
        "pods_over_time": attr_is(KIND, "Pod"),
        "pulled_over_time": attr_is(REASON, "Pulled"),
        "scaling_over_time": attr_is(REASON, "ScalingReplicaSet"),
        "created_over_time": attr_is(REASON, "SuccessfulCreate"),
    }
    per_bucket = events.groupBy(bucket_start("ts", step_s).alias("bucket")).agg(
        *[F.count_if(c).alias(f"c{i}") for i, c in enumerate(graphs.values())]
    )
    entries = F.array(*[F.struct(F.lit(n).alias("panel"), F.col(f"c{i}").alias("n")) for i, n in enumerate(graphs)])
    graph_rows = (
        per_bucket.select("bucket", F.inline(entries))
        .where(F.col("n") > 0)
        .select("panel", "bucket", F.create_map().cast("map<string,string>").alias("groups"), F.lit("count").alias("stat"), F.col("n").cast("double").alias("value"))
    )
    totals = event_counts(logs, field_path)
    value_rows = totals.select(
        F.col("condition").alias("panel"),
        F.lit(None).cast("timestamp").alias("bucket"),
        F.create_map().cast("map<string,string>").alias("groups"),
        F.lit("count").alias("stat"),
        F.col("count").cast("double").alias("value"),
    )
    return union_all([graph_rows, value_rows])


def attribute_values(logs: DataFrame, metrics: DataFrame, spans: DataFrame, key: str = "k8s.pod.name") -> DataFrame:
    """Distinct values of `key` across log attributes and resources, metric labels, and
    span attributes and resources.  Each source is de-duplicated map-side before the
    union, so only distinct values cross the shuffle."""
    sources = [
        logs.select(map_get("attributes", key).alias("value")),
        logs.select(map_get("resource", key).alias("value")),
        metrics.select(map_get("labels", key).alias("value")),
        spans.select(map_get("attributes", key).alias("value")),
        spans.select(map_get("resource", key).alias("value")),
    ]
    return union_all([s.where(F.col("value").isNotNull()) for s in sources]).distinct()

