"""Replaying alert rules over stored metrics."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.columns import MICROS
from logloom.operators.metrics import select_samples, series_means


@dataclass(frozen=True)
class AlertRule:
    """Fires when the summed value of `metric` per value of `label` is `above` or `below` the
    limit for `hold` buckets in a row."""

    name: str
    metric: str
    label: str
    side: str
    limit: float
    hold: int = 1

    def __post_init__(self) -> None:
        if self.side not in ("above", "below") or self.hold < 1:
            raise ValueError(f"rule {self.name}: side must be 'above' or 'below', and hold at least 1")


def replay_alert_rules(metrics: DataFrame, rules: Sequence[AlertRule], step_s: int = 300) -> DataFrame:
    """One row per incident of each rule: when it started, fired and ended, and its worst value.

    All rules share one scan and one mean per series and bucket.  Only the buckets of one
    target are ever put in order together, and their number follows from the time covered."""
    if len({r.name for r in rules}) < len(rules):
        raise ValueError("rule names must differ")
    means = series_means(select_samples(metrics, sorted({r.metric for r in rules})), step_s)
    labels = F.map_from_entries("series")
    watched = [
        F.when(
            F.col("metric_name") == r.metric,
            F.struct(
                F.lit(r.name).alias("rule"),
                F.try_element_at(labels, F.lit(r.label)).alias("target"),
                # Turned round for `below`, so that the worst value is always the largest.
                F.lit(1.0 if r.side == "above" else -1.0).alias("sign"),
                F.lit(float(r.limit)).alias("limit"),
                F.lit(r.hold).alias("hold"),
            ),
        )
        for r in rules
    ]
    seen = means.select("bucket", "value", F.explode(F.array_compact(F.array(*watched))).alias("r")).select("bucket", "value", "r.*")
    incident = ["rule", "target", "sign", "hold"]
    values = seen.groupBy(*incident, "limit", "bucket").agg(F.sum("value").alias("value"))
    beyond = values.where(F.col("value") * F.col("sign") > F.col("limit") * F.col("sign"))
    number = F.unix_micros("bucket") / F.lit(step_s * MICROS)
    # The bucket's number less its place is the same along a run of adjacent buckets.
    run = number.cast("long") - F.row_number().over(Window.partitionBy("rule", "target").orderBy("bucket"))
    runs = beyond.withColumn("run", run).groupBy(*incident, "run").agg(
        F.unix_micros(F.min("bucket")).alias("first"),
        F.unix_micros(F.max("bucket")).alias("last"),
        F.count(F.lit(1)).alias("length"),
        (F.max(F.col("value") * F.col("sign")) * F.col("sign")).alias("worst"),
    )
    step = F.lit(step_s * MICROS)
    return runs.where(F.col("length") >= F.col("hold")).select(
        "rule",
        "target",
        F.timestamp_micros("first").alias("started"),
        F.timestamp_micros(F.col("first") + F.col("hold") * step).alias("fired"),
        F.timestamp_micros(F.col("last") + step).alias("ended"),
        "worst",
    )
