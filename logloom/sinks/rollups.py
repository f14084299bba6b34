"""Long-term tables of condensed metric samples, one for each resolution."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.functions.columns import bucket_start, utc_date
from logloom.functions.ordered import tasks_for
from logloom.functions.storage import write_partitioned
from logloom.operators.metrics import SERIES, select_samples

KEYS = [*SERIES, "is_delta"]


def condense(metrics: DataFrame, step_s: int) -> DataFrame:
    """Last, least, greatest and summed value, count and increase of each series per bucket.

    Samples of delta temporality are series of their own, whose increase is their sum.  For the
    others it adds up the steps from the sample before, wherever that lies, a fall being a
    reset; null where there is none.

    Samples are dealt out by series and bucket and condensed there; only condensed rows meet
    the bucket before."""
    tasks = tasks_for(metrics)
    samples = select_samples(metrics).withColumn("is_delta", F.coalesce(F.col("temporality") == "delta", F.lit(False)))
    group = [*KEYS, "bucket"]
    dealt = samples.select(*KEYS, bucket_start("ts", step_s).alias("bucket"), "ts", "seq", "value").repartition(tasks, *group)
    single = dealt.groupBy(*group, "ts", "value").agg(F.min("seq").alias("seq"))
    before = F.lag("value").over(Window.partitionBy(*group).orderBy("ts", "seq"))
    condensed = single.withColumn("_before", before).groupBy(*group).agg(
        F.max_by("value", F.struct("ts", "seq")).alias("last"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.sum("value").alias("sum"),
        F.count(F.lit(1)).alias("count"),
        F.sum(_step(F.col("value"), F.col("_before"))).alias("_within"),
        F.min_by("value", F.struct("ts", "seq")).alias("_first"),
    )
    last_before = F.lag("last").over(Window.partitionBy(*KEYS).orderBy("bucket"))
    joined = condensed.repartition(tasks, *KEYS).withColumn("_across", _step(F.col("_first"), last_before))
    within, across = F.col("_within"), F.col("_across")
    increase = F.when(F.col("is_delta"), F.col("sum")).otherwise(F.coalesce(within + across, within, across))
    return joined.withColumn("increase", increase).drop("_within", "_first", "_across")


def _step(value: Column, before: Column) -> Column:
    """Increase from one sample to the next, a fall being a reset."""
    return F.when(value < before, value).otherwise(value - before)


def coarser(condensed: DataFrame, step_s: int) -> DataFrame:
    """Condensed samples at a resolution that is a multiple of their own."""
    return condensed.groupBy(*KEYS, bucket_start("bucket", step_s).alias("_wide")).agg(
        F.max_by("last", "bucket").alias("last"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.sum("sum").alias("sum"),
        F.sum("count").alias("count"),
        F.sum("increase").alias("increase"),
    ).withColumnRenamed("_wide", "bucket")


def store_rollups(spark: SparkSession, metrics: DataFrame, path: str, resolutions: Sequence[int] = (300, 1800)) -> DataFrame:
    """Write a table for each resolution (seconds) under `path`, partitioned by date, and return
    all of them.  A rerun replaces the tables.

    Only the finest table is made from the samples; each other one is made from the one before,
    so a resolution must be a multiple of the next finer one."""
    steps = sorted(set(resolutions))
    if any(wide % fine for fine, wide in zip(steps, steps[1:])):
        raise ValueError(f"each of the resolutions {steps} must be a multiple of the one before")
    stored: list[DataFrame] = []
    for step_s in steps:
        rows = coarser(stored[-1], step_s) if stored else condense(metrics, step_s)
        target = f"{path}/{step_s}s"
        write_partitioned(rows.withColumn("date", utc_date("bucket")), target, ["date"])
        stored.append(spark.read.parquet(target).select(*rows.columns))
    result = [
        rows.select(F.lit(step_s).alias("resolution"), "metric_name", F.map_from_entries("series").alias("labels"), *rows.columns[2:])
        for step_s, rows in zip(steps, stored)
    ]
    whole = result[0]
    for rows in result[1:]:
        whole = whole.unionByName(rows)
    return whole
