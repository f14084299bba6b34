"""Storing telemetry tables in one or more destinations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.columns import utc_date
from logloom.functions.storage import write_partitioned


def write_telemetry(spark: SparkSession, df: DataFrame, paths: Sequence[str], ts_col: str = "ts") -> None:
    """Store `df` partitioned by the UTC date of `ts_col` in every destination.

    The rows are computed once: the first destination is written from the plan and the
    others are copied from it, so fan-out never re-runs the upstream work."""
    if not paths:
        return
    dated = df if "date" in df.columns else df.withColumn("date", utc_date(ts_col))
    write_partitioned(dated, paths[0], ["date"])
    for path in paths[1:]:
        write_partitioned(spark.read.parquet(paths[0]), path, ["date"])
