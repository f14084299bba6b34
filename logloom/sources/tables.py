"""Reading the stored telemetry tables.

Each table is a Parquet dataset `<tables_dir>/<name>.parquet`.  Reads are lazy, so the
filters and projections of later operators reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "raw_lines",
    "log_records",
    "metric_samples",
    "spans",
    "payloads",
    "pods",
    "cluster_objects",
    "hosts",
    "metric_specs",
    "ip_ranges",
    "replica_status",
    "config_history",
)


def table_location(tables_dir: str, name: str) -> str:
    """Path of a stored table in a tables folder."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a stored table (lazily, so later filters reach the scan)."""
    return spark.read.parquet(table_location(tables_dir, name))
