"""Inventory jobs: replica health, orphaned TLS secrets and imported configuration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.functions.storage import table_path
from logloom.operators import inventory as I
from logloom.sources.tables import read_table


def _replicas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "replica_status")


def run_replication_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pending replication queue entries of the telemetry databases."""
    return I.replication_backlog(_replicas(spark, tables_dir), "telemetry%")


def run_unhealthy_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Telemetry tables with a backlog, delay, read-only replica or queue exception."""
    return I.unhealthy_tables(_replicas(spark, tables_dir), "telemetry%")


def run_rank_replicas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Telemetry replicas, worst backlog first."""
    return I.rank_replicas(_replicas(spark, tables_dir), "telemetry%")


def run_find_orphan_tls_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TLS secrets without a ready certificate of the same name."""
    return I.find_orphans(read_table(spark, tables_dir, "cluster_objects"))


def run_upsert_dashboards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final dashboard state after replaying every import; rejected rows are stored."""
    state, rejected = I.upsert_by_key(read_table(spark, tables_dir, "config_history"), "dashboard")
    rejected.write.mode("overwrite").parquet(table_path(spark, "dashboard_import_rejects"))
    return state


def run_latest_parser_config_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current parser pipeline definitions, falling back to the previous good version."""
    return I.latest_versions(read_table(spark, tables_dir, "config_history"), "previous")
