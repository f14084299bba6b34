"""Container and host log jobs over the raw line table.

The ingest job is the batch form of the node log flow: drop re-delivered lines, decode,
rejoin split lines, merge multi-line records, attach pod metadata as of each record's
time, and store the records by date.  Undecodable lines go to a quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.columns import utc_date
from logloom.functions.ordered import tasks_for
from logloom.functions.storage import SharedTables, table_path, write_partitioned
from logloom.operators import containers as C
from logloom.operators import hostlogs
from logloom.sources.tables import read_table

LOG_TABLE_COLUMNS = C.LOG_TABLE_COLUMNS
ROUTED_COLUMNS = ["source_id", "seq", "log_group", "log_stream", "date"]


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_lines")


def write_quarantine(spark: SparkSession, quarantine: DataFrame, name: str) -> str:
    """Store undecodable lines (replacing an earlier run's) and return the path."""
    path = table_path(spark, name)
    quarantine.write.mode("overwrite").parquet(path)
    return path


def run_decode_container_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded container lines; undecodable lines are stored in a quarantine table."""
    decoded, quarantine = C.decode_container_lines(_raw(spark, tables_dir))
    write_quarantine(spark, quarantine, "container_quarantine")
    return decoded.select(*C.DECODED_COLUMNS)


def run_join_partial_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Container lines with runtime-split pieces rejoined."""
    raw = _raw(spark, tables_dir)
    decoded, _ = C.decode_container_lines(raw, tasks_for(raw))
    return C.join_partial_lines(decoded)


def run_recombine_multiline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multi-line records (collector start rule) per container log file."""
    raw = _raw(spark, tables_dir)
    tasks = tasks_for(raw)
    decoded, _ = C.decode_container_lines(raw, tasks)
    return C.recombine_multiline(C.join_partial_lines(decoded), "collector", tasks=tasks)


def container_records(lines: DataFrame, pods: DataFrame, rule: str = "collector", tasks: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Enriched multi-line records of decoded application lines, and the quarantined lines."""
    decoded, quarantine = C.split_decoded(lines, tasks)
    records = C.recombine_multiline(C.join_partial_lines(decoded), rule, tasks=tasks)
    return C.enrich_records(records, pods), quarantine


def run_container_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw container files to enriched, reassembled records stored by date.

    Lines are decoded once into a table of this job, which both outputs read."""
    path = table_path(spark, "container_logs")
    with SharedTables(spark, "decoded-lines") as tables:
        lines = C.application_lines(_raw(spark, tables_dir))
        lines = tables.save(lines.withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))))
        records, quarantine = container_records(lines, read_table(spark, tables_dir, "pods"), tasks=tasks_for(lines))
        write_quarantine(spark, quarantine, "container_quarantine")
        write_partitioned(records, path, ["date"])
    return spark.read.parquet(path).select(*LOG_TABLE_COLUMNS)


def run_route_logs_to_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw line with its destination group and stream, stored by group and date."""
    routed = C.route(_raw(spark, tables_dir), "prod-1").withColumn("date", utc_date("read_ts"))
    path = table_path(spark, "routed_lines")
    write_partitioned(routed.select(*ROUTED_COLUMNS, "tag", "line", "read_ts"), path, ["log_group", "date"])
    return spark.read.parquet(path).select(*ROUTED_COLUMNS)


def run_read_journal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Container runtime and kubelet journal entries."""
    return hostlogs.read_journal(_raw(spark, tables_dir))


def run_parse_syslog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host syslog lines parsed, with 2026 as the year."""
    return hostlogs.parse_syslog(_raw(spark, tables_dir), 2026)

