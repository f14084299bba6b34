"""Stored tables: few files per folder, and an end for those that jobs write for themselves."""

from __future__ import annotations

import os
from pathlib import Path

from logloom.functions.storage import temporary_tables, write_partitioned
from logloom.plans import dashboards, inventory, traces


def test_files_per_date_do_not_follow_the_number_of_tasks(spark, tmp_path):
    df = spark.range(0, 6000, numPartitions=40).selectExpr("id", "date_add(DATE'2026-03-02', CAST(id % 3 AS INT)) AS date")
    path = tmp_path / "by_date"
    write_partitioned(df, str(path), ["date"])
    files = [len(list(Path(d).glob("*.parquet"))) for d in path.glob("date=*")]
    assert len(files) == 3 and max(files) <= 2
    assert spark.read.parquet(str(path)).count() == 6000


def test_shared_tables_end_with_their_result(spark, data_dir, tmp_path):
    spark.conf.set("logloom.output.dir", str(tmp_path))
    try:
        with temporary_tables(spark):
            for job in (dashboards.run_api_report, traces.run_page_load_report, inventory.run_rank_replicas):
                assert job(spark, os.path.join(data_dir, "sf0.001")).count() > 0
            assert os.listdir(tmp_path / "materialized")
        assert os.listdir(tmp_path / "materialized") == []
    finally:
        spark.conf.unset("logloom.output.dir")
