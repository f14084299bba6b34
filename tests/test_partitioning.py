"""Results do not depend on how many shuffle partitions Spark uses."""

from __future__ import annotations

import pytest

from logloom.plans import containers, logs, metrics, traces
from tests.oracle import diff, spark_rows

JOBS = [
    containers.run_recombine_multiline,
    metrics.run_counter_rate,
    metrics.run_trailing_rate_or_zero,
    traces.run_latency_percentiles,
    logs.run_enrich_with_pods,
    logs.run_enrich_with_ip_ranges,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_same_result_for_any_partition_count(spark, sf001, job):
    results = []
    for partitions in ("3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            results.append(spark_rows(job(spark, sf001)))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
            spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert not diff(results[0], results[1])
