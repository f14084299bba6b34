"""Receiving telemetry: payloads read as a stream become tables of spans, samples and logs.

Each signal has a query and a table of its own, partitioned by date, and a fourth query sets
aside the bodies that can't be read.  The file sinks store each record exactly once, also
over restarts.  Ids of payloads stay in the state without a time limit, because a payload may be
delivered again days later.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.functions.columns import upsert_map, utc_date
from logloom.operators import payloads as P
from logloom.streaming.runner import FILES_PER_BATCH, StreamJob, read_sink, start, table_stream

ENVIRONMENT = "deployment.environment"
# Signal: how its payloads are read, and the column that names a record.
SIGNALS = {"span": (P.otlp_spans, "name"), "metric": (P.otlp_samples, "metric_name"), "log": (P.flatten_otlp_logs, "body")}


class Collector:
    """Stores what the payloads of a table hold, with `environment` stamped on every resource."""

    def __init__(self, spark: SparkSession, payloads_path: str, environment: str):
        self._spark, self._payloads, self._environment = spark, payloads_path, environment
        self._job = StreamJob(spark, "collector", f"{payloads_path}\n{environment}")

    def _records(self, payloads: DataFrame, signal: str) -> tuple[DataFrame, DataFrame]:
        records, bad = SIGNALS[signal][0](payloads)
        stamp = F.create_map(F.lit(ENVIRONMENT), F.lit(self._environment))
        return records.withColumns({"resource": upsert_map("resource", stamp), "date": utc_date("ts")}), bad

    def start(self, every: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> list[StreamingQuery]:
        """Store the payloads that are there and not stored yet or, with an interval such as
        `10 seconds`, also whatever arrives until the queries are stopped."""
        payloads = table_stream(self._spark, self._payloads, files_per_batch)
        read = {signal: self._records(payloads, signal) for signal in SIGNALS}
        bad = reduce(DataFrame.unionByName, [bad for _, bad in read.values()])
        return [
            *[start(records, self._job.path(s), self._job.checkpoint(s), every, ("date",)) for s, (records, _) in read.items()],
            start(bad, self._job.path("quarantine"), self._job.checkpoint("quarantine"), every),
        ]

    def _stored(self, name: str, like: DataFrame) -> DataFrame:
        return read_sink(self._spark, self._job.path(name), like.schema)

    def read(self, signal: str) -> DataFrame:
        """The stored records of a signal (`span`, `metric` or `log`) with all their fields."""
        return self._stored(signal, self._records(self._spark.read.parquet(self._payloads), signal)[0])

    def quarantine(self) -> DataFrame:
        """The payloads that could not be read."""
        return self._stored("quarantine", self._records(self._spark.read.parquet(self._payloads), "log")[1])

    def overview(self) -> DataFrame:
        """All stored records by signal, with what they have in common."""
        rows = [
            self.read(signal).select(F.lit(signal).alias("signal"), "payload_id", "date", "ts", F.col(name).alias("name"), "resource")
            for signal, (_, name) in SIGNALS.items()
        ]
        return reduce(DataFrame.unionByName, rows)
