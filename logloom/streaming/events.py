"""Counting cluster events from log records read as a stream.

Each micro-batch stores the counts of its own records, and reading adds them up.  So a
record that arrives days late still counts in its bucket, and no watermark drops it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.operators.events import EVENT_STEP_S, REASON, event_count_over_time
from logloom.streaming.runner import FILES_PER_BATCH, StreamJob, read_batches, start_batches, table_stream


class EventCounts:
    """Matching events per epoch-aligned bucket (all events when `filter_value` is None)."""

    def __init__(
        self, spark: SparkSession, logs_path: str, step_s: int = EVENT_STEP_S, filter_key: str = REASON, filter_value: str | None = "Pulled"
    ):
        self._spark, self._logs = spark, logs_path
        self._match = (step_s, filter_key, filter_value)
        self._job = StreamJob(spark, "event_counts", "\n".join(map(str, (logs_path, *self._match))))

    def start(self, every: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> StreamingQuery:
        """Count the records that are there and not counted yet or, with an interval such as
        `1 minute`, also whatever arrives until the query is stopped."""
        logs = table_stream(self._spark, self._logs, files_per_batch)
        return start_batches(
            logs, self._job.path("counts"), self._job.checkpoint("counts"), lambda batch: event_count_over_time(batch, *self._match), every
        )

    def read(self) -> DataFrame:
        """The counts so far."""
        stored = read_batches(self._spark, self._job.path("counts"), "bucket timestamp, count long")
        return stored.groupBy("bucket").agg(F.sum("count").alias("count"))
