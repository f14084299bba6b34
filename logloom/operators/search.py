"""Search over logs and spans: conditions on fields of either table, one form of result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.operators.filters import Condition, field, filter_compare, filter_time_range
from logloom.operators.traces import distinct_spans

SHOWN = ("http.route", "http.status_code", "duration_nano", "k8s.pod.name", "body")


def _matches(rows: DataFrame, id_col: str, conditions: Sequence[Condition], fields: Sequence[str], start: str | None, end: str | None) -> DataFrame:
    found = filter_compare(filter_time_range(rows, start, end), conditions)
    texts = F.array(*[F.struct(F.lit(f).alias("key"), field(rows, f).cast("string").alias("value")) for f in fields])
    present = F.map_from_entries(F.filter(texts, lambda e: e["value"].isNotNull()))
    return found.select(F.col(id_col).cast("string").alias("id"), "ts", present.cast("map<string,string>").alias("fields"))


def search_telemetry(
    logs: DataFrame,
    spans: DataFrame,
    log_conditions: Sequence[Condition],
    span_conditions: Sequence[Condition],
    fields: Sequence[str] = SHOWN,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Logs and spans of `[start, end)` that meet all conditions of their table: `signal`
    (`log` or `span`), `id`, `ts` and the chosen `fields` that are present, as text.

    Copies of a span count once; log records that were delivered again stay."""
    found_logs = _matches(logs, "record_id", log_conditions, fields, start, end)
    found_spans = _matches(spans, "span_id", span_conditions, fields, start, end)
    once = distinct_spans(found_spans.withColumnRenamed("id", "span_id")).withColumnRenamed("span_id", "id")
    return once.select(F.lit("span").alias("signal"), "*").unionByName(found_logs.select(F.lit("log").alias("signal"), "*"))
