"""Span operators: rates, latency percentiles, span lists, page-load summaries.

Exporters retry, so identical span rows can arrive twice; every operator here counts a
span once (`distinct_spans`).  Percentiles are exact (`percentile`, linear interpolation)
unless the approximate variant is asked for, which keeps a bounded sketch per group.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.columns import bucket_start, finite_number, map_get
from logloom.functions.quantiles import exact_percentiles
from logloom.functions.storage import materialize
from logloom.operators.filters import Condition, Field, filter_compare, filter_time_range, select_fields
from logloom.operators.series import long_form, null_safe_join, top_groups, union_all

PAGE_LOAD = "browser.page_load"
NAV_PREFIX = "browser.navigation."
QUANTILES = (0.5, 0.95, 0.99)
P_NAMES = ("p50", "p95", "p99")
SLOW_NANOS = 1_000_000_000


def distinct_spans(spans: DataFrame) -> DataFrame:
    """One row per span: repeated rows share `span_id` and are identical."""
    return spans.dropDuplicates(["span_id"])


def span_rate(
    spans: DataFrame, service: str, step_s: int = 60, errors_only: bool = False, with_count: bool = False
) -> DataFrame:
    """Spans per second per bucket, by route (or by status code for failed spans).

    With `with_count`, also the span count (`spans`), an exact ranking score."""
    key = "http.status_code" if errors_only else "http.route"
    rows = spans.where(F.col("service_name") == service)
    if errors_only:
        rows = rows.where(F.col("has_error"))
    # Copies are identical, so they can be removed after projecting to the few columns
    # used: the shuffle then carries no attribute maps.
    rows = distinct_spans(
        rows.select("span_id", bucket_start("ts", step_s).alias("bucket"), map_get("attributes", key).alias("group_value"))
    )
    rates = (
        rows.groupBy("bucket", "group_value")
        .agg(F.count(F.lit(1)).alias("spans"))
        .select("bucket", "group_value", (F.col("spans") / F.lit(float(step_s))).alias("rate"), "spans")
    )
    return rates if with_count else rates.drop("spans")


def _route_durations(spans: DataFrame, service: str, step_s: int) -> DataFrame:
    rows = spans.where(F.col("service_name") == service).select(
        "span_id",
        bucket_start("ts", step_s).alias("bucket"),
        map_get("attributes", "http.route").alias("route"),
        "duration_nano",
    )
    return distinct_spans(rows).drop("span_id")


def route_percentiles(spans: DataFrame, service: str, step_s: int) -> DataFrame:
    """Exact p50, p95 and p99 of duration per bucket and route (no route holds all its
    durations in one task; see `logloom.functions.quantiles`)."""
    return exact_percentiles(_route_durations(spans, service, step_s), ["bucket", "route"], "duration_nano", QUANTILES, P_NAMES)


def latency_percentiles(spans: DataFrame, service: str = "web-api", step_s: int = 86400, k: int = 10) -> DataFrame:
    """Route percentiles for the `k` routes with the highest mean per-bucket p95."""
    return top_groups(route_percentiles(spans, service, step_s), ["route"], "p95", k)


def approx_latency_percentiles(
    spans: DataFrame, service: str = "web-api", step_s: int = 86400, accuracy: int = 10_000
) -> DataFrame:
    """Approximate route percentiles from a mergeable quantile sketch per group.

    Memory per group is bounded by `accuracy`, not by the number of spans; each result is
    an observed duration whose rank is within `1/accuracy` of the exact rank.
    """
    pct = F.percentile_approx("duration_nano", list(QUANTILES), accuracy)
    return (
        _route_durations(spans, service, step_s)
        .groupBy("bucket", "route")
        .agg(pct.alias("_p"))
        .select("bucket", "route", *[F.col("_p")[i].alias(n) for i, n in enumerate(["p50", "p95", "p99"])])
    )


def list_spans(
    spans: DataFrame,
    service: str = "web-api",
    errors_only: bool = False,
    slower_than: int | None = None,
    limit: int = 100,
) -> DataFrame:
    """The most recent spans of a service (newest first, then span id), optionally only
    failed ones or those slower than `slower_than` nanoseconds."""
    rows = spans.where(F.col("service_name") == service)
    if errors_only:
        rows = rows.where(F.col("has_error"))
    if slower_than is not None:
        rows = rows.where(F.col("duration_nano") > F.lit(int(slower_than)))
    rows = rows.select(
        "ts",
        "span_id",
        "trace_id",
        "name",
        map_get("attributes", "http.route").alias("route"),
        map_get("attributes", "http.status_code").alias("status_code"),
        "duration_nano",
        "has_error",
    )
    order = [F.desc("ts"), F.asc("span_id")]
    return distinct_spans(rows).orderBy(*order).limit(limit)


def search_spans(
    spans: DataFrame, conditions: Sequence[Condition], fields: Mapping[str, Field | str], start: str | None = None, end: str | None = None
) -> DataFrame:
    """Chosen `fields` (output name -> field) of every span that starts within `[start, end)`
    and meets all `conditions`."""
    found = filter_compare(filter_time_range(spans, start, end), conditions)
    return select_fields(distinct_spans(found), fields)


def page_loads(spans: DataFrame) -> DataFrame:
    """Browser page-load spans."""
    return spans.where(F.col("name") == PAGE_LOAD)


def page_path_summary(spans: DataFrame, k: int = 20) -> DataFrame:
    """The `k` page paths with the most page loads, with exact p50 and p95 load time in ms."""
    ms = F.col("duration_nano").cast("double") / F.lit(1_000_000.0)
    paths = distinct_spans(
        page_loads(spans).select("span_id", map_get("attributes", "page.path").alias("path"), ms.alias("ms"))
    ).drop("span_id")
    top = paths.groupBy("path").agg(F.count(F.lit(1)).alias("count")).orderBy(F.desc("count"), F.asc_nulls_last("path")).limit(k)
    # Percentiles are computed for the `k` winning paths only (a broadcast of k rows).
    chosen = null_safe_join(paths, F.broadcast(top.select("path")), ["path"], "inner")
    pct = exact_percentiles(chosen, ["path"], "ms", (0.5, 0.95), ("p50_ms", "p95_ms"))
    return null_safe_join(top, pct, ["path"], "left").select("path", "count", "p50_ms", "p95_ms")


NAV_TIMINGS = ("dom_content_loaded_ms", "dom_complete_ms", "response_start_ms")


def attribute_average(spans: DataFrame, step_s: int = 3600, fields=NAV_TIMINGS) -> DataFrame:
    """Mean of numeric page-timing attributes per bucket and page section.

    Values that do not read as finite numbers are left out of that field's mean only.
    """
    rows = distinct_spans(
        page_loads(spans).select(
            "span_id",
            bucket_start("ts", step_s).alias("bucket"),
            map_get("attributes", "page.section").alias("section"),
            *[finite_number(map_get("attributes", NAV_PREFIX + f)).alias(f) for f in fields],
        )
    )
    return (
        rows.groupBy("bucket", "section")
        .agg(*[F.avg(f).alias(f) for f in fields])
    )


def _narrow(spans: DataFrame, keys: list[str]) -> DataFrame:
    """The span columns a report reads, with `attributes` cut down to `keys`."""
    wanted = F.array(*[F.lit(k) for k in keys])
    return spans.select(
        "span_id", "trace_id", "ts", "service_name", "name", "duration_nano", "has_error",
        F.map_filter("attributes", lambda k, v: F.array_contains(wanted, k)).alias("attributes"),
    )


def trace_report(spans: DataFrame, service: str, step_s: int = 60, k: int = 10, limit: int = 100) -> DataFrame:
    """Trace dashboard of one service in long form: recent, failed and slow span lists,
    throughput by route, error volume by status code, and latency percentiles by route,
    each graph keeping its `k` leading groups.  The service's spans are de-duplicated
    and written once; every panel reads that copy."""
    keep = ["http.route", "http.status_code"]
    narrowed = _narrow(spans.where(F.col("service_name") == service), keep)
    rows = materialize(spans.sparkSession, distinct_spans(narrowed), "service-spans")
    lists = []
    for panel, errors_only, slower_than in (("recent", False, None), ("errors", True, None), ("slow", False, SLOW_NANOS)):
        listed = list_spans(rows, service, errors_only, slower_than, limit)
        lists.append(long_form(listed, panel, "ts", {"span_id": F.col("span_id")}, {"duration_nano": "duration_nano"}))
    route, status = "http.route", "http.status_code"
    # Ranking on the mean span count orders groups as the mean rate does, without
    # floating-point ties.
    throughput = top_groups(span_rate(rows, service, step_s, with_count=True), ["group_value"], "spans", k)
    errors = top_groups(span_rate(rows, service, step_s, errors_only=True, with_count=True), ["group_value"], "spans", k)
    latency = top_groups(route_percentiles(rows, service, step_s), ["route"], "p95", k)
    graphs = [
        long_form(throughput, "throughput", "bucket", {route: F.col("group_value")}, {"rate": "rate"}),
        long_form(errors, "error_volume", "bucket", {status: F.col("group_value")}, {"rate": "rate"}),
        long_form(latency, "latency", "bucket", {route: F.col("route")}, {"p50": "p50", "p95": "p95", "p99": "p99"}),
    ]
    return union_all(lists + graphs)


def page_load_report(spans: DataFrame, step_s: int = 60, k: int = 20) -> DataFrame:
    """Browser page-load dashboard in long form."""
    keep = ["page.section", "page.path", "browser.navigation.type", *[NAV_PREFIX + f for f in NAV_TIMINGS]]
    rows = materialize(spans.sparkSession, distinct_spans(_narrow(page_loads(spans), keep)), "page-loads")
    bucket = bucket_start("ts", step_s).alias("bucket")
    section = map_get("attributes", "page.section").alias("section")
    nav = map_get("attributes", "browser.navigation.type").alias("nav")
    volume = rows.groupBy(bucket).agg(F.count(F.lit(1)).alias("count"))
    timed = rows.select(bucket, section, "duration_nano")
    duration = exact_percentiles(timed, ["bucket"], "duration_nano", QUANTILES, P_NAMES)
    by_section = exact_percentiles(timed, ["bucket", "section"], "duration_nano", (0.95,), ("p95",))
    by_nav = rows.groupBy(bucket, nav).agg(F.count(F.lit(1)).alias("count"))
    timings = attribute_average(rows, step_s)
    paths = page_path_summary(rows, k)
    return union_all(
        [
            long_form(volume, "volume", "bucket", {}, {"count": "count"}),
            long_form(duration, "duration", "bucket", {}, {"p50": "p50", "p95": "p95", "p99": "p99"}),
            long_form(by_section, "p95_by_section", "bucket", {"page.section": F.col("section")}, {"p95": "p95"}),
            long_form(by_nav, "by_navigation", "bucket", {"browser.navigation.type": F.col("nav")}, {"count": "count"}),
            long_form(
                timings,
                "dom_timings",
                "bucket",
                {"page.section": F.col("section")},
                {"dom_content_loaded_ms": "dom_content_loaded_ms", "dom_complete_ms": "dom_complete_ms"},
            ),
            long_form(timings, "first_byte", "bucket", {"page.section": F.col("section")}, {"response_start_ms": "response_start_ms"}),
            long_form(paths, "paths", None, {"page.path": F.col("path")}, {"count": "count", "p50_ms": "p50_ms", "p95_ms": "p95_ms"}),
        ]
    )


def error_volume(spans: DataFrame, service: str = "web-api", step_s: int = 60, k: int = 10) -> DataFrame:
    """Failed spans per second by status code per bucket, for the `k` codes with the most
    failed spans per bucket on average."""
    rates = span_rate(spans, service, step_s, errors_only=True, with_count=True)
    top = top_groups(rates, ["group_value"], "spans", k)
    return top.select("bucket", F.col("group_value").alias("status_code"), "rate")
