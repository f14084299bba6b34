"""Parsing and labelling jobs over stored log records.

Each parser reads `body`, never changes it, and returns captured fields as columns; a
record that fails a gate or a pattern keeps NULL fields and is never dropped.  The
`normalize_logs` job chains the parsers in their configured order and merges what they
capture into `attributes`, later steps overwriting earlier ones.

Everything is a column expression (`regexp_extract`, `from_json`, higher-order map
functions), so a whole normalisation pass is one scan with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.columns import captured, map_get, upsert_map
from logloom.operators.rules import LogRule, apply_rules, copy_field, json_body

ACCESS_FIELDS = (
    "client_ip",
    "ident",
    "auth_user",
    "timestamp",
    "method",
    "request_uri",
    "http_version",
    "status",
    "bytes",
    "referer",
    "user_agent",
)
TIMING = ("request_time_us", "request_time_s")
TIMED_FIELDS = ACCESS_FIELDS + TIMING

# Combined access-log line, one group per field in ACCESS_FIELDS order; the API writes its time
# in double brackets and may add timing fields.
_CLIENT = r"^(\d{1,3}(?:\.\d{1,3}){3})\s+(-)\s+(-)\s+"
_TIME = r"(\d{2}/[A-Z][a-z]{2}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})"
_REQUEST = r'\s+"([A-Z]+)\s+(\S+)\s+HTTP/(\d\.\d)"\s+(\d{3})\s+(\d+)\s+"([^"]*)"\s+"([^"]*)"'
ACCESS_LINE = _CLIENT + r"\[" + _TIME + r"\]" + _REQUEST + r"\s*\z"
TIMED_ACCESS_LINE = (
    _CLIENT + r"\[\[" + _TIME + r"\]\]" + _REQUEST + r"(?:\s+request_time_us=(\d+)\s+request_time_s=(\d+))?\s*\z"
)

WORKER_FIELDS = ("timestamp", "levelname", "worker", "message")
# Task-worker line: "[YYYY-MM-DD HH:MM:SS,mmm: LEVEL/worker] message", message spanning lines.
WORKER_LINE = r"(?s)^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2},\d{3}): ([^/\] ]+)/([^/\] ]+)\] (.*)\z"

REQUEST_DETAILS = {
    "time_taken": r"time_taken: (\d+(?:\.\d+)?)ms",
    "full_path": r"full_path: '([^']*)'",
    "endpoint": r"endpoint: '([^']*)'",
}

# Workload kinds that name a record's source, lowest precedence first.
WORKLOAD_KEYS = ("k8s.deployment.name", "k8s.statefulset.name", "k8s.daemonset.name")

# Security event levels, highest first.
PRIORITY_LEVELS = ("emergency", "alert", "critical", "error", "warning", "notice", "informational", "debug")


def deployment(name_col: str = "resource") -> Column:
    """The record's deployment name from its resource map."""
    return map_get(name_col, "k8s.deployment.name")


# No captured field but a last one holds a double quote followed by a space.
_GAP = '" '


def line_fields(body: Column, pattern: str, names: Sequence[str]) -> Column:
    """Captured texts of a line, in the order of `names` (NULL when it does not match)."""
    return captured(body, pattern, range(1, len(names) + 1), _GAP)


def _parsed(rows: DataFrame, pattern: str, names: Sequence[str], keep: Sequence[str], optional: Sequence[str] = ()) -> DataFrame:
    """One column per captured field of `body`; an optional field that is missing is NULL."""
    found = rows.select("record_id", *keep, line_fields(F.col("body"), pattern, names).alias("_fields"))
    fields = {n: F.get("_fields", F.lit(i)) for i, n in enumerate(names)}
    return found.select("record_id", *keep, *[(F.nullif(c, F.lit("")) if n in optional else c).alias(n) for n, c in fields.items()])


def parse_access_logs(logs: DataFrame, service: str = "web-admin", keep: Sequence[str] = ()) -> DataFrame:
    """Admin access lines to eleven request fields (NULL when the line is not one); columns
    named in `keep` stay."""
    return _parsed(logs.where(deployment() == F.lit(service)), ACCESS_LINE, ACCESS_FIELDS, keep)


def parse_timed_access_logs(logs: DataFrame, service: str = "web-api", keep: Sequence[str] = ()) -> DataFrame:
    """API access lines with a double-bracketed time and optional timing fields; columns
    named in `keep` stay."""
    return _parsed(logs.where(deployment() == F.lit(service)), TIMED_ACCESS_LINE, TIMED_FIELDS, keep, TIMING)


def parse_worker_logs(logs: DataFrame, service_contains: str = "worker") -> DataFrame:
    """Task-worker records to time, level, worker and message, tracebacks included."""
    return _parsed(logs.where(deployment().contains(service_contains)), WORKER_LINE, WORKER_FIELDS, ())


def request_details(body: Column) -> list[Column]:
    """Request time (ms), full path and endpoint: three independent searches."""
    out = []
    for name, pattern in REQUEST_DETAILS.items():
        found = F.when(body.rlike(pattern), F.regexp_extract(body, pattern, 1))
        out.append((found.try_cast("double") if name == "time_taken" else found).alias(name))
    return out


def extract_request_details(logs: DataFrame, service: str = "web-admin") -> DataFrame:
    """Request time, full path and endpoint of the service's records."""
    rows = logs.where(deployment() == F.lit(service))
    return rows.select("record_id", *request_details(F.col("body")))


def parse_json_logs(logs: DataFrame, services: Sequence[str] = ("web-api", "web-admin")) -> DataFrame:
    """Merge top-level fields of JSON-object bodies into `attributes` (body wins); attributes
    of other records stay as they are."""
    rows = logs.where(deployment().isin(list(services))).select("record_id", "attributes", json_body().alias("_found"))
    merged = F.when(F.col("_found").isNull(), F.col("attributes")).otherwise(upsert_map("attributes", "_found"))
    return rows.select("record_id", merged.alias("attributes"))


def workload_source(resource: Column, attributes: Column) -> Column:
    """Daemonset, then statefulset, then deployment name, else the existing source."""
    return F.coalesce(*[map_get(resource, k) for k in reversed(WORKLOAD_KEYS)], map_get(attributes, "source"))


def source_from_workload(logs: DataFrame) -> DataFrame:
    """The workload that produced each record."""
    return logs.select("record_id", workload_source(F.col("resource"), F.col("attributes")).alias("source"))


def security_events(logs: DataFrame, minimum: str = "warning", levels: Sequence[str] = PRIORITY_LEVELS) -> DataFrame:
    """Security events at or above `minimum` in `levels` (highest first); unknown levels
    are dropped.  Priorities compare trimmed and case-insensitively."""
    levels = [l.lower() for l in levels]
    cutoff = levels.index(minimum.lower()) + 1
    prio = F.lower(F.trim(map_get("attributes", "priority")))
    rank = F.array_position(F.array(*[F.lit(l) for l in levels]), prio)
    rows = logs.where(map_get("attributes", "priority").isNotNull() & map_get("attributes", "rule").isNotNull())
    return rows.where((rank > 0) & (rank <= cutoff)).select(
        "record_id", "ts", prio.alias("priority"), map_get("attributes", "rule").alias("rule")
    )


def _named(fields: Column, names: Sequence[str], optional: Sequence[str] = ()) -> Column:
    """Captured texts as a map, without optional fields that are missing."""
    found = F.map_from_arrays(F.array(*[F.lit(n) for n in names]), fields)
    return F.map_filter(found, lambda k, v: (v != "") | ~k.isin(list(optional))) if optional else found


def pipeline_rules(admin: str = "web-admin", api: str = "web-api", worker_contains: str = "worker") -> list[LogRule]:
    """The platform's eight parsing pipelines as rules, in their configured order.

    1. admin access lines, 2. admin JSON bodies with request details, 3. API access lines,
    4. API JSON bodies, 5. task-worker lines, 6-8. `source` from the deployment, then
    statefulset, then daemonset name (the last present wins)."""
    body, dep = F.col("body"), deployment()
    details = F.map_from_arrays(
        F.array(*[F.lit(n) for n in REQUEST_DETAILS]), F.array(*[c.cast("string") for c in request_details(body)])
    )
    return [
        LogRule(10, _named(line_fields(body, ACCESS_LINE, ACCESS_FIELDS), ACCESS_FIELDS), when=dep == admin),
        LogRule(20, json_body(), when=dep == admin),
        LogRule(21, details, gate=r"^\{", when=dep == admin),
        LogRule(30, _named(line_fields(body, TIMED_ACCESS_LINE, TIMED_FIELDS), TIMED_FIELDS, TIMING), when=dep == api),
        LogRule(40, json_body(), when=dep == api),
        LogRule(50, _named(line_fields(body, WORKER_LINE, WORKER_FIELDS), WORKER_FIELDS), when=dep.contains(worker_contains)),
        *[LogRule(60 + i, copy_field(key, "source")) for i, key in enumerate(WORKLOAD_KEYS)],
    ]


def normalize_logs(logs: DataFrame, rules: Sequence[LogRule] | None = None) -> DataFrame:
    """Every record with what the parsing pipelines capture merged into `attributes`, `body`
    unchanged.  `rules` replaces the eight standard pipelines (`pipeline_rules`)."""
    return apply_rules(logs, pipeline_rules() if rules is None else rules)


def ipv4_number(text: Column) -> Column:
    """A dotted IPv4 address (each part 0-255) as an unsigned 32-bit number, else NULL."""
    parts = F.split(text, r"\.")
    ok = text.rlike(r"^\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}$")
    octets = [parts[i].try_cast("long") for i in range(4)]
    in_range = F.lit(True)
    for o in octets:
        in_range = in_range & (o <= 255)
    value = octets[0] * (1 << 24) + octets[1] * (1 << 16) + octets[2] * (1 << 8) + octets[3]
    return F.when(ok & in_range, value)

