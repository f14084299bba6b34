"""Generic field selection, filters and small combinators over telemetry tables.

A field is named as in dashboard queries: a hot column (`durationNano`, `hasError`,
`service.name`, `name`, ...), or a key of `attributes` or `resource`.  Lookups try the
column first, then `attributes`, then `resource`, unless a context is given.  Values
compared with a number are cast with `try_cast`, so text such as "1000000000" works as a
bound and bad text never fails a job.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from logloom.functions.columns import finite_number, map_get, utc_date, utc_instant

# Query field names that resolve to stored columns.
COLUMN_ALIASES = {
    "durationNano": "duration_nano",
    "hasError": "has_error",
    "service.name": "service_name",
    "serviceName": "service_name",
    "timestamp": "ts",
}


@dataclass(frozen=True)
class Field:
    """A field to read: `key`, an optional context ('column', 'attributes' or
    'resource') and an optional Spark type to cast to."""

    key: str
    context: str | None = None
    type: str | None = None


def field(df: DataFrame, f: Field | str) -> Column:
    """Column expression for a field of `df` (NULL when it is absent)."""
    f = Field(f) if isinstance(f, str) else f
    name = COLUMN_ALIASES.get(f.key, f.key)
    if f.context == "column" or (f.context is None and name in df.columns):
        value = F.col(name)
    elif f.context in ("attributes", "resource"):
        value = map_get(f.context, f.key)
    else:
        maps = [m for m in ("attributes", "resource") if m in df.columns]
        value = F.coalesce(*[map_get(m, f.key) for m in maps]) if maps else F.lit(None).cast("string")
    return value.try_cast(f.type) if f.type else value


def select_fields(df: DataFrame, fields: Mapping[str, Field | str]) -> DataFrame:
    """Project named, typed fields (output name -> field)."""
    return df.select(*[field(df, f).alias(name) for name, f in fields.items()])


@dataclass(frozen=True)
class Condition:
    """`field op value` with op one of '=', '!=', '>', '>=', '<', '<=', 'in', 'contains',
    'regex', 'glob' (`*` stands for any text, as in `dataplane.systemd.*`), 'exists'."""

    field: Field | str
    op: str
    value: object = None


def _number(df: DataFrame, f: Field) -> Column:
    """A field as a number; NULL for text that is none.  Number columns stay as they are, so
    that comparisons reach the scan."""
    name = COLUMN_ALIASES.get(f.key, f.key)
    is_column = f.context == "column" or (f.context is None and name in df.columns)
    if f.type or is_column and isinstance(df.schema[name].dataType, NumericType):
        return field(df, f)
    return finite_number(field(df, f).cast("string"))


def condition(df: DataFrame, c: Condition) -> Column:
    """Boolean column for one condition; not true where the field is absent.

    Order comparisons, and comparisons with a number, are numeric; all others compare text
    exactly."""
    f = Field(c.field) if isinstance(c.field, str) else c.field
    col = field(df, f)
    if c.op == "exists":
        return col.isNotNull()
    if c.op == "contains":
        return col.cast("string").contains(str(c.value))
    if c.op == "regex":
        return col.cast("string").rlike(str(c.value))
    if c.op == "glob":
        return col.cast("string").rlike("^" + "(?s:.*)".join(re.escape(part) for part in str(c.value).split("*")) + r"\z")
    if c.op == "in":
        return col.isin(list(c.value))
    if c.op in (">", ">=", "<", "<=") or isinstance(c.value, (int, float)) and not isinstance(c.value, bool):
        text = str(c.value).strip()
        left, right = _number(df, f), F.lit(int(text) if text.lstrip("+-").isdigit() else float(text))
    else:
        left, right = (col, F.lit(c.value)) if isinstance(c.value, bool) else (col.cast("string"), F.lit(c.value))
    return {
        "=": left == right,
        "!=": left != right,
        ">": left > right,
        ">=": left >= right,
        "<": left < right,
        "<=": left <= right,
    }[c.op]


def filter_compare(df: DataFrame, conditions: Sequence[Condition]) -> DataFrame:
    """Rows meeting every condition (AND)."""
    out = df
    for c in conditions:
        out = out.where(condition(df, c))
    return out


def filter_scope(
    df: DataFrame, selections: Mapping[str, str | Sequence[str] | None], labels_col: str = "labels"
) -> DataFrame:
    """Dashboard variable selections on labels: a value means `=`, a list means IN, and
    None means ALL (no predicate)."""
    out = df
    for label, wanted in selections.items():
        if wanted is None:
            continue
        values = [wanted] if isinstance(wanted, str) else list(wanted)
        out = out.where(map_get(labels_col, label).isin(values))
    return out


def filter_time_range(df: DataFrame, start: str | None = None, end: str | None = None, ts_col: str = "ts") -> DataFrame:
    """Rows with `start <= ts < end` (UTC ISO texts or None for open ends).  When the table
    has a `date` partition column, the same range is also stated on it so partitions
    outside the range are not read."""
    out = df
    if start is not None:
        lo = utc_instant(start)
        out = out.where(F.col(ts_col) >= lo)
        if "date" in df.columns:
            out = out.where(F.col("date") >= utc_date(lo))
    if end is not None:
        hi = utc_instant(end)
        out = out.where(F.col(ts_col) < hi)
        if "date" in df.columns:
            out = out.where(F.col("date") <= utc_date(hi))
    return out


def reduce_series(series: DataFrame, keys: Sequence[str], how: str = "sum", value_col: str = "value") -> DataFrame:
    """Collapse each series (its `keys`) over all buckets to one `sum` or `avg`."""
    agg = {"sum": F.sum, "avg": F.avg}[how]
    return series.groupBy(*keys).agg(agg(value_col).alias(value_col))
