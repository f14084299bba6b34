"""Column expressions shared by every operator.

All helpers return `Column` objects built from Spark built-ins, so they stay inside
whole-stage code generation and never evaluate Python per row.  Time arithmetic is done
on epoch microseconds, which makes every result independent of the session time zone.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StructField, StructType, TimestampType

MICROS = 1_000_000
DAY_US = 86_400 * MICROS


def col(c: str | Column) -> Column:
    """A column from a name or an existing column."""
    return F.col(c) if isinstance(c, str) else c


def empty_string_map() -> Column:
    """An empty map<string,string> literal."""
    return F.create_map().cast("map<string,string>")


def or_empty(m: str | Column) -> Column:
    """A map column with NULL replaced by the empty map."""
    return F.coalesce(col(m), empty_string_map())


def upsert_map(old: str | Column, new: str | Column) -> Column:
    """Merge `new` into `old`: keys of `new` replace, others are kept.

    NULL maps count as empty and NULL values in `new` neither add nor overwrite.
    `map_concat` is not used because it fails on duplicate keys.
    """
    fresh = F.map_filter(or_empty(new), lambda k, v: v.isNotNull())
    return F.map_zip_with(or_empty(old), fresh, lambda k, a, b: F.coalesce(b, a))


def map_get(m: str | Column, key: str) -> Column:
    """Value of `key` in a possibly NULL map (NULL when missing)."""
    return F.try_element_at(or_empty(m), F.lit(key))


def epoch_us(ts: str | Column) -> Column:
    """Microseconds since the Unix epoch of a timestamp (time-zone independent)."""
    return F.unix_micros(col(ts))


def bucket_start(ts: str | Column, step_s: int) -> Column:
    """Start of the epoch-aligned bucket `[k*step, (k+1)*step)` holding `ts`."""
    step_us = int(step_s) * MICROS
    us = epoch_us(ts)
    return F.timestamp_micros(us - F.pmod(us, F.lit(step_us)))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    us = epoch_us(ts)
    return F.date_from_unix_date(((us - F.pmod(us, F.lit(DAY_US))) / F.lit(DAY_US)).cast("int"))


def series_labels(labels: str | Column = "labels") -> Column:
    """Canonical, order-free identity of a label set: its entries sorted by key."""
    return F.array_sort(F.map_entries(or_empty(labels)))


def record_digest(schema: StructType, but: str) -> Column:
    """SHA-256 of a record's columns without `but`: equal for records that agree in all of them
    (NULL equals NULL, the order of map keys does not matter)."""

    def text(f: StructField) -> Column:
        if isinstance(f.dataType, MapType):
            return F.array_sort(F.map_entries(f.name))
        return F.unix_micros(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name)

    return F.sha2(F.to_json(F.struct(*[text(f).alias(f.name) for f in schema.fields if f.name != but])), 256)


# Digits with an optional sign, fraction and exponent.
DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def finite_number(text: str | Column) -> Column:
    """A trimmed text read as a finite decimal number, else NULL.

    A plain cast also accepts type suffixes (`5f`) and hexadecimal forms (`0x1p3`)."""
    trimmed = F.trim(col(text))
    v = F.when(trimmed.rlike(DECIMAL), trimmed.try_cast("double"))
    return F.when(F.abs(v) != F.lit(float("inf")), v)


def json_object(text: str | Column, schema: str) -> Column:
    """A text that is exactly one JSON object, parsed by `schema`; NULL for anything else.

    A document parser ignores what follows the first value, so the text is read as the only
    element of an array, and must also be readable as the value of a field: no rest can end
    both.  Single-quoted names and `NaN` are not JSON."""
    t = col(text)
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    in_field = F.json_object_keys(F.concat(F.lit('{"x":'), t, F.lit("}")))
    listed = F.when(t.rlike(r"^\s*\{") & (F.size(in_field) == 1), F.concat(F.lit("["), t, F.lit("]")))
    parsed = F.array(F.from_json(listed, f"array<{schema}>", strict))
    # Naming the parsed value in a function lets both uses share one parse.
    return F.get(F.transform(parsed, lambda items: F.when(F.size(items) == 1, F.get(items, F.lit(0)))), F.lit(0))


def captured(text: str | Column, pattern: str, groups: Sequence[int], gap: str) -> Column:
    """The numbered `groups` of `pattern`, which must cover the whole text, as an array of
    texts; NULL when it does not match.  A group that took no part is empty.

    The text is matched once: the groups are written in a row with `gap` between them and cut
    there, so only the last one listed may hold `gap` itself."""
    t = col(text)
    row = F.regexp_replace(t, pattern, gap.join(f"${g}" for g in groups))
    parts = F.transform(F.array(row), lambda r: F.when(r != t, F.split(r, re.escape(gap), len(groups))))
    return F.get(parts, F.lit(0))


def nano_to_ts(nanos_text: str | Column) -> Column:
    """Epoch nanoseconds (number or digit text) to a timestamp truncated to microseconds."""
    n = col(nanos_text).cast("decimal(38,0)")
    return F.timestamp_micros(F.floor(n / F.lit(1000)).cast("long"))


def map_last_wins(entries: Column) -> Column:
    """Build a map from key/value entries where a repeated key keeps its last value."""
    unique = F.filter(
        entries, lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda x: x["key"] == e["key"])
    )
    return F.map_from_entries(unique)


def rfc3339_to_ts(text: str | Column) -> Column:
    """An RFC 3339 time with a `Z` or numeric offset (any fraction length) as a timestamp
    truncated to microseconds; NULL for anything else."""
    t = col(text)
    ok = t.rlike(r"^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$")
    return F.when(ok, F.translate(t, "tz", "TZ").try_cast("timestamp"))


def utc_instant(text: str) -> Column:
    """A timestamp literal from ISO text, read as UTC when it carries no offset (the
    session time zone plays no part)."""
    import datetime as _dt

    moment = _dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=_dt.timezone.utc)
    micros = int((moment - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)) / _dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))
