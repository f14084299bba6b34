"""Ordered parsing rules over stored logs.

A rule is data: an order number, an optional gate and what it merges into a record's
attributes, written as a map column (`capture`, `json_body` or `copy_field` build one).
`apply_rules` sorts the enabled rules and turns them into projections over one scan; no
record is dropped and no rule can fail a record.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.columns import col, json_object, map_get, map_last_wins, or_empty, upsert_map


@dataclass(frozen=True)
class LogRule:
    """Merge `finds` (a map column) into the attributes of records whose body contains the
    pattern `gate` and for which `when` holds.  Rules run by ascending `order`."""

    order: int
    finds: Column
    gate: str | None = None
    when: Column | None = None
    enabled: bool = True

    def found(self) -> Column:
        """What the rule finds; NULL for a record that its gate keeps out."""
        tests = [F.col("body").rlike(self.gate)] if self.gate is not None else []
        tests += [self.when] if self.when is not None else []
        found = self.finds
        for test in tests:
            found = F.when(test, found)
        return found


def capture(pattern: str, names: Sequence[str], source: str | Column = "body") -> Column:
    """The groups of the first match of `pattern` in `source`, by name.  A group that took no
    part in the match, or is empty, is left out."""
    text = col(source)
    groups = [F.nullif(F.regexp_extract(text, pattern, i + 1), F.lit("")) for i in range(len(names))]
    return F.map_from_arrays(F.array(*[F.lit(n) for n in names]), F.array(*groups))


def json_body(source: str | Column = "body", prefix: str = "") -> Column:
    """Top-level fields of a text that begins with `{` and is a JSON object (else NULL), their
    names after `prefix`, which can keep them apart from other attributes.

    A repeated key keeps its last value, JSON nulls are left out, nested values stay JSON text."""
    text = col(source)
    entries = F.map_entries(json_object(F.when(text.startswith("{"), text), "map<string,string>"))
    fields = F.map_filter(map_last_wins(entries), lambda _, v: v.isNotNull())
    return F.transform_keys(fields, lambda k, _: F.concat(F.lit(prefix), k)) if prefix else fields


def copy_field(key: str, to: str, source: str | Column = "resource") -> Column:
    """The value of `key` in a map column, exactly, under the name `to`."""
    return F.create_map(F.lit(to), map_get(source, key))


def apply_rules(logs: DataFrame, rules: Sequence[LogRule]) -> DataFrame:
    """`logs` with what the enabled `rules` find merged into `attributes`.

    Later rules replace values of earlier ones and may read attributes that those set.
    Rules of equal order keep the order in which they are listed.  A NULL map counts as empty."""
    out = logs.withColumn("attributes", or_empty("attributes"))
    for rule in sorted((r for r in rules if r.enabled), key=lambda r: r.order):
        out = out.withColumn("attributes", upsert_map("attributes", rule.found()))
    return out
