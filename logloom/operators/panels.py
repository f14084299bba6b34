"""Dashboards given as data: panels with lettered queries over metrics and a formula."""

from __future__ import annotations

import ast
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.operators.metrics import select_samples, series_means, series_rates

RATE, MEAN, SUM = "rate", "mean", "sum"
OPERATORS = {ast.Add: operator.add, ast.Sub: operator.sub, ast.Mult: operator.mul, ast.Div: F.try_divide}


@dataclass(frozen=True)
class PanelQuery:
    """The `per_series` value (`mean` or `rate`) of a metric's series where the labels in `where`
    have the given values, combined over series by `across` (`sum` or `mean`)."""

    metric: str
    per_series: str = MEAN
    across: str = SUM
    where: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.per_series not in (MEAN, RATE) or self.across not in (SUM, MEAN):
            raise ValueError(f"query of {self.metric}: per_series is 'mean' or 'rate', across is 'sum' or 'mean'")


@dataclass(frozen=True)
class Panel:
    """Values per bucket and group of the labels in `by`; a formula such as `100*A/B` combines
    several queries."""

    name: str
    by: Sequence[str]
    queries: Mapping[str, PanelQuery]
    formula: str = "A"


def formula_column(formula: str, values: Mapping[str, Column]) -> Column:
    """A formula of `+ - * /`, brackets, numbers and the names in `values` as a column; dividing
    by zero gives null."""

    def read(node: ast.AST) -> Column:
        match node:
            case ast.Expression(body):
                return read(body)
            case ast.BinOp(left, op, right) if type(op) in OPERATORS:
                return OPERATORS[type(op)](read(left), read(right))
            case ast.UnaryOp(ast.USub(), operand):
                return -read(operand)
            case ast.Constant(int() | float() as number):
                return F.lit(float(number))
            case ast.Name(name) if name in values:
                return values[name]
        raise ValueError(f"formula {formula!r} may hold numbers, + - * /, brackets and {', '.join(values)}")

    return read(ast.parse(formula.strip(), mode="eval"))


def custom_dashboard(metrics: DataFrame, panels: Sequence[Panel], step_s: int = 60) -> DataFrame:
    """All panels' values per bucket and group, from one mean and one rate per series and bucket.

    `groups` maps each label of the panel to its value, null where a series lacks it.  A row needs
    a value of every query of its panel."""
    if len({p.name for p in panels}) < len(panels):
        raise ValueError("panel names must differ")
    uses = [(p, letter, q) for p in panels for letter, q in p.queries.items()]

    def per_series(kind: str) -> DataFrame | None:
        names = sorted({q.metric for _, _, q in uses if q.per_series == kind})
        make = series_rates if kind == RATE else series_means
        return make(select_samples(metrics, names), step_s).withColumn("kind", F.lit(kind))

    labels = F.map_from_entries("series")

    def feeds(panel: Panel, letter: str, query: PanelQuery) -> Column:
        matches = (F.col("kind") == query.per_series) & (F.col("metric_name") == query.metric)
        for label, value in query.where.items():
            matches &= F.coalesce(F.try_element_at(labels, F.lit(label)) == value, F.lit(False))
        group = F.array(*[F.try_element_at(labels, F.lit(label)) for label in panel.by]).cast("array<string>")
        return F.when(matches, F.struct(F.lit(panel.name).alias("panel"), F.lit(letter).alias("letter"), group.alias("group")))

    series = per_series(MEAN).unionByName(per_series(RATE))
    fed = series.select("bucket", "value", F.explode(F.array_compact(F.array(*[feeds(*u) for u in uses]))).alias("f"))
    sums = fed.groupBy("f.panel", "f.group", "bucket", "f.letter").agg(F.sum("value").alias(SUM), F.avg("value").alias(MEAN))
    # One row per panel, group and bucket: at most one value for each letter of the panel.
    found = sums.groupBy("panel", "group", "bucket").agg(F.map_from_entries(F.collect_list(F.struct("letter", F.struct(SUM, MEAN)))).alias("of"))

    def result(panel: Panel) -> Column:
        values = {letter: F.try_element_at("of", F.lit(letter))[q.across] for letter, q in panel.queries.items()}
        names = F.array(*[F.lit(label) for label in panel.by]).cast("array<string>")
        shown = F.struct(F.map_from_arrays(names, "group").alias("groups"), formula_column(panel.formula, values).alias("value"))
        return F.when((F.col("panel") == panel.name) & (F.size("of") == len(panel.queries)), shown)

    rows = found.select("panel", "bucket", F.coalesce(*[result(p) for p in panels]).alias("r")).where(F.col("r").isNotNull())
    return rows.select("panel", "bucket", "r.groups", "r.value")
