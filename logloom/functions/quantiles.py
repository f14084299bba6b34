"""Exact percentiles (linear interpolation between order statistics) for groups of any size.

Spark's `percentile` aggregate keeps every distinct value of a group in one aggregation
buffer, so a group holding a large share of the rows would have to fit in one task.  This
computes the same numbers in one lazy plan whose work spreads over (group, value range):

1. Count each distinct value per group, combined before the shuffle.
2. Add the counts up per value range; a running sum over a group's ranges gives the rank at
   which each range starts.  Ranges follow from the value alone (about half a percent wide),
   so they need no statistics of the data.
3. Only the ranges that hold a wanted rank are sorted, each on its own, to read the values
   at ranks floor(h) and floor(h) + 1, with h = (n - 1) * p.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES_PER_E = 200  # value ranges for each factor of e
LOG_SPAN = 1000  # above |ln x| of every finite double


def _value_range(v: Column) -> Column:
    """Number of the range that holds `v`; never falls as `v` grows."""
    step = F.floor((F.least(F.ln(F.abs(v)), F.lit(float(LOG_SPAN))) + LOG_SPAN) * RANGES_PER_E)
    return F.when(v > 0, step + 1).when(v < 0, -step - 1).otherwise(F.lit(0)).cast("long")


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str, ps: Sequence[float], names: Sequence[str]) -> DataFrame:
    """One row per group of `keys` with one column per fraction in `ps` (named by
    `names`): the exact percentile of the non-NULL, non-NaN `value`s of the group."""
    # The group is one struct column: inside a struct, NULL keys equal each other in joins.
    values = df.select(F.struct(*keys).alias("_g"), F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    counts = values.groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_c")).withColumn("_k", _value_range(F.col("_v")))

    group = Window.partitionBy("_g")
    ranges = (
        counts.groupBy("_g", "_k")
        .agg(F.sum("_c").alias("_m"))
        .withColumn("_end", F.sum("_m").over(group.orderBy("_k")))
        .withColumn("_n", F.sum("_m").over(group))
    )
    n = F.col("_n")
    h = [(n - 1) * F.lit(float(p)) for p in ps]
    below = [F.floor(x) for x in h]
    above = [F.least(x + 1, n - 1) for x in below]

    def holds(rank: Column, end: str, size: str) -> Column:
        return (rank < F.col(end)) & (rank >= F.col(end) - F.col(size))

    wanted = ranges.where(reduce(or_, [holds(r, "_end", "_m") for r in below + above]))
    in_range = Window.partitionBy("_g", "_k").orderBy("_v")
    ranked = counts.join(wanted.select("_g", "_k", "_n", (F.col("_end") - F.col("_m")).alias("_start")), ["_g", "_k"]).withColumn(
        "_last", F.col("_start") + F.sum("_c").over(in_range)
    )
    found = ranked.groupBy("_g", "_n").agg(
        *[F.max(F.when(holds(r, "_last", "_c"), F.col("_v"))).alias(f"_a{i}") for i, r in enumerate(below)],
        *[F.max(F.when(holds(r, "_last", "_c"), F.col("_v"))).alias(f"_b{i}") for i, r in enumerate(above)],
    )

    def between(i: int) -> Column:
        a, b = F.col(f"_a{i}"), F.col(f"_b{i}")
        return F.when(a == b, a).otherwise(a + (b - a) * (h[i] - below[i]))

    return found.select(*[F.col("_g")[k].alias(k) for k in keys], *[between(i).alias(name) for i, name in enumerate(names)])


def slice_percentiles(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, p: float) -> np.ndarray:
    """The exact percentile of every slice `values[start:end]`, NaN for an empty one.

    Slices may overlap at will: the values' ranks are sorted bit by bit, highest first, and each
    slice is followed through the halves (a wavelet matrix), so the work grows with the number
    of values plus slices and not with the slices' lengths."""
    out = np.full(len(starts), np.nan)
    some = np.flatnonzero(ends > starts)
    if not len(some):
        return out
    last = (ends - starts)[some] - 1
    h = last * p
    below = np.floor(h).astype(np.int64)
    low, high = np.tile(starts[some], 2), np.tile(ends[some], 2)
    nth, rank = np.concatenate([below, np.minimum(below + 1, last)]), np.zeros(2 * len(some), np.int64)
    order = np.argsort(values, kind="stable")
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.arange(len(values))
    for bit in reversed(range(len(values).bit_length())):
        upper = (ranks >> bit & 1).astype(bool)
        lower_before = np.concatenate([[0], np.cumsum(~upper)])
        low_at, high_at = lower_before[low], lower_before[high]
        up = nth >= high_at - low_at
        nth -= np.where(up, high_at - low_at, 0)
        low, high = (np.where(up, lower_before[-1] + x - at, at) for x, at in ((low, low_at), (high, high_at)))
        rank += up.astype(np.int64) << bit
        ranks = np.concatenate([ranks[~upper], ranks[upper]])
    a, b = np.split(values[order[rank]].astype(float), 2)
    out[some] = np.where(a == b, a, a + (b - a) * (h - below))
    return out
