"""Operators on result series: top-k groups, formulas, zero series and the long report form.

A series frame has a `bucket` column, one or more group columns and value columns.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.columns import empty_string_map

LONG_COLUMNS = ["panel", "bucket", "groups", "stat", "value"]


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on `keys` where NULL matches NULL; the result keeps one copy of each key."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def top_groups(
    series: DataFrame,
    group_cols: Sequence[str],
    score_col: str,
    k: int,
) -> DataFrame:
    """Keep the `k` groups with the highest mean of `score_col` over their buckets, ties by
    group ascending with NULL last, and all of the winners' rows.

    The series is computed once: a group's rows, one for each bucket, are ranked as a whole.
    """
    group_cols = list(group_cols)
    others = [c for c in series.columns if c not in group_cols]
    groups = series.groupBy(*group_cols).agg(F.avg(score_col).alias("_score"), F.collect_list(F.struct(*others)).alias("_rows"))
    winners = groups.orderBy(F.desc("_score"), *[F.asc_nulls_last(c) for c in group_cols]).limit(k)
    return winners.select(*group_cols, F.inline("_rows")).select(*series.columns)


def combine(
    a: DataFrame,
    b: DataFrame,
    keys: Sequence[str],
    formula,
    a_col: str = "value",
    b_col: str = "value",
) -> DataFrame:
    """Inner-join two series on `keys` (NULL-safe) and evaluate `formula(A, B)`."""
    left = a.withColumnRenamed(a_col, "_A")
    right = b.withColumnRenamed(b_col, "_B")
    joined = null_safe_join(left, right, keys)
    return joined.select(*keys, formula(F.col("_A"), F.col("_B")).alias("value"))


def long_form(
    df: DataFrame,
    panel: str,
    bucket: Column | str | None,
    groups: Mapping[str, Column | str],
    stats: Mapping[str, Column | str],
) -> DataFrame:
    """Stack a panel's result into (panel, bucket, groups, stat, value) rows."""
    if groups:
        pairs = []
        for name, c in groups.items():
            pairs += [F.lit(name), F.col(c) if isinstance(c, str) else c]
        gmap = F.create_map(*pairs).cast("map<string,string>")
    else:
        gmap = empty_string_map()
    b = F.lit(None).cast("timestamp") if bucket is None else (F.col(bucket) if isinstance(bucket, str) else bucket)
    entries = F.array(
        *[
            F.struct(F.lit(s).alias("stat"), (F.col(c) if isinstance(c, str) else c).cast("double").alias("value"))
            for s, c in stats.items()
        ]
    )
    return df.select(
        F.lit(panel).alias("panel"), b.alias("bucket"), gmap.alias("groups"), F.inline(entries)
    ).select(*LONG_COLUMNS)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Union of frames by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def or_default(
    series: DataFrame, time_col: str, group_col: str, start_us: int, end_us: int, step_s: int, value: float = 0.0
) -> DataFrame:
    """Add a row with a NULL group and `value` at every step of `[start, end]` (epoch
    microseconds, multiples of the step) that has no NULL-group row, like `or vector(0)`.

    The step grid comes from `spark.range`, so it is generated in parallel."""
    spark = series.sparkSession
    step_us = int(step_s) * 1_000_000
    grid = spark.range(int(start_us), int(end_us) + 1, step_us).select(F.timestamp_micros("id").alias(time_col))
    have = series.where(F.col(group_col).isNull()).select(time_col).distinct()
    zeros = grid.join(have, time_col, "left_anti").select(
        time_col, F.lit(None).cast("string").alias(group_col), F.lit(float(value)).alias("value")
    )
    return series.unionByName(zeros, allowMissingColumns=True)
