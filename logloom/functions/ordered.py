"""Order-dependent work (previous row, rank) that scales past one hot key.

A plain `Window.partitionBy(key).orderBy(pos)` puts every row of a key into one task, and a
single busy log file or metric series can hold a large share of all rows.  These helpers
split each key into fixed chunks of its order column, work inside each chunk, and stitch
chunks together with a small per-chunk summary.  The summary has one row per key and chunk,
so its window is cheap even for the hottest key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.storage import materialize

CHUNK = "_chunk"
TASK_ROWS = 100_000


def tasks_for(stored: DataFrame, task_rows: int = TASK_ROWS) -> int:
    """How many tasks share the rows of a stored table, so that what one task sorts stays the
    same however large the table grows.

    Spark sizes tasks by compressed bytes, and rows with repeated labels or file names take
    many times that in memory.  Counting a stored table reads little more than its footers."""
    return max(stored.sparkSession.sparkContext.defaultParallelism, -(-stored.count() // task_rows))


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    tie_col: str,
    carry: Sequence[str],
    chunk_us: int,
    dedupe_on: Sequence[str] = (),
) -> DataFrame:
    """Add `prev_<c>` for `ts_col` and every `carry` column: the values of the previous row
    within `keys` in (`ts_col`, `tie_col`) order, NULL for a key's first row.

    Rows are chunked by `ts_col` into spans of `chunk_us` microseconds.  The last row of
    each chunk is carried into the next non-empty chunk as a marker row, so one sort per
    chunk finds every predecessor.  With `dedupe_on`, rows equal in `keys` and those
    columns count once (the lowest `tie_col` is kept).
    """
    keys = list(keys)
    carry = list(carry)
    fields = [ts_col, tie_col, *carry]
    base = df.select(*keys, *fields).withColumn(CHUNK, F.floor(F.unix_micros(ts_col) / F.lit(chunk_us)))
    # Copies go first: a sample sent again must not become its chunk's last row.  Rows are dealt out
    # before they are grouped, since grouping where they are read would sort whole input splits.
    first = base.repartition(*keys, CHUNK).groupBy(*keys, CHUNK, *dedupe_on).agg(F.min_by(F.struct(*fields), tie_col).alias("_f")) if dedupe_on else None
    single = first.select(*keys, CHUNK, "_f.*") if first is not None else base
    last = single.groupBy(*keys, CHUNK).agg(
        F.max_by(F.struct(*fields), F.struct(ts_col, tie_col)).alias("_last")
    )
    by_chunk = Window.partitionBy(*keys).orderBy(CHUNK)
    markers = (
        last.withColumn("_prev", F.lag("_last").over(by_chunk))
        .where(F.col("_prev").isNotNull())
        .select(*keys, CHUNK, *[F.col(f"_prev.{f}").alias(f) for f in fields])
        .withColumn("_marker", F.lit(True))
    )
    rows = base.withColumn("_marker", F.lit(False)).unionByName(markers).repartition(*keys, CHUNK)
    if dedupe_on:
        same = Window.partitionBy(*keys, CHUNK, *dedupe_on, "_marker").orderBy(tie_col)
        rows = rows.withColumn("_dup", F.row_number().over(same)).where(F.col("_dup") == 1).drop("_dup")
    order = Window.partitionBy(*keys, CHUNK).orderBy(ts_col, tie_col)
    for f in [ts_col, *carry]:
        rows = rows.withColumn(f"prev_{f}", F.lag(f).over(order))
    return rows.where(~F.col("_marker")).drop("_marker")


def global_rank(df: DataFrame, order: Sequence[Column], out: str = "rank") -> DataFrame:
    """Add `out`: the 1-based position of each row in the total `order` (which must be a
    strict order), without gathering the rows into one task.

    The rows are range-partitioned and sorted; each row's position is the number of rows
    in earlier partitions (one count per partition, a tiny table) plus its place inside
    its own partition."""
    local_bits = 33  # monotonically_increasing_id keeps the partition in the upper bits
    ordered = df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id())
    ordered = ordered.withColumn("_part", F.shiftright("_id", local_bits)).withColumn(
        "_i", F.col("_id") - F.shiftleft(F.col("_part"), local_bits)
    )
    # Range bounds come from sampling, so two evaluations could cut the rows differently:
    # number them once and let both branches read that result.
    ordered = materialize(df.sparkSession, ordered, "ranked")
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    # One row per partition of the input: small enough to broadcast.
    ranked = ordered.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(out, (F.col("_base") + F.col("_i") + 1)).drop("_id", "_part", "_i", "_base")
