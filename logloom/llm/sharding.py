"""Reproducible shuffles into equal shards.

Every row gets a global row number that depends on the rows alone, a Feistel network
permutes the numbers, and the permuted position names the shard and the slot.  The
permutation is a formula: any row's place, and the row at any place, can be computed
without a table of positions.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROUNDS = 6


def _half_bits(total: int) -> int:
    """Half the width of the smallest even-width number range that holds `total` rows."""
    return max(1, (max(total - 1, 1).bit_length() + 1) // 2)


def _round(half: np.ndarray, key: int, mask: np.uint64) -> np.ndarray:
    x = (half + np.uint64(key)) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(32))) & mask


def _keys(seed: int) -> list[int]:
    return [int(k) for k in np.random.default_rng(seed).integers(0, 2**63, ROUNDS)]


def permute(numbers: np.ndarray, total: int, seed: int, inverse: bool = False) -> np.ndarray:
    """Positions of row `numbers` in a shuffle of `total` rows (or, inverted, the row
    numbers at given positions).

    The network permutes a power of four that may exceed `total`; a value that lands
    outside walks along its cycle until it is inside, which keeps the result a permutation
    of 0..total-1."""
    half = np.uint64(_half_bits(total))
    mask = np.uint64((1 << int(half)) - 1)
    keys = _keys(seed)
    x = np.asarray(numbers, dtype=np.uint64).copy()
    todo = np.arange(len(x))
    while len(todo):
        left, right = x[todo] >> half, x[todo] & mask
        if inverse:
            for key in reversed(keys):
                left, right = right ^ _round(left, key, mask), left
        else:
            for key in keys:
                left, right = right, left ^ _round(right, key, mask)
        x[todo] = (left << half) | right
        todo = todo[x[todo] >= total]
    return x.astype(np.int64)


def place_of(number: int, total: int, shards: int, seed: int) -> tuple[int, int]:
    """(shard, slot) of a row number."""
    position = int(permute(np.array([number]), total, seed)[0])
    return position % shards, position // shards


def row_at(shard: int, slot: int, total: int, shards: int, seed: int) -> int:
    """Row number that lies at `slot` of `shard`."""
    return int(permute(np.array([slot * shards + shard]), total, seed, inverse=True)[0])


def _position(number: Column, total: Column, seed: int) -> Column:
    def positions(numbers: pd.Series, totals: pd.Series) -> pd.Series:
        if numbers.empty:
            return numbers
        return pd.Series(permute(numbers.to_numpy(), int(totals.iloc[0]), seed))

    return F.pandas_udf(positions, "long")(number, total)


def number_rows(rows: DataFrame, buckets: int = 4096) -> DataFrame:
    """Rows as a struct `row`, with their global `number` (0-based, without gaps) and the
    `total` count.

    Numbers follow a hash of the whole row, so they do not depend on files, partitions or
    order.  Equal rows are counted before the shuffle and numbered as one run, so no
    amount of repeated rows gathers in one task.  One total per hash bucket (`buckets`
    rows at most) gives each bucket its first number."""
    counted = rows.select(F.struct("*").alias("row")).groupBy("row").agg(F.count(F.lit(1)).alias("copies"))
    counted = counted.withColumn("hash", F.xxhash64("row")).withColumn("bucket", F.pmod("hash", F.lit(buckets)))
    totals = counted.groupBy("bucket").agg(F.sum("copies").alias("n"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        "bucket",
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
        F.sum("n").over(Window.partitionBy()).alias("total"),
    )
    earlier = Window.partitionBy("bucket").orderBy("hash", "row").rowsBetween(Window.unboundedPreceding, -1)
    runs = counted.withColumn("offset", F.coalesce(F.sum("copies").over(earlier), F.lit(0)))
    runs = runs.join(F.broadcast(starts), "bucket")  # at most `buckets` rows
    copy = F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1))
    return runs.select("row", "total", (F.col("start") + F.col("offset")).alias("first"), copy.alias("copy")).select(
        "row", (F.col("first") + F.col("copy")).alias("number"), "total"
    )


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Every row of `rows` with its `shard` (0..shards-1) and `slot` (0-based, gapless).

    Shards differ by one row at most.  The same rows, shard count and seed always give the
    same result.  Equal rows are interchangeable and each gets a place of its own; nulls
    are ordinary values; an empty table gives an empty result.  Input columns named
    `shard` or `slot` are replaced.  Map columns are not supported, since they have no
    equality."""
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    numbered = number_rows(rows.select(*[F.col(f"`{c}`") for c in kept]))
    placed = numbered.withColumn("position", _position(F.col("number"), F.col("total"), seed))
    return placed.select(
        "row.*",
        (F.col("position") % shards).cast("int").alias("shard"),
        F.floor(F.col("position") / F.lit(shards)).cast("long").alias("slot"),
    )
