"""Mixing sources to target weights.

A mix takes every source's documents zero, one or two times so that its words come near a
target share.  Each source is dealt into blocks by a hash of its documents.  A splitting
tree divides the sources' block quotas among output shards: at every node the draw for
the left half is multivariate hypergeometric, so each shard's make-up is that of a fair
shuffle although no row has moved yet.  The shards then take disjoint blocks and order
their rows locally.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.storage import SharedTables

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_BITS = 6
BIN_BITS = 12
MAX_COPIES = 2


def count_words(text: Column) -> Column:
    """Words between spaces, tabs and line ends; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def share_words(sizes: Sequence[int], weights: Sequence[float], budget: float) -> list[float]:
    """Words each source gives to a mix of `budget` words, by weight.

    No source gives more than `MAX_COPIES` times its size; what is over goes to the other
    sources by weight until none is above."""
    targets = [0.0] * len(sizes)
    open_ = [i for i, n in enumerate(sizes) if n > 0]
    left = float(budget)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > MAX_COPIES * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = weights[i] * unit
            break
        for i in full:
            targets[i] = float(MAX_COPIES * sizes[i])
            left -= targets[i]
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Divide block `quotas` (one per source) among `shards`: an array of shards x sources
    whose columns add up to the quotas and whose rows differ by one block at most."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    total = int(quotas.sum())
    take = sum((total + shards - 1 - i) // shards for i in range(left))
    drawn = rng.multivariate_hypergeometric(quotas, take, method="marginals")
    return np.vstack([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)])


@dataclass
class _Source:
    name: str | None
    blocks: np.ndarray
    target: float
    whole: int = 0  # full passes over the source
    cut: int = 0  # block in which the last, partial pass ends
    rest: float = 0.0  # words the partial pass takes from that block
    bins: int = 0  # bins of that block that the partial pass takes


def _hash(docs: DataFrame, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in ("doc_id", "text")])


def _top(hash_: Column, bits: int) -> Column:
    return F.shiftrightunsigned(hash_, 64 - bits).cast("int")


def _nearest(sizes: np.ndarray, words: float) -> int:
    """How many leading entries of `sizes` add up to the sum nearest to `words`."""
    return int(np.abs(np.concatenate([[0], np.cumsum(sizes)]) - words).argmin())


def _plan_sources(keys: DataFrame, weights: Sequence[float], share: float) -> list[_Source]:
    """Targets, and how far into its blocks each source's last pass goes."""
    blocks: dict[str | None, np.ndarray] = defaultdict(lambda: np.zeros(1 << BLOCK_BITS))
    for row in keys.groupBy("source", _top(F.col("h"), BLOCK_BITS).alias("b")).agg(F.sum("size").alias("n")).toLocalIterator():
        blocks[row["source"]][row["b"]] = row["n"]
    names = sorted((n for n in blocks if n is not None)) + ([None] if None in blocks else [])
    sizes = [int(blocks[n].sum()) for n in names]
    cycle = [weights[i % len(weights)] for i in range(len(names))]
    plans = []
    for name, size, target in zip(names, sizes, share_words(sizes, cycle, share * sum(sizes)), strict=True):
        plan = _Source(name, blocks[name], target)
        plan.whole = int(target // size) if size else 0
        rest = target - plan.whole * size
        plan.cut = min(int(np.searchsorted(np.cumsum(plan.blocks), rest, side="right")), len(plan.blocks) - 1)
        plan.rest = rest - plan.blocks[: plan.cut].sum()
        plans.append(plan)
    return plans


def _plan_bins(keys: DataFrame, plans: list[_Source]) -> None:
    """Where inside its cut block each source's partial pass ends."""
    spark = keys.sparkSession
    cuts = spark.createDataFrame([(p.name, p.cut) for p in plans], "name string, cut int")
    inside = keys.join(F.broadcast(cuts), F.col("source").eqNullSafe(F.col("name")))
    inside = inside.where(_top(F.col("h"), BLOCK_BITS) == F.col("cut"))
    bin_ = _top(F.col("h"), BLOCK_BITS + BIN_BITS).bitwiseAND((1 << BIN_BITS) - 1)
    bins: dict[str | None, np.ndarray] = defaultdict(lambda: np.zeros(1 << BIN_BITS))
    for row in inside.groupBy("source", bin_.alias("b")).agg(F.sum("size").alias("n")).toLocalIterator():
        bins[row["source"]][row["b"]] = row["n"]
    for plan in plans:
        plan.bins = _nearest(bins[plan.name], plan.rest)


def _assign_blocks(plans: list[_Source], shards: int, seed: int) -> list[tuple]:
    """One row per source and block: the shards that take it whole, and the shard of its
    partial pass with the number of bins taken."""
    rng = np.random.default_rng(seed)
    bins = 1 << BIN_BITS
    draws = []
    for p in plans:
        whole = [(b, bins) for _ in range(p.whole) for b in range(len(p.blocks))]
        last = [(b, bins) for b in range(p.cut)] + [(p.cut, p.bins)]
        draws.append(whole + [(b, n) for b, n in last if n])
    quotas = split_quotas(np.array([len(d) for d in draws], dtype=np.int64), shards, rng)
    rows = []
    for s, plan in enumerate(plans):
        owner = np.repeat(np.arange(shards), quotas[:, s])
        takes: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for i, d in enumerate(rng.permutation(len(draws[s]))):
            block, taken = draws[s][d]
            takes[block].append((int(owner[i]), taken))
        size = int(plan.blocks.sum())
        rows += [(plan.name, b, size, plan.target, takes[b]) for b in range(len(plan.blocks))]
    return rows


def mix_sources(
    docs: DataFrame, weights: Sequence[float], share: float = 1.0, shards: int = 16, seed: int = 0
) -> DataFrame:
    """Every document with its part in a mix of `share` times all words.

    Sources, by code point and null last, take `weights` in turn, starting over at their
    end.  Added columns: `size` (words), `source_size`, `target` (words the source should
    give), and `draws`, one entry for each time the mix takes the document: the output
    shard and a random order within it.  `mixed_rows` turns these into the mix itself.

    A source's words differ from its target by about one document, or one part in 250,000 of the source.
    Documents without words are drawn like others and add nothing.  Rows equal in id and
    text are taken alike.  The result depends on the rows and the seed only.  Input
    columns with the names of added ones are replaced.

    What reaches the driver are sums: 64 blocks for each source, then 4,096 bins of the
    one block in which the source's last pass ends."""
    h = _hash(docs, seed)
    tables = SharedTables(docs.sparkSession, "mix")
    keys = tables.save(docs.select("source", count_words(F.col("text")).alias("size"), h.alias("h")))
    plans = _plan_sources(keys, weights, share)
    _plan_bins(keys, plans)
    tables.close()
    schema = "name string, block int, source_size long, target double, takes array<struct<shard:int,bins:int>>"
    plan = docs.sparkSession.createDataFrame(_assign_blocks(plans, shards, seed) if plans else [], schema)
    added = {"size", "source_size", "target", "draws"}
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() not in added]).alias("row"),
        count_words(F.col("text")).alias("size"),
        h.alias("h"),
    )
    # 64 rows for each source; Spark broadcasts them while they are small.
    same = F.col("row.source").eqNullSafe(F.col("name")) & (_top(F.col("h"), BLOCK_BITS) == F.col("block"))
    bin_ = _top(F.col("h"), BLOCK_BITS + BIN_BITS).bitwiseAND((1 << BIN_BITS) - 1)
    draws = F.transform(
        F.filter("takes", lambda t: t["bins"] > bin_),
        lambda t, i: F.struct(t["shard"].alias("shard"), F.xxhash64(F.col("h"), i, t["shard"]).alias("order")),
    )
    return rows.join(plan, same).select("row.*", "size", "source_size", "target", draws.alias("draws"))


def mixed_rows(mixed: DataFrame) -> DataFrame:
    """The mix itself: a row for each draw, ordered by `shard` and, at random, by `shard_order`.

    Rows are dealt out by ranges of that order, so the number of tasks follows from the size of
    the data and not from that of shards.  Input columns with these two names are replaced."""
    columns = [F.col(f"`{c}`") for c in mixed.columns if c.lower() not in ("draws", "shard", "shard_order")]
    drawn = mixed.select(*columns, F.explode("draws").alias("_draw"))
    drawn = drawn.select(*columns, F.col("_draw.shard").alias("shard"), F.col("_draw.order").alias("shard_order"))
    return drawn.repartitionByRange("shard", "shard_order").sortWithinPartitions("shard", "shard_order")
