"""Merkle manifest of a dataset: a hash tree over rows, and a proof for every row.

Rows are the leaves, in order within their group; runs of `FANOUT` nodes become one node of the
next level until a single one is left.  Rows get their place in the group by a distributed
sort, and are then dealt by place into blocks that hold whole subtrees.  So one shuffle serves
all levels of a block: a level's nodes sit on the rows of their first children, and windows with
fixed offsets read their siblings.  Above the blocks the same is done with the blocks' own
nodes, a few thousand times fewer each time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.storage import SharedTables

FANOUT = 8
LEVELS = 4  # levels of a block, which holds FANOUT ** LEVELS leaves
BLOCK = FANOUT**LEVELS


def digest(parts: Sequence[Column] | Column) -> Column:
    """SHA-256 of the texts in a row, in lower-case hex."""
    return F.sha2(F.concat(*parts) if isinstance(parts, list | tuple) else parts, 256)


def field_text(value: Column) -> Column:
    """A field as a hash sees it: its length in bytes and its text, or a hyphen for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def _placed(tables: SharedTables, nodes: DataFrame) -> DataFrame:
    """`nodes` (`group`, `order`, `node` and others) with `at`, the place in the group from 0, and
    `size`, the number of nodes in the group."""
    ranged = nodes.orderBy("group", "order", "node").withColumns({"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()})
    # Bounds of the sort come from a sample; stored, they are the same for both uses below.
    ranged = tables.save(ranged)
    parts = ranged.groupBy("group", "_part").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    group = Window.partitionBy("group")
    before = F.coalesce(F.sum("_n").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(
        F.col("group").alias("_group"), F.col("_part").alias("_p"), (before - F.col("_first")).alias("_base"), F.sum("_n").over(group).alias("size")
    )
    same = F.col("group").eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_p"))
    return ranged.join(parts, same).withColumn("at", F.col("_id") + F.col("_base")).drop("_part", "_id", "_group", "_p", "_base")


def _climb(rows: DataFrame) -> DataFrame:
    """Adds `top`, the node of each row's block, and `path`, the siblings `left` and `right` of
    the row's ancestors in the block, level by level.

    `rows` have `group`, `at`, `size` and `node`.  A group with a single node at some level has
    reached its top and stays as it is."""
    place, order = F.col("at") % BLOCK, ["group", "block"]
    in_order = Window.partitionBy(*order).orderBy("at")
    down = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = rows.withColumn("block", F.floor(F.col("at") / BLOCK)).withColumn("_node", F.col("node"))
    for level in range(LEVELS):
        step = FANOUT**level
        nodes = F.ceil(F.col("size") / step)  # of the group at this level
        mine = F.floor(F.col("at") / step)
        slot, run = mine % FANOUT, F.least(F.lit(FANOUT), nodes - mine + mine % FANOUT)
        near = {f"_lag{i}": F.lag("_node", i * step).over(in_order) for i in range(1, FANOUT)}
        near |= {f"_lead{i}": F.lead("_node", i * step).over(in_order) for i in range(1, FANOUT)}
        left = [F.when(slot >= i, F.col(f"_lag{i}")).otherwise("") for i in range(FANOUT - 1, 0, -1)]
        right = [F.when(slot + i < run, F.col(f"_lead{i}")).otherwise("") for i in range(1, FANOUT)]
        is_node, climbs = place % step == 0, nodes > 1
        siblings = F.when(is_node & climbs, F.struct(F.concat(*left).alias("left"), F.concat(*right).alias("right")))
        parent = F.when(climbs, digest([F.col("_node"), *right])).otherwise(F.col("_node"))
        out = out.withColumns(near).withColumns({f"_step{level}": siblings, "_node": F.when(place % (step * FANOUT) == 0, parent)}).drop(*near)
    # Rows take the siblings of the first row below the same node, the last one that has any.
    steps = [F.last(f"_step{level}", ignorenulls=True).over(down) for level in range(LEVELS)]
    out = out.withColumns({"path": F.filter(F.array(*steps), lambda s: s.isNotNull()), "top": F.first("_node").over(down)})
    return out.drop("_node", *[f"_step{level}" for level in range(LEVELS)])


def hash_trees(tables: SharedTables, nodes: DataFrame) -> DataFrame:
    """`nodes` (`group`, `order`, `node` and others) with `top`, the root of each group's tree over
    `node`, and `path`, the siblings that lead there from each row.

    Nodes lie in ascending `order`, nulls first, and equal ones by `node`."""
    levels = [tables.save(_climb(_placed(tables, nodes)))]
    while levels[-1].where(f"size > {BLOCK}").limit(1).count():
        blocks = levels[-1].where(F.col("at") % BLOCK == 0)
        above = blocks.select("group", F.col("block").alias("at"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("node"))
        levels.append(tables.save(_climb(above)))
    found = levels.pop()
    while levels:
        above = found.select(F.col("group").alias("_group"), F.col("at").alias("_at"), F.col("top").alias("_top"), F.col("path").alias("_path"))
        below = levels.pop()
        joined = below.join(above, below["group"].eqNullSafe(above["_group"]) & (below["block"] == above["_at"]))
        found = joined.withColumns({"path": F.concat("path", "_path"), "top": F.col("_top")}).drop("_group", "_at", "_top", "_path")
    return found.drop("at", "size", "block")


def fold(leaf: Column, path: Column) -> Column:
    """The root that `leaf` and the siblings in `path` lead to."""
    return F.aggregate(path, leaf, lambda node, s: digest([s["left"], node, s["right"]]))


def proof_text(path: Column) -> Column:
    """All siblings of a path, level by level and from left to right."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), "")


def build_manifest(rows: DataFrame, group: str, order: str, leaf: str = "leaf") -> DataFrame:
    """`rows` with `subroot`, the root of the tree over the group's leaves, `root`, that of the tree
    over all subroots, and `path`, the siblings from the leaf to the root.

    Groups are ordered like their leaves: null first, then by bytes.  A null `order` comes first, and
    leaves of equal order lie by their hash.  Repeated rows are leaves of their own.  A lone leaf is
    its group's subroot, and a lone subroot the root.  Columns called as added ones are replaced."""
    tables = SharedTables(rows.sparkSession, "manifest")
    kept = [c for c in rows.columns if c not in ("subroot", "root", "path")]
    leaves = rows.select(
        F.col(f"`{group}`").alias("group"), F.col(f"`{order}`").alias("order"), F.col(f"`{leaf}`").alias("node"),
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
    )
    grouped = hash_trees(tables, leaves)
    subroots = grouped.groupBy("group").agg(F.first("top").alias("node"))
    over_all = hash_trees(tables, subroots.select(F.lit(0).alias("group"), F.col("group").alias("order"), "node"))
    top = over_all.select(F.col("order").alias("_group"), F.col("top").alias("root"), F.col("path").alias("_path"))
    found = grouped.join(top, F.col("group").eqNullSafe(F.col("_group")))
    return found.select("row.*", F.col("top").alias("subroot"), "root", F.concat("path", "_path").alias("path"))
