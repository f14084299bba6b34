"""Looking into stored logs: what stands around a text, and which messages take the space."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.columns import map_get, record_digest
from logloom.functions.ordered import global_rank

TRACEBACK = "Traceback (most recent call last):"
WORKLOADS = ("k8s.daemonset.name", "k8s.statefulset.name", "k8s.deployment.name")


def show_log_context(logs: DataFrame, text: str = TRACEBACK, around: int = 5) -> DataFrame:
    """Records whose body contains `text`, and the `around` records before and after each in its
    file, with the `distance` to the nearest match.

    Records stand in order of position, re-delivered copies once.  Places are numbered over the
    whole table, so a busy file is spread over many tasks; only ids and places are moved until
    the records to show are known."""
    found = logs.select("record_id", "source_id", "seq", F.contains("body", F.lit(text)).alias("match"), record_digest(logs.schema, "record_id").alias("copy"))
    once = found.groupBy("source_id", "seq", "match", "copy").agg(F.min("record_id").alias("record_id")).drop("copy")
    placed = global_rank(once, [F.col("source_id"), F.col("seq"), F.col("record_id")], "place")
    near = placed.where("match").select("source_id", "place", F.explode(F.sequence(F.lit(-around), F.lit(around))).alias("step"))
    nearest = near.groupBy("source_id", (F.col("place") + F.col("step")).alias("place")).agg(F.min(F.abs("step")).cast("int").alias("distance"))
    shown = placed.join(nearest, ["source_id", "place"]).select("record_id", "distance")
    return logs.join(shown, "record_id").select("record_id", "source_id", "seq", "ts", "body", "distance")


def rank_log_patterns(logs: DataFrame) -> DataFrame:
    """Records and bytes per workload and kind of message, with their share of all bytes.

    The kind is the body with every word that holds a digit replaced by `*`.  Copies count,
    since they take space too."""
    # A word is read from its start only, and never given back letter by letter.
    pattern = F.regexp_replace("body", "(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+", "*")
    source = F.coalesce(*[map_get("resource", key) for key in WORKLOADS], "source_id")
    size = F.octet_length("body").cast("long")
    kinds = logs.select(source.alias("source"), pattern.alias("pattern"), size.alias("size"), "ts").groupBy("source", "pattern")
    total = logs.agg(F.sum(size)).scalar()
    return kinds.agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("size").alias("bytes"),
        F.try_divide(F.sum("size"), F.first(total)).alias("share"),
        F.min("ts").alias("first_seen"),
        F.max("ts").alias("last_seen"),
    )
