"""Jobs over inventory snapshots: storage replica health, cluster objects and imported
configuration history.

These tables describe the platform rather than its traffic, so they stay small next to
the telemetry; the operators are still plain DataFrame plans (anti joins, grouped
`max_by`, explode) that scale with their input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.columns import json_object, utc_instant
from logloom.functions.ordered import global_rank

REPLICA_KEY = ["database", "table_name", "replica_name"]


def latest_snapshot(replicas: DataFrame, database_like: str = "telemetry%", as_of: str | None = None) -> DataFrame:
    """Replica rows of one snapshot (the latest unless `as_of` is given), repeated rows
    once, for databases matching the SQL LIKE pattern (case-sensitive)."""
    if as_of is None:
        newest = replicas.agg(F.max("snapshot_ts").alias("_snap"))
        rows = replicas.join(F.broadcast(newest), replicas["snapshot_ts"] == newest["_snap"]).drop("_snap")
    else:
        rows = replicas.where(F.col("snapshot_ts") == utc_instant(as_of))
    return rows.where(F.col("database").like(database_like)).dropDuplicates([*REPLICA_KEY, "snapshot_ts"])


def replication_backlog(replicas: DataFrame, database_like: str = "telemetry%", as_of: str | None = None) -> DataFrame:
    """Every pending queue entry of the snapshot with its coordination path."""
    rows = latest_snapshot(replicas, database_like, as_of)
    entries = rows.select(*REPLICA_KEY, "zookeeper_path", F.explode("queue_entries").alias("node_name"))
    path = F.concat_ws("/", "zookeeper_path", F.lit("replicas"), "replica_name", F.lit("queue"), "node_name")
    return entries.select(*REPLICA_KEY, "node_name", path.alias("path"))


def is_unhealthy() -> Column:
    """A replica with a backlog, a delay, read-only mode or a queue exception."""
    exception = F.coalesce(F.length("last_exception") > 0, F.lit(False))
    return (F.col("queue_size") > 0) | (F.col("absolute_delay") > 0) | (F.col("is_readonly") == 1) | exception


def unhealthy_tables(replicas: DataFrame, database_like: str = "telemetry%", as_of: str | None = None) -> DataFrame:
    """Distinct tables with at least one unhealthy replica in the snapshot."""
    rows = latest_snapshot(replicas, database_like, as_of)
    return rows.where(is_unhealthy()).select("database", "table_name").distinct()


def rank_replicas(replicas: DataFrame, database_like: str = "telemetry%", as_of: str | None = None) -> DataFrame:
    """Replicas of the snapshot ranked by backlog: queue size, then delay, both
    descending, then by name (a strict order: one row per replica)."""
    rows = latest_snapshot(replicas, database_like, as_of)
    order = [F.desc("queue_size"), F.desc("absolute_delay"), *[F.asc(c) for c in REPLICA_KEY]]
    ranked = global_rank(rows, order, "rank")
    return ranked.select(
        F.col("rank").cast("int").alias("rank"),
        *REPLICA_KEY,
        "queue_size",
        "absolute_delay",
        F.col("is_readonly").cast("int").alias("is_readonly"),
    )


def find_orphans(objects: DataFrame, namespace: str | None = None) -> DataFrame:
    """TLS secrets that no ready certificate of the same name in their namespace owns."""
    rows = objects if namespace is None else objects.where(F.col("namespace") == namespace)
    secrets = rows.where((F.col("kind") == "Secret") & (F.col("secret_type") == "kubernetes.io/tls"))
    owners = rows.where((F.col("kind") == "Certificate") & F.coalesce(F.col("ready"), F.lit(False))).select("namespace", "name")
    return secrets.join(owners, ["namespace", "name"], "left_anti").select("namespace", "name").distinct()


def is_json_object(text: Column) -> Column:
    """True where the text parses as a JSON object."""
    return json_object(text, "map<string,string>").isNotNull()


def upsert_by_key(history: DataFrame, kind: str = "dashboard") -> tuple[DataFrame, DataFrame]:
    """Replay import runs as keyed upserts.

    Returns the final state (one row per key: config, the import that inserted it, the
    last import that wrote it, and how many accepted rows wrote it) and the rejected rows
    with their reason.  Later `(import_id, imported_at)` wins; on a tie the larger config
    text wins.  Nothing is deleted.
    """
    rows = history.where(F.col("kind") == kind)
    reason = (
        F.when(F.col("config_key").isNull() | (F.col("config_key") == ""), F.lit("missing key"))
        .when(F.col("config").isNull(), F.lit("missing config"))
        .when(~is_json_object(F.col("config")), F.lit("config is not a JSON object"))
    )
    checked = rows.withColumn("reason", reason)
    accepted = checked.where(F.col("reason").isNull())
    order = F.struct("import_id", "imported_at", "config")
    state = accepted.groupBy("config_key").agg(
        F.max_by("config", order).alias("config"),
        F.min("import_id").alias("first_import"),
        F.max_by("import_id", order).alias("last_import"),
        F.count(F.lit(1)).alias("writes"),
    )
    rejected = checked.where(F.col("reason").isNotNull()).select("import_id", "imported_at", "config_key", "config", "reason")
    return state, rejected


PIPELINE_FIELDS = "struct<enabled:boolean,orderId:int>"


def latest_versions(history: DataFrame, fallback: str = "previous") -> DataFrame:
    """Current version of each pipeline definition, decoded.

    The current row has the highest version, then latest import time, then import id.
    When its payload is not a JSON object, `fallback='previous'` decodes the next row in
    that order that is one; `'empty'` leaves the fields NULL.
    """
    if fallback not in ("previous", "empty"):
        raise ValueError("fallback must be 'previous' or 'empty'")
    rows = history.where((F.col("kind") == "pipeline") & F.col("config_key").isNotNull())
    order = F.struct("version", "imported_at", "import_id")
    ok = is_json_object(F.col("config"))
    decoded = json_object("config", PIPELINE_FIELDS)
    cand = rows.select("config_key", "version", order.alias("_o"), ok.alias("_ok"), decoded.alias("_d"))
    g = cand.groupBy("config_key").agg(
        F.max_by(F.struct("version", "_ok", "_d"), "_o").alias("_top"),
        F.max_by(F.struct("version", "_d"), F.when(F.col("_ok"), F.col("_o"))).alias("_good"),
    )
    use = F.col("_top._d") if fallback == "empty" else F.col("_good._d")
    used_version = F.col("_top.version") if fallback == "empty" else F.col("_good.version")
    top_ok = F.col("_top._ok")
    if fallback == "empty":
        use = F.when(top_ok, use)
        used_version = F.when(top_ok, used_version)
        decoded_flag = top_ok
    else:
        decoded_flag = F.col("_good").isNotNull()
    return g.select(
        "config_key",
        F.col("_top.version").alias("version"),
        used_version.alias("used_version"),
        decoded_flag.alias("decoded"),
        use["enabled"].alias("enabled"),
        use["orderId"].alias("order_id"),
    )


def merge_by_key(current: DataFrame, incoming: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Upsert `incoming` rows into `current` by `key`: matches are replaced, new keys are
    inserted, nothing is deleted, and incoming rows without a key (NULL or empty) are
    rejected.  Returns (merged table with an `action` column: replaced, inserted or
    kept; rejected rows).  Both inputs have the same columns; `incoming` holds one row
    per key."""
    has_key = F.col(key).isNotNull() & (F.col(key).cast("string") != "")
    accepted = incoming.where(has_key)
    rejected = incoming.where(~F.coalesce(has_key, F.lit(False)))
    values = [c for c in current.columns if c != key]
    cur = current.select(key, *[F.col(c).alias(f"_c_{c}") for c in values], F.lit(True).alias("_in_current"))
    inc = accepted.select(key, *[F.col(c).alias(f"_i_{c}") for c in values], F.lit(True).alias("_in_incoming"))
    joined = cur.join(inc, key, "full_outer")
    fresh = F.coalesce(F.col("_in_incoming"), F.lit(False))
    action = F.when(fresh & F.coalesce(F.col("_in_current"), F.lit(False)), F.lit("replaced")).when(fresh, F.lit("inserted")).otherwise(F.lit("kept"))
    merged = joined.select(
        key,
        *[F.when(fresh, F.col(f"_i_{c}")).otherwise(F.col(f"_c_{c}")).alias(c) for c in values],
        action.alias("action"),
    )
    return merged, rejected
