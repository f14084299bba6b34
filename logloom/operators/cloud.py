"""Cloud log-group flows: choosing groups, dropping groups other flows read, labelling.

A record's log group may sit under two key spellings in either map; lookups treat a NULL
map as empty.  Group selection by prefix aggregates to distinct group names first, so only
a bounded list of names (the cap) is broadcast back to the records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.columns import map_get, upsert_map

GROUP_KEYS = ("aws.cloudwatch.log_group_name", "cloudwatch.log.group.name")
LAMBDA_PREFIX = "/aws/lambda/"
# Groups read by the node log flows of each cluster, and the control-plane groups.
CLUSTER_GROUP_KINDS = ("application", "dataplane", "host", "performance")
CONTROL_PLANE_PREFIX = "/aws/eks/"


def log_group() -> Column:
    """First present of attribute, resource, attribute, resource for the two spellings."""
    new, old = GROUP_KEYS
    return F.coalesce(
        map_get("attributes", new), map_get("resource", new), map_get("attributes", old), map_get("resource", old)
    )


def read_log_groups(
    logs: DataFrame, prefix: str | None = LAMBDA_PREFIX, limit: int = 2, names: Sequence[str] | None = None
) -> DataFrame:
    """Records of the first `limit` groups (ascending name) that start with `prefix`, or
    of the groups listed in `names` (then the prefix is not used)."""
    rows = logs.select("record_id", log_group().alias("log_group"), "ts", "body")
    if names is not None:
        return rows.where(F.col("log_group").isin(list(names)))
    named = rows.where(F.col("log_group").startswith(prefix or ""))
    chosen = named.select("log_group").distinct().orderBy("log_group").limit(int(limit))
    # `chosen` has at most `limit` rows, so broadcasting it is bounded by the parameter.
    return named.join(F.broadcast(chosen), "log_group", "left_semi").select("record_id", "log_group", "ts", "body")


def duplicate_groups(cluster: str) -> list[str]:
    """Log groups of a cluster that the node log flows already read."""
    return [f"/aws/containerinsights/{cluster}/{kind}" for kind in CLUSTER_GROUP_KINDS]


def drop_log_groups(logs: DataFrame, names: Sequence[str], prefixes: Sequence[str] = (CONTROL_PLANE_PREFIX,)) -> DataFrame:
    """Drop records whose group is one of `names` or starts with a prefix; records
    without a group are kept."""
    g = log_group()
    dropped = g.isin(list(names))
    for p in prefixes:
        dropped = dropped | g.startswith(p)
    return logs.where(~F.coalesce(dropped, F.lit(False)))


def given_source() -> Column:
    """What a cloud record itself says about its source: a group name or a preset label."""
    new, old = GROUP_KEYS
    return F.coalesce(
        map_get("attributes", new),
        map_get("attributes", "source"),
        map_get("resource", new),
        map_get("attributes", old),
        map_get("resource", old),
        map_get("resource", "source"),
    )


def cloud_source() -> Column:
    """Source label of a cloud record, with a leading lambda prefix removed."""
    raw = given_source()
    return F.when(raw.startswith(LAMBDA_PREFIX), F.substring(raw, len(LAMBDA_PREFIX) + 1, 1 << 30)).otherwise(raw)


def label_cloud_logs(logs: DataFrame, environment: str) -> DataFrame:
    """Set `resource.source` and `resource.deployment.environment`, remove the
    `attributes.source` key, and expose the group, source and environment as columns."""
    source = cloud_source()
    stamped = F.create_map(F.lit("deployment.environment"), F.lit(environment))
    with_source = F.when(source.isNotNull(), upsert_map("resource", F.create_map(F.lit("source"), source))).otherwise(
        F.col("resource")
    )
    return logs.select(
        "*",
        log_group().alias("log_group"),
        source.alias("source"),
        F.lit(environment).alias("environment"),
    ).withColumns(
        {
            "resource": upsert_map(with_source, stamped),
            "attributes": F.when(
                F.col("attributes").isNotNull(), F.map_filter("attributes", lambda k, v: k != F.lit("source"))
            ),
        }
    )


def cloud_log_ingest(logs: DataFrame, cluster: str = "prod-1", environment: str = "production") -> DataFrame:
    """The cloud log flow before storage: drop groups other flows read, then label."""
    kept = drop_log_groups(logs, duplicate_groups(cluster))
    return label_cloud_logs(kept, environment)


def merge_cloud_log_flows(
    logs: DataFrame, database_group: str = "/aws/rds/cluster/main-db/postgresql", sms_prefix: str = "sns/ca-central-1", cluster: str = "prod-1"
) -> DataFrame:
    """All cloud records with the `flow` their log group belongs to and that flow's `source`.

    Database, cache and text-message flows have a fixed source.  Function records are named
    after their function, all others after what they say themselves; these two lose the
    attribute `source`.  The source also goes into the resource map.  The application group
    of `cluster` is left out, since the node flows read it."""
    group = log_group()
    flow = (
        F.when(group == database_group, "rds_postgres")
        .when(group.startswith("/aws/elasticache/"), "elasticache_redis")
        .when(group.startswith(LAMBDA_PREFIX), "aws_lambda")
        .when(group.startswith(sms_prefix), "sns")
        .otherwise("cloudwatch_all")
    )
    own = F.col("flow").isin("aws_lambda", "cloudwatch_all")
    source = F.when(~own, F.col("flow")).when(F.col("flow") == "aws_lambda", cloud_source()).otherwise(given_source())
    kept = logs.where(~group.eqNullSafe(F.lit(duplicate_groups(cluster)[0])))
    labelled = kept.withColumns({"log_group": group, "flow": flow}).withColumn("source", source)
    return labelled.withColumns(
        {
            "resource": upsert_map("resource", F.create_map(F.lit("source"), F.col("source"))),
            "attributes": F.when(own, F.map_filter("attributes", lambda k, v: k != F.lit("source"))).otherwise(F.col("attributes")),
        }
    )
