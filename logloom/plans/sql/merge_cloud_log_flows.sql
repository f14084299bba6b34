-- Cloud records with their flow and the source label that flow gives them.
WITH r AS (
    SELECT *,
           coalesce(attributes['aws.cloudwatch.log_group_name'], resource['aws.cloudwatch.log_group_name'],
                    attributes['cloudwatch.log.group.name'], resource['cloudwatch.log.group.name']) AS log_group,
           coalesce(attributes['aws.cloudwatch.log_group_name'], attributes['source'], resource['aws.cloudwatch.log_group_name'],
                    attributes['cloudwatch.log.group.name'], resource['cloudwatch.log.group.name'], resource['source']) AS given
    FROM cloud_records
),
f AS (
    SELECT *, CASE WHEN log_group = '/aws/rds/cluster/main-db/postgresql' THEN 'rds_postgres'
                   WHEN starts_with(log_group, '/aws/elasticache/') THEN 'elasticache_redis'
                   WHEN starts_with(log_group, '/aws/lambda/') THEN 'aws_lambda'
                   WHEN starts_with(log_group, 'sns/ca-central-1') THEN 'sns' ELSE 'cloudwatch_all' END AS flow
    FROM r WHERE log_group IS DISTINCT FROM '/aws/containerinsights/prod-1/application'
)
SELECT record_id, ts, flow, log_group,
       CASE WHEN flow = 'cloudwatch_all' THEN given
            WHEN flow = 'aws_lambda' THEN regexp_replace(given, '^/aws/lambda/', '') ELSE flow END AS source,
       body
FROM f
