-- Cloud records of cluster prod-1 that no other flow reads, with their source label.
WITH r AS (
    SELECT *,
           coalesce(attributes['aws.cloudwatch.log_group_name'], resource['aws.cloudwatch.log_group_name'],
                    attributes['cloudwatch.log.group.name'], resource['cloudwatch.log.group.name']) AS log_group,
           coalesce(attributes['aws.cloudwatch.log_group_name'], attributes['source'], resource['aws.cloudwatch.log_group_name'],
                    attributes['cloudwatch.log.group.name'], resource['cloudwatch.log.group.name'], resource['source']) AS raw_source
    FROM log_records
)
SELECT record_id, ts, log_group,
       CASE WHEN starts_with(raw_source, '/aws/lambda/') THEN substr(raw_source, 13) ELSE raw_source END AS source,
       'production' AS environment, body
FROM r
WHERE log_group IS NULL OR NOT (
    log_group IN ('/aws/containerinsights/prod-1/application', '/aws/containerinsights/prod-1/dataplane',
                  '/aws/containerinsights/prod-1/host', '/aws/containerinsights/prod-1/performance')
    OR starts_with(log_group, '/aws/eks/'))
