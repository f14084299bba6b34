-- Records of the first two /aws/lambda/ log groups in name order.
WITH r AS (
    SELECT record_id, ts, body,
           coalesce(attributes['aws.cloudwatch.log_group_name'], resource['aws.cloudwatch.log_group_name'],
                    attributes['cloudwatch.log.group.name'], resource['cloudwatch.log.group.name']) AS log_group
    FROM log_records
),
g AS (SELECT DISTINCT log_group FROM r WHERE starts_with(log_group, '/aws/lambda/') ORDER BY log_group LIMIT 2)
SELECT record_id, log_group, ts, body FROM r WHERE log_group IN (SELECT log_group FROM g)
