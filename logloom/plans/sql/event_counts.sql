-- Totals of cluster events (records with a time) per named condition.
WITH e AS (SELECT attributes FROM log_records WHERE ts IS NOT NULL)
SELECT 'all' AS condition, count(*) AS count FROM e
UNION ALL SELECT 'deployments', count(*) FILTER (WHERE attributes['k8s.object.kind'] = 'Deployment') FROM e
UNION ALL SELECT 'pulled', count(*) FILTER (WHERE attributes['k8s.event.reason'] = 'Pulled') FROM e
UNION ALL SELECT 'scaling', count(*) FILTER (WHERE attributes['k8s.event.reason'] = 'ScalingReplicaSet') FROM e
UNION ALL SELECT 'scheduled', count(*) FILTER (WHERE attributes['k8s.event.reason'] = 'Scheduled') FROM e
UNION ALL SELECT 'successful_create', count(*) FILTER (WHERE attributes['k8s.event.reason'] = 'SuccessfulCreate') FROM e
UNION ALL SELECT 'successful_delete', count(*) FILTER (WHERE attributes['k8s.event.reason'] = 'SuccessfulDelete') FROM e
UNION ALL SELECT 'killing', count(*) FILTER (WHERE attributes['k8s.event.reason'] = 'Killing') FROM e
UNION ALL SELECT 'field_path', count(*) FILTER (WHERE attributes['k8s_object_fieldpath'] = 'spec.containers{api}') FROM e
