-- Cluster events dashboard in long form: bucketed graph panels and whole-range value panels.
WITH e AS (SELECT (epoch_us(ts) // 1980000000) * 1980000000 AS b, attributes AS a FROM log_records WHERE ts IS NOT NULL),
g AS (
    SELECT 'events_over_time' AS panel, b, count(*) AS n FROM e GROUP BY b
    UNION ALL SELECT 'deployments_over_time', b, count(*) FROM e WHERE a['k8s.object.kind'] = 'Deployment' GROUP BY b
    UNION ALL SELECT 'pods_over_time', b, count(*) FROM e WHERE a['k8s.object.kind'] = 'Pod' GROUP BY b
    UNION ALL SELECT 'pulled_over_time', b, count(*) FROM e WHERE a['k8s.event.reason'] = 'Pulled' GROUP BY b
    UNION ALL SELECT 'scaling_over_time', b, count(*) FROM e WHERE a['k8s.event.reason'] = 'ScalingReplicaSet' GROUP BY b
    UNION ALL SELECT 'created_over_time', b, count(*) FROM e WHERE a['k8s.event.reason'] = 'SuccessfulCreate' GROUP BY b
),
v AS (
    SELECT 'all' AS panel, count(*) AS n FROM e
    UNION ALL SELECT 'deployments', count(*) FILTER (WHERE a['k8s.object.kind'] = 'Deployment') FROM e
    UNION ALL SELECT 'pulled', count(*) FILTER (WHERE a['k8s.event.reason'] = 'Pulled') FROM e
    UNION ALL SELECT 'scaling', count(*) FILTER (WHERE a['k8s.event.reason'] = 'ScalingReplicaSet') FROM e
    UNION ALL SELECT 'scheduled', count(*) FILTER (WHERE a['k8s.event.reason'] = 'Scheduled') FROM e
    UNION ALL SELECT 'successful_create', count(*) FILTER (WHERE a['k8s.event.reason'] = 'SuccessfulCreate') FROM e
    UNION ALL SELECT 'successful_delete', count(*) FILTER (WHERE a['k8s.event.reason'] = 'SuccessfulDelete') FROM e
    UNION ALL SELECT 'killing', count(*) FILTER (WHERE a['k8s.event.reason'] = 'Killing') FROM e
    UNION ALL SELECT 'field_path', count(*) FILTER (WHERE a['k8s_object_fieldpath'] = 'spec.containers{api}') FROM e
)
SELECT panel, make_timestamp(b) AS bucket, MAP {}::MAP(VARCHAR, VARCHAR) AS groups, 'count' AS stat, n::DOUBLE AS value FROM g
UNION ALL
SELECT panel, NULL::TIMESTAMP, MAP {}::MAP(VARCHAR, VARCHAR), 'count', n::DOUBLE FROM v
