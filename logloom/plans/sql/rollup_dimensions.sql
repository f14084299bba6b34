-- Metric samples rolled up per declared dimension set and minute; a sample may feed several declarations.
WITH s AS (SELECT * FROM metric_samples WHERE lower(value::VARCHAR) <> 'nan'),
m AS (
    SELECT 1 AS declaration, metric_name, MAP {'ClusterName': labels['ClusterName'], 'Service': labels['Service'], 'resource': labels['resource']} AS dimensions, ts, value FROM s WHERE regexp_matches(coalesce(labels['job'], '') || ';' || coalesce(labels['resource'], ''), '^kubernetes-apiservers;(services|daemonsets.apps|deployments.apps|configmaps|endpoints|secrets|serviceaccounts|replicasets.apps)') AND labels['ClusterName'] IS NOT NULL AND labels['Service'] IS NOT NULL AND labels['resource'] IS NOT NULL
    UNION ALL
    SELECT 2 AS declaration, metric_name, MAP {'ClusterName': labels['ClusterName'], 'Service': labels['Service'], 'name': labels['name']} AS dimensions, ts, value FROM s WHERE regexp_matches(coalesce(labels['job'], '') || ';' || coalesce(labels['name'], ''), '^kubernetes-apiservers;APIServiceRegistrationController$') AND labels['ClusterName'] IS NOT NULL AND labels['Service'] IS NOT NULL AND labels['name'] IS NOT NULL
    UNION ALL
    SELECT 3 AS declaration, metric_name, MAP {'ClusterName': labels['ClusterName'], 'Service': labels['Service'], 'code': labels['code']} AS dimensions, ts, value FROM s WHERE regexp_matches(coalesce(labels['job'], '') || ';' || coalesce(labels['code'], ''), '^kubernetes-apiservers;2[0-9]{2}$') AND labels['ClusterName'] IS NOT NULL AND labels['Service'] IS NOT NULL AND labels['code'] IS NOT NULL
    UNION ALL
    SELECT 4 AS declaration, metric_name, MAP {'ClusterName': labels['ClusterName'], 'Service': labels['Service']} AS dimensions, ts, value FROM s WHERE regexp_matches(coalesce(labels['job'], ''), '^kubernetes-apiservers') AND labels['ClusterName'] IS NOT NULL AND labels['Service'] IS NOT NULL
    UNION ALL
    SELECT 5 AS declaration, metric_name, MAP {'ClusterName': labels['ClusterName'], 'deployment': labels['deployment'], 'namespace': labels['namespace']} AS dimensions, ts, value FROM s WHERE regexp_matches(coalesce(labels['job'], '') || ';' || coalesce(labels['resource'], ''), '.*kube-state-metrics.*') AND labels['ClusterName'] IS NOT NULL AND labels['namespace'] IS NOT NULL AND labels['deployment'] IS NOT NULL AND regexp_matches(metric_name, '^kube_deployment_.*')
    UNION ALL
    SELECT 6 AS declaration, metric_name, MAP {'ClusterName': labels['ClusterName'], 'daemonset': labels['daemonset'], 'namespace': labels['namespace']} AS dimensions, ts, value FROM s WHERE regexp_matches(coalesce(labels['job'], '') || ';' || coalesce(labels['resource'], ''), '.*kube-state-metrics.*') AND labels['ClusterName'] IS NOT NULL AND labels['namespace'] IS NOT NULL AND labels['daemonset'] IS NOT NULL AND regexp_matches(metric_name, '^kube_daemonset_.*')
    UNION ALL
    SELECT 7 AS declaration, metric_name, MAP {'ClusterName': labels['ClusterName'], 'namespace': labels['namespace'], 'pod': labels['pod']} AS dimensions, ts, value FROM s WHERE regexp_matches(coalesce(labels['job'], '') || ';' || coalesce(labels['resource'], ''), '.*kube-state-metrics.*') AND labels['ClusterName'] IS NOT NULL AND labels['namespace'] IS NOT NULL AND labels['pod'] IS NOT NULL AND regexp_matches(metric_name, '^kube_pod_.*')
)
SELECT declaration, metric_name, dimensions, make_timestamp((epoch_us(ts) // 60000000) * 60000000) AS bucket,
       sum(value) AS sum, count(*) AS count, min(value) AS min, max(value) AS max
FROM m GROUP BY ALL
