-- Workload name of each record: daemonset, statefulset, deployment, else the existing source.
SELECT record_id,
       coalesce(resource['k8s.daemonset.name'], resource['k8s.statefulset.name'],
                resource['k8s.deployment.name'], attributes['source']) AS source
FROM log_records
