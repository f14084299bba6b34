-- Distinct pod names across log attributes and resources, metric labels, span attributes and resources.
SELECT DISTINCT value FROM (
    SELECT attributes['k8s.pod.name'] AS value FROM log_records
    UNION ALL SELECT resource['k8s.pod.name'] FROM log_records
    UNION ALL SELECT labels['k8s.pod.name'] FROM metric_samples
    UNION ALL SELECT attributes['k8s.pod.name'] FROM spans
    UNION ALL SELECT resource['k8s.pod.name'] FROM spans
) WHERE value IS NOT NULL
