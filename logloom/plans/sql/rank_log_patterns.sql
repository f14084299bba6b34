-- Space taken by each kind of log message per workload; words that hold a digit read as '*'.
SELECT coalesce(resource['k8s.daemonset.name'], resource['k8s.statefulset.name'], resource['k8s.deployment.name'], source_id) AS source,
       regexp_replace(body, '[A-Za-z]*[0-9][A-Za-z0-9]*', '*', 'g') AS pattern,
       count(*) AS records, sum(strlen(body))::BIGINT AS bytes,
       sum(strlen(body)) / (SELECT nullif(sum(strlen(body)), 0) FROM log_records) AS share,
       min(ts) AS first_seen, max(ts) AS last_seen
FROM log_records GROUP BY ALL
