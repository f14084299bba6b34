-- Share of the filesystem in use per web-api pod and minute: (capacity - available) / capacity.
WITH d AS (
    SELECT DISTINCT metric_name, list_sort(map_entries(labels)) AS series, ts, value, labels['k8s.node.name'] AS node,
           labels['k8s.namespace.name'] AS namespace, labels['k8s.pod.name'] AS pod, labels['k8s.deployment.name'] AS deployment
    FROM scrape_samples WHERE metric_name LIKE 'k8s.pod.filesystem.%' AND lower(value::VARCHAR) <> 'nan'
),
m AS (
    SELECT metric_name, series, node, namespace, pod, deployment, time_bucket(INTERVAL 1 MINUTE, ts) AS bucket, avg(value) AS v
    FROM d GROUP BY ALL
),
a AS (
    SELECT bucket, node, namespace, pod, sum(v) AS v FROM m
    WHERE metric_name = 'k8s.pod.filesystem.available' AND deployment = 'web-api' GROUP BY ALL
),
b AS (SELECT bucket, node, namespace, pod, sum(v) AS v FROM m WHERE metric_name = 'k8s.pod.filesystem.capacity' GROUP BY ALL)
SELECT a.bucket, a.node, a.namespace, a.pod, (b.v - a.v) / nullif(b.v, 0) AS value
FROM a JOIN b ON a.bucket = b.bucket AND a.node IS NOT DISTINCT FROM b.node
    AND a.namespace IS NOT DISTINCT FROM b.namespace AND a.pod IS NOT DISTINCT FROM b.pod
