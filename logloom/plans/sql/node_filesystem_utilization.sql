-- Share of node filesystem in use per node and 60 s bucket: (capacity - available) / capacity.
WITH d AS (
    SELECT metric_name, list_sort(map_entries(labels)) AS series, labels['k8s.node.name'] AS node, ts, value
    FROM metric_samples
    WHERE metric_name IN ('k8s.node.filesystem.available', 'k8s.node.filesystem.capacity') AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY metric_name, series, ts, value ORDER BY seq) = 1
),
m AS (
    SELECT metric_name, series, node, make_timestamp((epoch_us(ts) // 60000000) * 60000000) AS bucket, avg(value) AS v
    FROM d GROUP BY ALL
),
a AS (SELECT bucket, node, sum(v) AS v FROM m WHERE metric_name = 'k8s.node.filesystem.available' GROUP BY ALL),
b AS (SELECT bucket, node, sum(v) AS v FROM m WHERE metric_name = 'k8s.node.filesystem.capacity' GROUP BY ALL)
SELECT a.bucket, a.node, (b.v - a.v) / nullif(b.v, 0) AS value
FROM a JOIN b ON a.bucket = b.bucket AND a.node IS NOT DISTINCT FROM b.node
