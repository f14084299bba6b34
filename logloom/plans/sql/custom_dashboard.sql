-- Two panels: CPU use of pods by namespace and node in one cluster, and request saturation by pod.
WITH d AS (
    SELECT metric_name, list_sort(map_entries(labels)) AS series, ts, value, temporality IS NOT DISTINCT FROM 'delta' AS is_delta, min(seq) AS seq
    FROM scrape_samples WHERE lower(value::VARCHAR) <> 'nan' GROUP BY ALL
),
p AS (
    SELECT *, lag(value) OVER w AS prev, epoch_us(ts) - epoch_us(lag(ts) OVER w) AS elapsed FROM d
    WHERE metric_name = 'k8s.pod.cpu.time' AND NOT is_delta WINDOW w AS (PARTITION BY series ORDER BY ts, seq)
),
r AS (
    SELECT series, epoch_us(ts) // 60000000 AS b, sum(CASE WHEN value < prev THEN value ELSE value - prev END) * 1e6 / sum(elapsed) AS v
    FROM p WHERE prev IS NOT NULL GROUP BY ALL HAVING sum(elapsed) > 0
    UNION ALL
    SELECT series, epoch_us(ts) // 60000000 AS b, sum(value) / 60 FROM d WHERE metric_name = 'k8s.pod.cpu.time' AND is_delta GROUP BY ALL
),
u AS (SELECT DISTINCT metric_name, series, ts, value FROM d WHERE metric_name IN ('web_worker_inflight_requests', 'web_worker_capacity')),
m AS (SELECT metric_name, series, epoch_us(ts) // 60000000 AS b, avg(value) AS v FROM u GROUP BY ALL),
s AS (
    SELECT map_from_entries(series)['k8s.pod.name'] AS pod, b, sum(v) FILTER (metric_name = 'web_worker_inflight_requests') AS a,
           sum(v) FILTER (metric_name = 'web_worker_capacity') AS c
    FROM m GROUP BY ALL
),
c AS (
    SELECT map_from_entries(series)['k8s.namespace.name'] AS ns, map_from_entries(series)['k8s.node.name'] AS node, b, sum(v) AS v
    FROM r WHERE map_from_entries(series)['k8s.cluster.name'] = 'prod-1' GROUP BY ALL
)
SELECT 'cpu' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {'k8s.namespace.name': ns, 'k8s.node.name': node} AS groups, v AS value FROM c
UNION ALL
SELECT 'saturation', make_timestamp(b * 60000000), MAP {'k8s.pod.name': pod}, CASE WHEN c <> 0 THEN 100 * a / c END
FROM s WHERE a IS NOT NULL AND c IS NOT NULL
