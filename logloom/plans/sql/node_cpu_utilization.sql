-- CPU in use per node and minute: summed CPU-time rate over summed allocatable CPU.
WITH d AS (
    SELECT metric_name, list_sort(map_entries(labels)) AS series, labels['k8s.node.name'] AS node, ts, seq, value, temporality
    FROM metric_samples
    WHERE metric_name IN ('k8s.node.cpu.time', 'k8s.node.allocatable_cpu') AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY metric_name, series, ts, value ORDER BY seq) = 1
),
p AS (
    SELECT series, node, ts, value, lag(value) OVER w AS pv, lag(ts) OVER w AS pt
    FROM d WHERE metric_name = 'k8s.node.cpu.time' AND temporality IS DISTINCT FROM 'delta'
    WINDOW w AS (PARTITION BY series ORDER BY ts, seq)
),
r AS (
    SELECT series, node, epoch_us(ts) // 60000000 AS b,
           sum(CASE WHEN value < pv THEN value ELSE value - pv END) / sum((epoch_us(ts) - epoch_us(pt)) / 1e6) AS v
    FROM p WHERE pt IS NOT NULL GROUP BY ALL HAVING sum((epoch_us(ts) - epoch_us(pt)) / 1e6) > 0
    UNION ALL
    SELECT series, node, epoch_us(ts) // 60000000 AS b, sum(value) / 60.0 FROM d
    WHERE metric_name = 'k8s.node.cpu.time' AND temporality = 'delta' GROUP BY ALL
),
m AS (SELECT series, node, epoch_us(ts) // 60000000 AS b, avg(value) AS v FROM d WHERE metric_name = 'k8s.node.allocatable_cpu' GROUP BY ALL),
a AS (SELECT b, node, sum(v) AS v FROM r GROUP BY ALL),
c AS (SELECT b, node, sum(v) AS v FROM m GROUP BY ALL)
SELECT make_timestamp(a.b * 60000000) AS bucket, a.node, a.v / nullif(c.v, 0) AS value
FROM a JOIN c ON a.b = c.b AND a.node IS NOT DISTINCT FROM c.node
