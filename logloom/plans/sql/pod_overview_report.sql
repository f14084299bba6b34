-- Pod overview dashboard in long form.
WITH s1 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'k8s.pod.cpu.time' AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY series, ts, value ORDER BY seq) = 1
),
p3 AS (
    SELECT series, labels, ts, value, lag(value) OVER w AS pv, lag(ts) OVER w AS pt FROM s1
    WHERE temporality IS DISTINCT FROM 'delta' WINDOW w AS (PARTITION BY series ORDER BY ts, seq)
),
t2 AS (
    SELECT series, any_value(labels) AS labels, epoch_us(ts) // 60000000 AS b,
           sum(CASE WHEN value < pv THEN value ELSE value - pv END) / sum((epoch_us(ts) - epoch_us(pt)) / 1e6) AS v
    FROM p3 WHERE pt IS NOT NULL GROUP BY series, b HAVING sum((epoch_us(ts) - epoch_us(pt)) / 1e6) > 0
    UNION ALL
    SELECT series, any_value(labels), epoch_us(ts) // 60000000 AS b, sum(value) / 60.0 FROM s1 WHERE temporality = 'delta' GROUP BY series, b
),
a4 AS (SELECT b, labels['k8s.node.name'] AS g0, labels['k8s.namespace.name'] AS g1, labels['k8s.pod.name'] AS g2, sum(v) AS v FROM t2 GROUP BY ALL),
s5 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'k8s.pod.filesystem.available' AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY series, ts, value ORDER BY seq) = 1
),
t6 AS (SELECT series, any_value(labels) AS labels, epoch_us(ts) // 60000000 AS b, avg(value) AS v FROM s5 GROUP BY series, b),
a7 AS (SELECT b, labels['k8s.node.name'] AS g0, labels['k8s.namespace.name'] AS g1, labels['k8s.pod.name'] AS g2, sum(v) AS v FROM t6 GROUP BY ALL),
s8 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'k8s.pod.filesystem.capacity' AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY series, ts, value ORDER BY seq) = 1
),
t9 AS (SELECT series, any_value(labels) AS labels, epoch_us(ts) // 60000000 AS b, avg(value) AS v FROM s8 GROUP BY series, b),
a10 AS (SELECT b, labels['k8s.node.name'] AS g0, labels['k8s.namespace.name'] AS g1, labels['k8s.pod.name'] AS g2, sum(v) AS v FROM t9 GROUP BY ALL),
a11 AS (SELECT x.b, x.g0, x.g1, x.g2, (y.v - x.v) / nullif(y.v, 0) AS v FROM a7 x JOIN a10 y ON x.b = y.b AND x.g0 IS NOT DISTINCT FROM y.g0 AND x.g1 IS NOT DISTINCT FROM y.g1 AND x.g2 IS NOT DISTINCT FROM y.g2),
s12 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'k8s.pod.memory.working_set' AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY series, ts, value ORDER BY seq) = 1
),
t13 AS (SELECT series, any_value(labels) AS labels, epoch_us(ts) // 60000000 AS b, avg(value) AS v FROM s12 GROUP BY series, b),
a14 AS (SELECT b, labels['k8s.node.name'] AS g0, labels['k8s.namespace.name'] AS g1, labels['k8s.pod.name'] AS g2, sum(v) AS v FROM t13 GROUP BY ALL),
s15 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'k8s.pod.network.io' AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY series, ts, value ORDER BY seq) = 1
),
p17 AS (
    SELECT series, labels, ts, value, lag(value) OVER w AS pv, lag(ts) OVER w AS pt FROM s15
    WHERE temporality IS DISTINCT FROM 'delta' WINDOW w AS (PARTITION BY series ORDER BY ts, seq)
),
t16 AS (
    SELECT series, any_value(labels) AS labels, epoch_us(ts) // 60000000 AS b,
           sum(CASE WHEN value < pv THEN value ELSE value - pv END) / sum((epoch_us(ts) - epoch_us(pt)) / 1e6) AS v
    FROM p17 WHERE pt IS NOT NULL GROUP BY series, b HAVING sum((epoch_us(ts) - epoch_us(pt)) / 1e6) > 0
    UNION ALL
    SELECT series, any_value(labels), epoch_us(ts) // 60000000 AS b, sum(value) / 60.0 FROM s15 WHERE temporality = 'delta' GROUP BY series, b
),
a18 AS (SELECT b, labels['interface'] AS g0, labels['direction'] AS g1, labels['k8s.node.name'] AS g2, labels['k8s.namespace.name'] AS g3, labels['k8s.pod.name'] AS g4, sum(v) AS v FROM t16 GROUP BY ALL)
SELECT 'cpu' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {'k8s.node.name': g0, 'k8s.namespace.name': g1, 'k8s.pod.name': g2} AS groups, 'value' AS stat, v::DOUBLE AS value FROM a4
UNION ALL
SELECT 'filesystem' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {'k8s.node.name': g0, 'k8s.namespace.name': g1, 'k8s.pod.name': g2} AS groups, 'value' AS stat, v::DOUBLE AS value FROM a11
UNION ALL
SELECT 'memory' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {'k8s.node.name': g0, 'k8s.namespace.name': g1, 'k8s.pod.name': g2} AS groups, 'value' AS stat, v::DOUBLE AS value FROM a14
UNION ALL
SELECT 'network' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {'interface': g0, 'direction': g1, 'k8s.node.name': g2, 'k8s.namespace.name': g3, 'k8s.pod.name': g4} AS groups, 'value' AS stat, v::DOUBLE AS value FROM a18
