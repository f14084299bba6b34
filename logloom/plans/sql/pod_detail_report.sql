-- Detailed pod dashboard in long form.
WITH s1 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'k8s.pod.cpu.usage' AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY series, ts, value ORDER BY seq) = 1
),
t2 AS (SELECT series, any_value(labels) AS labels, epoch_us(ts) // 60000000 AS b, avg(value) AS v FROM s1 GROUP BY series, b),
a3 AS (SELECT b, labels['k8s.node.name'] AS g0, labels['k8s.namespace.name'] AS g1, labels['k8s.pod.name'] AS g2, avg(v) AS v FROM t2 GROUP BY ALL),
s4 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'k8s.pod.filesystem.available' AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY series, ts, value ORDER BY seq) = 1
),
t5 AS (SELECT series, any_value(labels) AS labels, epoch_us(ts) // 60000000 AS b, avg(value) AS v FROM s4 GROUP BY series, b),
a6 AS (SELECT b, labels['k8s.node.name'] AS g0, labels['k8s.namespace.name'] AS g1, labels['k8s.pod.name'] AS g2, sum(v) AS v FROM t5 GROUP BY ALL),
s7 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'k8s.pod.filesystem.capacity' AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY series, ts, value ORDER BY seq) = 1
),
t8 AS (SELECT series, any_value(labels) AS labels, epoch_us(ts) // 60000000 AS b, avg(value) AS v FROM s7 GROUP BY series, b),
a9 AS (SELECT b, labels['k8s.node.name'] AS g0, labels['k8s.namespace.name'] AS g1, labels['k8s.pod.name'] AS g2, sum(v) AS v FROM t8 GROUP BY ALL),
s10 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'k8s.pod.filesystem.usage' AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY series, ts, value ORDER BY seq) = 1
),
t11 AS (SELECT series, any_value(labels) AS labels, epoch_us(ts) // 60000000 AS b, avg(value) AS v FROM s10 GROUP BY series, b),
a12 AS (SELECT b, labels['k8s.node.name'] AS g0, labels['k8s.namespace.name'] AS g1, labels['k8s.pod.name'] AS g2, sum(v) AS v FROM t11 GROUP BY ALL),
s13 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'k8s.pod.memory.rss' AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY series, ts, value ORDER BY seq) = 1
),
t14 AS (SELECT series, any_value(labels) AS labels, epoch_us(ts) // 60000000 AS b, avg(value) AS v FROM s13 GROUP BY series, b),
a15 AS (SELECT b, labels['k8s.node.name'] AS g0, labels['k8s.namespace.name'] AS g1, labels['k8s.pod.name'] AS g2, sum(v) AS v FROM t14 GROUP BY ALL),
s16 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'k8s.pod.memory.usage' AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY series, ts, value ORDER BY seq) = 1
),
t17 AS (SELECT series, any_value(labels) AS labels, epoch_us(ts) // 60000000 AS b, avg(value) AS v FROM s16 GROUP BY series, b),
a18 AS (SELECT b, labels['k8s.node.name'] AS g0, labels['k8s.namespace.name'] AS g1, labels['k8s.pod.name'] AS g2, sum(v) AS v FROM t17 GROUP BY ALL),
s19 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'k8s.pod.memory.working_set' AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY series, ts, value ORDER BY seq) = 1
),
t20 AS (SELECT series, any_value(labels) AS labels, epoch_us(ts) // 60000000 AS b, avg(value) AS v FROM s19 GROUP BY series, b),
a21 AS (SELECT b, labels['k8s.node.name'] AS g0, labels['k8s.namespace.name'] AS g1, labels['k8s.pod.name'] AS g2, sum(v) AS v FROM t20 GROUP BY ALL),
s22 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'k8s.pod.network.errors' AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY series, ts, value ORDER BY seq) = 1
),
p24 AS (
    SELECT series, labels, ts, value, lag(value) OVER w AS pv, lag(ts) OVER w AS pt FROM s22
    WHERE temporality IS DISTINCT FROM 'delta' WINDOW w AS (PARTITION BY series ORDER BY ts, seq)
),
t23 AS (
    SELECT series, any_value(labels) AS labels, epoch_us(ts) // 60000000 AS b,
           sum(CASE WHEN value < pv THEN value ELSE value - pv END) / sum((epoch_us(ts) - epoch_us(pt)) / 1e6) AS v
    FROM p24 WHERE pt IS NOT NULL GROUP BY series, b HAVING sum((epoch_us(ts) - epoch_us(pt)) / 1e6) > 0
    UNION ALL
    SELECT series, any_value(labels), epoch_us(ts) // 60000000 AS b, sum(value) / 60.0 FROM s22 WHERE temporality = 'delta' GROUP BY series, b
),
a25 AS (SELECT b, labels['interface'] AS g0, labels['direction'] AS g1, labels['k8s.node.name'] AS g2, labels['k8s.namespace.name'] AS g3, labels['k8s.pod.name'] AS g4, sum(v) AS v FROM t23 GROUP BY ALL),
s26 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'k8s.pod.network.io' AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY series, ts, value ORDER BY seq) = 1
),
p28 AS (
    SELECT series, labels, ts, value, lag(value) OVER w AS pv, lag(ts) OVER w AS pt FROM s26
    WHERE temporality IS DISTINCT FROM 'delta' WINDOW w AS (PARTITION BY series ORDER BY ts, seq)
),
t27 AS (
    SELECT series, any_value(labels) AS labels, epoch_us(ts) // 60000000 AS b,
           sum(CASE WHEN value < pv THEN value ELSE value - pv END) / sum((epoch_us(ts) - epoch_us(pt)) / 1e6) AS v
    FROM p28 WHERE pt IS NOT NULL GROUP BY series, b HAVING sum((epoch_us(ts) - epoch_us(pt)) / 1e6) > 0
    UNION ALL
    SELECT series, any_value(labels), epoch_us(ts) // 60000000 AS b, sum(value) / 60.0 FROM s26 WHERE temporality = 'delta' GROUP BY series, b
),
a29 AS (SELECT b, labels['interface'] AS g0, labels['direction'] AS g1, labels['k8s.node.name'] AS g2, labels['k8s.namespace.name'] AS g3, labels['k8s.pod.name'] AS g4, sum(v) AS v FROM t27 GROUP BY ALL)
SELECT 'cpu_usage' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {'k8s.node.name': g0, 'k8s.namespace.name': g1, 'k8s.pod.name': g2} AS groups, 'value' AS stat, v::DOUBLE AS value FROM a3
UNION ALL
SELECT 'fs_available' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {'k8s.node.name': g0, 'k8s.namespace.name': g1, 'k8s.pod.name': g2} AS groups, 'value' AS stat, v::DOUBLE AS value FROM a6
UNION ALL
SELECT 'fs_capacity' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {'k8s.node.name': g0, 'k8s.namespace.name': g1, 'k8s.pod.name': g2} AS groups, 'value' AS stat, v::DOUBLE AS value FROM a9
UNION ALL
SELECT 'fs_usage' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {'k8s.node.name': g0, 'k8s.namespace.name': g1, 'k8s.pod.name': g2} AS groups, 'value' AS stat, v::DOUBLE AS value FROM a12
UNION ALL
SELECT 'memory_rss' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {'k8s.node.name': g0, 'k8s.namespace.name': g1, 'k8s.pod.name': g2} AS groups, 'value' AS stat, v::DOUBLE AS value FROM a15
UNION ALL
SELECT 'memory_usage' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {'k8s.node.name': g0, 'k8s.namespace.name': g1, 'k8s.pod.name': g2} AS groups, 'value' AS stat, v::DOUBLE AS value FROM a18
UNION ALL
SELECT 'memory_working_set' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {'k8s.node.name': g0, 'k8s.namespace.name': g1, 'k8s.pod.name': g2} AS groups, 'value' AS stat, v::DOUBLE AS value FROM a21
UNION ALL
SELECT 'network_errors' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {'interface': g0, 'direction': g1, 'k8s.node.name': g2, 'k8s.namespace.name': g3, 'k8s.pod.name': g4} AS groups, 'value' AS stat, v::DOUBLE AS value FROM a25
UNION ALL
SELECT 'network_io' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {'interface': g0, 'direction': g1, 'k8s.node.name': g2, 'k8s.namespace.name': g3, 'k8s.pod.name': g4} AS groups, 'value' AS stat, v::DOUBLE AS value FROM a29
