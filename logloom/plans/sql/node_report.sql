-- Node dashboard in long form.
WITH s1 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'k8s.node.cpu.time' AND lower(value::VARCHAR) <> 'nan'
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
a4 AS (SELECT b, labels['k8s.node.name'] AS g0, sum(v) AS v FROM t2 GROUP BY ALL),
s5 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'k8s.node.allocatable_cpu' AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY series, ts, value ORDER BY seq) = 1
),
t6 AS (SELECT series, any_value(labels) AS labels, epoch_us(ts) // 60000000 AS b, avg(value) AS v FROM s5 GROUP BY series, b),
a7 AS (SELECT b, labels['k8s.node.name'] AS g0, sum(v) AS v FROM t6 GROUP BY ALL),
a8 AS (SELECT x.b, x.g0, x.v / nullif(y.v, 0) AS v FROM a4 x JOIN a7 y ON x.b = y.b AND x.g0 IS NOT DISTINCT FROM y.g0),
s9 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'k8s.node.filesystem.available' AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY series, ts, value ORDER BY seq) = 1
),
t10 AS (SELECT series, any_value(labels) AS labels, epoch_us(ts) // 60000000 AS b, avg(value) AS v FROM s9 GROUP BY series, b),
a11 AS (SELECT b, labels['k8s.node.name'] AS g0, sum(v) AS v FROM t10 GROUP BY ALL),
s12 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'k8s.node.filesystem.capacity' AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY series, ts, value ORDER BY seq) = 1
),
t13 AS (SELECT series, any_value(labels) AS labels, epoch_us(ts) // 60000000 AS b, avg(value) AS v FROM s12 GROUP BY series, b),
a14 AS (SELECT b, labels['k8s.node.name'] AS g0, sum(v) AS v FROM t13 GROUP BY ALL),
a15 AS (SELECT x.b, x.g0, (y.v - x.v) / nullif(y.v, 0) AS v FROM a11 x JOIN a14 y ON x.b = y.b AND x.g0 IS NOT DISTINCT FROM y.g0),
s16 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'k8s.node.memory.working_set' AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY series, ts, value ORDER BY seq) = 1
),
t17 AS (SELECT series, any_value(labels) AS labels, epoch_us(ts) // 60000000 AS b, avg(value) AS v FROM s16 GROUP BY series, b),
a18 AS (SELECT b, labels['k8s.node.name'] AS g0, sum(v) AS v FROM t17 GROUP BY ALL),
s19 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'k8s.node.allocatable_memory' AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY series, ts, value ORDER BY seq) = 1
),
t20 AS (SELECT series, any_value(labels) AS labels, epoch_us(ts) // 60000000 AS b, avg(value) AS v FROM s19 GROUP BY series, b),
a21 AS (SELECT b, labels['k8s.node.name'] AS g0, sum(v) AS v FROM t20 GROUP BY ALL),
a22 AS (SELECT x.b, x.g0, x.v / nullif(y.v, 0) AS v FROM a18 x JOIN a21 y ON x.b = y.b AND x.g0 IS NOT DISTINCT FROM y.g0),
s23 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'system.network.io' AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY series, ts, value ORDER BY seq) = 1
),
t24 AS (SELECT series, any_value(labels) AS labels, epoch_us(ts) // 60000000 AS b, avg(value) AS v FROM s23 GROUP BY series, b),
a25 AS (SELECT b, labels['interface'] AS g0, labels['direction'] AS g1, labels['k8s.node.name'] AS g2, avg(v) AS v FROM t24 GROUP BY ALL)
SELECT 'cpu' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {'k8s.node.name': g0} AS groups, 'value' AS stat, v::DOUBLE AS value FROM a8
UNION ALL
SELECT 'filesystem' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {'k8s.node.name': g0} AS groups, 'value' AS stat, v::DOUBLE AS value FROM a15
UNION ALL
SELECT 'memory' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {'k8s.node.name': g0} AS groups, 'value' AS stat, v::DOUBLE AS value FROM a22
UNION ALL
SELECT 'network' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {'interface': g0, 'direction': g1, 'k8s.node.name': g2} AS groups, 'value' AS stat, v::DOUBLE AS value FROM a25
