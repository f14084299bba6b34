-- Persistent volume dashboard in long form.
WITH s1 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'k8s.volume.available' AND lower(value::VARCHAR) <> 'nan' AND labels['k8s.volume.type'] = 'persistentVolumeClaim'
    QUALIFY row_number() OVER (PARTITION BY series, ts, value ORDER BY seq) = 1
),
t2 AS (SELECT series, any_value(labels) AS labels, epoch_us(ts) // 60000000 AS b, avg(value) AS v FROM s1 GROUP BY series, b),
a3 AS (SELECT b, labels['k8s.namespace.name'] AS g0, labels['k8s.pod.name'] AS g1, sum(v) AS v FROM t2 GROUP BY ALL),
s4 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'k8s.volume.capacity' AND lower(value::VARCHAR) <> 'nan' AND labels['k8s.volume.type'] = 'persistentVolumeClaim'
    QUALIFY row_number() OVER (PARTITION BY series, ts, value ORDER BY seq) = 1
),
t5 AS (SELECT series, any_value(labels) AS labels, epoch_us(ts) // 60000000 AS b, avg(value) AS v FROM s4 GROUP BY series, b),
a6 AS (SELECT b, labels['k8s.namespace.name'] AS g0, labels['k8s.pod.name'] AS g1, sum(v) AS v FROM t5 GROUP BY ALL),
s7 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'k8s.volume.inodes' AND lower(value::VARCHAR) <> 'nan' AND labels['k8s.volume.type'] = 'persistentVolumeClaim'
    QUALIFY row_number() OVER (PARTITION BY series, ts, value ORDER BY seq) = 1
),
t8 AS (SELECT series, any_value(labels) AS labels, epoch_us(ts) // 60000000 AS b, avg(value) AS v FROM s7 GROUP BY series, b),
a9 AS (SELECT b, labels['k8s.namespace.name'] AS g0, labels['k8s.pod.name'] AS g1, sum(v) AS v FROM t8 GROUP BY ALL),
s10 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'k8s.volume.inodes.free' AND lower(value::VARCHAR) <> 'nan' AND labels['k8s.volume.type'] = 'persistentVolumeClaim'
    QUALIFY row_number() OVER (PARTITION BY series, ts, value ORDER BY seq) = 1
),
t11 AS (SELECT series, any_value(labels) AS labels, epoch_us(ts) // 60000000 AS b, avg(value) AS v FROM s10 GROUP BY series, b),
a12 AS (SELECT b, labels['k8s.namespace.name'] AS g0, labels['k8s.pod.name'] AS g1, sum(v) AS v FROM t11 GROUP BY ALL),
s13 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'k8s.volume.inodes.used' AND lower(value::VARCHAR) <> 'nan' AND labels['k8s.volume.type'] = 'persistentVolumeClaim'
    QUALIFY row_number() OVER (PARTITION BY series, ts, value ORDER BY seq) = 1
),
t14 AS (SELECT series, any_value(labels) AS labels, epoch_us(ts) // 60000000 AS b, avg(value) AS v FROM s13 GROUP BY series, b),
a15 AS (SELECT b, labels['k8s.namespace.name'] AS g0, labels['k8s.pod.name'] AS g1, sum(v) AS v FROM t14 GROUP BY ALL)
SELECT 'available' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {'k8s.namespace.name': g0, 'k8s.pod.name': g1} AS groups, 'value' AS stat, v::DOUBLE AS value FROM a3
UNION ALL
SELECT 'capacity' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {'k8s.namespace.name': g0, 'k8s.pod.name': g1} AS groups, 'value' AS stat, v::DOUBLE AS value FROM a6
UNION ALL
SELECT 'inodes' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {'k8s.namespace.name': g0, 'k8s.pod.name': g1} AS groups, 'value' AS stat, v::DOUBLE AS value FROM a9
UNION ALL
SELECT 'inodes_free' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {'k8s.namespace.name': g0, 'k8s.pod.name': g1} AS groups, 'value' AS stat, v::DOUBLE AS value FROM a12
UNION ALL
SELECT 'inodes_used' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {'k8s.namespace.name': g0, 'k8s.pod.name': g1} AS groups, 'value' AS stat, v::DOUBLE AS value FROM a15
