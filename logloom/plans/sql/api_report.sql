-- Web API dashboard in long form.
WITH s1 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'web_requests_total' AND lower(value::VARCHAR) <> 'nan'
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
a4 AS (SELECT b, sum(v) AS v FROM t2 GROUP BY ALL),
a5 AS (SELECT b, labels['endpoint'] AS g0, sum(v) AS v FROM t2 GROUP BY ALL),
k6 AS (SELECT g0 FROM a5 GROUP BY g0 ORDER BY avg(v) DESC, g0 ASC NULLS LAST LIMIT 20),
a7 AS (SELECT a5.* FROM a5 SEMI JOIN k6 ON a5.g0 IS NOT DISTINCT FROM k6.g0),
a8 AS (SELECT b, labels['status_code'] AS g0, sum(v) AS v FROM t2 GROUP BY ALL),
s9 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'web_worker_inflight_requests' AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY series, ts, value ORDER BY seq) = 1
),
t10 AS (SELECT series, any_value(labels) AS labels, epoch_us(ts) // 60000000 AS b, avg(value) AS v FROM s9 GROUP BY series, b),
a11 AS (SELECT b, sum(v) AS v FROM t10 GROUP BY ALL),
a12 AS (SELECT b, labels['worker_pid'] AS g0, sum(v) AS v FROM t10 GROUP BY ALL),
s13 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'web_request_duration_ms.sum' AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY series, ts, value ORDER BY seq) = 1
),
p15 AS (
    SELECT series, labels, ts, value, lag(value) OVER w AS pv, lag(ts) OVER w AS pt FROM s13
    WHERE temporality IS DISTINCT FROM 'delta' WINDOW w AS (PARTITION BY series ORDER BY ts, seq)
),
t14 AS (
    SELECT series, any_value(labels) AS labels, epoch_us(ts) // 60000000 AS b,
           sum(CASE WHEN value < pv THEN value ELSE value - pv END) / sum((epoch_us(ts) - epoch_us(pt)) / 1e6) AS v
    FROM p15 WHERE pt IS NOT NULL GROUP BY series, b HAVING sum((epoch_us(ts) - epoch_us(pt)) / 1e6) > 0
    UNION ALL
    SELECT series, any_value(labels), epoch_us(ts) // 60000000 AS b, sum(value) / 60.0 FROM s13 WHERE temporality = 'delta' GROUP BY series, b
),
s16 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'web_request_duration_ms.count' AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY series, ts, value ORDER BY seq) = 1
),
p18 AS (
    SELECT series, labels, ts, value, lag(value) OVER w AS pv, lag(ts) OVER w AS pt FROM s16
    WHERE temporality IS DISTINCT FROM 'delta' WINDOW w AS (PARTITION BY series ORDER BY ts, seq)
),
t17 AS (
    SELECT series, any_value(labels) AS labels, epoch_us(ts) // 60000000 AS b,
           sum(CASE WHEN value < pv THEN value ELSE value - pv END) / sum((epoch_us(ts) - epoch_us(pt)) / 1e6) AS v
    FROM p18 WHERE pt IS NOT NULL GROUP BY series, b HAVING sum((epoch_us(ts) - epoch_us(pt)) / 1e6) > 0
    UNION ALL
    SELECT series, any_value(labels), epoch_us(ts) // 60000000 AS b, sum(value) / 60.0 FROM s16 WHERE temporality = 'delta' GROUP BY series, b
),
a19 AS (SELECT b, sum(v) AS v FROM t14 GROUP BY ALL),
a20 AS (SELECT b, sum(v) AS v FROM t17 GROUP BY ALL),
a21 AS (SELECT x.b, x.v / nullif(y.v, 0) AS v FROM a19 x JOIN a20 y ON x.b = y.b),
s22 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'web_worker_capacity' AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY series, ts, value ORDER BY seq) = 1
),
t23 AS (SELECT series, any_value(labels) AS labels, epoch_us(ts) // 60000000 AS b, avg(value) AS v FROM s22 GROUP BY series, b),
a24 AS (SELECT b, avg(v) AS v FROM t23 GROUP BY ALL),
a25 AS (SELECT x.b, (x.v * 100.0) / nullif(y.v, 0) AS v FROM a11 x JOIN a24 y ON x.b = y.b),
s26 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'web_worker_rss_bytes' AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY series, ts, value ORDER BY seq) = 1
),
t27 AS (SELECT series, any_value(labels) AS labels, epoch_us(ts) // 60000000 AS b, avg(value) AS v FROM s26 GROUP BY series, b),
a28 AS (SELECT b, labels['worker_pid'] AS g0, sum(v) AS v FROM t27 GROUP BY ALL),
s29 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'web_db_pool_checkedout' AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY series, ts, value ORDER BY seq) = 1
),
t30 AS (SELECT series, any_value(labels) AS labels, epoch_us(ts) // 60000000 AS b, avg(value) AS v FROM s29 GROUP BY series, b),
a31 AS (SELECT b, labels['db_bind'] AS g0, sum(v) AS v FROM t30 GROUP BY ALL),
s32 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'web_db_pool_checkedin' AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY series, ts, value ORDER BY seq) = 1
),
t33 AS (SELECT series, any_value(labels) AS labels, epoch_us(ts) // 60000000 AS b, avg(value) AS v FROM s32 GROUP BY series, b),
a34 AS (SELECT b, labels['db_bind'] AS g0, sum(v) AS v FROM t33 GROUP BY ALL),
s35 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'web_db_pool_size' AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY series, ts, value ORDER BY seq) = 1
),
t36 AS (SELECT series, any_value(labels) AS labels, epoch_us(ts) // 60000000 AS b, avg(value) AS v FROM s35 GROUP BY series, b),
a37 AS (SELECT b, labels['db_bind'] AS g0, sum(v) AS v FROM t36 GROUP BY ALL),
s38 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'web_db_pool_overflow' AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY series, ts, value ORDER BY seq) = 1
),
t39 AS (SELECT series, any_value(labels) AS labels, epoch_us(ts) // 60000000 AS b, avg(value) AS v FROM s38 GROUP BY series, b),
a40 AS (SELECT b, labels['db_bind'] AS g0, sum(v) AS v FROM t39 GROUP BY ALL)
SELECT 'requests' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {}::MAP(VARCHAR, VARCHAR) AS groups, 'value' AS stat, v::DOUBLE AS value FROM a4
UNION ALL
SELECT 'requests_by_endpoint' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {'endpoint': g0} AS groups, 'value' AS stat, v::DOUBLE AS value FROM a7
UNION ALL
SELECT 'requests_by_status' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {'status_code': g0} AS groups, 'value' AS stat, v::DOUBLE AS value FROM a8
UNION ALL
SELECT 'inflight' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {}::MAP(VARCHAR, VARCHAR) AS groups, 'value' AS stat, v::DOUBLE AS value FROM a11
UNION ALL
SELECT 'inflight_by_pid' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {'worker_pid': g0} AS groups, 'value' AS stat, v::DOUBLE AS value FROM a12
UNION ALL
SELECT 'avg_duration' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {}::MAP(VARCHAR, VARCHAR) AS groups, 'value' AS stat, v::DOUBLE AS value FROM a21
UNION ALL
SELECT 'capacity' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {}::MAP(VARCHAR, VARCHAR) AS groups, 'value' AS stat, v::DOUBLE AS value FROM a24
UNION ALL
SELECT 'saturation' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {}::MAP(VARCHAR, VARCHAR) AS groups, 'value' AS stat, v::DOUBLE AS value FROM a25
UNION ALL
SELECT 'rss_by_pid' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {'worker_pid': g0} AS groups, 'value' AS stat, v::DOUBLE AS value FROM a28
UNION ALL
SELECT 'pool_checkedout' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {'db_bind': g0} AS groups, 'value' AS stat, v::DOUBLE AS value FROM a31
UNION ALL
SELECT 'pool_checkedin' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {'db_bind': g0} AS groups, 'value' AS stat, v::DOUBLE AS value FROM a34
UNION ALL
SELECT 'pool_size' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {'db_bind': g0} AS groups, 'value' AS stat, v::DOUBLE AS value FROM a37
UNION ALL
SELECT 'pool_overflow' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {'db_bind': g0} AS groups, 'value' AS stat, v::DOUBLE AS value FROM a40
