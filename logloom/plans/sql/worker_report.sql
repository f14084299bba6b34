-- Task worker dashboard in long form.
WITH s1 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'task_runs_total' AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY series, temporality IS NOT DISTINCT FROM 'delta', ts, value ORDER BY seq) = 1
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
a4 AS (SELECT b, labels['status'] AS g0, sum(v) AS v FROM t2 GROUP BY ALL),
a5 AS (SELECT b, labels['task_name'] AS g0, sum(v) AS v FROM t2 GROUP BY ALL),
k6 AS (SELECT g0 FROM a5 GROUP BY g0 ORDER BY avg(v) DESC, g0 ASC NULLS LAST LIMIT 20),
a7 AS (SELECT a5.* FROM a5 SEMI JOIN k6 ON a5.g0 IS NOT DISTINCT FROM k6.g0),
s8 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'task_worker_inflight' AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY series, temporality IS NOT DISTINCT FROM 'delta', ts, value ORDER BY seq) = 1
),
t9 AS (SELECT series, any_value(labels) AS labels, epoch_us(ts) // 60000000 AS b, avg(value) AS v FROM s8 GROUP BY series, b),
a10 AS (SELECT b, labels['worker_pid'] AS g0, sum(v) AS v FROM t9 GROUP BY ALL),
s11 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'task_duration_ms.sum' AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY series, temporality IS NOT DISTINCT FROM 'delta', ts, value ORDER BY seq) = 1
),
p13 AS (
    SELECT series, labels, ts, value, lag(value) OVER w AS pv, lag(ts) OVER w AS pt FROM s11
    WHERE temporality IS DISTINCT FROM 'delta' WINDOW w AS (PARTITION BY series ORDER BY ts, seq)
),
t12 AS (
    SELECT series, any_value(labels) AS labels, epoch_us(ts) // 60000000 AS b,
           sum(CASE WHEN value < pv THEN value ELSE value - pv END) / sum((epoch_us(ts) - epoch_us(pt)) / 1e6) AS v
    FROM p13 WHERE pt IS NOT NULL GROUP BY series, b HAVING sum((epoch_us(ts) - epoch_us(pt)) / 1e6) > 0
    UNION ALL
    SELECT series, any_value(labels), epoch_us(ts) // 60000000 AS b, sum(value) / 60.0 FROM s11 WHERE temporality = 'delta' GROUP BY series, b
),
s14 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'task_duration_ms.count' AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY series, temporality IS NOT DISTINCT FROM 'delta', ts, value ORDER BY seq) = 1
),
p16 AS (
    SELECT series, labels, ts, value, lag(value) OVER w AS pv, lag(ts) OVER w AS pt FROM s14
    WHERE temporality IS DISTINCT FROM 'delta' WINDOW w AS (PARTITION BY series ORDER BY ts, seq)
),
t15 AS (
    SELECT series, any_value(labels) AS labels, epoch_us(ts) // 60000000 AS b,
           sum(CASE WHEN value < pv THEN value ELSE value - pv END) / sum((epoch_us(ts) - epoch_us(pt)) / 1e6) AS v
    FROM p16 WHERE pt IS NOT NULL GROUP BY series, b HAVING sum((epoch_us(ts) - epoch_us(pt)) / 1e6) > 0
    UNION ALL
    SELECT series, any_value(labels), epoch_us(ts) // 60000000 AS b, sum(value) / 60.0 FROM s14 WHERE temporality = 'delta' GROUP BY series, b
),
a17 AS (SELECT b, sum(v) AS v FROM t12 GROUP BY ALL),
a18 AS (SELECT b, sum(v) AS v FROM t15 GROUP BY ALL),
a19 AS (SELECT x.b, x.v / nullif(y.v, 0) AS v FROM a17 x JOIN a18 y ON x.b = y.b),
s20 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'task_retries_total' AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY series, temporality IS NOT DISTINCT FROM 'delta', ts, value ORDER BY seq) = 1
),
p21 AS (
    SELECT series, labels['error_category'] AS cat, epoch_us(ts) AS cur, value, lag(epoch_us(ts)) OVER w AS prev, lag(value) OVER w AS pv
    FROM s20 WHERE temporality IS DISTINCT FROM 'delta' WINDOW w AS (PARTITION BY series ORDER BY ts, seq)
),
bounds22 AS (SELECT (min(epoch_us(ts)) // 60000000 + 1) * 60000000 AS lo, (max(epoch_us(ts)) // 60000000 + 1) * 60000000 AS hi FROM s20),
grid23 AS (SELECT unnest(generate_series(lo, hi, 60000000)) AS t FROM bounds22),
r24 AS (
    SELECT g.t, p.series, p.cat, sum(CASE WHEN p.value < p.pv THEN p.value ELSE p.value - p.pv END) / sum((p.cur - p.prev) / 1e6) AS rate
    FROM p21 p JOIN grid23 g ON p.prev >= g.t - 300000000 AND p.cur < g.t WHERE p.prev IS NOT NULL
    GROUP BY ALL HAVING sum((p.cur - p.prev) / 1e6) > 0
    UNION ALL
    SELECT g.t, s.series, s.labels['error_category'], sum(s.value) / 300.0
    FROM s20 s JOIN grid23 g ON epoch_us(s.ts) >= g.t - 300000000 AND epoch_us(s.ts) < g.t
    WHERE s.temporality = 'delta' GROUP BY ALL
),
c25 AS (SELECT t, cat, sum(rate) AS v FROM r24 GROUP BY ALL),
a26 AS (
    SELECT t, cat AS g0, v FROM c25
    UNION ALL SELECT g.t, NULL, 0.0 FROM grid23 g WHERE NOT EXISTS (SELECT 1 FROM c25 c WHERE c.t = g.t AND c.cat IS NULL)
),
s27 AS (
    SELECT list_sort(map_entries(labels)) AS series, labels, ts, seq, value, temporality FROM metric_samples
    WHERE metric_name = 'task_failures_total' AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY series, temporality IS NOT DISTINCT FROM 'delta', ts, value ORDER BY seq) = 1
),
p28 AS (
    SELECT series, labels['error_category'] AS cat, epoch_us(ts) AS cur, value, lag(epoch_us(ts)) OVER w AS prev, lag(value) OVER w AS pv
    FROM s27 WHERE temporality IS DISTINCT FROM 'delta' WINDOW w AS (PARTITION BY series ORDER BY ts, seq)
),
bounds29 AS (SELECT (min(epoch_us(ts)) // 60000000 + 1) * 60000000 AS lo, (max(epoch_us(ts)) // 60000000 + 1) * 60000000 AS hi FROM s27),
grid30 AS (SELECT unnest(generate_series(lo, hi, 60000000)) AS t FROM bounds29),
r31 AS (
    SELECT g.t, p.series, p.cat, sum(CASE WHEN p.value < p.pv THEN p.value ELSE p.value - p.pv END) / sum((p.cur - p.prev) / 1e6) AS rate
    FROM p28 p JOIN grid30 g ON p.prev >= g.t - 300000000 AND p.cur < g.t WHERE p.prev IS NOT NULL
    GROUP BY ALL HAVING sum((p.cur - p.prev) / 1e6) > 0
    UNION ALL
    SELECT g.t, s.series, s.labels['error_category'], sum(s.value) / 300.0
    FROM s27 s JOIN grid30 g ON epoch_us(s.ts) >= g.t - 300000000 AND epoch_us(s.ts) < g.t
    WHERE s.temporality = 'delta' GROUP BY ALL
),
c32 AS (SELECT t, cat, sum(rate) AS v FROM r31 GROUP BY ALL),
a33 AS (
    SELECT t, cat AS g0, v FROM c32
    UNION ALL SELECT g.t, NULL, 0.0 FROM grid30 g WHERE NOT EXISTS (SELECT 1 FROM c32 c WHERE c.t = g.t AND c.cat IS NULL)
)
SELECT 'tasks_by_status' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {'status': g0} AS groups, 'value' AS stat, v::DOUBLE AS value FROM a4
UNION ALL
SELECT 'tasks_by_name' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {'task_name': g0} AS groups, 'value' AS stat, v::DOUBLE AS value FROM a7
UNION ALL
SELECT 'inflight_by_worker' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {'worker_pid': g0} AS groups, 'value' AS stat, v::DOUBLE AS value FROM a10
UNION ALL
SELECT 'avg_duration' AS panel, make_timestamp(b * 60000000) AS bucket, MAP {}::MAP(VARCHAR, VARCHAR) AS groups, 'value' AS stat, v::DOUBLE AS value FROM a19
UNION ALL
SELECT 'retries_by_category' AS panel, make_timestamp(t) AS bucket, MAP {'error_category': g0} AS groups, 'value' AS stat, v::DOUBLE AS value FROM a26
UNION ALL
SELECT 'failures_by_category' AS panel, make_timestamp(t) AS bucket, MAP {'error_category': g0} AS groups, 'value' AS stat, v::DOUBLE AS value FROM a33
