-- Task failures per second by error_category over a trailing 300 s range at each 60 s step.
WITH d AS (
    SELECT list_sort(map_entries(labels)) AS series, labels['error_category'] AS cat, ts, seq, value, temporality
    FROM metric_samples
    WHERE metric_name = 'task_failures_total' AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY series, temporality IS NOT DISTINCT FROM 'delta', ts, value ORDER BY seq) = 1
),
p AS (
    SELECT series, cat, epoch_us(ts) AS cur, value,
           lag(epoch_us(ts)) OVER w AS prev, lag(value) OVER w AS pv
    FROM d WHERE temporality IS DISTINCT FROM 'delta' WINDOW w AS (PARTITION BY series ORDER BY ts, seq)
),
bounds AS (
    SELECT (min(epoch_us(ts)) // 60000000 + 1) * 60000000 AS lo, (max(epoch_us(ts)) // 60000000 + 1) * 60000000 AS hi FROM d
),
grid AS (SELECT unnest(generate_series(lo, hi, 60000000)) AS t FROM bounds),
r AS (
    SELECT g.t, p.series, p.cat,
           sum(CASE WHEN p.value < p.pv THEN p.value ELSE p.value - p.pv END) / sum((p.cur - p.prev) / 1e6) AS rate
    FROM p JOIN grid g ON p.prev >= g.t - 300000000 AND p.cur < g.t
    WHERE p.prev IS NOT NULL
    GROUP BY ALL HAVING sum((p.cur - p.prev) / 1e6) > 0
    UNION ALL
    SELECT g.t, d.series, d.cat, sum(d.value) / 300.0
    FROM d JOIN grid g ON epoch_us(d.ts) >= g.t - 300000000 AND epoch_us(d.ts) < g.t
    WHERE d.temporality = 'delta'
    GROUP BY ALL
),
s AS (SELECT t, cat, sum(rate) AS value FROM r GROUP BY ALL)
SELECT make_timestamp(t) AS t, cat AS error_category, value FROM s
