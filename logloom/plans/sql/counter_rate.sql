-- Per-second increase of each web_requests_total series per 60 s bucket.
WITH s AS (
    SELECT metric_name, list_sort(map_entries(labels)) AS series, ts, seq, value, temporality
    FROM metric_samples
    WHERE metric_name = 'web_requests_total' AND lower(value::VARCHAR) <> 'nan'
),
d AS (
    SELECT * FROM s
    QUALIFY row_number() OVER (PARTITION BY metric_name, series, ts, value ORDER BY seq) = 1
),
p AS (
    SELECT metric_name, series, ts, value,
           lag(value) OVER w AS prev_value, lag(ts) OVER w AS prev_ts
    FROM d WHERE temporality IS DISTINCT FROM 'delta'
    WINDOW w AS (PARTITION BY metric_name, series ORDER BY ts, seq)
),
c AS (
    SELECT metric_name, series, make_timestamp((epoch_us(ts) // 60000000) * 60000000) AS bucket,
           sum(CASE WHEN value < prev_value THEN value ELSE value - prev_value END) AS dv,
           sum((epoch_us(ts) - epoch_us(prev_ts)) / 1e6) AS el
    FROM p WHERE prev_ts IS NOT NULL GROUP BY ALL
),
t AS (
    SELECT metric_name, series, make_timestamp((epoch_us(ts) // 60000000) * 60000000) AS bucket,
           sum(value) / 60.0 AS rate
    FROM d WHERE temporality = 'delta' GROUP BY ALL
)
SELECT metric_name, map_from_entries(series) AS labels, bucket, dv / el AS rate FROM c WHERE el > 0
UNION ALL
SELECT metric_name, map_from_entries(series), bucket, rate FROM t
