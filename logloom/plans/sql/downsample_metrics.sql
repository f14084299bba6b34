-- Metric samples condensed to five-minute and half-hour buckets per series.
WITH d AS (
    SELECT metric_name, list_sort(map_entries(labels)) AS series, coalesce(temporality = 'delta', false) AS is_delta, ts, value, min(seq) AS seq
    FROM metric_samples WHERE lower(value::VARCHAR) <> 'nan' GROUP BY ALL
),
p AS (SELECT *, lag(value) OVER (PARTITION BY metric_name, series, is_delta ORDER BY ts, seq) AS prev FROM d)
SELECT resolution, metric_name, map_from_entries(series) AS labels, is_delta,
       make_timestamp(epoch_us(ts) // (resolution * 1000000) * resolution * 1000000) AS bucket,
       arg_max(value, (ts, seq)) AS last, min(value) AS min, max(value) AS max, sum(value) AS sum, count(*) AS count,
       sum(CASE WHEN is_delta OR value < prev THEN value ELSE value - prev END) AS increase
FROM p, (VALUES (300), (1800)) r(resolution)
GROUP BY resolution, metric_name, series, is_delta, bucket
