-- Mean web request duration: summed rate of the .sum series over summed rate of the .count series.
WITH d AS (
    SELECT metric_name, list_sort(map_entries(labels)) AS series, ts, seq, value, temporality
    FROM metric_samples
    WHERE metric_name IN ('web_request_duration_ms.sum', 'web_request_duration_ms.count') AND lower(value::VARCHAR) <> 'nan'
    QUALIFY row_number() OVER (PARTITION BY metric_name, series, ts, value ORDER BY seq) = 1
),
p AS (
    SELECT metric_name, series, ts, value, lag(value) OVER w AS pv, lag(ts) OVER w AS pt
    FROM d WHERE temporality IS DISTINCT FROM 'delta'
    WINDOW w AS (PARTITION BY metric_name, series ORDER BY ts, seq)
),
r AS (
    SELECT metric_name, series, (epoch_us(ts) // 60000000) AS b,
           sum(CASE WHEN value < pv THEN value ELSE value - pv END) / sum((epoch_us(ts) - epoch_us(pt)) / 1e6) AS rate
    FROM p WHERE pt IS NOT NULL GROUP BY ALL HAVING sum((epoch_us(ts) - epoch_us(pt)) / 1e6) > 0
    UNION ALL
    SELECT metric_name, series, (epoch_us(ts) // 60000000) AS b, sum(value) / 60.0
    FROM d WHERE temporality = 'delta' GROUP BY ALL
),
a AS (SELECT b, sum(rate) AS v FROM r WHERE metric_name = 'web_request_duration_ms.sum' GROUP BY b),
c AS (SELECT b, sum(rate) AS v FROM r WHERE metric_name = 'web_request_duration_ms.count' GROUP BY b)
SELECT make_timestamp(a.b * 60000000) AS bucket, a.v / nullif(c.v, 0) AS value FROM a JOIN c USING (b)
